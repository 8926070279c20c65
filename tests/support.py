"""Helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursemill.plans.substrings import BROADCAST_CHARS_SETTING
from coursemill.plans.timeline import SLICE_ROWS_SETTING
from coursemill.sources.schemas import TABLES

# Force large-scale code paths on small tables: split keys into slices and disable broadcasts.
LARGE_SCALE_SETTINGS = {
    SLICE_ROWS_SETTING: "3",
    BROADCAST_CHARS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Ten minutes before daylight saving time starts in the test session's time zone.
EPOCH = datetime(2026, 3, 8, 1, 50)


def at(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def _to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or a site table name."""
    resolved_schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, resolved_schema), resolved_schema
    )


def write_rows(path: Path, table: str, rows: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, TABLES[table]), path)


def write_site(data_dir: Path, **tables: Iterable) -> str:
    """Write every site table as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | list[dict]) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for doubles."""

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: repr([v for v in row.values() if type(v) is not float]),
        )

    def values_match(left, right) -> bool:
        both_doubles = type(left) is type(right) is float
        return (
            math.isclose(left, right, rel_tol=1e-9) if both_doubles else left == right
        )

    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
        expected = expected.to_pylist()
    actual_rows = actual.toArrow().to_pylist()
    for actual_row, expected_row in zip(sort_rows(actual_rows), sort_rows(expected)):
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle bytes its stages write."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before


class Click(NamedTuple):
    ts: datetime
    event_id: int
    course_pos: int
    found: bool


def clicks_by_session(data_dir: str) -> dict[int, list[Click]]:
    """Return each session's deduplicated course clicks in time order, resolved by brute force."""
    courses = sorted(
        (row["course_pos"], row["id"]) for row in read_rows(data_dir, "courses")
    )
    sessions = defaultdict(set)
    for event in read_rows(data_dir, "interactions"):
        if event["kind"] == "select_course" and None not in (
            event["session_id"],
            event["ts"],
        ):
            matching_positions = [
                pos
                for pos, course_id in courses
                if course_id is not None and course_id == event["arg"]
            ]
            course_pos = matching_positions[0] if matching_positions else courses[0][0]
            click = Click(
                event["ts"], event["event_id"], course_pos, bool(matching_positions)
            )
            sessions[event["session_id"]].add(click)
    return {session_id: sorted(clicks) for session_id, clicks in sessions.items()}
