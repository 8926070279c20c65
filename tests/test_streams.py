"""Test that streaming jobs match batch results, including after a mid-batch failure."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coursemill.jobs import streams
from coursemill.jobs.statements import load_job_statements
from coursemill.operators.events import PAGE_KINDS
from coursemill.sources.folders import shared_root
from coursemill.sources.site import Site
from coursemill.sources.versions import VERSION_COLUMN
from coursemill.streaming import feeds, sinks
from coursemill.streaming.sinks import AppendTable, KeyedTable
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    run_sql,
    settings,
    write_rows,
    write_site,
)

STATEMENTS = load_job_statements()
STREAMS = [name for name in STATEMENTS if name.endswith("_stream")]


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_failure_before_commit(
    spark, odd_site, tmp_path, monkeypatch, name
):
    original_append = AppendTable.append

    def append_then_fail(table, df, batch_id, *args):
        original_append(table, df, batch_id, *args)
        if batch_id == 1:
            raise RuntimeError("stopped")

    job = getattr(streams, name)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(AppendTable, "append", append_then_fail)
        job(spark, odd_site, str(tmp_path))
    assert_same_rows(
        job(spark, odd_site, str(tmp_path)), run_sql(STATEMENTS[name], odd_site)
    )


def test_ignores_partially_written_feed_version(spark, tmp_path):
    events = [(n, 1, at(n), at(n // 2), "search", str(n)) for n in range(3)]
    data_dir = write_site(tmp_path / "site", interactions=events)
    root = tmp_path / "out"
    uncommitted_file = (
        root / "feed" / f"{VERSION_COLUMN}=0000000001-stopped" / "part.parquet"
    )
    write_rows(uncommitted_file, "interactions", events[-1:])
    state_df = streams.session_stream(spark, data_dir, str(root))
    assert collect_rows(state_df.select("term", "n_events", "n_late")) == [("2", 3, 0)]


class StreamingSite:
    """Test site that adds one Parquet file to its interactions directory before each run."""

    def __init__(self, spark, data_dir: Path):
        self.spark = spark
        self.folder = data_dir
        self.deliveries = 0

    def run(self, job, *events: tuple):
        self.deliveries += 1
        arrival_ts = at(10_000 * self.deliveries)
        rows = [
            (event_id, 1, at(secs), arrival_ts, *rest)
            for event_id, secs, *rest in events
        ]
        path = self.folder / "interactions.parquet" / f"{self.deliveries}.parquet"
        write_rows(path, "interactions", rows)
        return job(self.spark, str(self.folder), str(self.folder / "out"))


def test_late_event_merges_two_visits(spark, tmp_path):
    site = StreamingSite(spark, tmp_path)
    assert (
        site.run(streams.visits_stream, (1, 0, "search"), (2, 3600, None)).count() == 2
    )
    merged_df = site.run(streams.visits_stream, (3, 1800, "select_course"))
    assert collect_rows(merged_df) == [(1, at(0), at(3600), 3, 1, 1)]


def test_reattributes_click_to_late_search_across_week_boundary(spark, tmp_path):
    site = StreamingSite(spark, tmp_path)
    midnight = (datetime(2026, 3, 9) - at(0)).total_seconds()
    initial_events = (1, midnight - 20, "search", "old"), (
        2,
        midnight + 5,
        "select_assignment",
        "a",
    )
    assert site.run(streams.search_click_stream, *initial_events).first().term == "old"
    updated_df = site.run(
        streams.search_click_stream, (3, midnight - 1, "search", " New ")
    )
    assert collect_rows(updated_df) == [(2, 1, "a", 3, "new", 6_000_000)]


def test_out_of_order_events_are_deduplicated_then_applied_or_counted_as_late(
    spark, tmp_path
):
    def ingest_file(name: str, *events: tuple) -> list[tuple]:
        rows = [
            (n, sid, at(ts), at(arrival), "search", f"t{n}")
            for n, sid, ts, arrival in events
        ]
        write_rows(tmp_path / "interactions.parquet" / name, "interactions", rows)
        df = streams.session_stream(spark, str(tmp_path), str(tmp_path / "out"))
        return collect_rows(
            df.select("session_id", "term", "n_events", "n_late"), "session_id"
        )

    write_rows(tmp_path / "courses.parquet", "courses", [(0,)])
    scratch_dir = Path(shared_root(spark).removeprefix("file:"))
    initial_paths = set(scratch_dir.iterdir())
    assert ingest_file("a", (1, 1, 50, 100)) == [(1, "t1", 1, 0)]
    older_events = (1, 1, 50, 100), (2, 1, 40, 98), (3, 2, 60, 99)
    assert ingest_file("b", *older_events) == [(1, "t1", 1, 1), (2, "t3", 1, 0)]
    assert set(scratch_dir.iterdir()) <= initial_paths


def test_splits_large_backlog_into_batches_in_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "MAX_ROWS_PER_FILE", 10)
    monkeypatch.setattr(feeds, "parallelism", lambda _: 1)
    events = [
        (n, 1, at(0), at(n // 3)) for n in random.Random(0).sample(range(120), 120)
    ]
    site = Site(spark, write_site(tmp_path / "site", interactions=events))
    root = f"{tmp_path}/out"
    batches = []
    feeds.process_available_batches(
        feeds.stream_in_arrival_order(site.events, root),
        root,
        lambda batch_df, _: batches.append(
            sorted(row.event_id for row in batch_df.collect())
        ),
    )
    assert len(batches) == 6 and sum(batches, []) == list(range(120))


@pytest.mark.parametrize(
    "job",
    [
        streams.visits_stream,
        streams.search_click_stream,
        streams.course_clicks_hourly_stream,
    ],
)
def test_incremental_run_reads_and_writes_only_affected_day_partition(
    spark, tmp_path, job
):
    write_rows(tmp_path / "courses.parquet", "courses", [(0,)])
    site = StreamingSite(spark, tmp_path)
    output_dir = tmp_path / "out"
    kinds = PAGE_KINDS
    site.run(job, *((n, n // 3 * 86_400 + n, kinds[n % 3], "x") for n in range(30)))
    original_files = {path: path.read_bytes() for path in output_dir.rglob("*.parquet")}
    assert len({path.parent.name for path in original_files}) == 10

    # Deliberately corrupt all other day partitions so that reading one would fail the run.
    for path in original_files:
        if path.parent.name != "day=2026-03-08":
            path.write_bytes(b"unreadable")
    site.run(job, *((100 + n, 5 + n, kind, "y") for n, kind in enumerate(kinds)))
    new_files = set(output_dir.rglob("*.parquet")) - set(original_files)
    assert {path.parent.name for path in new_files} == {"day=2026-03-08"}
    for path, content in original_files.items():
        path.write_bytes(content)
    result_df = job(spark, str(tmp_path), str(output_dir))
    assert len(result_df.collect()) == (
        11 if job is streams.search_click_stream else 10
    )


def test_keyed_table_skips_replayed_batches_and_compacts_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLDERS_PER_PARTITION", 2)
    schema = "key string, n bigint"
    for batch_id in (0, 1, 1, 2, 2, 3):
        with settings(spark, {sinks.BUCKETS_SETTING: str(1000 + batch_id)}):
            table = KeyedTable(spark, str(tmp_path), schema, ["key"])
        table.add(
            make_df(spark, schema, [(None, 1), (f"only {batch_id}", 5)]), batch_id
        )
    assert collect_rows(table.read(), "key") == [
        (None, 4),
        *((f"only {n}", 5) for n in range(4)),
    ]
    dirs = {
        Path(file).parent
        for file in table.rows_for(make_df(spark, schema, [()])).inputFiles()
    }
    assert len(dirs) == 2 and len({bucket_dir.name for bucket_dir in dirs}) == 1
    with pytest.raises(RuntimeError, match="ahead of its stream's checkpoint"):
        table.upsert(make_df(spark, schema, []), 0)
