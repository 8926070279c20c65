"""Test the exercise jobs against Python's built-in parsing, arithmetic and formatting."""

import math

import pytest

from coursemill.jobs import exercises
from coursemill.sources.versions import VersionStore
from tests.support import assert_same_rows, read_rows, collect_rows, write_site

BIGINT_RANGE = range(-(2**63), 2**63)


def compute_expected(mode: str | None, x_raw: str | None, y_raw: str | None) -> dict:
    if mode not in ("int", "mixed"):
        return {"status": "bad_mode"}
    try:
        x = int(x_raw)
        y = (int if mode == "int" else float)(y_raw)
    except (TypeError, ValueError):
        return {"status": "not_a_number"}
    if not any(map(str.isdecimal, y_raw)):
        return {"status": "not_a_number"}
    if x not in BIGINT_RANGE or (
        y not in BIGINT_RANGE if mode == "int" else math.isinf(y)
    ):
        return {"status": "out_of_range"}
    values = {"status": "ok", "x": x, "y": y}
    if mode == "int":
        return values | {"difference": x - y, "line": f"{x} - {y} = {x - y}"}
    return values | {
        "x_float": float(x),
        "y_int": int(y) if int(y) in BIGINT_RANGE else None,
        "total": x + y,
        "product": x * y,
        "sum_line": f"{x} 와 {y:f}의 합은 {x + y:f}",
        "product_line": f"{y:f} 와 {x}의 곱은 {x * y:f}",
        "types_before": "x의 자료형은 bigint, y의 자료형은 double",
        "types_after": "x의 자료형은 double, y의 자료형은 bigint",
    }


@pytest.fixture(params=["odd_site", "sample_site"])
def solved(request) -> tuple[str, list[dict]]:
    data_dir = request.getfixturevalue(request.param)
    pairs = read_rows(data_dir, "number_pairs")
    return data_dir, [
        pair | compute_expected(pair["mode"], pair["x_raw"], pair["y_raw"])
        for pair in pairs
    ]


def assert_columns_match(result_df, pairs: list[dict]):
    assert_same_rows(
        result_df,
        [{name: pair.get(name) for name in result_df.columns} for pair in pairs],
    )


def test_parsing_matches_python(spark, solved):
    data_dir, pairs = solved
    y_column_by_mode = {"int": "y_int", "mixed": "y_float"}
    expected = [
        pair | {"y_int": None, y_column_by_mode.get(pair["mode"]): pair.get("y")}
        for pair in pairs
    ]
    assert_columns_match(exercises.numeric_parse(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job, mode",
    [
        (exercises.numeric_arithmetic, None),
        (exercises.numeric_convert, "mixed"),
        (exercises.integer_difference_report, "int"),
        (exercises.mixed_number_report, "mixed"),
    ],
)
def test_job_results_match_python(spark, solved, job, mode):
    data_dir, pairs = solved
    assert_columns_match(
        job(spark, data_dir), [p for p in pairs if mode in (None, p["mode"])]
    )


def test_report_lines_match_python(spark, solved):
    data_dir, pairs = solved
    type_lines = [
        "x의 자료형은 bigint, y의 자료형은 double",
        "x의 자료형은 double, y의 자료형은 bigint",
    ]

    def get_expected_lines(pair: dict) -> list[str]:
        lines = [pair[name] for name in pair if name.endswith("line")]
        return [lines[0], *type_lines, lines[1]] if "sum_line" in pair else lines

    expected = [
        pair | {"line_pos": position, "line": line}
        for pair in pairs
        for position, line in enumerate(get_expected_lines(pair))
    ]
    assert_columns_match(exercises.numeric_report(spark, data_dir), expected)


def test_writes_report_lines_and_quarantines_rejected_rows(spark, tmp_path):
    data_dir = write_site(
        tmp_path, number_pairs=[(1, "int", "3", "-10"), (2, "int", "1.5", "2")]
    )
    exercises.integer_difference_report(spark, data_dir, str(tmp_path / "out"))
    store = VersionStore(spark, str(tmp_path / "out"))
    assert collect_rows(spark.read.text(f"{store.latest()}/lines")) == [
        ("3 - -10 = 13",)
    ]
    assert collect_rows(store.read("rejected")) == [(2, "not_a_number")]
