"""Test loading and merging course edits. The malformed documents are synthetic test data."""

import json

from coursemill.operators.edits import load_edits, merge_catalog
from coursemill.operators.history import course_history
from coursemill.sources.versions import VersionStore
from tests.support import at, make_df, collect_rows


def document(**overrides) -> str:
    course = {"id": "x", "code": "01", "name": "n", "summary": "s", "assignments": []}
    return json.dumps(course | overrides)


VALID_DOCUMENT = document()
STATUS_BY_BODY = {
    f" \n{VALID_DOCUMENT}\t": "upsert",
    document(extra={"tags": 1}, corrupt="no"): "upsert",
    document(assignments=[None, {"tags": [1, None], "preview": None}]): "upsert",
    '{"id": null, ' + VALID_DOCUMENT[1:]: "upsert",
    '{"tags": 5, "tags": ["a"], ' + VALID_DOCUMENT[1:]: "upsert",
    VALID_DOCUMENT.replace(
        "[]", '[{"run": {}, "run": [{"commands": 1, "commands": []}]}]'
    ): "upsert",
    '{"tags": ["a"], "tags": 5, ' + VALID_DOCUMENT[1:]: "malformed",
    VALID_DOCUMENT[:-1] + ', "id": null}': "incomplete",
    "{}": "incomplete",
    document(assignments=None): "incomplete",
    document(tags=""): "malformed",
    document(assignments=[[]]): "malformed",
    document(assignments=[{"preview": "a.py"}]): "malformed",
    document(assignments=[{"files": ["a.py"]}]): "malformed",
    document(extra=float("nan")): "malformed",
    VALID_DOCUMENT.replace('"', "'"): "malformed",
    VALID_DOCUMENT.replace('"n"', '"a\tb"'): "malformed",
    **{
        VALID_DOCUMENT + suffix: "malformed"
        for suffix in ("x", "}", "]", ", {}", ', "more": 1', " // note")
    },
    **{
        body: "malformed"
        for body in ("", " ", "null", "7", '"text"', f"[{VALID_DOCUMENT}]")
    },
}


def upsert(edit_id: int, seconds: int, course_pos: int, name: str) -> tuple:
    return edit_id, at(seconds), course_pos, "upsert", document(name=name)


def test_parses_strictly_and_quarantines_rejects_with_raw_body(spark, tmp_path):
    edits = [(n, at(0), 0, "upsert", body) for n, body in enumerate(STATUS_BY_BODY)]
    report_df = load_edits(make_df(spark, "course_edits", edits * 2), str(tmp_path))
    statuses = [row.status for row in report_df.orderBy("edit_id").collect()]
    assert dict(zip(STATUS_BY_BODY, statuses, strict=True)) == STATUS_BY_BODY
    quarantine_df = (
        VersionStore(spark, str(tmp_path)).read("quarantine").select("body", "status")
    )
    assert dict(collect_rows(quarantine_df)) == {
        b: s for b, s in STATUS_BY_BODY.items() if s != "upsert"
    }


def test_non_string_values_in_string_fields_are_read_as_json_text(spark, tmp_path):
    edits_df = make_df(
        spark, "course_edits", [(1, at(0), 0, "upsert", document(code=7, name=[True]))]
    )
    assert collect_rows(load_edits(edits_df, str(tmp_path)).select("code", "name")) == [
        ("7", "[true]")
    ]


def test_numbers_in_string_fields_preserve_original_format(spark, tmp_path):
    numbers = [
        "1.10",
        "20260001.0",
        "12345678901234567890.5",
        "1e999",
        "-0",
        "[1.50,2E3]",
    ]
    expected_codes = {
        **dict(zip(numbers, numbers)),
        '{"a": 1, "a": "한"}': '{"a":"한"}',
        '"x:1.0"': "x:1.0",
    }
    edits = [
        (n, at(0), 0, "upsert", VALID_DOCUMENT.replace('"01"', code))
        for n, code in enumerate(expected_codes)
    ]
    report_df = load_edits(make_df(spark, "course_edits", edits), str(tmp_path))
    assert [row.code for row in report_df.orderBy("edit_id").collect()] == list(
        expected_codes.values()
    )


def test_incremental_merge_is_idempotent_and_ignores_stale_edits(spark, tmp_path):
    courses_df = make_df(
        spark, "courses", [{"course_pos": pos, "name": "old"} for pos in (0, 1, 2)]
    )

    def merge(*edits: tuple) -> list[tuple]:
        merged_df = merge_catalog(
            courses_df, make_df(spark, "course_edits", edits), str(tmp_path)
        )
        return collect_rows(merged_df.select("course_pos", "name"), "course_pos")

    first_batch = [
        (1, at(10), 0, "delete", None),
        upsert(2, 10, 1, "new"),
        (3, at(20), 1, "upsert", "{"),
    ]
    assert merge(*first_batch) == merge(*first_batch) == [(1, "new"), (2, "old")]
    late_batch = [
        upsert(4, 5, 0, "revived"),
        upsert(5, 5, 1, "stale"),
        upsert(6, 5, 9, "added"),
    ]
    assert merge(*late_batch) == [(1, "new"), (2, "old"), (9, "added")]


def test_course_history_handles_skewed_edits(spark, at_scale):
    edits = [
        (n, at(n // 2), 0, "upsert" if n % 5 else "delete", VALID_DOCUMENT)
        for n in range(300)
    ] * 2
    history_df = course_history(
        make_df(spark, "courses", [(0,)]), make_df(spark, "course_edits", edits)
    )
    version_edit_ids = [None, *(n for n in range(300) if n % 5)]
    end_times = [at(0), *(at((n + 1) // 2) for n in version_edit_ids[1:-1]), None]
    expected = [
        (version, *rest)
        for version, rest in enumerate(zip(version_edit_ids, end_times), 1)
    ]
    assert (
        collect_rows(history_df.select("version", "edit_id", "valid_to"), "version")
        == expected
    )
