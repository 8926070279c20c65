"""Tests for catalog import, data module export, link repair and course archives."""

import json
import re
from pathlib import Path
from zipfile import ZipFile

import pytest

from coursemill.jobs import catalog, files
from coursemill.operators import data_module
from coursemill.operators.repair import plan_repairs
from coursemill.sources.site import Site
from tests.support import make_df, read_rows, collect_rows, write_site


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_import_quarantines_bad_records_and_feeds_downstream_jobs(
    spark, tmp_path, file_format
):
    valid_record = {"course_pos": 3, "id": "a", "assignments": [{"title": "One"}, None]}
    records = [valid_record, {"id": "lost"}, *[{"course_pos": 1, "id": "twin"}] * 2]
    input_path = tmp_path / f"courses.{file_format}"
    make_df(spark, "courses", records).write.save(str(input_path), file_format)
    expected = [("no_position", None, 1), ("ok", 3, 1), ("repeated_position", 1, 2)]
    # These lines are intentionally malformed.
    malformed = ['{"course_pos": 7', '{"course_pos": 8} x', '{"course_pos": 9.5}', "[]"]
    if file_format == "json":
        (input_path / "more.json").write_text("\n \n".join(malformed))
        expected.insert(0, ("malformed", None, len(malformed)))
    report = catalog.catalog_import(spark, str(tmp_path), file_format=file_format)
    assert collect_rows(report, "status") == expected
    quarantined = {row["content"] for row in read_rows(str(tmp_path), "quarantine")}
    assert '{"id":"lost"}' in quarantined and (
        file_format == "orc" or set(malformed) < quarantined
    )
    pages = catalog.course_pages(spark, str(tmp_path))
    assert collect_rows(pages.select("course_pos", "is_landing", "menu")) == [
        (3, True, ["One", None])
    ]


def evaluate_module(module: Path) -> list:
    """Return the array a JavaScript module exports, resolving imports as a browser would."""
    text = module.read_text(encoding="utf-8")
    imports = re.findall(
        r'^(?:import \w+|export \{.*\}) from "(.*)";$', text, re.MULTILINE
    )
    if imports:
        return [
            course
            for path in imports
            for course in evaluate_module(module.parent / path)
        ]
    literal = re.sub(r"(?m)^/\*.*?\*/", "", text[text.index("[") :])
    return json.loads(literal.replace(",\n];", "]").rstrip(";\n"))


def for_the_page(course: dict) -> dict:
    def get_strings(record: dict, *fields: str) -> dict:
        return {field: record.get(field) or "" for field in fields}

    def get_list(record: dict, field: str, default) -> list:
        return [entry or default for entry in record.get(field) or []]

    def normalize_assignment(entry: dict) -> dict:
        preview = entry.get("preview") or {}
        return {
            **get_strings(entry, "id", "title", "date", "summary"),
            **(
                {}
                if preview.get("path") is None
                else {"preview": get_strings(preview, "label", "path")}
            ),
            "tags": get_list(entry, "tags", ""),
            "files": [
                get_strings(file, "label", "path")
                for file in get_list(entry, "files", {})
            ],
            "run": [
                {
                    **get_strings(group, "label"),
                    "commands": get_list(group, "commands", ""),
                }
                for group in get_list(entry, "run", {})
            ],
        }

    return {
        **get_strings(course, "id", "code", "name", "summary", "accent"),
        "tags": get_list(course, "tags", ""),
        "assignments": list(
            map(normalize_assignment, get_list(course, "assignments", {}))
        ),
    }


def test_data_module_exports_catalog_in_order(spark, odd_site, tmp_path, monkeypatch):
    monkeypatch.setattr(data_module, "ENTRIES_PER_MODULE", 3)
    courses = sorted(
        read_rows(odd_site, "courses"), key=lambda course: course["course_pos"]
    )
    root = str(tmp_path / "out")
    module = tmp_path / "out" / "data" / "courses.js"
    rows = sorted(catalog.catalog_module_export(spark, odd_site, root).collect())
    assert evaluate_module(module) == [json.loads(row.document) for row in rows]
    assert evaluate_module(module) == list(map(for_the_page, courses))
    for index, (row, course) in enumerate(zip(rows, courses)):
        entries = for_the_page(course)["assignments"]
        assert (row.course_pos, row.array_index) == (course["course_pos"], index)
        assert row.file_paths == [
            file["path"] for entry in entries for file in entry["files"]
        ]
        assert row.commands == [
            c for entry in entries for g in entry["run"] for c in g["commands"]
        ]

    assert catalog.catalog_module_export(
        spark, write_site(tmp_path / "empty"), root
    ).isEmpty()
    assert evaluate_module(module) == []


def test_link_repair_applies_exactly_the_logged_changes(spark, odd_site, tmp_path):
    files.catalog_link_repair(spark, odd_site, str(tmp_path))
    expected = {
        course["course_pos"]: course for course in read_rows(odd_site, "courses")
    }
    changes = read_rows(str(tmp_path), "changes")
    assert {change["source"] for change in changes} == {"file", "preview", "command"}
    for change in changes:
        entry = expected[change["course_pos"]]["assignments"][change["assignment_pos"]]
        if change["source"] == "command":
            container = entry["run"][change["group_pos"]]["commands"]
            key = change["command_pos"]
        else:
            file_refs = (
                entry["files"] if change["source"] == "file" else [entry["preview"]]
            )
            container = file_refs[change["file_pos"]]
            key = "path"
        assert container[key] == change["old_value"]
        container[key] = change["new_value"]
    assert {c["course_pos"]: c for c in read_rows(str(tmp_path), "courses")} == expected
    repaired = Site(spark, str(tmp_path)).courses
    assert plan_repairs(repaired, Site(spark, odd_site).files).isEmpty()


def test_archives_are_self_contained_and_overwritten_on_rerun(spark, tmp_path):
    site_files = {
        "d/a.html": b'src="../A" href="a.html"',
        "A": b"1",
        "a": b"2",
        "../up": b"3",
    }
    file_refs = [{"path": path} for path in ("d", "d/a.html", "../up", "missing")]
    courses = [
        {"course_pos": 1, "id": "x", "assignments": [{"files": file_refs}]},
        {"course_pos": 2},
    ]
    root = tmp_path / "out"
    full_site = write_site(
        tmp_path / "full", courses=courses, site_files=site_files.items()
    )
    files.course_archives(spark, full_site, str(root))
    with ZipFile(root / "0" / "1.zip") as archive:
        assert archive.namelist() == ["course.json", "files/A", "files/d/a.html"]
        assert json.loads(archive.read("course.json"))["id"] == "x"
        assert archive.read("files/A") == b"1"

    reduced_site = write_site(tmp_path / "smaller", courses=courses[1:])
    rerun_result = files.course_archives(spark, reduced_site, str(root))
    assert collect_rows(rerun_result) == [(2, None, None, None)]
    with ZipFile(root / "0" / "1.zip") as archive:
        assert archive.namelist() == []
