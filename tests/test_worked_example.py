"""Test job output against manually computed rows for a site with three courses.

The data is synthetic, including the malformed edit and invalid bytes. It covers null and duplicate
IDs, null and empty arrays, and events exactly at and just past each time threshold.
"""

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from coursemill.cli import get_all_jobs
from tests.odd_site import to_nfd
from tests.support import at, collect_rows, write_site

_ = None
HAN = to_nfd("한")
NOTE = to_nfd("노트")
DAY = at(0).date()
SCRIPT = "d/a b.py"
PAGE = "w/i.html"
SHEET = "w/s.css"
STRAY = f"{HAN}/z"
FILES = {
    SCRIPT: b"\xef\xbb\xbfhi",
    PAGE: b'<a href="s.css">',
    SHEET: b"",
    STRAY: b"\xff",
}
ART = [
    {
        "id": "a",
        "title": "Map one",
        "date": "May",
        "tags": ["Ink", " ink", "Pen"],
        "preview": {"label": "", "path": SCRIPT},
        "run": [{"label": "", "commands": ["cd d", "make"]}, {"label": "Bare"}],
        "files": [{"label": "Page", "path": PAGE}, {"path": "D/A B.py"}],
    },
    None,
    {
        "id": "a",
        "title": "Map two",
        "summary": "노트",
        "preview": {"label": "Doc", "path": "x.PDF"},
    },
    {
        "id": "b",
        "title": "실험",
        "tags": ["Ink"],
        "preview": {"path": "gone.md"},
        "run": [{"label": "Go", "commands": ['cd "한/"']}],
    },
]
BIO_ASSIGNMENTS = [{"title": "Cell", "files": [{"path": PAGE}, {"path": "d"}]}]
COURSES = [
    (2, "art", "07", "Art <b>", _, "#369", ["x", _], ART),
    (5, "art", "08", "Twin", "s", "", _, _),
    (9, "bio", _, "Bio", "s", "red", [], BIO_ASSIGNMENTS),
]
UPDATED_ART_COURSE = dict(
    id="art", code="07", name="n", summary="s", assignments=[{"id": "b"}, {"id": "c"}]
)
EDITS = [
    (1, at(100), 9, "delete", _),
    (2, at(100), 2, "upsert", json.dumps(UPDATED_ART_COURSE)),
    (3, at(100), 5, "upsert", "{"),
]
REQUESTS = [
    (1, "art", " MAP ", "a"),
    (2, "nope", "mab", "b"),
    (3, _, _, "b"),
    (4, "bio", "", _),
    (5, "art", NOTE, _),
]
EVENTS = [
    (event_id, session_id, at(seconds), at(seconds + 60), kind, arg)
    for event_id, session_id, seconds, kind, arg in [
        *[(1, 1, 0, "select_course", "art")] * 2,
        (2, 1, 1, "search", "m"),
        (3, 1, 3, "search", "map"),
        (4, 1, 33, "select_assignment", "a"),
        (5, 1, 34, "copy_command", "make"),
        (6, 1, 1833, "select_course", "bio"),
        (7, 2, 0, "search", "실"),
        (8, 2, 2.000001, "search", "실험"),
        (9, 2, 32.000002, "select_assignment", "b"),
        (10, 2, 1832.000003, "select_course", "nope"),
        (11, 2, 3632.000003, "open_file", "d/a%20b.py"),
    ]
] + [(12, _, at(0), at(60.000001), "open_file", "dead")]

TOTALS = (3, 5, "3개 과목", "5개 과제")
ART_PAGE = (
    "과목 07",
    "Art <b>",
    _,
    "#369",
    ["Map one", _, "Map two", "실험"],
    "ok",
    "a",
)
NO_LISTS = ([], [], [], [])
HIDDEN = (_, _, _, "hidden", _)
FINAL_PAGES = [
    (1, 9, "", _, 0, "ok", "NaN, 238, 221", 5),
    (2, 2, "", "a", 0, "ok", "51, 102, 153", 4),
]

EXPECTED_STREAMS = {
    "session_stream": [(*page, 0) for page in FINAL_PAGES],
    "visits_stream": [
        (1, at(0), at(1833), 6, 2, 2),
        (2, at(0), at(32.000002), 3, 0, 2),
        (2, at(1832.000003), at(3632.000003), 2, 1, 0),
    ],
    "search_click_stream": [(4, 1, "a", 3, "map", 30_000_000), (9, 2, "b", _, _, _)],
    "course_clicks_hourly_stream": [
        (at(-3000), 2, 1, 0),
        (at(600), 2, 1, 1),
        (at(600), 9, 1, 0),
    ],
    "interaction_ingest_stream": [(DAY, "accepted", 11, 0), (DAY, "no_session", 1, 1)],
    "catalog_republish_stream": [(2, 0, "art", "b", _, 2), (2, 1, "art", "c", _, 2)],
    "menu_status_stream": [(2, "ok", 2, 6), (2, "no_results", 2, 0), (9, "ok", 1, 1)],
    "preview_upload_stream": [(2, 2, 1, 1, 5)],
}
EXPECTED_CATALOG = {
    "catalog_totals": [TOTALS],
    "landing_page": [
        (*TOTALS, 2, "art", "Art <b>", "과목 07", "#369", "ok", "a", "Map one")
    ],
    "default_selection": [
        (2, "art", "a", True),
        (5, "art", _, False),
        (9, "bio", _, False),
    ],
    "course_cards": [
        (2, "art", "07", "Art <b>", _, 4, "과제 4개", True),
        (5, "art", "08", "Twin", "s", 0, "과제 0개", True),
        (9, "bio", _, "Bio", "s", 1, "과제 1개", False),
    ],
    "course_header": [
        (2, 0, "art", "과목 07", "Art <b>", _, "x"),
        (2, 1, "art", "과목 07", "Art <b>", _, _),
        (5, _, "art", "과목 08", "Twin", "s", _),
        (9, _, "bio", _, "Bio", "s", _),
    ],
    "course_pages": [
        (2, 2, True, *ART_PAGE),
        (5, 2, False, *ART_PAGE),
        (9, 9, False, _, "Bio", "s", "red", ["Cell"], "ok", _),
    ],
    "hex_to_rgb": [
        (2, "#369", 51, 102, 153),
        (5, "", _, _, _),
        (9, "red", _, 238, 221),
    ],
    "accent_resolve": [
        (2, "#369", 51, 102, 153, "51, 102, 153"),
        (5, "#7ff0d5", 127, 240, 213, "127, 240, 213"),
        (9, "red", _, 238, 221, "NaN, 238, 221"),
    ],
    "assignment_list": [
        (2, 0, "art", "a", "Map one", "May", _),
        (2, 1, "art", _, _, _, _),
        (2, 2, "art", "a", "Map two", _, "노트"),
        (2, 3, "art", "b", "실험", _, _),
        (9, 0, "bio", _, "Cell", _, _),
    ],
    "assignment_detail": [
        (2, 0, "Map one", "May", "", True, True, True),
        (2, 1, _, "", "", False, False, False),
        (2, 2, "Map two", "", "노트", False, False, True),
        (2, 3, "실험", "", "", False, True, True),
        (9, 0, "Cell", "", "", True, False, False),
    ],
    "assignment_tags": [
        (2, 0, 0, "a", "Ink"),
        (2, 0, 1, "a", " ink"),
        (2, 0, 2, "a", "Pen"),
        (2, 3, 0, "b", "Ink"),
    ],
    "assignment_files": [
        (2, 0, 0, True, "Page", PAGE, PAGE),
        (2, 0, 1, True, _, "D/A B.py", "D/A%20B.py"),
        *((2, position, _, False, _, _, _) for position in (1, 2, 3)),
        (9, 0, 0, True, _, PAGE, PAGE),
        (9, 0, 1, True, _, "d", "d"),
    ],
    "run_commands": [
        (2, 0, 0, 0, "실행", "cd d"),
        (2, 0, 0, 1, "실행", "make"),
        (2, 0, 1, _, "Bare", _),
        (2, 3, 0, 0, "Go", 'cd "한/"'),
    ],
    "preview_resolve": [
        (2, 0, True, "code", SCRIPT, "d/a%20b.py"),
        (2, 1, False, _, _, _),
        (2, 2, True, "iframe", "Doc", "x.PDF"),
        (2, 3, True, "code", "gone.md", "gone.md"),
        (9, 0, False, _, _, _),
    ],
    "preview_content": [
        (2, 0, SCRIPT, "code", "ok", "hi"),
        (2, 2, "x.PDF", "iframe", "not_loaded", _),
        (2, 3, "gone.md", "code", "load_failed", _),
    ],
    "assignment_pages": [
        (
            2,
            0,
            "Map one",
            "May",
            "",
            ["Ink", " ink", "Pen"],
            [PAGE, "D/A%20B.py"],
            ["실행", "Bare"],
        )
        + (["cd d", "make"], "code", SCRIPT, "d/a%20b.py", "ok", "hi"),
        (2, 1, _, "", "", *NO_LISTS, *HIDDEN),
        (
            2,
            2,
            "Map two",
            "",
            "노트",
            *NO_LISTS,
            "iframe",
            "Doc",
            "x.PDF",
            "not_loaded",
            _,
        ),
        (2, 3, "실험", "", "", ["Ink"], [], ["Go"], ['cd "한/"'])
        + ("code", "gone.md", "gone.md", "load_failed", _),
        (9, 0, "Cell", "", "", [], [PAGE, "d"], [], [], *HIDDEN),
    ],
    "catalog_validation": [
        (2, _, "missing_summary"),
        (2, 1, "missing_id"),
        (2, 1, "missing_title"),
        (2, 2, "shadowed_id"),
        (5, _, "missing_assignments"),
        (5, _, "shadowed_id"),
        (9, _, "missing_code"),
        (9, _, "bad_accent"),
        (9, 0, "missing_id"),
    ],
    "markup_audit": [(2, _, "course_name", True, False, "Art &lt;b&gt;")],
    "tag_facets": [("ink", "Ink", 2, 1, 2), ("pen", "Pen", 1, 1, 1)],
    "tag_pairs": [("ink", "pen", 1, 2, 1, 1.0)],
    "attachment_type_rollup": [
        *(("code_viewer", "07", viewer, 1, 1, 1) for viewer in ("iframe", "code")),
        *(("code_viewer", _, viewer, 1, 1, 1) for viewer in ("iframe", "none")),
        *(("code", code, _, 2, 2, 1) for code in ("07", _)),
        *(("viewer", _, viewer, 1, 1, 1) for viewer in ("code", "none")),
        ("viewer", _, "iframe", 2, 1, 2),
        ("all", _, _, 4, 3, 2),
    ],
    "course_families": [(2, 2, 2), (5, 5, 1), (9, 2, 2)],
}
EXPECTED_SEARCH = {
    "term_normalize": [
        (1, "MAP", "map", False),
        (2, "mab", "mab", False),
        (3, "", "", True),
        (4, "", "", True),
        (5, NOTE, NOTE, False),
    ],
    "course_lookup": [
        *(
            (request_id, request_id in (1, 5), 2, "art", "07", "Art <b>")
            for request_id in (1, 2, 3, 5)
        ),
        (4, True, 9, "bio", _, "Bio"),
    ],
    "assignment_lookup": [
        (1, 2, True, True, 0, "Map one"),
        (2, 2, True, False, _, _),
        (3, 2, True, True, 3, "실험"),
        (4, 9, False, False, _, _),
        (5, 2, False, False, _, _),
    ],
    "search_requests_serve": [
        (1, 2, "map", 2, "ok", 0, "a", "Map one", "a"),
        (2, 2, "mab", 0, "no_results", _, _, _, "b"),
        (3, 2, "", 4, "ok", 3, "b", "실험", "b"),
        (4, 9, "", 1, "ok", 0, _, "Cell", _),
        (5, 2, NOTE, 0, "no_results", _, _, _, _),
    ],
    "menu_status": [
        (1, 2, 2, "ok"),
        (2, 2, 0, "no_results"),
        (3, 2, 4, "ok"),
        (4, 9, 1, "ok"),
        (5, 2, 0, "no_results"),
    ],
    "selection_resolve": [
        (1, 0, 2, 0, "a", True, True),
        (1, 2, 2, 1, "a", False, True),
        (3, 0, 2, 0, "a", False, False),
        (3, 1, 2, 1, _, False, False),
        (3, 2, 2, 2, "a", False, False),
        (3, 3, 2, 3, "b", True, True),
        (4, 0, 9, 0, _, True, True),
    ],
    "course_search_summary": [
        (2, "art", 4, 1, 3, "b"),
        (5, "art", 0, 0, _, _),
        (9, "bio", 1, 0, _, _),
    ],
    "catalog_wide_search": [
        ("map", 1, 2, 1, 2, 0),
        ("mab", 1, 0, 0, _, _),
        (NOTE, 1, 0, 0, _, _),
    ],
    "failed_search_terms": [(2, 1, "mab", 1, 0.25), (2, 2, NOTE, 1, 0.25)],
    "search_unicode_misses": [(5, 2, 0, 1)],
    "search_spelling_hints": [(2, "mab", 1, "map", 2)],
    "search_completions": [(2, prefix, 1, "map", 1) for prefix in ("m", "ma", "map")],
}
EXPECTED_CHANGES = {
    "catalog_diff": [
        (2, "a", "removed", 0, _, _),
        (2, "b", "changed", 3, 0, "title,tags,preview,run"),
        (2, "c", "added", _, 1, _),
    ],
    "edit_impact_on_requests": [
        (1, 2, 2, "ok", "no_results", "a", _),
        (4, 9, 2, "ok", "ok", _, "b"),
    ],
    "course_clicks_as_of": [
        (1, True, 2, _, 4),
        (6, False, 2, 2, 2),
        (10, False, 2, 2, 2),
    ],
}
EXPECTED_STORED_FILES = {
    "content_scan": [
        (SCRIPT, 5, "hi", True),
        (PAGE, 16, '<a href="s.css">', True),
        (SHEET, 0, "", True),
        (STRAY, 1, "�", False),
    ],
    "file_classify": [
        (SCRIPT, "py", "code"),
        (PAGE, "html", "iframe"),
        (SHEET, "css", "code"),
        (STRAY, STRAY, _),
    ],
    "path_encode": [
        (SCRIPT, "d/a%20b.py"),
        (PAGE, PAGE),
        (SHEET, SHEET),
        (STRAY, "%E1%84%92%E1%85%A1%E1%86%AB/z"),
    ],
    "folder_sizes": [
        ("", 0, 4, 22, PAGE),
        ("d", 1, 1, 5, SCRIPT),
        ("w", 1, 2, 16, PAGE),
        (HAN, 1, 1, 1, STRAY),
    ],
    "link_audit": [
        (2, 0, "file", 0, PAGE, "ok", _, False),
        (2, 0, "file", 1, "D/A B.py", "case_mismatch", SCRIPT, False),
        (2, 0, "preview", 0, SCRIPT, "ok", _, False),
        (2, 2, "preview", 0, "x.PDF", "missing", _, False),
        (2, 3, "preview", 0, "gone.md", "missing", _, False),
        (9, 0, "file", 0, PAGE, "ok", _, False),
        (9, 0, "file", 1, "d", "folder", _, False),
    ],
    "run_folder_audit": [(2, 0, 0, 0, "d", "ok"), (2, 3, 0, 0, "한", "form_mismatch")],
    "orphan_files": [(SHEET, 0, False), (STRAY, 1, False)],
    "reachable_files": [(SCRIPT, 0, 5), (PAGE, 0, 16), (SHEET, 1, 0)],
    "file_open_counts": [("d/a%20b.py", SCRIPT, 1, 1, 5), ("dead", _, 1, 0, 0)],
    "catalog_link_repair": [
        (2, 0, [PAGE, SCRIPT], SCRIPT, ["cd d", "make"], 1, 0),
        (2, 1, [], _, [], 0, 0),
        (2, 2, [], "x.PDF", [], 0, 0),
        (2, 3, [], "gone.md", [f'cd "{HAN}/"'], 0, 1),
        (9, 0, [PAGE, "d"], _, [], 0, 0),
    ],
    "course_archives": [(5, _, _, _)]
    + [
        (position, path, len(FILES[path]), hashlib.sha256(FILES[path]).hexdigest())
        for position in (2, 9)
        for path in (SCRIPT, PAGE, SHEET)
    ],
}
EXPECTED_USER_ACTIVITY = {
    "session_replay": FINAL_PAGES,
    "session_trace": [
        (1, 1, 1, 2, "", "a", 0, "ok", 4, False),
        (2, 1, 2, 2, "m", "a", 0, "ok", 2, False),
        (3, 1, 3, 2, "map", "a", 0, "ok", 2, False),
        (4, 1, 4, 2, "map", "a", 0, "ok", 2, False),
        (6, 1, 5, 9, "", _, 0, "ok", 1, False),
        (7, 2, 1, 2, "실", "b", 3, "ok", 1, False),
        (8, 2, 2, 2, "실험", "b", 3, "ok", 1, False),
        (9, 2, 3, 2, "실험", "b", 3, "ok", 1, False),
        (10, 2, 4, 2, "", "a", 0, "ok", 4, False),
    ],
    "assignment_dwell": [
        (2, 0, 2, 2, 1_833_000_000),
        (2, 1, 0, 0, 0),
        (2, 2, 0, 0, 0),
        (2, 3, 1, 1, 32_000_002),
        (9, 0, 1, 1, 0),
    ],
    "typed_searches": [
        (3, 1, at(1), 2, "map", True),
        (7, 2, at(0), 1, "실", False),
        (8, 2, at(2.000001), 1, "실험", False),
    ],
    "course_funnel": [(2, 2, 1, 1, 1), (9, 1, 0, 0, 0)],
    "menu_rank_clicks": [(True, 1, 2, 2, 1.0), (True, 2, 1, 0, 0.0)],
    "copied_commands": [(2, 0, "make", 1, 1)],
    "course_transitions": [(2, 9, 1, 1, 1.0)],
    "course_daily_activity": [(2, DAY, 2, 2, 2, 1), (9, DAY, 1, 1, 1, 2)],
}
EXPECTED = (
    EXPECTED_STREAMS
    | EXPECTED_STORED_FILES
    | EXPECTED_USER_ACTIVITY
    | EXPECTED_CHANGES
    | EXPECTED_SEARCH
    | EXPECTED_CATALOG
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_site(
        tmp_path_factory.mktemp("worked"),
        courses=COURSES,
        course_edits=EDITS,
        site_files=FILES.items(),
        menu_requests=REQUESTS,
        interactions=EVENTS,
    )

    def run_job(name: str) -> list[tuple]:
        return collect_rows(get_all_jobs()[name](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert sorted(results[name].result(), key=repr) == sorted(EXPECTED[name], key=repr)
