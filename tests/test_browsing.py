"""Test search and selection on a catalog small enough to verify by hand."""

import random
import unicodedata

import pytest

from coursemill.operators import replay, selection, sessions
from coursemill.operators.courses import course_cards
from coursemill.operators.menus import assignment_search, route_searches
from coursemill.operators.replay import session_replay
from coursemill.operators.serving import request_menus, serve_requests
from coursemill.operators.sessions import session_trace
from coursemill.sources.folders import materialize
from tests.support import at, make_df, collect_rows, settings, shuffled_bytes

ALPHA = [
    {"id": "a", "title": "Intro", "summary": "Uses an API", "tags": ["ab", "cd"]},
    {"id": "b", "title": "PDF 노트"},
    {"id": "c", "title": "100% done", "summary": "pdf copy", "tags": ["PDF", "WebAPI"]},
]
EXPECTED_MATCHES = {
    "\t\u00a0": "abc",
    "pdf": "bc",
    " API ": "ac",
    "%": "c",
    "bc": "",
    "ab cd": "",
    "abQcd": "",
    "parent": "",
    "노트": "b",
    unicodedata.normalize("NFD", "노트"): "",
}


@pytest.fixture
def courses(spark):
    rows = [
        dict(
            course_pos=4, id="alpha", accent="#369", tags=["Parent"], assignments=ALPHA
        ),
        dict(course_pos=6, id="empty", accent="#12345", assignments=[]),
    ]
    return make_df(spark, "courses", rows)


def make_session_events(spark, steps: list[tuple]):
    rows = [(n, 1, at(n), at(n), kind, arg) for n, (kind, arg, *_) in enumerate(steps)]
    return materialize(make_df(spark, "interactions", rows))


def test_menus_contain_literal_substring_matches(spark, courses):
    requests_df = make_df(
        spark,
        "menu_requests",
        [(n, "alpha", term) for n, term in enumerate(EXPECTED_MATCHES)],
    )
    entries = request_menus(requests_df, courses).orderBy("menu_pos").collect()
    for request_id, (term, ids) in enumerate(EXPECTED_MATCHES.items()):
        assert [
            row.assignment_id for row in entries if row.request_id == request_id
        ] == list(ids), term


def test_large_course_searches_are_distributed_across_replicas(spark):
    assignments = [{"id": str(n), "title": f"week {n}."} for n in range(450)]
    courses_df = make_df(
        spark, "courses", [{"course_pos": 0, "id": "long", "assignments": assignments}]
    )
    requests = [(n, "long" if n % 2 else "unknown", f"k {n}.") for n in range(450)]
    requests_df = make_df(spark, "menu_requests", requests)
    assert (
        route_searches(requests_df, courses_df).select("replica").distinct().count()
        == 5
    )
    responses_df = serve_requests(requests_df, courses_df).select(
        "request_id", "n_matches", "shown_pos"
    )
    assert collect_rows(responses_df, "request_id") == [(n, 1, n) for n in range(450)]


@pytest.mark.parametrize(
    "course_id, ids", [(None, "abc"), ("empty", ""), ("unknown", "abc")]
)
def test_search_can_be_filtered_by_resolved_course(courses, course_id, ids):
    actual = (
        assignment_search(courses, " ", course_id).orderBy("assignment_pos").collect()
    )
    assert [row.assignment_id for row in actual] == list(ids)


@pytest.mark.parametrize(
    "active_id, flags", [("empty", [False, True]), ("other", [False, False])]
)
def test_only_cards_with_active_id_are_flagged(courses, active_id, flags):
    cards = course_cards(courses, active_id).orderBy("course_pos").collect()
    assert [card.is_active for card in cards] == flags


def test_single_session_trace_and_final_state(spark, courses):
    steps = [
        ("search", "pdf", "b", 1, "ok"),
        ("select_assignment", "a", "b", 1, "ok"),
        ("search", "", "b", 1, "ok"),
        ("select_assignment", "c", "c", 2, "ok"),
        ("search", "zzz", "c", None, "no_results"),
        ("search", None, "c", 2, "ok"),
        ("select_course", "unknown", "a", 0, "ok"),
        ("select_course", "empty", None, None, "no_assignments"),
        ("search", " X ", None, None, "no_results"),
    ]
    events_df = make_session_events(spark, steps)
    trace_df = session_trace(events_df, courses).orderBy("step")
    assert collect_rows(trace_df.select("stored_id", "shown_pos", "status")) == [
        step[2:] for step in steps
    ]
    final_state = (1, 6, "X", None, None, "no_results", "51, 102, 153", len(steps))
    assert collect_rows(session_replay(events_df, courses)) == [final_state]


@pytest.fixture(
    params=["-1", "10m"], ids=["shuffled joins", "joins broadcast at run time"]
)
def small_lanes(request, spark, at_scale, monkeypatch):
    monkeypatch.setattr(selection, "SEARCHES_PER_LANE", 100)
    monkeypatch.setattr(
        replay, "MAX_EVENTS_PER_ROW", 100 if request.param == "-1" else 2000
    )
    conf_overrides = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


def test_selection_propagates_across_search_only_slices(spark, small_lanes):
    # Each letter is missing from exactly one title, so a selection persists across many slices.
    letters = "abcdefghijklmnopqrstuvwxyz"
    assignments = [
        {"id": letter, "title": letters.replace(letter, "")} for letter in letters
    ]
    rng = random.Random(0)
    terms = (
        rng.choices(["a", "b", "", "??"], [1, 1, 20, 20], k=600) + ["??"] * 300 + ["m"]
    )
    terms += rng.choices(["a", "b", "c", ""], [1, 1, 50, 50], k=900)
    expected = ["m"]
    for term in terms:
        menu = [
            assignment["id"]
            for assignment in assignments
            if term in assignment["title"]
        ]
        expected.append(expected[-1] if expected[-1] in menu or not menu else menu[0])

    courses_df = make_df(
        spark, "courses", [{"course_pos": 0, "assignments": assignments}]
    )
    events_df = make_session_events(
        spark, [("select_assignment", "m"), *(("search", term) for term in terms)]
    )
    trace = session_trace(events_df, courses_df).orderBy("step").collect()
    assert [row.stored_id for row in trace] == expected
    assert session_replay(events_df, courses_df).first().stored_id == expected[-1]


def test_only_searches_with_multiple_matches_are_folded(spark, courses, monkeypatch):
    folded_event_ids = []

    def spy_fold_searches(searches_df, *args):
        folded_event_ids.extend(row.event_id for row in searches_df.collect())
        return selection.fold_searches(searches_df, *args)

    monkeypatch.setattr(sessions, "fold_searches", spy_fold_searches)
    steps = [
        ("search", "pdf"),
        ("search", "%"),
        ("search", "zzz"),
        ("select_assignment", "a"),
    ]
    session_trace(
        make_session_events(
            spark, [*steps, ("select_course", "alpha"), ("search", "api")]
        ),
        courses,
    )
    assert sorted(folded_event_ids) == [0, 5]


def test_resolves_selection_when_menu_has_more_entries_than_buckets(spark):
    # Every id occurs twice, and only its second entry matches the search.
    assignments = [
        {"id": f"e{n}", "title": title} for title in ("old", "new") for n in range(500)
    ]
    courses_df = make_df(
        spark, "courses", [{"course_pos": 0, "assignments": assignments}]
    )
    requests = [(n, None, ("", "new")[n % 2], f"e{n}") for n in range(600)]
    responses_df = serve_requests(make_df(spark, "menu_requests", requests), courses_df)
    expected = [(n, 500 * (n % 2) + (n if n < 500 else 0)) for n in range(600)]
    assert (
        collect_rows(responses_df.select("request_id", "shown_pos"), "request_id")
        == expected
    )


def test_large_course_does_not_inflate_event_shuffle_size(spark):
    terms = ("week", "week 1", "e", "")
    rows = [
        (n, n // 20, at(n), at(n), "search", terms[n * n % 7 % 4])
        for n in range(20_000)
    ]
    events_df = materialize(make_df(spark, "interactions", rows))

    def measure_shuffle_bytes(n_assignments: int) -> int:
        assignments = [
            {"id": f"entry-{n}", "title": f"week {n + 9}"} for n in range(n_assignments)
        ]
        courses_df = make_df(
            spark, "courses", [{"course_pos": 0, "assignments": assignments}]
        )
        return shuffled_bytes(
            spark, lambda: session_trace(events_df, courses_df).toArrow()
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < measure_shuffle_bytes(3000) < 3 * measure_shuffle_bytes(5)
