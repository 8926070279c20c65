"""Test that approximate and iterative results match exact ones within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemill.functions.text import BROWSER_WHITESPACE
from coursemill.jobs import readers
from coursemill.operators import traffic
from tests.support import clicks_by_session, make_df, read_rows, collect_rows


@pytest.fixture(params=["odd_site", "sample_site"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def generate_events(spark, count: int, kind: str, arg):
    row_id = F.col("id")
    ts = F.lit("2026-03-02").cast("timestamp_ntz")
    columns = {
        "event_id": row_id,
        "session_id": row_id,
        "ts": ts,
        "kind": F.lit(kind),
        "arg": arg,
    }
    return spark.range(count).withColumns(columns)


def test_approx_reach_is_within_error_bound(spark, data_dir):
    sessions_by_group = defaultdict(set)
    for session_id, clicks in clicks_by_session(data_dir).items():
        for click in clicks:
            course_pos = click.course_pos
            week = click.ts.date() - timedelta(click.ts.weekday())
            sessions_by_group["course_week", course_pos, week].add(session_id)
            sessions_by_group["course", course_pos, None].add(session_id)
            sessions_by_group["week", None, week].add(session_id)
            sessions_by_group["all", None, None].add(session_id)
    actual = {
        row[:3]: row[3]
        for row in collect_rows(readers.course_reach_approx(spark, data_dir))
    }
    assert actual == pytest.approx(
        {key: len(ids) for key, ids in sessions_by_group.items()}, rel=0.05, abs=2
    )


def test_high_cardinality_reach_ignores_row_order_and_duplicates(spark):
    events_df = generate_events(spark, 50_000, "select_course", F.lit("a"))
    courses_df = make_df(spark, "courses", [(0, "a")])
    variants = [
        events_df.coalesce(1),
        events_df.orderBy(F.desc("id")).coalesce(1),
        events_df.union(events_df),
    ]
    results = [
        traffic.course_reach(variant_df, courses_df).collect()
        for variant_df in variants
    ]
    (estimate,) = {row.approx_sessions for result in results for row in result}
    assert estimate == pytest.approx(50_000, rel=0.05)


def test_dwell_time_quantiles_are_within_rank_error(spark, data_dir):
    dwell_times_by_course = defaultdict(list)
    for clicks in clicks_by_session(data_dir).values():
        for click, next_click in pairwise(clicks):
            if next_click.ts - click.ts <= timedelta(minutes=30):
                dwell_times_by_course[click.course_pos].append(
                    (next_click.ts - click.ts) // timedelta(microseconds=1)
                )
    actual = collect_rows(readers.course_stay_quantiles_approx(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        pos: len(dwell_times) for pos, dwell_times in dwell_times_by_course.items()
    }
    for course_pos, count, *estimates in actual:
        dwell_times, rank_tolerance = (
            sorted(dwell_times_by_course[course_pos]),
            1 + count / 100,
        )
        for quantile, estimate in zip(traffic.DWELL_TIME_QUANTILES.values(), estimates):
            ranks = range(
                bisect_left(dwell_times, estimate) + 1,
                bisect_right(dwell_times, estimate) + 1,
            )
            assert any(abs(rank - quantile * count) <= rank_tolerance for rank in ranks)


def assert_frequent(approx_counts: dict, exact_counts: Counter):
    total = exact_counts.total()
    assert {
        term for term, count in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    for term, estimate in approx_counts.items():
        assert (
            exact_counts[term] >= 0.004 * total
            and abs(estimate - exact_counts[term]) <= 0.001 * total
        )


def test_frequent_terms_are_within_error_bound(spark, data_dir):
    events_by_id = {
        event["event_id"]: event for event in read_rows(data_dir, "interactions")
    }
    raw_terms = (
        event["arg"] or ""
        for event in events_by_id.values()
        if event["kind"] == "search"
    )
    exact_counts = Counter(
        filter(None, (text.strip(BROWSER_WHITESPACE).lower() for text in raw_terms))
    )
    assert_frequent(
        dict(collect_rows(readers.frequent_terms_approx(spark, data_dir))), exact_counts
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 2000
    term = (
        F.when(bucket < 600, "hot")
        .when(bucket < 610, "just in")
        .when(bucket < 617, "just out")
    )
    events_df = generate_events(
        spark, 200_000, "search", term.otherwise(F.col("id").cast("string"))
    )
    exact_counts = Counter(events_df.select("arg").toArrow()["arg"].to_pylist())
    assert_frequent(dict(collect_rows(traffic.frequent_terms(events_df))), exact_counts)


def test_course_rank_converges_to_exact_page_rank(spark, sample_site):
    positions = sorted(
        course["course_pos"] for course in read_rows(sample_site, "courses")
    )
    n_courses = len(positions)
    transition_counts = np.zeros((n_courses, n_courses))
    for clicks in clicks_by_session(sample_site).values():
        for source, target in pairwise(
            positions.index(click.course_pos) for click in clicks
        ):
            transition_counts[source, target] += source != target
    n_sources = np.count_nonzero(transition_counts, axis=0).tolist()
    transition_counts[transition_counts.sum(axis=1) == 0] = 1
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(n_courses) - 0.85 * transition_matrix.T,
        np.full(n_courses, 0.15 / n_courses),
    )
    actual = readers.course_rank(spark, sample_site).orderBy("course_pos").collect()
    assert [(row.course_pos, row.n_sources) for row in actual] == list(
        zip(positions, n_sources)
    )
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-7)
