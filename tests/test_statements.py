"""Tests that each job with a reference SQL statement returns exactly that statement's rows."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

from coursemill.cli import get_all_jobs
from coursemill.jobs.statements import load_job_statements
from coursemill.operators import replay
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    run_sql,
    settings,
    write_site,
)

JOBS = get_all_jobs()
STATEMENTS = load_job_statements()

JOBS_WITH_LARGE_INPUT_PATH = [
    "assignment_dwell",
    "catalog_wide_search",
    "copied_commands",
    "course_clicks_as_of",
    "course_funnel",
    "course_transitions",
    "menu_rank_clicks",
    "search_click_stream",
    "session_replay",
    "session_stream",
    "session_trace",
    "typed_searches",
]
JOBS_WITH_FALLBACK = [
    "landing_page",
    "course_lookup",
    "search_requests_serve",
    "session_replay",
]


@cache
def stated(name: str, data_dir: str):
    return run_sql(STATEMENTS[name], data_dir)


def compare_jobs_concurrently(
    spark, data_dir: str, job_names: Iterable[str]
) -> dict[str, Future]:
    """Compare jobs with their reference SQL concurrently, as one small job leaves most cores idle."""

    def compare(name: str) -> None:
        assert_same_rows(JOBS[name](spark, data_dir), stated(name, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in job_names}


@pytest.fixture(scope="module", params=["odd_site", "sample_site"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, data_dir):
    return compare_jobs_concurrently(spark, data_dir, reversed(STATEMENTS))


@pytest.fixture(scope="module")
def comparisons_at_scale(spark, odd_site):
    with settings(spark, LARGE_SCALE_SETTINGS), pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "MAX_EVENTS_PER_ROW", 3)
        return compare_jobs_concurrently(spark, odd_site, JOBS_WITH_LARGE_INPUT_PATH)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, data_dir, name):
    assert len(stated(name, data_dir)) > 0
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATH)
def test_splitting_hot_keys_preserves_results(comparisons_at_scale, name):
    comparisons_at_scale[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_FALLBACK)
def test_job_with_fallback_matches_reference_sql_on_empty_catalog(
    spark, odd_tables, tmp_path, name
):
    empty_catalog_dir = write_site(tmp_path, **(odd_tables | {"courses": []}))
    assert_same_rows(
        JOBS[name](spark, empty_catalog_dir), stated(name, empty_catalog_dir)
    )
