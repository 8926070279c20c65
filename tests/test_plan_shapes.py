"""Tests for physical plan properties that determine how jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.cli import get_all_jobs
from coursemill.operators.courses import resolve_course
from coursemill.operators.details import assignment_pages
from coursemill.operators.serving import serve_requests
from coursemill.sources.site import Site
from tests.support import make_df, get_executed_plan, settings, shuffled_bytes

JOBS = get_all_jobs()

NARROW_JOBS = """
    accent_resolve assignment_detail assignment_files assignment_list assignment_search
    assignment_tags course_header course_search_summary file_classify hex_to_rgb markup_audit
    numeric_arithmetic numeric_convert numeric_parse numeric_report path_encode preview_resolve
    run_commands term_normalize
""".split()

JOIN_JOBS = """
    assignment_lookup assignment_pages course_funnel course_pages failed_search_terms link_audit
    orphan_files run_folder_audit search_requests_serve search_spelling_hints session_replay
    session_trace tag_pairs
""".split()

PRUNED_FIELDS = {
    "catalog_totals": ["title", "name", "files"],
    "assignment_list": ["tags", "preview", "run", "files"],
    "search_requests_serve": ["date", "preview", "run", "files"],
    "session_trace": ["received_at", "preview", "run", "files"],
    "link_audit": ["content", "summary", "run"],
}

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("name", NARROW_JOBS)
def test_narrow_jobs_avoid_shuffles_and_python_udfs(spark, odd_site, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(JOBS[name](spark, odd_site))
    )


@pytest.mark.parametrize("name", JOIN_JOBS)
def test_joins_are_equi_joins_and_need_no_broadcast(spark, odd_site, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Cartesian|Broadcast", get_executed_plan(JOBS[name](spark, odd_site))
        )


@pytest.mark.parametrize("name", PRUNED_FIELDS)
def test_scans_prune_unused_nested_fields(spark, odd_site, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        schemas = re.findall(
            r"ReadSchema: (.*)", get_executed_plan(JOBS[name](spark, odd_site))
        )
    scanned_fields = set(re.findall(r"(\w+):", " ".join(schemas)))
    assert scanned_fields and not scanned_fields & set(PRUNED_FIELDS[name])


def test_assignments_without_a_code_preview_are_not_shuffled(spark):
    previews = [None, {"path": "a.pdf"}]
    entries = [{"title": str(n), "preview": previews[n % 2]} for n in range(5000)]
    courses = make_df(spark, "courses", [{"course_pos": 0, "assignments": entries}])
    pages = assignment_pages(courses, make_df(spark, "site_files", [("a.py", b"")]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert shuffled_bytes(spark, pages.toArrow) < 1000


def create_skewed_requests(spark) -> DataFrame:
    """Create requests with one shared term, unique assignment ids and a third on one hot course."""
    request_id = F.col("request_id")
    return (
        spark.range(0, 30_000, 1, 8)
        .toDF("request_id")
        .withColumns(
            {
                "course_id": F.when(request_id % 3 == 0, "hot").otherwise(
                    (request_id % 500).cast("string")
                ),
                "term": F.lit("map"),
                "assignment_id": F.md5(request_id.cast("string")),
            }
        )
    )


def serve_one_selection(requests: DataFrame, courses: DataFrame) -> DataFrame:
    return serve_requests(
        requests.withColumn("assignment_id", F.md5("course_id")), courses
    )


@pytest.mark.parametrize("operator", [resolve_course, serve_one_selection])
def test_skew_join_splits_hot_course_across_tasks(spark, sample_site, operator):
    with settings(spark, SKEW_JOIN_CONF):
        result = operator(
            create_skewed_requests(spark), Site(spark, sample_site).courses
        )
        assert len(result.collect()) == 30_000
        assert "skew=true" in get_executed_plan(result)


def test_distinct_assignment_ids_distribute_hot_key_across_partitions(
    spark, sample_site
):
    # AQE would otherwise coalesce these small partitions into a single task.
    with settings(
        spark,
        SKEW_JOIN_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        responses = serve_requests(
            create_skewed_requests(spark), Site(spark, sample_site).courses
        )
        rows = responses.withColumn("task", F.spark_partition_id()).collect()
    hot_row_counts = Counter(row.task for row in rows if row.request_id % 3 == 0)
    assert (
        len(rows) == 30_000
        and max(hot_row_counts.values()) < hot_row_counts.total() / 3
    )
