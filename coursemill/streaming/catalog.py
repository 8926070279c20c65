"""Streaming jobs that update catalog tables from edits, uploads and menu requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions import paths
from coursemill.operators import flatten
from coursemill.operators.edits import (
    EDIT_ORDER,
    accepted_versions,
    get_latest_versions,
    parse_edits,
    rejected_edits,
    baseline_versions,
)
from coursemill.operators.menus import prepare_for_search
from coursemill.operators.serving import aggregate_requests
from coursemill.plans.joins import skew_safe_join
from coursemill.sources.folders import Scratch, held
from coursemill.streaming.feeds import process_available_batches
from coursemill.streaming.sinks import BEFORE_FIRST_BATCH, KeyedTable

PUBLISHED_SCHEMA = """
    course_pos bigint, assignment_pos int, course_id string, assignment_id string, title string,
    edit_id bigint, committed_at timestamp_ntz
"""
QUARANTINE_SCHEMA = """
    edit_id bigint, committed_at timestamp_ntz, course_pos bigint, op string, status string,
    body string
"""
PREVIEW_SCHEMA = (
    "course_pos bigint, n_previews bigint, n_loaded bigint, loaded_bytes bigint"
)
REQUEST_COUNTS_SCHEMA = (
    "course_pos bigint, status string, n_requests bigint, total_matches bigint"
)


def _published_rows(versions: DataFrame) -> DataFrame:
    """Flatten course versions into assignment rows.

    An empty or deleted course produces one tombstone row that records its edit.
    """
    entry = F.posexplode_outer(flatten.entries("id", "title")).alias(
        "assignment_pos", "entry"
    )
    return versions.select(
        "course_pos", F.col("id").alias("course_id"), *EDIT_ORDER, entry
    ).select("course_pos", "assignment_pos", "course_id", "entry.*", *EDIT_ORDER)


def republish_assignments(edits: DataFrame, courses: DataFrame, root: str) -> DataFrame:
    """Apply a stream of possibly out-of-order edits to the published assignments table."""
    spark = courses.sparkSession
    published_table = KeyedTable(
        spark, f"{root}/assignments", PUBLISHED_SCHEMA, ["course_pos"]
    )
    quarantine_table = KeyedTable(
        spark, f"{root}/quarantine", QUARANTINE_SCHEMA, ["edit_id"]
    )
    published_table.upsert(
        _published_rows(baseline_versions(courses)), BEFORE_FIRST_BATCH
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sequence_key = F.struct(*EDIT_ORDER)
        applied_edits = (
            published_table.rows_for(batch_df)
            .select("course_pos", sequence_key.alias("applied"))
            .distinct()
        )
        with held(parse_edits(batch_df)) as parsed_edits:
            quarantine_table.upsert(rejected_edits(parsed_edits), batch_id)
            newer_versions = (
                get_latest_versions(accepted_versions(parsed_edits))
                .join(applied_edits, "course_pos", "left")
                .filter(F.isnull("applied") | (sequence_key > F.col("applied")))
            )
            published_table.upsert(_published_rows(newer_versions), batch_id)

    process_available_batches(edits, root, process_batch)
    return (
        published_table.read()
        .filter(F.col("assignment_pos").isNotNull())
        .drop("committed_at")
    )


def track_preview_uploads(
    uploads: DataFrame, courses: DataFrame, root: str
) -> DataFrame:
    """Count uploaded code previews per course. Assumes each path is delivered only once."""
    status_table = KeyedTable(
        courses.sparkSession, f"{root}/status", PREVIEW_SCHEMA, ["course_pos"]
    )
    run_scratch = Scratch(courses.sparkSession, "previews")
    expected_previews = run_scratch.keep(
        flatten.assignments(courses, "preview")
        .filter(paths.preview_type("preview.path") == paths.CODE)
        .select("course_pos", "preview.path")
    )
    initial_counts = expected_previews.groupBy("course_pos").agg(
        F.count("*").alias("n_previews"),
        F.lit(0).alias("n_loaded"),
        F.lit(0).alias("loaded_bytes"),
    )
    status_table.upsert(initial_counts, BEFORE_FIRST_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loaded_counts = (
            skew_safe_join(expected_previews, batch_df, "path", "inner")
            .groupBy("course_pos")
            .agg(F.count("*").alias("n_loaded"), F.sum("n_bytes").alias("loaded_bytes"))
        )
        status_table.add(loaded_counts, batch_id)

    code_files = uploads.filter(paths.preview_type("path") == paths.CODE)
    file_sizes = code_files.select("path", F.octet_length("content").alias("n_bytes"))
    with run_scratch:
        process_available_batches(file_sizes, root, process_batch)
    n_failed = (F.col("n_previews") - F.col("n_loaded")).alias("n_failed")
    return status_table.read().select(
        "course_pos", "n_previews", "n_loaded", n_failed, "loaded_bytes"
    )


def count_menu_requests(
    requests: DataFrame, courses: DataFrame, root: str
) -> DataFrame:
    """Process a stream of menu requests and maintain counts by course and status."""
    key_cols = ["course_pos", "status"]
    counts_table = KeyedTable(
        courses.sparkSession, f"{root}/tally", REQUEST_COUNTS_SCHEMA, key_cols
    )
    with Scratch(courses.sparkSession, "catalog") as run_scratch:
        catalog = run_scratch.keep(prepare_for_search(courses))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts_table.add(aggregate_requests(batch_df, catalog), batch_id)

        process_available_batches(
            requests.select("course_id", "term"), root, process_batch
        )
    return counts_table.read()
