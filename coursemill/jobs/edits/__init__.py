"""Catalog edit jobs: ingestion, merging, version history and impact analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.lists import array_or_empty
from coursemill.operators import history
from coursemill.operators.edits import load_edits, merge_catalog
from coursemill.sources.folders import output_folder
from coursemill.sources.site import Site
from coursemill.sources.versions import publish_tables


def catalog_edit_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse edits into a typed table and quarantine those the site cannot render."""
    return load_edits(Site(spark, data_dir).edits, output_folder(spark, output_dir))


def catalog_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the stored catalog and return a summary of each course."""
    site = Site(spark, data_dir)
    return merge_catalog(
        site.courses, site.edits, output_folder(spark, output_dir)
    ).select(
        "course_pos",
        F.col("id").alias("course_id"),
        "code",
        "name",
        "accent",
        array_or_empty("assignments.id").alias("assignment_ids"),
        "edit_id",
    )


def course_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every course version with its validity interval (SCD Type 2)."""
    site = Site(spark, data_dir)
    history_df = history.course_history(site.courses, site.edits)
    return publish_tables(output_folder(spark, output_dir), history=history_df)[
        "history"
    ]


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assignments that the edits added, removed, changed or moved."""
    site = Site(spark, data_dir)
    return history.catalog_diff(site.courses, site.edits)


def course_clicks_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each course click to the course version valid at click time (as-of join)."""
    site = Site(spark, data_dir)
    return history.clicks_as_of(site.events, site.courses, site.edits)


def edit_impact_on_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the menu requests whose response would change once the edits are published."""
    site = Site(spark, data_dir)
    return history.edit_impact(site.requests, site.courses, site.edits)
