"""Streaming jobs over a site's tables. Rerun a job with the same `output_dir` to resume it."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators.events import PAGE_KINDS, filter_valid_events
from coursemill.sources.folders import output_folder
from coursemill.sources.site import Site
from coursemill.streaming import activity, catalog, ingest, sessions
from coursemill.streaming.feeds import stream_in_arrival_order, table_stream


def session_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each session's course, term and selection as its events arrive."""
    site = Site(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    events = stream_in_arrival_order(
        filter_valid_events(site.events, *PAGE_KINDS), output_root
    )
    return sessions.track_sessions(events, site.courses, output_root)


def catalog_republish_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply edits to the published assignments, handling late, duplicate and malformed edits."""
    site = Site(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    edits = table_stream(site, "course_edits", output_root)
    return catalog.republish_assignments(edits, site.courses, output_root)


def menu_status_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process menu requests as they arrive and maintain outcome counts per course."""
    site = Site(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    requests = table_stream(site, "menu_requests", output_root)
    return catalog.count_menu_requests(requests, site.courses, output_root)


def preview_upload_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count working and still-failing code previews per course as files are uploaded."""
    site = Site(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    return catalog.track_preview_uploads(
        table_stream(site, "site_files", output_root), site.courses, output_root
    )


def interaction_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated events into a table partitioned by day and quarantine invalid ones."""
    site = Site(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    return ingest.ingest_events(
        table_stream(site, "interactions", output_root), output_root
    )


def course_clicks_hourly_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly click counts per course, including clicks on unknown ids."""
    site = Site(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    events = table_stream(site, "interactions", output_root)
    return activity.count_hourly_clicks(events, site.courses, output_root)


def visits_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each session into visits separated by more than 30 minutes of inactivity."""
    site = Site(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    return activity.track_visits(
        table_stream(site, "interactions", output_root), output_root
    )


def search_click_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each assignment click to the most recent preceding search."""
    site = Site(spark, data_dir)
    output_root = output_folder(spark, output_dir)
    return activity.attribute_clicks(
        table_stream(site, "interactions", output_root), output_root
    )
