"""Catalog jobs: pages, flattened listings, validation and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators import (
    courses,
    data_module,
    details,
    export,
    facets,
    families,
    flatten,
    importing,
    publishing,
    quality,
)
from coursemill.plans.joins import union_by_name
from coursemill.sources.folders import output_folder
from coursemill.sources.in_place import publish_in_place
from coursemill.sources.site import Site, read_catalog
from coursemill.sources.versions import VersionStore, publish_tables


def catalog_scan(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Load the nested catalog, preserving its order and optional fields."""
    return read_catalog(spark, f"{data_dir}/courses.{file_format}", file_format)


def catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses and assignments."""
    return courses.catalog_totals(Site(spark, data_dir).courses)


def landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing page's totals and its initial course, accent and assignment."""
    return courses.landing_page(Site(spark, data_dir).courses)


def default_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's default assignment and flag the landing course."""
    return courses.default_selection(Site(spark, data_dir).courses)


def course_cards(
    spark: SparkSession, data_dir: str, active_id: str | None = None
) -> DataFrame:
    """Return each course's card with its assignment count and active flag."""
    return courses.course_cards(Site(spark, data_dir).courses, active_id)


def course_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's code label, name, summary and ordered tags."""
    return courses.course_header(Site(spark, data_dir).courses)


def course_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page shown when each course card is clicked."""
    return courses.course_pages(Site(spark, data_dir).courses)


def hex_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored accent into RGB channels without applying the default."""
    accents_df = Site(spark, data_dir).courses.select("course_pos", "accent")
    return courses.with_rgb(accents_df, "accent").drop("accent_rgb")


def accent_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's theme colour and RGB value, using the default if it is missing."""
    return courses.course_accents(Site(spark, data_dir).courses)


def assignment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every assignment with its course and menu position."""
    return flatten.assignments(
        Site(spark, data_dir).courses, "id", "title", "date", "summary"
    )


def assignment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment's text and whether it has files, commands and a preview."""
    return details.assignment_detail(Site(spark, data_dir).courses)


def assignment_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every assignment's tags in display order."""
    return flatten.tags(Site(spark, data_dir).courses)


def assignment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every attachment with its link and flag assignments without attachments."""
    return details.assignment_files(Site(spark, data_dir).courses)


def run_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every assignment's run groups and their commands in order."""
    return details.run_commands(Site(spark, data_dir).courses)


def preview_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each assignment's preview visibility, viewer, label and link."""
    return details.preview_resolve(Site(spark, data_dir).courses)


def preview_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join code previews to their file contents and flag missing files."""
    site = Site(spark, data_dir)
    return details.preview_content(site.courses, site.files)


def assignment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every assignment's detail panel, including its preview content."""
    site = Site(spark, data_dir)
    return details.assignment_pages(site.courses, site.files)


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that would break the page, render blank or be unreachable."""
    return quality.validate_catalog(Site(spark, data_dir).courses)


def markup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog text that a browser would parse as HTML."""
    return quality.markup_audit(Site(spark, data_dir).courses)


def tag_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's usage counts and most common spelling."""
    return facets.tag_facets(Site(spark, data_dir).courses)


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tag pairs and compute their lift."""
    return facets.tag_pairs(Site(spark, data_dir).courses)


def attachment_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attachments by course code and viewer, with subtotals."""
    return facets.attachment_type_rollup(Site(spark, data_dir).courses)


def course_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group courses that share attachments, so that they can be moved or archived together."""
    return families.course_families(Site(spark, data_dir).courses)


def catalog_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalog as six flat tables and return their row counts per course.

    If `output_dir` is set, each table has the stable path `<output_dir>/<table>.parquet`.
    """
    tables = publishing.flat_tables(Site(spark, data_dir).courses)
    if output_dir:
        return publishing.published_counts(publish_in_place(output_dir, tables))
    return publishing.published_counts(
        publish_tables(output_folder(spark, None), **tables)
    )


def catalog_import(
    spark: SparkSession,
    data_dir: str,
    delivery: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Import the catalog, quarantine invalid records and count records by status and position.

    `delivery` is the input path and defaults to `<data_dir>/courses.<file_format>`.
    """
    input_path = delivery or f"{data_dir}/courses.{file_format}"
    tables = importing.import_catalog(spark, input_path, file_format, data_dir)
    valid_df = tables["courses"].select(
        F.lit(importing.OK).alias("status"), "course_pos"
    )
    grouped = union_by_name(valid_df, tables["quarantine"]).groupBy(
        "status", "course_pos"
    )
    return grouped.agg(F.count("*").alias("n_records"))


def catalog_module_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Rebuild the catalog from its published tables and export it as the site's data module.

    If `published_dir` is not set, the site's catalog is published first.
    """
    if published_dir is None:
        published_dir = output_folder(spark, None)
        publish_tables(
            published_dir, **publishing.flat_tables(Site(spark, data_dir).courses)
        )
    tables = {
        name: VersionStore(spark, published_dir).read(name)
        for name in publishing.TABLE_NAMES
    }
    return data_module.export_module(tables, output_folder(spark, output_dir))


def static_site_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_url: str = "/",
) -> DataFrame:
    """Render every course and assignment to HTML for static hosting, and list the pages."""
    site = Site(spark, data_dir)
    return export.export_site(
        site.courses, site.files, output_folder(spark, output_dir), files_url
    )
