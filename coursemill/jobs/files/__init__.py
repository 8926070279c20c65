"""File jobs: reading contents, building links, and finding broken links and orphaned files."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators import archives, files, repair
from coursemill.sources.file_tree import read_tree, filter_storable_files, write_tree
from coursemill.sources.folders import output_folder
from coursemill.sources.site import Site
from coursemill.sources.versions import VersionStore


def content_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_dir: str | None = None,
) -> DataFrame:
    """Read the full text of every file in a directory tree.

    If `tree_dir` is not set, the site's stored files are first written to a new tree. Files that
    the filesystem rejects are recorded, with the reason, in the `set_aside` table next to it.
    """
    if tree_dir is None:
        with VersionStore(
            spark, output_folder(spark, output_dir)
        ).write() as version_dir:
            tree_dir = f"{version_dir}/tree"
            results_df = write_tree(
                filter_storable_files(Site(spark, data_dir).files), tree_dir
            )
            results_df.dropna().write.parquet(f"{version_dir}/set_aside")
    return files.file_texts(read_tree(spark, tree_dir))


def file_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's extension and preview viewer."""
    return files.classify_files(Site(spark, data_dir).files)


def path_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent-encode each file path into the link used by the site."""
    return files.encode_paths(Site(spark, data_dir).files)


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each directory's recursive file count and size in bytes."""
    return files.folder_sizes(Site(spark, data_dir).files)


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate attachment and preview links against stored files and report failure reasons."""
    site = Site(spark, data_dir)
    return files.link_audit(site.courses, site.files)


def run_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the `cd` target directories in run commands exist."""
    site = Site(spark, data_dir)
    return files.run_folder_audit(site.courses, site.files)


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files not referenced by any attachment or preview, directly or via a directory."""
    site = Site(spark, data_dir)
    return files.orphan_files(site.files, site.courses)


def reachable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all files reachable from the catalog, following HTML links transitively."""
    site = Site(spark, data_dir)
    return files.reachable_files(site.files, site.courses)


def catalog_link_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a catalog copy with misspelt paths and run directories fixed, plus a repair log."""
    site = Site(spark, data_dir)
    return repair.repair_catalog(
        site.courses, site.files, output_folder(spark, output_dir)
    )


def course_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ZIP archive of each course and its required files, and return a manifest."""
    site = Site(spark, data_dir)
    return archives.archive_courses(
        site.courses, site.files, output_folder(spark, output_dir)
    )


def file_open_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file-open events by link and flag broken links."""
    site = Site(spark, data_dir)
    return files.file_open_counts(site.events, site.files)
