"""Ingest an external catalog, quarantining invalid records instead of failing the import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.plans.joins import skew_safe_join
from coursemill.sources.documents import with_parsed_json
from coursemill.sources.folders import Scratch
from coursemill.sources.in_place import publish_in_place
from coursemill.sources.schemas import COURSES

OK = "ok"


def _read_records(spark: SparkSession, source_path: str, file_format: str) -> DataFrame:
    """Read each record as a `course` struct (null if unparsable) and its text `content`."""
    if file_format == "json":
        lines = (
            spark.read.text(source_path)
            .toDF("content")
            .filter(F.col("content").rlike(r"\S"))
        )
        return with_parsed_json(lines, F.col("content"), COURSES, "course")
    records = spark.read.schema(COURSES).load(source_path, file_format)
    return records.select(F.struct("*").alias("course")).withColumn(
        "content", F.to_json("course")
    )


def import_catalog(
    spark: SparkSession, source_path: str, file_format: str, root: str
) -> dict[str, DataFrame]:
    """Import JSON Lines, ORC or Parquet data and publish the `courses` and `quarantine` tables.

    Order is significant, so each record needs a unique, non-null `course_pos`. Invalid records are
    quarantined with their `content` and the rejection reason in `status`. Afterwards, `root` can
    be used as the site folder for catalog jobs.
    """
    position = F.col("course_pos")
    with Scratch(spark, "import") as scratch:
        records = scratch.keep(
            _read_records(spark, source_path, file_format).select(
                "course", "content", "course.course_pos"
            )
        )
        duplicates = (
            records.groupBy(position)
            .count()
            .filter("course_pos IS NOT NULL AND count > 1")
        )
        status = (
            F.when(F.isnull("course"), "malformed")
            .when(position.isNull(), "no_position")
            .when(F.isnotnull("count"), "repeated_position")
            .otherwise(OK)
        )
        classified = skew_safe_join(
            records, scratch.keep(duplicates), "course_pos"
        ).withColumn("status", status)
        is_valid = F.col("status") == OK
        tables = {
            "courses": classified.filter(is_valid).select("course.*"),
            "quarantine": classified.filter(~is_valid).select(
                "status", "course_pos", "content"
            ),
        }
        return publish_in_place(root, tables)
