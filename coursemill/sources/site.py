"""Readers for the site's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.sources import schemas
from coursemill.sources.folders import exists

CATALOG_FORMATS = ("parquet", "orc", "json")


def read_catalog(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Load a nested catalog from Parquet, ORC or JSON Lines.

    For ORC and JSON input, a malformed record or a missing `course_pos` raises an error. The
    `catalog_import` job quarantines such records instead.
    """
    courses = spark.read.schema(schemas.COURSES).load(
        path, file_format, mode="FAILFAST"
    )
    if file_format == "parquet":
        return courses
    missing_pos_error = F.raise_error(F.lit(f"A course in {path} has no course_pos."))
    return courses.filter(
        F.when(F.isnull("course_pos"), missing_pos_error).otherwise(True)
    )


class Site:
    """Reader for a site's tables, each a Parquet file or folder at `<data_dir>/<table>.parquet`.

    The catalog may be `courses.orc` or `courses.json` instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[table]).parquet(self.path(table))

    @property
    def courses(self) -> DataFrame:
        stem = f"{self.data_dir}/courses"
        available_formats = (
            fmt for fmt in CATALOG_FORMATS if exists(self.spark, f"{stem}.{fmt}")
        )
        file_format = next(available_formats, CATALOG_FORMATS[0])
        return read_catalog(self.spark, f"{stem}.{file_format}", file_format)

    @property
    def edits(self) -> DataFrame:
        return self.read("course_edits")

    @property
    def files(self) -> DataFrame:
        return self.read("site_files")

    @property
    def requests(self) -> DataFrame:
        return self.read("menu_requests")

    @property
    def events(self) -> DataFrame:
        return self.read("interactions")

    @property
    def pairs(self) -> DataFrame:
        return self.read("number_pairs")
