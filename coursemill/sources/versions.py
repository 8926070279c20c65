"""Versioned output storage. Each write creates a new version instead of overwriting data."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from coursemill.sources.folders import list_names, unique_name, write_table, write_text

# Version directories are named as partitions of this column, so a read across several versions
# can identify the version of each row.
VERSION_COLUMN = "written_as"


def with_version_column(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(VERSION_COLUMN, StringType())])


class VersionStore:
    """Numbered, immutable version directories under `root`.

    A version is committed by writing a marker to `_commits` after its data. On any file system,
    an interrupted run leaves earlier versions readable, and the next run uses a new directory.
    Assumes a single writer. Cleanup of old versions is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def names(self) -> list[str]:
        """Return the names of committed versions, oldest first."""
        return list_names(self.spark, f"{self.root}/_commits")

    def committed(self) -> dict[int, str]:
        """Map each committed version number to its directory, oldest first."""
        return {int(name.split("-")[0]): self._folder(name) for name in self.names()}

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return next(reversed(self.committed().values()), None)

    def read(self, table_name: str) -> DataFrame:
        """Read a Parquet table from the latest committed version."""
        version_dir = self.latest()
        if version_dir is None:
            raise FileNotFoundError(f"Nothing has been published to {self.root}")
        return self.spark.read.parquet(f"{version_dir}/{table_name}")

    @contextmanager
    def write(
        self, version: int | None = None, label: str = "release"
    ) -> Iterator[str]:
        """Yield a new version directory and commit it if the block succeeds."""
        if version is None:
            version = max(self.committed(), default=0) + 1
        name = unique_name(f"{version:010d}-{label}")
        yield self._folder(name)
        write_text(self.spark, f"{self.root}/_commits/{name}")

    def _folder(self, name: str) -> str:
        return f"{self.root}/{VERSION_COLUMN}={name}"


def publish_tables(root: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently as one new version under `root` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with VersionStore(spark, root).write() as version_dir, ThreadPoolExecutor(
        len(tables)
    ) as pool:
        futures = {}
        for name, df in tables.items():
            write_in_thread = inheritable_thread_target(spark)(write_table)
            futures[name] = pool.submit(write_in_thread, df, f"{version_dir}/{name}")
        return {name: future.result() for name, future in futures.items()}
