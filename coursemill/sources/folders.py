"""File system helpers for the cluster's shared storage, and scratch tables to truncate lineage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, resolved against the default file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a URI's PyArrow file system and its path with a trailing '/', for use in tasks."""
    scheme, _, rest = uri.partition(":")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return filesystem, base_path.rstrip("/") + "/"


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files under a folder recursively, excluding its `_SUCCESS` marker."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    has_marker = filesystem.exists(hadoop_path.suffix("/_SUCCESS"))
    return filesystem.getContentSummary(hadoop_path).getFileCount() - has_marker


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getModificationTime()


def set_modified_at(spark: SparkSession, path: str, millis: int) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.setTimes(hadoop_path, millis, -1)
    if modified_at(spark, path) != millis:
        raise RuntimeError(
            f"The storage of {path} does not let modification times be set."
        )


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, used for data that must survive executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, tempfile.mkdtemp(prefix="coursemill-")
    )
    filesystem.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


class Scratch:
    """A temporary folder under the shared root.

    It is removed at the end of a `with` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{shared_root(spark)}/{unique_name(prefix)}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a table in this folder and read it back."""
        return write_table(rows, f"{self.path}/{unique_name('table')}")

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table that lasts until the application exits.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and provides size statistics for choosing join strategies.
    """
    return Scratch(rows.sparkSession, "step").keep(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, which is faster to write than a table."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed from the source files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch folder for the job's output."""
    return output_dir or Scratch(spark, "output").path
