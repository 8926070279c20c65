"""Helpers for reading stored tables as streams and processing all available input."""

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.session import parallelism
from coursemill.sources import folders, schemas
from coursemill.sources.site import Site
from coursemill.sources.versions import (
    VERSION_COLUMN,
    VersionStore,
    with_version_column,
)

# Target number of micro-batches for a backlog. Large backlogs use more.
BACKLOG_BATCHES = 3
MAX_FILES_PER_TASK = 2

MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 1_000_000

# By default the file source ignores files more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"
_SOURCES_DIR = "_sources"


def table_stream(site: Site, table_name: str, root: str) -> DataFrame:
    """Read a site table as a stream of several micro-batches, in no particular order.

    A directory is read in place, and later runs pick up newly added files. A single file cannot
    span batches, so it is split once into a staging directory under `root`.
    """
    spark = site.spark
    source_path = site.path(table_name)
    if not folders.is_folder(spark, source_path):
        source_path = _ensure_split_files(site.read(table_name), f"{root}/feed")
    return _file_stream(
        spark,
        source_path,
        schemas.TABLES[table_name],
        folders.count_files(spark, source_path),
    )


def _file_stream(
    spark: SparkSession, folder: str, schema: StructType, n_files: int
) -> DataFrame:
    # Rounding up must not leave the last batch empty.
    target_files = min(
        math.ceil(n_files / BACKLOG_BATCHES), (n_files - 1) // (BACKLOG_BATCHES - 1)
    )
    files_per_batch = min(max(target_files, 1), MAX_FILES_PER_TASK * parallelism(spark))
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(folder)


def _ensure_split_files(df: DataFrame, root: str) -> str:
    """Return a directory with `df` split into enough files for every batch, writing it once."""
    staging_store = VersionStore(df.sparkSession, root)
    if not staging_store.latest():
        rows_per_batch = math.ceil(df.count() / BACKLOG_BATCHES)
        n_tasks = min(
            parallelism(df.sparkSession), rows_per_batch // MIN_ROWS_PER_FILE + 1
        )
        rows_per_file = math.ceil(rows_per_batch / n_tasks)
        with staging_store.write() as version_dir:
            df.coalesce(n_tasks).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(version_dir)
    return staging_store.latest()


def stream_in_arrival_order(events: DataFrame, root: str) -> DataFrame:
    """Stream stored events in (`received_at`, `event_id`) order.

    `events` must be a file scan, optionally filtered. Source files are unordered, so rows from
    files added since the last run are range-partitioned into a staging directory under `root`.
    The file source orders files by modification time, so that storage must support setting it.
    Duplicates of an event land in the same file, and duplicates of earlier runs' events are dropped.
    """
    spark = events.sparkSession
    staging_store = VersionStore(spark, f"{root}/feed")
    previous = staging_store.latest()
    known_fingerprints = (
        folders.read_text(spark, f"{previous}/{_SOURCES_DIR}").splitlines()
        if previous
        else []
    )
    metadata = events.metadataColumn("_metadata")
    fingerprint = F.concat_ws(
        " ",
        metadata["file_path"],
        metadata["file_size"],
        F.unix_millis(metadata["file_modification_time"]),
    )
    new_events = events.filter(~fingerprint.isin(known_fingerprints))
    bound_exprs = (
        agg_func("received_at").cast("string") for agg_func in (F.min, F.max)
    )
    new_fingerprints, n_rows, *bounds = new_events.agg(
        F.collect_set(fingerprint), F.count("*"), *bound_exprs
    ).first()
    if new_fingerprints or not previous:
        if previous:
            staged_events = spark.read.schema(events.schema).parquet(
                *staging_store.committed().values()
            )
            earliest, latest = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
            is_in_range = F.col("received_at").between(earliest, latest)
            new_events = new_events.join(
                staged_events.filter(is_in_range), "event_id", "left_anti"
            )
        with staging_store.write() as version_dir:
            _write_in_order(new_events, n_rows, version_dir, previous)
            folders.write_text(
                spark,
                f"{version_dir}/{_SOURCES_DIR}",
                "\n".join(known_fingerprints + new_fingerprints),
            )
    n_files = len(_list_part_files(spark, staging_store.latest()))
    stream = _file_stream(
        spark, staging_store.root, with_version_column(events.schema), n_files
    )
    # Keep only committed versions, since an interrupted run may have left a partial write.
    return stream.filter(F.col(VERSION_COLUMN).isin(staging_store.names())).drop(
        VERSION_COLUMN
    )


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    names = folders.list_names(spark, folder)
    part_files = [name for name in names if name.startswith("part-")]
    return [
        f"{folder}/{name}"
        for name in sorted(part_files, key=lambda name: int(name.split("-")[1]))
    ]


def _write_in_order(
    events: DataFrame, n_rows: int, folder: str, previous: str | None
) -> None:
    """Write events range-partitioned by arrival order.

    The files get increasing modification times, all later than those in `previous`.
    """
    spark = events.sparkSession
    rows_per_batch = n_rows // BACKLOG_BATCHES
    n_tasks = min(parallelism(spark), rows_per_batch // MIN_ROWS_PER_FILE + 1)
    n_files = max(BACKLOG_BATCHES * n_tasks, math.ceil(n_rows / MAX_ROWS_PER_FILE))
    events.repartitionByRange(n_files, "received_at", "event_id").write.parquet(folder)
    first_mtime_ms = int(time.time() * 1000)
    if previous:
        first_mtime_ms = max(
            first_mtime_ms,
            folders.modified_at(spark, _list_part_files(spark, previous)[-1]) + 1,
        )
    for mtime_ms, part_file in enumerate(
        _list_part_files(spark, folder), first_mtime_ms
    ):
        folders.set_modified_at(spark, part_file, mtime_ms)


def process_available_batches(
    stream: DataFrame, root: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `process_batch` with each available batch and its ID, resuming from the checkpoint."""
    (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
