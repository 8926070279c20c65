"""Read and write a folder tree on the executors, as a table of `path` and `content`.

Spark's built-in file sources skip empty files and names that start with '_' or '.', all of which a
web server serves. Tasks here open the files directly instead, so the root must be on storage that
every executor can access: HDFS, S3, GCS, Azure or a shared mount.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.paths import directory_prefix, parent_directories
from coursemill.plans.arrow_rows import Batches, iter_rows
from coursemill.plans.joins import union_by_name
from coursemill.session import parallelism
from coursemill.sources.folders import as_uri, make_folder, materialize
from coursemill.sources.stores import UnsupportedPathError, open_store

MAX_NAME_BYTES = 255

# Number of folders a task lists before returning the rest to be redistributed. The first pass runs
# as a single task, so its limit is low.
FIRST_PASS_FOLDERS = 64
LATER_PASS_FOLDERS = 20_000

MIN_PATHS_PER_TASK = 500
MAX_PATHS_PER_TASK = 50_000
BYTES_PER_TASK = 128 << 20
ROWS_PER_BATCH = 4096
BYTES_PER_BATCH = 16 << 20

# Estimated cost of opening a file, in bytes of content. Used to balance files across tasks.
BYTES_PER_OPEN = 16 << 10

# A listing task reads its queued small files once this many have accumulated.
FILES_PER_READ = 512

_LISTING_SCHEMA = "path string, n_bytes bigint, content binary"


def filter_storable_files(files: DataFrame) -> DataFrame:
    """Return the files whose paths are valid in a folder tree and cannot escape the root."""
    path = F.col("path")
    delimited_path = F.concat(F.lit("/"), path, F.lit("/"))
    has_long_name = (F.octet_length(path) > MAX_NAME_BYTES) & F.exists(
        F.split(path, "/"), lambda name: F.octet_length(name) > MAX_NAME_BYTES
    )
    has_invalid_name = reduce(
        or_, map(delimited_path.contains, ("\0", "//", "/./", "/../")), has_long_name
    )
    prefixes = files.select(directory_prefix(path).alias("path")).distinct()
    folders = prefixes.select(
        F.explode(parent_directories(path)).alias("path")
    ).distinct()
    # File/folder conflicts are rare, so detecting them by path alone avoids shuffling the contents.
    conflicts = materialize(folders.join(files, "path", "left_semi"))
    return files.filter(~has_invalid_name).join(conflicts, "path", "left_anti")


def write_tree(files: DataFrame, root: str) -> DataFrame:
    """Write each `content` to its storable `path` under `root` and return the other columns.

    A file whose path the store does not support is skipped, with the reason in the added `problem`
    column. Writes are idempotent, so task retries are safe.
    """
    spark = files.sparkSession
    make_folder(spark, root)
    partitioned = _partition_by_path_range(
        files, F.octet_length("content"), parallelism(spark)
    )
    write_partition = partial(_write_files, as_uri(spark, root))
    result_template = files.drop("content").withColumn(
        "problem", F.lit(None).cast("string")
    )
    return materialize(partitioned.mapInArrow(write_partition, result_template.schema))


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the `path` and `n_bytes` of every file under `root`, in parallel passes.

    A few small files per folder may be prefetched. All others have a null `content`.
    """
    uri = as_uri(spark, root)
    pending = spark.range(0, 1, 1, 1).select(F.lit("").alias("path"))
    listings, budget = [], FIRST_PASS_FOLDERS
    while True:
        list_partition = partial(_list_folders, uri, budget)
        listings.append(
            materialize(pending.mapInArrow(list_partition, _LISTING_SCHEMA))
        )
        unlisted = listings[-1].filter(F.isnull("n_bytes"))
        if not (n_folders := unlisted.count()):
            return union_by_name(*listings).filter(F.col("n_bytes").isNotNull())
        pending = _repartition_by_workload(unlisted, n_folders)
        budget = LATER_PASS_FOLDERS


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative `path` and full `content` of every file under `root`."""
    listing = list_tree(spark, root)
    unread = listing.filter(F.isnull("content"))
    parts = [listing.filter(F.isnotnull("content"))]
    n_files, n_bytes = unread.agg(F.count("*"), F.sum("n_bytes")).first()
    if n_files:
        read_partition = partial(_read_files, as_uri(spark, root))
        parts.append(
            _repartition_by_workload(unread, n_files, n_bytes).mapInArrow(
                read_partition, _LISTING_SCHEMA
            )
        )
    return union_by_name(*parts).select("path", "content")


def _repartition_by_workload(
    listing: DataFrame, n_paths: int, n_bytes: int = 0
) -> DataFrame:
    """Repartition paths by estimated I/O cost, which Spark cannot infer from the small rows."""
    preferred_tasks = min(
        parallelism(listing.sparkSession), n_paths / MIN_PATHS_PER_TASK
    )
    min_tasks = max(1, n_paths / MAX_PATHS_PER_TASK, n_bytes / BYTES_PER_TASK)
    return _partition_by_path_range(
        listing, F.col("n_bytes"), math.ceil(max(preferred_tasks, min_tasks))
    ).select("path")


def _partition_by_path_range(df: DataFrame, n_bytes: Column, n_tasks: int) -> DataFrame:
    """Range-partition and sort by path, balancing the workload across tasks.

    Tasks then rarely contend for the same folder, and each folder is visited once, while the
    store still has it cached. Spark balances ranges by row count, so large files are weighted with
    padding rows that are dropped after the shuffle.
    """
    n_padding_rows = (F.coalesce(n_bytes, F.lit(0)) / BYTES_PER_OPEN).cast("int")
    padded = F.concat(
        F.array(F.struct("*")), F.array_repeat(F.lit(None), n_padding_rows)
    )
    # Unlike a filter, this is not pushed down below the shuffle.
    without_padding = F.inline(F.when(F.isnotnull("row"), F.array("row")))
    return (
        df.select("path", F.explode(padded).alias("row"))
        .repartitionByRange(n_tasks, "path")
        .sortWithinPartitions("path")
        .select(without_padding)
    )


def _iter_paths(batches: Batches) -> Iterator[str]:
    for batch in batches:
        yield from batch["path"].to_pylist()


def _to_bounded_batches(rows: Iterable[tuple]) -> Batches:
    """Pack (path, size, content) rows into batches of bounded size."""
    schema = pa.schema(
        {"path": pa.string(), "n_bytes": pa.int64(), "content": pa.binary()}
    )
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[2] or b"")
        if len(buffer) == ROWS_PER_BATCH or buffered_bytes >= BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _write_files(uri: str, batches: Batches) -> Batches:
    store = open_store(uri)

    def try_write(path: str, content: bytes) -> str | None:
        try:
            store.write(path, content)
        except UnsupportedPathError as error:
            return str(error)
        return None

    for batch in batches:
        files = iter_rows([batch], "path", "content")
        errors = pa.array(
            [try_write(path, content) for path, content in files], pa.string()
        )
        yield batch.drop_columns("content").append_column("problem", errors)


def _list_folders(uri: str, budget: int, batches: Batches) -> Batches:
    """List folders recursively. Subfolders over `budget` are returned unlisted with a null size."""
    store = open_store(uri)

    def iter_entries() -> Iterator[tuple]:
        folders = deque(_iter_paths(batches))
        remaining_budget = budget
        small_files = []
        while folders:
            prefetch_slots = store.files_per_visit
            for path, size in store.entries(folders.popleft()):
                if size is None and remaining_budget:
                    folders.append(path)
                    remaining_budget -= 1
                elif size is not None and size <= BYTES_PER_OPEN and prefetch_slots:
                    small_files.append(path)
                    prefetch_slots -= 1
                else:
                    yield path, size, None
            if len(small_files) >= FILES_PER_READ or not folders:
                yield from _with_sizes(store.contents(iter(small_files)))
                small_files = []

    return _to_bounded_batches(iter_entries())


def _read_files(uri: str, batches: Batches) -> Batches:
    return _to_bounded_batches(
        _with_sizes(open_store(uri).contents(_iter_paths(batches)))
    )


def _with_sizes(contents: Iterable[tuple[str, bytes]]) -> Iterator[tuple]:
    return ((path, len(content), content) for path, content in contents)
