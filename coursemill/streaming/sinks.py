"""Partitioned Parquet sinks with exactly-once writes per micro-batch.

Each batch reads and writes only the affected partitions, so its cost scales with the batch size
rather than with the table's history.
"""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.sources.folders import (
    held,
    list_names,
    make_folder,
    read_text,
    write_text,
)
from coursemill.sources.versions import VersionStore

# A partition spread across this many batch directories is compacted into one.
FOLDERS_PER_PARTITION = 16

# Config key for the bucket count of a new hash-partitioned table. Defaults to one per cluster core.
BUCKETS_SETTING = "spark.coursemill.stateBuckets"

# Batch ID reserved for a table's initial load.
BEFORE_FIRST_BATCH = -1

_BATCH_COLUMN = "_batch"
_INDEX_FILE = "_partitions.json"


class Partitioning(NamedTuple):
    name: str
    value: Column


def by_day(time_col: str) -> Partitioning:
    return Partitioning("day", F.col(time_col).cast("date").cast("string"))


def by_hash(spark: SparkSession, root: str, *key: str) -> Partitioning:
    """Partition by key hash. The bucket count is fixed when the table at `root` is first used."""
    metadata_dir = f"{root}/_buckets"
    if not list_names(spark, metadata_dir):
        configured_buckets = spark.conf.get(
            BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism)
        )
        make_folder(spark, f"{metadata_dir}/{configured_buckets}")
    n_buckets = int(list_names(spark, metadata_dir)[0])
    return Partitioning("bucket", F.pmod(F.xxhash64(*key), n_buckets).cast("string"))


class AppendTable:
    """A table that commits one new directory per batch. Batch n is stored as version n + 1.

    Each version has an index of the directories that hold each partition, so reads skip the rest.
    Versions are listed only once, since a table has a single writer at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partitioning: Partitioning
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, {_BATCH_COLUMN} bigint"
        self._partitioning = partitioning
        self._versions = VersionStore(spark, root)
        self._folders = {
            version - 1: path for version, path in self._versions.committed().items()
        }

    def last_batch(self) -> int | None:
        return max(self._folders, default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed. A stream can only replay its last batch."""
        if batch_id != BEFORE_FIRST_BATCH and batch_id + 1 in self._folders:
            raise RuntimeError(
                f"{self._versions.root} is ahead of its stream's checkpoint."
            )
        return batch_id in self._folders

    def append(
        self, df: DataFrame, batch_id: int, overwrite_partitions: Collection[str] = ()
    ) -> None:
        """Append a batch, skipping the write if it is already committed.

        Existing rows in `overwrite_partitions` are dropped.
        """
        if self.has(batch_id):
            return
        partition_col, partition_expr = self._partitioning
        index = {
            partition: batch_ids
            for partition, batch_ids in self._index().items()
            if partition not in overwrite_partitions
        }
        df = df.to(self.schema).withColumn(
            _BATCH_COLUMN, F.lit(batch_id).cast("bigint")
        )
        if partitions_to_compact := [
            partition
            for partition in index
            if len(index[partition]) >= FOLDERS_PER_PARTITION
        ]:
            stored_df = self._scan(
                {partition: index.pop(partition) for partition in partitions_to_compact}
            )
            df = union_by_name(self._current(stored_df), df)
        with self._versions.write(batch_id + 1, "batch") as version_dir:
            rebalanced_df = df.withColumn(partition_col, partition_expr).hint(
                "rebalance", partition_col
            )
            rebalanced_df.write.parquet(version_dir, partitionBy=partition_col)
            for entry in list_names(self.spark, version_dir):
                if entry.startswith(f"{partition_col}="):
                    index.setdefault(entry.partition("=")[2], []).append(batch_id)
            write_text(self.spark, f"{version_dir}/{_INDEX_FILE}", json.dumps(index))
        self._folders[batch_id] = version_dir

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows in `df` map to."""
        partitions = set(self._index())
        return partitions and partitions & set(
            df.agg(F.collect_set(self._partitioning.value)).first()[0]
        )

    def changed_since(self, batch_id: int | None) -> set[str]:
        """Return the partitions written after `batch_id`, or all partitions if it is None."""
        index = self._index()
        return {
            partition
            for partition in index
            if batch_id is None or index[partition][-1] > batch_id
        }

    def read(
        self, partitions: set[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions from the latest snapshot, or the one before a batch."""
        index = self._index(before)
        selected_partitions = (
            index.keys() if partitions is None else index.keys() & partitions
        )
        return self._current(
            self._scan(
                {partition: index[partition] for partition in selected_partitions}
            )
        ).drop(_BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows added by `batch_id`, which must be the latest batch."""
        stored_df = self._scan(
            dict.fromkeys(self.changed_since(batch_id - 1), [batch_id])
        )
        return stored_df.filter(F.col(_BATCH_COLUMN) == batch_id).drop(_BATCH_COLUMN)

    def _index(self, before: int | None = None) -> dict[str, list[int]]:
        """Map each partition to the IDs of the batches that hold its data, oldest first."""
        latest_batch_id = max(
            (
                batch_id
                for batch_id in self._folders
                if before is None or batch_id < before
            ),
            default=None,
        )
        if latest_batch_id is None:
            return {}
        return json.loads(
            read_text(self.spark, f"{self._folders[latest_batch_id]}/{_INDEX_FILE}")
        )

    def _scan(self, index: dict[str, list[int]]) -> DataFrame:
        partition_col = self._partitioning.name
        paths = [
            f"{self._folders[batch_id]}/{partition_col}={partition}"
            for partition in index
            for batch_id in index[partition]
        ]
        if not paths:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


class KeyedTable(AppendTable):
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same key.

    Each batch writes only changed keys, and reads return the rows from each key's latest batch.
    A key must always map to the same partition. By default the table is hash-partitioned by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        super().__init__(
            spark, root, schema, partitioning or by_hash(spark, root, *key)
        )
        self.key = list(key)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`."""
        index = self._index()
        distinct_keys = keys_df.select(*self.key).distinct()
        stored_df = self._scan(
            {partition: index[partition] for partition in self.touched_by(keys_df)}
        )
        return self._current(
            skew_safe_join(stored_df, distinct_keys, self.key, "left_semi")
        ).drop(_BATCH_COLUMN)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, skipping the write if the batch is already committed."""
        self.append(df, batch_id)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add `increments` to each key's stored values and upsert the totals."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        with held(increments):
            totals = (
                union_by_name(self.rows_for(increments), increments)
                .groupBy(*self.key)
                .agg(*sum_exprs)
            )
            self.upsert(totals, batch_id)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc(_BATCH_COLUMN))
        )
        return stored_df.withColumn("_age", batch_rank).filter("_age = 1").drop("_age")
