"""Global running totals and quantile ranges, computed without a single-partition sort."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coursemill.functions.lists import let
from coursemill.llm.columns import array_literal, integer_divide
from coursemill.session import parallelism
from coursemill.sources.folders import Scratch

MIN_ROWS_PER_FILE = 200

# Each file's first key is a literal in the query plan, so the file count is capped. Beyond the
# cap, files get larger instead.
MAX_FILES = 1_000_000


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sum_columns: Mapping[str, str],
    scratch: Scratch,
) -> DataFrame:
    """Add exclusive prefix sums in `order_by` order; `sum_columns` maps output to input columns.

    Sums are computed within range partitions. Only the partition totals, one row each, are
    combined in a single task and broadcast.
    """

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(column).over(frame) - F.col(column)

    partitioned = scratch.keep(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(c).alias(c) for c in sum_columns.values())
    )
    global_window = Window.orderBy("_range")
    local_window = Window.partitionBy("_range").orderBy(*order_by)
    offset = F.struct(
        *(sum_preceding(c, global_window).alias(c) for c in sum_columns.values())
    )
    offsets = totals.select("_range", offset.alias("_offset"))
    sums = [
        (F.col("_offset")[c] + sum_preceding(c, local_window)).alias(name)
        for name, c in sum_columns.items()
    ]
    return partitioned.join(F.broadcast(offsets), "_range").select(*df.columns, *sums)


def _to_sort_key(columns: Sequence[Column]) -> Column:
    """Combine the columns into a non-null struct in which null fields sort first."""
    return F.struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a sort key, each with its lower bound and row offset."""

    starts: Column
    rows_before: list[int]

    def __len__(self) -> int:
        return len(self.rows_before)

    def index_of(self, *columns: Column) -> Column:
        """Return the index of the range containing a key, using binary search."""
        strides = [1 << power for power in reversed(range(len(self).bit_length()))]

        def binary_search(key: Column) -> Column:
            def step(idx: Column, stride: Column) -> Column:
                return F.when(
                    F.get(self.starts, idx + stride) <= key, idx + stride
                ).otherwise(idx)

            return F.aggregate(array_literal(strides), F.lit(0), step)

        return let(_to_sort_key(columns), binary_search)


def split_by_quantiles(
    df: DataFrame,
    key: Sequence[Column],
    n_rows: int,
    n_ranges: int,
    weight: Column | None = None,
) -> KeyRanges:
    """Split the `n_rows` rows into at most `n_ranges` ranges of `key` at exact quantiles.

    If `weight` is given, an extra boundary is added wherever its running total crosses an integer.
    Equal keys stay in the same range and are pre-aggregated before the shuffle.
    """
    if n_rows == 0 or (n_ranges == 1 and weight is None):
        key_type = df.select(_to_sort_key(key)).schema[0].dataType
        return KeyRanges(F.array().cast(ArrayType(key_type)), [0])
    counts = df.groupBy(_to_sort_key(key).alias("key")).agg(
        F.count("*").alias("count"),
        F.sum(F.lit(0) if weight is None else weight).alias("load"),
    )
    with Scratch(df.sparkSession, "quantiles") as scratch:
        lower_bounds, row_offsets = (
            with_running_totals(
                counts, ["key"], {"before": "count", "load_before": "load"}, scratch
            )
            .groupBy(
                integer_divide(F.col("before") * n_ranges, n_rows),
                F.floor("load_before"),
            )
            .agg(F.min(F.struct("before", "key")).alias("start"))
            .agg(F.sort_array(F.collect_list("start")).alias("starts"))
            .select(F.to_json("starts.key"), "starts.before")
            .first()
        )
    lower_bounds = F.from_json(
        F.lit(lower_bounds), ArrayType(counts.schema["key"].dataType)
    )
    return KeyRanges(lower_bounds, row_offsets)


def choose_file_count(spark: SparkSession, n_rows: int, min_files: float) -> int:
    """Choose a file count, going above `min_files` for parallelism if files won't be too small."""
    parallel_files = min(parallelism(spark), n_rows / MIN_ROWS_PER_FILE)
    return min(MAX_FILES, math.ceil(max(1, parallel_files, min_files)))
