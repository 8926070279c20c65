"""Rank rows without sorting an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.sources.folders import materialize

# The lower 33 bits of `monotonically_increasing_id` hold the row number within a partition.
_IDS_PER_PARTITION = 1 << 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based `rank`.

    Spark also pushes a small limit down before the shuffle, so each task shuffles at most `limit`
    rows of a skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def number_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Assign global 1-based row numbers in ascending order of `order_cols`.

    Rows are numbered within each range partition of a distributed sort. Only the partition sizes
    are collected, then broadcast as offsets for those local numbers.
    """
    local_row_number = F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumns(
            {"_range": F.spark_partition_id(), output_col: local_row_number}
        )
    )
    partition_sizes = sorted_df.groupBy("_range").count().toArrow().sort_by("_range")
    offsets = pa.array(
        [0, *accumulate(partition_sizes["count"].to_pylist())][:-1], pa.int64()
    )
    offsets_df = df.sparkSession.createDataFrame(
        partition_sizes.set_column(1, "_earlier", offsets)
    )
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col("_earlier") + F.col(output_col)).alias(output_col)
    )
