"""Write shards clustered along a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every dimension. Each file therefore covers a small
bounding box in the metadata space, and a filter on any of the dimensions can skip most files.

Partition boundaries are computed from the metadata alone. Full rows are shuffled only once, to
their output partition.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.lists import let
from coursemill.llm.columns import array_literal, integer_divide
from coursemill.llm.ordering import choose_file_count, split_by_quantiles

MAX_DIMENSIONS = 6

# Estimated bytes per row in addition to its reported size.
ROW_OVERHEAD = 256


def write_shards(
    df: DataFrame,
    output_dir: str,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    bits: int = 8,
    size_column: str | None = None,
    file_size: int = 256 << 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Write rows as Parquet to `<output_dir>/shard=<n>`, and return the written table.

    Each dimension is split into up to 2**`bits` buckets at its exact quantiles. A shard is a
    contiguous range of the curve, and its rows are numbered from 0 in `slot`. Shard row counts
    differ by at most one, even if most rows fall in one bucket. Each shard is written by multiple
    tasks, as files of up to roughly `file_size` bytes based on the estimates in `size_column`, so
    large rows that cluster on the curve do not overload a single task.

    Nulls sort first. Ties on the curve are broken by `id_column`; rows that still tie, including
    duplicates, get consecutive positions. Existing `shard` and `slot` columns are replaced, and all
    other columns pass through unchanged. Empty input produces no shards.
    """
    spark = df.sparkSession
    reported_size = F.col(size_column) if size_column else F.lit(0)
    row_size = F.greatest(reported_size.cast("double"), F.lit(0)) + ROW_OVERHEAD
    n_rows, total_size = df.agg(
        F.count("*"), F.coalesce(F.sum(row_size), F.lit(1))
    ).first()
    n_files = choose_file_count(spark, n_rows, total_size / file_size)
    curve_index = hilbert_index(
        [_quantile_bucket(df, name, n_rows, bits) for name in dimensions], bits
    )
    keyed_df = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        curve_index.alias("curve"),
        F.col(id_column).alias("tie"),
        (row_size * n_files / total_size).alias("load"),
    )
    sort_keys = [F.col("curve"), F.col("tie")]
    ranges = split_by_quantiles(keyed_df, sort_keys, n_rows, n_shards, F.col("load"))

    local_index = F.row_number().over(Window.partitionBy("run").orderBy(*sort_keys)) - 1
    global_index = (
        F.get(array_literal(ranges.rows_before, "bigint"), "run") + local_index
    )
    shard = integer_divide(F.col("place") * n_shards, max(n_rows, 1))
    slot = F.col("place") - integer_divide(shard * n_rows + (n_shards - 1), n_shards)
    sharded_df = (
        keyed_df.withColumn("run", ranges.index_of(*sort_keys))
        .repartitionById(len(ranges), "run")
        .withColumn("place", global_index)
        .select("row.*", slot.alias("slot"), shard.cast("int").alias("shard"))
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(sharded_df.schema).parquet(output_dir)


def file_bounds(shards: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the min (`low`) and max (`high`) of every dimension per `file`, for file pruning."""
    bounds = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    file_path = shards.metadataColumn("_metadata")["file_path"].alias("file")
    return shards.groupBy(file_path, "shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates are below 2**`bits`."""
    n_dims = len(coordinates)
    if not 1 <= n_dims <= MAX_DIMENSIONS or not 1 <= n_dims * bits <= 62:
        raise ValueError(
            f"A curve has 1 to {MAX_DIMENSIONS} dimensions and 1 to 62 bits in all."
        )
    transitions = array_literal(_build_transition_table(n_dims))

    def encode_point(point: Column) -> Column:
        def encode_level(acc: Column, level: Column) -> Column:
            corner = sum(
                F.getbit(point[axis], level) * (1 << axis) for axis in range(n_dims)
            )
            transition = F.get(transitions, acc["row"] + corner)
            digit = transition % (1 << n_dims)
            index = acc["index"] * (1 << n_dims) + digit
            return F.struct((transition - digit).alias("row"), index.alias("index"))

        initial_state = F.struct(
            F.lit(0).alias("row"), F.lit(0).cast("bigint").alias("index")
        )
        return F.aggregate(
            array_literal(reversed(range(bits))), initial_state, encode_level
        )["index"]

    return let(F.array(*coordinates), encode_point)


def _quantile_bucket(df: DataFrame, column_name: str, n_rows: int, bits: int) -> Column:
    """Bucket a column's values by the fraction of rows below them, scaled to `bits` bits."""
    ranges = split_by_quantiles(df, [F.col(column_name)], n_rows, 1 << bits)
    buckets = [
        (row_offset << bits) // max(n_rows, 1) for row_offset in ranges.rows_before
    ]
    return F.get(array_literal(buckets), ranges.index_of(F.col(column_name)))


def _build_transition_table(n_dims: int) -> list[int]:
    """Build the curve's state machine (Hamilton, Compact Hilbert Indices, 2006).

    A state is the corner at which the curve enters a cube and the axis along which it exits.
    Its row stores, for each sub-cube, the next state's row offset plus the sub-cube's position
    along the curve.
    """
    n_corners = 1 << n_dims

    def to_gray_code(number: int) -> int:
        return number ^ (number >> 1)

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (n_dims - shift)) % n_corners

    table = [0] * (n_corners * n_dims * n_corners)
    for entry, axis, digit in product(
        range(n_corners), range(n_dims), range(n_corners)
    ):
        odd_digit = (digit - 1) | 1
        subcube_entry = to_gray_code(odd_digit - 1) if digit else 0
        subcube_axis = (odd_digit ^ (odd_digit + 1)).bit_length() - 1 if digit else 0
        next_state = (entry ^ rotate_left(subcube_entry, axis + 1)) * n_dims + (
            axis + subcube_axis + 1
        ) % n_dims
        corner = entry ^ rotate_left(to_gray_code(digit), axis + 1)
        table[(entry * n_dims + axis) * n_corners + corner] = (
            next_state * n_corners + digit
        )
    return table
