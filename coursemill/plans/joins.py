"""Many-to-one joins that let adaptive query execution (AQE) split skewed partitions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table with few rows per key.

    Join keys use null-safe equality, as in `groupBy`. Drop null keys from `lookup` if nulls
    should not match.

    Spark broadcasts `lookup` if it is under the size threshold. Otherwise, AQE splits a skewed
    partition only if both sides come directly from a shuffle, which is not the case in a plain
    join to an aggregate on the same key. Null-safe keys hash differently from grouping keys,
    which forces that shuffle on both sides.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
