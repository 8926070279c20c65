"""Small DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At a few dozen bytes per key, a hash table of this size takes about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    field_names = df.select(struct_column).schema[0].dataType.names
    passthrough = F.struct(
        *(f"`{name.replace('`', '``')}`" for name in df.drop(*field_names).columns)
    )
    return df.select(passthrough.alias("row"), struct_column.alias("result")).select(
        "row.*", "result.*"
    )


def broadcast_if_small(keys_df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a table of fixed-size keys if its row count is within the limit."""
    return F.broadcast(keys_df) if max_row_count <= MAX_BROADCAST_KEYS else keys_df
