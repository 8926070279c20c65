"""Array expressions. The catalog treats null arrays as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_or_empty(items: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.coalesce(items, F.array())


def array_length(items: Column | str) -> Column:
    """Return the array length as a bigint, counting null elements."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]
