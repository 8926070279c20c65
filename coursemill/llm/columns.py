"""Building blocks for column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[int], element_type: str = "int") -> Column:
    """Build an array literal that is sent to the JVM in one call at any length and parsed once."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), f"array<{element_type}>"
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def index_range(count: Column) -> Column:
    """Return an array of the integers in [0, `count`). `count` must be positive."""
    return F.sequence(F.lit(0), (count - 1).cast("int"))


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket id in [0, `n_buckets`)."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
