"""Convert between Arrow batches and Python tuples for steps that need row-by-row processing."""

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

ROWS_PER_BATCH = 4096

Batches = Iterator[pa.RecordBatch]


def iter_rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(_to_pylist(batch[name]) for name in columns))


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list like `to_pylist`, but much faster for non-nested or mostly null columns."""
    non_null = column.drop_null()
    if pa.types.is_nested(column.type):
        values = iter(non_null.to_pylist())
    else:
        values = iter(non_null.to_numpy(zero_copy_only=False).tolist())
    validity_mask = column.is_valid().to_numpy(zero_copy_only=False).tolist()
    return [next(values) if is_valid else None for is_valid in validity_mask]


def to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)
