"""Helpers for converting between Arrow batches and numpy arrays inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Approximate bytes or list elements per kernel call. A single larger value is never split.
SLICE_SIZE = 3 << 20

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], pa.Array]


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def kernel_udf(
    spark: SparkSession, result_type: str, build: Callable[..., Kernel], *arguments
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `build(*arguments)` to bounded slices of strings or lists.

    The arguments are broadcast, so they must be plain data of a bounded size. Each Python worker
    builds the kernel once and caches it across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_state = broadcast_state.value
        if "kernel" not in worker_state:
            worker_state["kernel"] = build(*worker_state["arguments"])
        for array in arrays:
            yield from map(worker_state["kernel"], _iter_slices(array))
        pa.default_memory_pool().release_unused()

    # Kernels are deterministic. The flag only prevents the optimizer from evaluating one twice.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()


def _iter_slices(array: pa.Array) -> Iterator[pa.Array]:
    cumulative_sizes = value_offsets(array) + np.arange(len(array) + 1)
    start = 0
    while start < len(array):
        stop = max(
            start + 1,
            np.searchsorted(
                cumulative_sizes, cumulative_sizes[start] + SLICE_SIZE, "right"
            )
            - 1,
        )
        yield array[start:stop]
        start = stop


def value_offsets(array: pa.Array) -> np.ndarray:
    """Return each string or list's start offset in the value buffer, plus the final end offset."""
    is_large_type = pa.types.is_large_string(array.type) or pa.types.is_large_list(
        array.type
    )
    offsets = np.frombuffer(array.buffers()[1], np.int64 if is_large_type else np.int32)
    return offsets[array.offset : array.offset + len(array) + 1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive values to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
