"""Skew-safe window functions that split each hot key across tasks.

A window partitioned by session sends all of a session to one task. A `Timeline` first samples
the rows, as a range partitioner does, and splits each hot key into slices of consecutive rows.
Windows then run per slice. Values needed from other slices come from a summary with one row per
slice, so the results match those of a regular window regardless of the slice boundaries.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coursemill.session import parallelism
from coursemill.sources.folders import checkpoint

SLICE = "_slice"

# Lower bound on the target number of rows per slice.
SLICE_ROWS_SETTING = "spark.coursemill.minSliceRows"
DEFAULT_SLICE_ROWS = 12_500

# A key is split only if it fills this many slices, which is one task's share of the input.
SLICES_PER_TASK = 16

# Together these cap the sample size and the number of boundaries, regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

# Window scans cost more than their size in bytes suggests, so tasks are sized by row count.
MIN_ROWS_PER_TASK = 8000

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """A window function decomposed so that it can be computed per slice.

    `within` evaluates it over one slice. `summary` aggregates a slice, given each row's sort key.
    `across` derives each slice's carry-over value from the summaries of its key's slices, and
    `combine` merges that value with the result of `within`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def latest(value: Column) -> Measure:
    """Return a measure for the last non-null value up to and including the current row."""
    return Measure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def previous(value: Column) -> Measure:
    """Return a measure for the previous row's value (lag). Wrap nullable values in a struct."""
    return Measure(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda column, window: F.lag(column).over(window),
    )


def following(value: Column) -> Measure:
    """Return a measure for the next row's value (lead). Wrap nullable values in a struct."""
    return Measure(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda column, window: F.lead(column).over(window),
    )


def running_count(condition: Column | None = None) -> Measure:
    """Return a measure for the inclusive running count of rows, filtered by any `condition`."""
    counted = F.lit(1) if condition is None else F.when(condition, 1)
    return Measure(
        within=lambda window: F.count(counted).over(_running_frame(window)),
        summary=lambda sort_key: F.count(counted),
        across=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        combine=lambda slice_count, offset: slice_count + F.coalesce(offset, F.lit(0)),
    )


def earlier_max(value: Column) -> Measure:
    """Return a measure for the maximum value over all rows before the current one."""
    return Measure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(value),
        across=lambda column, window: F.max(column).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def total_over_key(aggregate: Callable[[Column], Column], value: Column) -> Measure:
    """Return a measure for the sum, minimum or maximum of a value over all rows of the key."""
    return Measure(
        within=lambda window: aggregate(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: aggregate(value),
        across=lambda column, window: aggregate(column).over(_unbounded_frame(window)),
        combine=lambda slice_total, key_total: F.coalesce(key_total, slice_total),
    )


class Timeline:
    """Rows ordered within each key, with hot keys split into slices.

    The key must not be null, and rows that tie on the order columns must be exact duplicates.
    Building a timeline runs a count and, on large input, samples the key and order columns.
    Scans accept its `rows`, or any derived DataFrame that keeps the `group` and `order` columns.
    `store` materializes a DataFrame on shared storage.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        store: Callable[[DataFrame], DataFrame] = checkpoint,
    ):
        self.key = key
        self.order = list(order)
        self.store = store
        sort_keys = df.select(key, *order)
        self._place_type = sort_keys.schema
        n_rows = sort_keys.count()
        self.n_tasks = min(
            parallelism(df.sparkSession), n_rows // MIN_ROWS_PER_TASK + 1
        )
        self._cuts = _choose_slice_boundaries(sort_keys, key, n_rows)
        self.is_cut = bool(self._cuts)
        self.group = [key, SLICE] if self.is_cut else [key]
        self.has_cut_key = F.col(key).isin(
            sorted({boundary.key for boundary in self._cuts})
        )
        self.rows = self.sliced(df)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Assign rows to this timeline's slices. `df` must have the key and order columns."""
        if not self.is_cut:
            return df
        boundaries_json = F.lit(
            f"[{','.join(boundary.place for boundary in self._cuts)}]"
        )
        boundaries = F.from_json(
            boundaries_json, ArrayType(self._place_type), _JSON_TIMESTAMP_OPTIONS
        )
        slice_id = _bisect_right(
            boundaries, len(self._cuts), F.struct(self.key, *self.order)
        )
        return df.withColumn(SLICE, F.when(self.has_cut_key, slice_id).otherwise(0))

    @property
    def place(self) -> Column:
        """The row's sort key: its order columns as a single comparable struct."""
        return F.struct(*self.order)

    def distinct(self, df: DataFrame | None = None) -> DataFrame:
        """Deduplicate this timeline's rows, or a `df` derived from them.

        Duplicates are adjacent in sort order, so dropping them needs no extra shuffle. They are
        merged before the shuffle only if the duplicates of a single row would fill a slice.
        """
        df = self.rows if df is None else df
        if len(set(self._cuts)) < len(self._cuts):
            return df.distinct()
        is_duplicate = F.lag(self.place).over(self._window()).eqNullSafe(self.place)
        partitioned = df.repartition(self.n_tasks, *self.group)
        return (
            partitioned.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def scan(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure to `df`, which must derive from this timeline's rows."""
        window = self._window()
        windowed = df.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        if not self.is_cut:
            return windowed
        summary_window = Window.partitionBy(self.key).orderBy(SLICE)
        carryover_cols = [
            m.across(F.col(name), summary_window).alias(name)
            for name, m in measures.items()
        ]
        carryover = (
            df.filter(self.has_cut_key)
            .groupBy(*self.group)
            .agg(*(m.summary(self.place).alias(name) for name, m in measures.items()))
            .select(*self.group, F.struct(*carryover_cols).alias("_carried"))
        )
        combined = {
            name: m.combine(F.col(name), F.col("_carried")[name])
            for name, m in measures.items()
        }
        return (
            windowed.join(carryover, self.group, "left")
            .withColumns(combined)
            .drop("_carried")
        )

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive `df` if any key is split, as each scan then reads it twice."""
        return self.store(df) if self.is_cut else df

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)


def _choose_slice_boundaries(sort_keys: DataFrame, key: str, n_rows: int) -> list[Row]:
    """Return the sorted slice boundaries of hot keys, each as a key and a JSON-encoded sort key."""
    spark = sort_keys.sparkSession
    n_slices = min(MAX_SLICES, SLICES_PER_TASK * parallelism(spark))
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    slice_rows = max(min_slice_rows, math.ceil(n_rows / n_slices))
    if n_rows < SLICES_PER_TASK * slice_rows:
        return []
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    sort_key = F.struct(*sort_keys.columns)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(sort_key))
    boundaries = (
        sort_keys.sample(stride / slice_rows, seed=0)
        .withColumn("_number", row_number)
        .filter(F.col("_number") % stride == 0)
        .orderBy(sort_key)
        .limit(2 * n_slices)
        .select(
            F.col(key).alias("key"),
            F.to_json(sort_key, _JSON_TIMESTAMP_OPTIONS).alias("place"),
        )
        .collect()
    )
    boundary_counts = Counter(boundary.key for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if boundary_counts[boundary.key] >= SLICES_PER_TASK
    ]


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most `value`, using binary search."""
    strides = F.array(*(F.lit(1 << bit) for bit in reversed(range(size.bit_length()))))

    def advance(count: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(sorted_array, count + stride) <= value
        return F.when(can_advance, count + stride).otherwise(count)

    return F.coalesce(F.aggregate(strides, F.lit(0), advance), F.lit(0))
