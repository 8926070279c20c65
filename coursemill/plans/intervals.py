"""As-of lookups on overlapping time intervals, without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.plans.timeline import Timeline, latest, running_count
from coursemill.sources.folders import materialize


def min_active_value(intervals: DataFrame) -> DataFrame:
    """Compute the minimum value among each key's active intervals over time.

    `intervals` has `key`, `value`, an inclusive `start` and an exclusive `end`. Null times are
    unbounded, and values must be unique per key. Each result row gives the minimum `value`
    effective from `since`, or null if no interval is active. Among rows with equal `since`, the
    highest `number` takes precedence.

    Each key's boundaries are numbered in time order, making each interval an integer range. A
    range splits into O(log n) aligned blocks, and each number lies in O(log n) blocks, so an
    aggregation and a join on blocks suffice regardless of how many intervals overlap.
    """
    is_non_empty = F.coalesce(F.col("start") < F.col("end"), F.lit(True))
    start = F.struct(F.lit(False).alias("is_never"), F.col("start").alias("since"))
    end = F.struct(F.col("end").isNull().alias("is_never"), F.col("end").alias("since"))
    bounds = intervals.filter(is_non_empty).select(
        "key", "value", F.inline(F.array(start, end))
    )
    timeline = Timeline(bounds, "key", ["is_never", "since", "value"])
    numbered_bounds = materialize(timeline.scan(timeline.rows, number=running_count()))

    block_minimum = (
        numbered_bounds.groupBy("key", "value")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
        .select("key", "value", F.inline(_blocks_covering(F.col("low"), F.col("high"))))
        .groupBy("key", "level", "block")
        .agg(F.min("value").alias("value"))
    )
    probes = numbered_bounds.filter(~F.col("is_never")).select(
        "key", "since", "number", F.inline(_blocks_containing(F.col("number")))
    )
    return (
        skew_safe_join(probes, block_minimum, ["key", "level", "block"])
        .groupBy("key", "since", "number")
        .agg(F.min("value").alias("value"))
    )


def value_as_of(lookups: DataFrame, changes: DataFrame) -> DataFrame:
    """Add to `lookups` (`key`, `at`, a unique `id`) the key's `value` as of time `at`.

    `changes` is the output of `min_active_value`. Duplicate lookups are dropped.
    """
    combined = union_by_name(
        changes.select(
            "key",
            F.col("since").alias("at"),
            F.lit(False).alias("is_moment"),
            F.col("number").alias("id"),
            F.struct("value").alias("change"),
        ),
        lookups.select("key", "at", F.lit(True).alias("is_moment"), "id"),
    )
    timeline = Timeline(combined, "key", ["at", "is_moment", "id"])
    scanned = timeline.scan(timeline.distinct(), held=latest(F.col("change")))
    return scanned.filter("is_moment").select("key", "at", "id", "held.value")


def _levels(number: Column) -> Column:
    return F.sequence(F.lit(0), F.length(F.bin(number)) - 1)


def _block_at(number: Column, level: Column) -> Column:
    return F.call_function("shiftright", number, level)


def _block(level: Column, index: Column) -> Column:
    return F.struct(level.alias("level"), index.alias("block"))


def _blocks_containing(number: Column) -> Column:
    """Return the aligned blocks of 1, 2, 4, ... positive integers that contain `number`."""
    return F.transform(
        _levels(number), lambda level: _block(level, _block_at(number, level))
    )


def _blocks_covering(low: Column, high: Column) -> Column:
    """Return the minimal set of aligned blocks that exactly covers the range [`low`, `high`)."""

    def get_boundary_blocks(level: Column) -> Column:
        start = _block_at(low - 1, level) + 1
        stop = _block_at(high, level)
        return F.array(
            F.when((start < stop) & (start % 2 == 1), _block(level, start)),
            F.when((start < stop) & (stop % 2 == 1), _block(level, stop - 1)),
        )

    return F.array_compact(F.flatten(F.transform(_levels(high), get_boundary_blocks)))
