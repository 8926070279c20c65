"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal for comparison with a timestamp difference."""
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))


def interval_to_micros(interval: Column) -> Column:
    """Convert a day-time interval to whole microseconds."""
    return (interval.cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")


def period_index(
    ts: Column, duration: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the index of the tumbling window containing `ts + offset`. Weeks start on Monday."""
    seconds = (ts - F.lit("0001-01-01").cast("timestamp_ntz")).cast("bigint")
    return F.floor((seconds + offset.total_seconds()) / duration.total_seconds())


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    day = ts.cast("date")
    return F.date_sub(day, F.weekday(day))


def hour_start(ts: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))
