"""Reader analytics jobs over the full event log."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators import attention, replay, sessions, traffic
from coursemill.sources.site import Site


def session_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each session's events to compute its final page state."""
    site = Site(spark, data_dir)
    return replay.session_replay(site.events, site.courses)


def session_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page state after each event, inferring the course where events omit it."""
    site = Site(spark, data_dir)
    return sessions.session_trace(site.events, site.courses)


def assignment_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each assignment's view count and dwell time."""
    site = Site(spark, data_dir)
    return attention.assignment_dwell(site.events, site.courses)


def typed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse keystroke events into final search queries and flag those followed by a click."""
    return attention.typed_searches(Site(spark, data_dir).events).drop("course_id")


def course_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each course's visits by funnel step: search, selection, file open or command copy."""
    site = Site(spark, data_dir)
    return attention.course_funnel(site.events, site.courses)


def menu_rank_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how an assignment's menu position affects its clicks."""
    site = Site(spark, data_dir)
    return attention.menu_rank_clicks(site.events, site.courses)


def copied_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count command copy events, attributed to the active assignment."""
    site = Site(spark, data_dir)
    return attention.copied_commands(site.events, site.courses)


def course_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reader transitions between courses."""
    site = Site(spark, data_dir)
    return traffic.course_transitions(site.events, site.courses)


def course_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank courses by their steady-state probability in the navigation graph."""
    site = Site(spark, data_dir)
    return traffic.course_rank(site.events, site.courses)


def course_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's daily click and reader counts, rolling seven-day total and rank."""
    site = Site(spark, data_dir)
    return traffic.daily_activity(site.events, site.courses)


def course_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct session counts by course, by week, by course and week, and overall."""
    site = Site(spark, data_dir)
    return traffic.course_reach(site.events, site.courses)


def course_stay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of dwell time for each course."""
    site = Site(spark, data_dir)
    return traffic.dwell_time_quantiles(site.events, site.courses)


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search terms that account for a large share of all searches (heavy hitters)."""
    return traffic.frequent_terms(Site(spark, data_dir).events)
