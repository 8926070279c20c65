"""Exact and approximate metrics for traffic to and between courses."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.clock import interval_literal, interval_to_micros, week_start
from coursemill.functions.text import normalize_term
from coursemill.operators.courses import resolve_course
from coursemill.operators.events import (
    IDLE_LIMIT,
    SEARCH,
    SELECT_COURSE,
    is_kind,
    filter_valid_events,
    session_timeline,
)
from coursemill.plans.joins import skew_safe_join
from coursemill.plans.page_rank import page_rank
from coursemill.plans.timeline import following, previous
from coursemill.sources.folders import materialize

DWELL_TIME_QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}


def course_clicks(events: DataFrame) -> DataFrame:
    """Return timestamped course clicks with the requested `course_id`. Duplicates are kept."""
    return events.filter(is_kind(SELECT_COURSE) & F.col("ts").isNotNull()).select(
        "event_id", "session_id", "ts", F.col("arg").alias("course_id")
    )


def _moves(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Count transitions between a session's consecutive course clicks, by source and target."""
    timeline = session_timeline(filter_valid_events(course_clicks(events)), "course_id")
    clicks = timeline.distinct(
        resolve_course(timeline.rows, courses).drop("course_id", "found")
    )
    return (
        timeline.scan(clicks, from_pos=previous(F.col("course_pos")))
        .filter(F.col("from_pos").isNotNull())
        .groupBy("from_pos", F.col("course_pos").alias("to_pos"))
        .agg(
            F.count("*").alias("n_moves"),
            F.countDistinct("session_id").alias("n_sessions"),
        )
    )


def course_transitions(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Return course transition counts, each with its share of the source's outgoing transitions."""
    transitions = materialize(_moves(events, courses))
    outgoing_totals = transitions.groupBy("from_pos").agg(
        F.sum("n_moves").alias("n_leaving")
    )
    return skew_safe_join(transitions, outgoing_totals, "from_pos").select(
        *transitions.columns, (F.col("n_moves") / F.col("n_leaving")).alias("share")
    )


def course_rank(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute each course's PageRank on the transition graph, excluding self-loops."""
    transitions = (
        _moves(events, courses).filter("from_pos != to_pos").drop("n_sessions")
    )
    edges = materialize(transitions.toDF("source", "target", "weight"))
    scores = page_rank(courses.select(F.col("course_pos").alias("node")), edges)
    in_degrees = edges.groupBy("target").count().toDF("course_pos", "n_sources")
    return (
        scores.toDF("course_pos", "score")
        .join(in_degrees, "course_pos", "left")
        .fillna(0)
    )


def daily_activity(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each course's daily clicks and sessions, rolling 7-day clicks and daily rank."""
    clicks = (
        course_clicks(events).withColumn("day", F.col("ts").cast("date")).drop("ts")
    )
    daily = materialize(
        resolve_course(clicks.distinct(), courses)
        .groupBy("course_pos", "day")
        .agg(
            F.count("*").alias("n_clicks"),
            F.countDistinct("session_id").alias("n_sessions"),
        )
    )
    # Rank each day's few distinct click counts to avoid sorting all of its courses.
    rank_window = Window.partitionBy("day").orderBy(F.desc("n_clicks"))
    day_rank = (F.sum("count").over(rank_window) - F.col("count") + 1).alias("day_rank")
    ranks = daily.groupBy("day", "n_clicks").count().select("day", "n_clicks", day_rank)
    rolling_window = (
        Window.partitionBy("course_pos").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    rolling_totals = daily.withColumn(
        "clicks_7d", F.sum("n_clicks").over(rolling_window)
    )
    return skew_safe_join(rolling_totals, ranks, ["day", "n_clicks"])


def course_reach(
    events: DataFrame, courses: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct sessions by course, by week, by both and overall.

    One HyperLogLog sketch of 2**precision registers is built per course and week, then merged for
    the coarser levels. The default precision has a standard error of about 1.2%.
    """
    levels = F.lit(["course_week", "course", "week", "all"])
    # A self-union makes the estimate depend only on the sketch's registers, not on row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        resolve_course(filter_valid_events(course_clicks(events)), courses)
        .groupBy("course_pos", week_start(F.col("ts")).alias("week_start"))
        .agg(F.hll_sketch_agg("session_id", precision).alias("sketch"))
        .cube("course_pos", "week_start")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select("level", "course_pos", "week_start", estimate.alias("approx_sessions"))
    )


def dwell_time_quantiles(
    events: DataFrame, courses: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of the time until the next course click, with rank error 1/accuracy."""
    timeline = session_timeline(filter_valid_events(course_clicks(events)), "course_id")
    duration = F.col("until") - F.col("ts")
    dwell_times = (
        timeline.scan(timeline.distinct(), until=following(F.col("ts")))
        .filter(duration <= interval_literal(IDLE_LIMIT))
        .select("course_id", interval_to_micros(duration).alias("stay"))
    )
    quantiles = F.percentile_approx(
        "stay", list(DWELL_TIME_QUANTILES.values()), accuracy
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(DWELL_TIME_QUANTILES)
    ]
    by_course = resolve_course(dwell_times, courses).groupBy("course_pos")
    return by_course.agg(F.count("*").alias("n_stays"), *quantile_cols)


def frequent_terms(
    events: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all terms with at least `min_share` of searches, and none below `min_share - error`.

    A fixed-size frequent-items sketch avoids shuffling all distinct terms. Its count error is at
    most 3.5 / capacity of the total, and the capacity keeps that under half of `error`.
    """
    terms = (
        events.filter(is_kind(SEARCH))
        .select("event_id", normalize_term("arg").alias("term"))
        .filter("term != ''")
        .distinct()
    )
    max_terms = math.ceil(1 / (min_share - error))
    capacity = math.ceil(8 / error)
    top_k = F.call_function(
        "approx_top_k", F.col("term"), F.lit(max_terms), F.lit(capacity)
    )
    return (
        terms.agg(F.count("*").alias("total"), top_k.alias("top"))
        .select("total", F.inline("top"))
        .filter(F.col("count") >= F.col("total") * (min_share - error / 2))
        .select(F.col("item").alias("term"), F.col("count").alias("approx_events"))
    )
