"""Streaming jobs over user activity that update their results when late events arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.clock import (
    hour_start,
    interval_literal,
    interval_to_micros,
    period_index,
)
from coursemill.functions.text import normalize_term
from coursemill.operators.courses import resolve_course
from coursemill.operators.events import (
    CLICK_ATTRIBUTION_WINDOW,
    EVENT_ORDER,
    IDLE_LIMIT,
    SEARCH,
    SELECT_ASSIGNMENT,
    SELECT_COURSE,
    is_kind,
    filter_valid_events,
)
from coursemill.operators.traffic import course_clicks
from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.plans.timeline import Timeline, latest
from coursemill.streaming.event_log import EventLog
from coursemill.streaming.feeds import process_available_batches
from coursemill.streaming.sinks import AppendTable, KeyedTable, by_day

HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, course_pos bigint, n_clicks bigint, n_fallback bigint"
)
VISIT_SCHEMA = """
    session_id bigint, date date, started_at timestamp_ntz, ended_at timestamp_ntz,
    n_events bigint, n_course_clicks bigint, n_searches bigint
"""
ATTRIBUTION_SCHEMA = """
    event_id bigint, session_id bigint, assignment_id string, search_event_id bigint, term string,
    delay_micros bigint, ts timestamp_ntz
"""

# Attributions are recomputed per session in time buckets of this size.
TIME_BUCKET_SIZE = timedelta(minutes=20)

_VISIT_COUNT_COLUMNS = ("n_events", "n_course_clicks", "n_searches")


def count_hourly_clicks(events: DataFrame, courses: DataFrame, root: str) -> DataFrame:
    """Maintain hourly click counts per course, including how many clicks matched no course."""
    spark = events.sparkSession
    key_cols = ["hour_start", "course_pos"]
    event_log = EventLog(spark, f"{root}/log", "course_id string")
    hourly_table = KeyedTable(
        spark, f"{root}/hourly", HOURLY_SCHEMA, key_cols, by_day("hour_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            resolve_course(event_log.add(batch_df, batch_id), courses)
            .groupBy(hour_start(F.col("ts")).alias("hour_start"), "course_pos")
            .agg(
                F.count("*").alias("n_clicks"),
                F.count_if(~F.col("found")).alias("n_fallback"),
            )
        )
        hourly_table.add(counts, batch_id)

    process_available_batches(
        course_clicks(events).drop("session_id"), root, process_batch
    )
    return hourly_table.read()


def _aggregate_partial_visits(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events by session, date and time bucket.

    Buckets are `IDLE_LIMIT` wide, so no gap within one is long enough to start a new visit.
    """
    return (
        events.groupBy(
            "session_id", "date", period_index(F.col("ts"), IDLE_LIMIT).alias("period")
        )
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("n_events"),
            F.count_if(is_kind(SELECT_COURSE)).alias("n_course_clicks"),
            F.count_if(is_kind(SEARCH)).alias("n_searches"),
        )
        .drop("period")
    )


def _merge_partial_visits(partial_visits: DataFrame, *key_cols: str) -> DataFrame:
    """Merge each key's partial visits that overlap or are at most `IDLE_LIMIT` apart."""
    window = Window.partitionBy(*key_cols).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "is_return",
            F.col("started_at") - previous_end > interval_literal(IDLE_LIMIT),
        )
        .withColumn("visit", F.count_if("is_return").over(window))
        .groupBy(*key_cols, "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _VISIT_COUNT_COLUMNS),
        )
        .drop("visit")
    )


def track_visits(events: DataFrame, root: str) -> DataFrame:
    """Incrementally sessionize events into visits. A late event can extend a visit or merge two.

    Visits are keyed by session and date, so a batch updates only the affected dates, and even an
    unbounded session has at most 48 rows per date. Visits that cross midnight are merged on read.
    """
    spark = events.sparkSession
    key_cols = ["session_id", "date"]
    event_log = EventLog(spark, f"{root}/log", "session_id bigint, kind string")
    visits_table = KeyedTable(
        spark, f"{root}/visits", VISIT_SCHEMA, key_cols, by_day("date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = event_log.add(batch_df, batch_id).withColumn(
            "date", F.col("ts").cast("date")
        )
        visits_table.upsert(
            _merge_partial_visits(
                union_by_name(
                    visits_table.rows_for(new_events),
                    _aggregate_partial_visits(new_events),
                ),
                *key_cols,
            ),
            batch_id,
        )

    process_available_batches(
        filter_valid_events(events).select("event_id", "session_id", "ts", "kind"),
        root,
        process_batch,
    )
    visits = visits_table.read().drop("date")
    one_day = timedelta(days=1)
    padded_start_day = period_index(F.col("started_at"), one_day, -IDLE_LIMIT)
    is_near_midnight = padded_start_day != period_index(
        F.col("ended_at"), one_day, IDLE_LIMIT
    )
    merged_visits = _merge_partial_visits(visits.filter(is_near_midnight), "session_id")
    return union_by_name(visits.filter(~is_near_midnight), merged_visits)


def _with_time_bucket(events: DataFrame) -> DataFrame:
    """Add a `stretch` column that identifies each event's session and time bucket.

    Searches near the end of a bucket are replicated into the next, so each bucket contains every
    search that its clicks could be attributed to.
    """
    first_bucket = F.col("stretch")
    last_bucket = period_index(F.col("ts"), TIME_BUCKET_SIZE, CLICK_ATTRIBUTION_WINDOW)
    bucketed_events = events.withColumn(
        "stretch", period_index(F.col("ts"), TIME_BUCKET_SIZE)
    ).withColumn(
        "stretch",
        F.explode(
            F.sequence(
                first_bucket,
                F.when(is_kind(SEARCH), last_bucket).otherwise(first_bucket),
            )
        ),
    )
    return bucketed_events.withColumn(
        "stretch", F.concat_ws(" ", "session_id", "stretch")
    )


def _compute_attributions(logged_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Compute attributions for all logged clicks in the time buckets affected by `new_events`."""
    timeline = Timeline(_with_time_bucket(logged_events), "stretch", EVENT_ORDER)
    affected_buckets = _with_time_bucket(new_events).select("stretch").distinct()
    affected_events = skew_safe_join(
        timeline.rows, affected_buckets, "stretch", "left_semi"
    )
    last_search = latest(F.when(is_kind(SEARCH), F.struct("event_id", "ts", "arg")))
    delay = F.col("ts") - F.col("search.ts")
    return (
        timeline.scan(affected_events, search=last_search)
        .filter(is_kind(SELECT_ASSIGNMENT))
        .withColumn(
            "search",
            F.when(
                delay <= interval_literal(CLICK_ATTRIBUTION_WINDOW), F.col("search")
            ),
        )
        .select(
            "event_id",
            "session_id",
            F.col("arg").alias("assignment_id"),
            F.col("search.event_id").alias("search_event_id"),
            F.when(F.col("search").isNotNull(), normalize_term("search.arg")).alias(
                "term"
            ),
            interval_to_micros(delay).alias("delay_micros"),
            "ts",
        )
    )


def attribute_clicks(events: DataFrame, root: str) -> DataFrame:
    """Attribute each assignment click to the last preceding search in the attribution window.

    A late search can change a click's attribution, so results are provisional until all available
    input is processed. The changed date partitions are then published, with one row per click
    holding its final attribution.
    """
    spark = events.sparkSession
    event_log = EventLog(
        spark, f"{root}/log", "session_id bigint, kind string, arg string"
    )
    staging_table = KeyedTable(
        spark, f"{root}/credits", ATTRIBUTION_SCHEMA, ["event_id"], by_day("ts")
    )
    published_table = AppendTable(
        spark, f"{root}/published", ATTRIBUTION_SCHEMA, by_day("ts")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = event_log.add(batch_df, batch_id)
        staging_table.upsert(
            _compute_attributions(
                event_log.around(
                    new_events, TIME_BUCKET_SIZE + CLICK_ATTRIBUTION_WINDOW
                ),
                new_events,
            ),
            batch_id,
        )

    process_available_batches(
        filter_valid_events(events, SEARCH, SELECT_ASSIGNMENT).drop("received_at"),
        root,
        process_batch,
    )
    if changed_days := staging_table.changed_since(published_table.last_batch()):
        published_table.append(
            staging_table.read(changed_days), staging_table.last_batch(), changed_days
        )
    return published_table.read().drop("ts")
