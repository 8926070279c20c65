"""Streaming job that maintains the page state of each session.

Search events carry no course ID, so menus can only be joined once the state is known. Each
micro-batch therefore reuses the batch replay logic, prepending a seed row to each existing session
to restore its page state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.operators.events import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    PAGE_KINDS,
    SELECT_COURSE,
    filter_valid_events,
)
from coursemill.operators.replay import Replayer, build_course_lookup
from coursemill.operators.sessions import PAGE_COLUMNS, RESUMED
from coursemill.plans.joins import union_by_name
from coursemill.plans.timeline import Timeline, earlier_max, latest
from coursemill.sources.folders import Scratch
from coursemill.streaming.feeds import process_available_batches
from coursemill.streaming.sinks import KeyedTable

STATE_SCHEMA = """
    session_id bigint, course_pos bigint, term string, stored_id string, shown_pos int,
    status string, accent_rgb string, n_events bigint, n_late bigint,
    course_id string, accent string,
    newest_event struct<ts: timestamp_ntz, event_id: bigint>,
    last_arrival struct<received_at: timestamp_ntz, event_id: bigint>
"""


def _build_seed_rows(states: DataFrame) -> DataFrame:
    """Build one seed row per session to restore its state. Its null arrival time sorts first."""
    return states.select(
        "session_id",
        "newest_event.*",
        F.lit(SELECT_COURSE).alias("kind"),
        F.col("course_id").alias("arg"),
        F.struct("*").alias(RESUMED),
    )


def _with_late_flag(timeline: Timeline, events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping seed rows, and add an `is_late` column."""
    event_key = F.struct(*EVENT_ORDER)
    scanned_events = timeline.scan(
        timeline.distinct(timeline.sliced(events)),
        newest=earlier_max(event_key),
        last_id=latest(F.col(f"{RESUMED}.last_arrival.event_id")),
    )
    is_duplicate = F.col("newest").eqNullSafe(event_key) | F.col("last_id").eqNullSafe(
        F.col("event_id")
    )
    deduplicated_events = scanned_events.filter(F.isnotnull(RESUMED) | ~is_duplicate)
    return timeline.pin(
        deduplicated_events.withColumn(
            "is_late", (F.col("newest") > event_key).eqNullSafe(True)
        )
    )


def _progress_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that update a session's event counts and high-water marks."""

    def cumulative_count(col_name: str, condition: Column) -> Column:
        return F.sum(F.coalesce(f"{RESUMED}.{col_name}", condition.cast("int")))

    return {
        "n_events": cumulative_count("n_events", ~F.col("is_late")),
        "n_late": cumulative_count("n_late", F.col("is_late")),
        "newest_event": F.max(F.struct(*EVENT_ORDER)),
        "last_arrival": F.max(
            F.coalesce(f"{RESUMED}.last_arrival", F.struct(*ARRIVAL_ORDER))
        ),
    }


def track_sessions(events: DataFrame, courses: DataFrame, root: str) -> DataFrame:
    """Apply events arriving in (`received_at`, `event_id`) order and return the state table.

    An event is late if its session has already received one that is later in event-time order.
    Late events are counted in `n_late` but do not change the page state. Sessions never expire.
    In arrival order, duplicates directly follow their original and are dropped. Events delivered
    out of order are never lost: they are also either applied or counted as late.
    """
    spark = courses.sparkSession
    state_table = KeyedTable(spark, f"{root}/state", STATE_SCHEMA, ["session_id"])
    with Scratch(spark, "catalog") as run_scratch:
        replayer = Replayer(courses, run_scratch.keep(build_course_lookup(courses)))
        progress_aggs = _progress_aggregates()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(spark, "sessions") as batch_scratch:
                timeline = Timeline(
                    batch_df, "session_id", ARRIVAL_ORDER, batch_scratch.keep
                )
                seeded_events = replayer.with_accents(
                    union_by_name(
                        batch_df, _build_seed_rows(state_table.rows_for(batch_df))
                    )
                )
                flagged_events = _with_late_flag(timeline, seeded_events)
                is_on_time = ~F.col("is_late")
                state_table.upsert(
                    replayer.final_pages(
                        timeline, flagged_events, is_on_time, **progress_aggs
                    ),
                    batch_id,
                )

        process_available_batches(
            filter_valid_events(events, *PAGE_KINDS), root, process_batch
        )
    return state_table.read().select(
        "session_id", *PAGE_COLUMNS, "accent_rgb", "n_events", "n_late"
    )
