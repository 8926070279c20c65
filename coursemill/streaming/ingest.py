"""Ingestion of the raw event stream into a deduplicated, date-partitioned table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.clock import interval_literal
from coursemill.operators.events import KNOWN_KINDS, is_kind
from coursemill.plans.joins import union_by_name
from coursemill.sources.folders import held
from coursemill.streaming.feeds import process_available_batches
from coursemill.streaming.sinks import AppendTable, by_day

ACCEPTED = "accepted"

# An event that takes longer than this to arrive is reported as delayed.
DELAY_LIMIT = timedelta(seconds=60)

EVENT_SCHEMA = """
    event_id bigint, session_id bigint, ts timestamp_ntz, received_at timestamp_ntz, kind string,
    arg string, received_day date
"""


def ingest_events(events: DataFrame, root: str) -> DataFrame:
    """Store valid events by day, quarantine invalid ones, and return counts by day and outcome.

    Events are deduplicated against both output tables. A redelivered event keeps its original
    `received_at`, so each batch only checks the event IDs in the partitions for its own dates.
    """
    spark = events.sparkSession
    partitioning = by_day("received_day")
    accepted_table = AppendTable(spark, f"{root}/events", EVENT_SCHEMA, partitioning)
    quarantine_table = AppendTable(
        spark, f"{root}/quarantine", f"{EVENT_SCHEMA}, outcome string", partitioning
    )
    outcome = (
        F.when(F.isnull("session_id"), "no_session")
        .when(F.isnull("ts"), "no_time")
        .when(is_kind(*KNOWN_KINDS), ACCEPTED)
        .otherwise("bad_kind")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = (accepted_table, quarantine_table)
        existing_events = union_by_name(
            *(
                table.read(table.touched_by(batch_df), before=batch_id)
                for table in tables
            )
        )
        new_events = batch_df.dropDuplicates(["event_id"]).join(
            existing_events, "event_id", "left_anti"
        )
        with held(new_events.withColumn("outcome", outcome)) as classified_events:
            is_valid = F.col("outcome") == ACCEPTED
            quarantine_table.append(classified_events.filter(~is_valid), batch_id)
            accepted_table.append(classified_events.filter(is_valid), batch_id)

    process_available_batches(
        events.withColumn("received_day", F.col("received_at").cast("date")),
        root,
        process_batch,
    )
    is_delayed = F.col("received_at") - F.col("ts") > interval_literal(DELAY_LIMIT)
    return (
        union_by_name(
            accepted_table.read().withColumn("outcome", F.lit(ACCEPTED)),
            quarantine_table.read(),
        )
        .groupBy("received_day", "outcome")
        .agg(F.count("*").alias("n_events"), F.count_if(is_delayed).alias("n_delayed"))
    )
