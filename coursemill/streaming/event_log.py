"""Persistent event log for deduplicating a stream across batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.clock import interval_literal
from coursemill.streaming.sinks import AppendTable, by_day


class EventLog:
    """A table of deduplicated events, partitioned by the date of `ts`, which must be non-null.

    Duplicates must be detected no matter how late they arrive, so a watermark could never evict
    entries from a state store. A table scales better: a duplicate has the same timestamp as its
    original, so each batch reads only the partitions for its own dates.
    """

    def __init__(self, spark: SparkSession, root: str, payload_schema: str):
        schema = f"event_id bigint, ts timestamp_ntz, {payload_schema}"
        self._table = AppendTable(spark, root, schema, by_day("ts"))

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch against the log, then append and return the new events."""
        if not self._table.has(batch_id):
            existing_events = self._table.read(self._table.touched_by(batch_df))
            new_events = batch_df.dropDuplicates(["event_id"]).join(
                existing_events, "event_id", "left_anti"
            )
            self._table.append(new_events, batch_id)
        return self._table.read_batch(batch_id)

    def around(self, events: DataFrame, margin: timedelta) -> DataFrame:
        """Read the date partitions within a short `margin` of any event in `events`."""
        bounds = F.array(
            F.try_subtract("ts", interval_literal(margin)),
            F.try_add("ts", interval_literal(margin)),
        )
        return self._table.read(
            self._table.touched_by(events.select(F.explode(bounds).alias("ts")))
        )
