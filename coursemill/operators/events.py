"""Event kinds, constants and shared views for the interaction log.

Rows with the same `event_id` are redelivered duplicates and are counted once in every job.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.plans.timeline import Timeline

SELECT_COURSE = "select_course"
SEARCH = "search"
SELECT_ASSIGNMENT = "select_assignment"
OPEN_FILE = "open_file"
COPY_COMMAND = "copy_command"

# Event kinds that change the page state, and all kinds that the site emits.
PAGE_KINDS = (SELECT_COURSE, SEARCH, SELECT_ASSIGNMENT)
KNOWN_KINDS = (*PAGE_KINDS, OPEN_FILE, COPY_COMMAND)

EVENT_ORDER = ["ts", "event_id"]
ARRIVAL_ORDER = ["received_at", "event_id"]

# Inactivity timeout after which a user is considered to have left.
IDLE_LIMIT = timedelta(minutes=30)

# Maximum delay for attributing a click to the preceding search.
CLICK_ATTRIBUTION_WINDOW = timedelta(seconds=30)


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def filter_valid_events(events: DataFrame, *kinds: str) -> DataFrame:
    """Keep events with a non-null session id and timestamp, optionally restricted to `kinds`."""
    events = events.filter(F.col("session_id").isNotNull() & F.col("ts").isNotNull())
    return events.filter(is_kind(*kinds)) if kinds else events


def session_timeline(events: DataFrame, *columns: Column | str) -> Timeline:
    """Build a per-session timeline of valid events in event-time order, selecting `columns`."""
    return Timeline(
        events.select("session_id", *EVENT_ORDER, *columns), "session_id", EVENT_ORDER
    )
