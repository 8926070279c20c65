"""Reconstruct each session's page state from its click and search events.

| Event               | Course   | Search box   | Selection                                  |
| ------------------- | -------- | ------------ | ------------------------------------------ |
| page load           | first    | empty        | the course's first assignment              |
| `select_course`     | resolved | cleared      | the course's first assignment              |
| `search`            | kept     | trimmed text | first match, if the old one is not a match |
| `select_assignment` | kept     | kept         | the clicked id, if it is in the menu       |

A search with no matches shows nothing but keeps the selection. Other event kinds have no effect.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions import colors
from coursemill.functions.text import trim_search_term
from coursemill.operators.events import (
    PAGE_KINDS,
    SEARCH,
    SELECT_ASSIGNMENT,
    SELECT_COURSE,
    is_kind,
    filter_valid_events,
    session_timeline,
)
from coursemill.operators.menus import menu_status, displayed_entry, with_menu_entry
from coursemill.operators.selection import fold_searches
from coursemill.plans.timeline import (
    Measure,
    Timeline,
    following,
    latest,
    running_count,
)

PAGE_COLUMNS = ["course_pos", "term", "stored_id", "shown_pos", "status"]

# Optional struct column. When set on a course click, it restores a saved page state: `term`,
# `stored_id`, `shown_pos` and `accent`.
RESUMED = "resumed"


def valid_accent() -> Column:
    """Return a course's accent color, or null if invalid so that the previous accent is kept."""
    accent = colors.accent_or_default(F.col("accent"))
    return F.when(colors.normalize_hex_color(accent).isNotNull(), accent).alias(
        "accent"
    )


@dataclass(frozen=True)
class PageStart:
    """Initial page state: the first course's first assignment id and its accent, if valid."""

    stored_id: Column
    accent: Column

    @classmethod
    def on_load(cls, courses: DataFrame) -> "PageStart":
        first_course = courses.orderBy("course_pos").limit(1)
        row = first_course.select(F.get("assignments.id", 0), valid_accent()).first()
        return cls(*(F.lit(value).cast("string") for value in row or (None, None)))


def value_or_restored(events: DataFrame, value: Column, field: str) -> Column:
    """Return the saved `field` for rows that restore a page state, and `value` otherwise."""
    if RESUMED not in events.columns:
        return value
    return F.when(F.isnull(RESUMED), value).otherwise(F.col(RESUMED)[field])


def last_course_click() -> Measure:
    """Return a measure of the session's latest course click as an `event_id` and `arg` struct."""
    return latest(F.when(is_kind(SELECT_COURSE), F.struct("event_id", "arg")))


def with_search_box(timeline: Timeline, **measures: Measure) -> DataFrame:
    """Deduplicate events and add the last requested `course_id`, trimmed `box` and `measures`."""
    search_text = F.when(is_kind(SELECT_COURSE), "").when(
        is_kind(SEARCH), trim_search_term("arg")
    )
    latest_text = latest(value_or_restored(timeline.rows, search_text, "term"))
    return (
        timeline.scan(
            timeline.distinct(), click=last_course_click(), box=latest_text, **measures
        )
        .withColumns(
            {"course_id": F.col("click.arg"), "box": F.coalesce("box", F.lit(""))}
        )
        .drop("click")
    )


def _build_steps(
    timeline: Timeline, events: DataFrame, courses: DataFrame, *keep: str
) -> DataFrame:
    """Add the menu-derived columns that each event needs, without passing the menu downstream.

    `settles` marks events that set the selection to `first_id` regardless of its previous value:
    course clicks, clicks on a visible assignment and searches with one match. `is_open` marks
    searches with multiple matches, whose result depends on the previous selection.
    """
    clicked_id = F.when(is_kind(SELECT_ASSIGNMENT), F.col("arg"))
    shown_entry = displayed_entry()
    n_search_matches = F.when(is_kind(SEARCH), F.col("n_matches")).otherwise(0)
    return with_menu_entry(timeline.pin(events), courses, clicked_id).select(
        *timeline.group,
        *timeline.order,
        *keep,
        "course_pos",
        F.col("box").alias("term"),
        "n_matches",
        (is_kind(SELECT_ASSIGNMENT) & F.isnull("chosen")).alias("ignored"),
        (
            is_kind(SELECT_COURSE) | F.isnotnull("chosen") | (n_search_matches == 1)
        ).alias("settles"),
        (n_search_matches > 1).alias("is_open"),
        value_or_restored(events, shown_entry["id"], "stored_id").alias("first_id"),
        value_or_restored(events, shown_entry["pos"], "shown_pos").alias("first_pos"),
    )


def _with_selection(
    timeline: Timeline,
    steps: DataFrame,
    courses: DataFrame,
    start: PageStart,
    predicate: Column,
) -> DataFrame:
    """Return the steps matching `predicate`, with `stored_id`, `shown_pos` and `status` added.

    Each step takes its selection from its `turn`: the latest event with `settles` or `is_open` set.
    """
    sets_selection = F.col("settles")
    is_multi_match = F.col("is_open")
    scanned = timeline.scan(
        timeline.pin(steps),
        settled=latest(
            F.when(sets_selection, F.struct("event_id", "first_id", "first_pos"))
        ),
        turn=latest(F.when(sets_selection | is_multi_match, F.col("event_id"))),
    )
    is_initial_run = F.isnull("settled")
    run_cols = {
        "run": F.col("settled.event_id"),
        "start_id": F.when(is_initial_run, start.stored_id).otherwise(
            F.col("settled.first_id")
        ),
        "start_pos": F.when(is_initial_run, 0).otherwise(F.col("settled.first_pos")),
        "turn": F.coalesce("turn", "event_id"),
    }
    stored_steps = timeline.store(
        scanned.filter(predicate | is_multi_match).withColumns(run_cols).drop("settled")
    )
    searches = stored_steps.filter(is_multi_match).select(
        *timeline.group,
        *timeline.order,
        *("run", "start_id", "course_pos", "first_id", "first_pos"),
        F.lower("term").alias("term"),
    )
    selections = fold_searches(searches, courses, timeline.n_tasks).toDF(
        "turn", "id", "pos"
    )
    return (
        stored_steps.filter(predicate)
        .join(selections, "turn", "left")
        .select(
            "*",
            F.when(F.isnull("pos"), F.col("start_id"))
            .otherwise(F.col("id"))
            .alias("stored_id"),
            F.when(F.col("n_matches") > 0, F.coalesce("pos", "start_pos")).alias(
                "shown_pos"
            ),
            menu_status(),
        )
    )


def page_states(
    timeline: Timeline, courses: DataFrame, *keep: str, **measures: Measure
) -> DataFrame:
    """Return the page state after each timeline event, plus the `keep` columns and `measures`."""
    steps = _build_steps(
        timeline, with_search_box(timeline, **measures), courses, *keep, *measures
    )
    return _with_selection(
        timeline, steps, courses, PageStart.on_load(courses), F.lit(True)
    )


def last_states(timeline: Timeline, courses: DataFrame, start: PageStart) -> DataFrame:
    """Return the final page state of each session in the timeline."""
    events = with_search_box(timeline, goes_on=following(F.lit(True)))
    steps = _build_steps(timeline, events, courses, "goes_on")
    return _with_selection(timeline, steps, courses, start, F.isnull("goes_on"))


def session_trace(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the page state after every event that can change it."""
    timeline = session_timeline(filter_valid_events(events, *PAGE_KINDS), "kind", "arg")
    return page_states(timeline, courses, step=running_count()).select(
        "event_id", "session_id", "step", *PAGE_COLUMNS, "n_matches", "ignored"
    )
