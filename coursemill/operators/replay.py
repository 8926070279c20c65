"""Compute each session's final page state. See `sessions` for event semantics.

A course click resets all state except the accent, so only a session's tail matters: the events from
its last click onwards. One shuffle aggregates each session into a row containing its tail. That row
is joined to its course, and the tail is reduced in the JVM. The rare tail that is too long for one
row is replayed event by event instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.colors import DEFAULT_ACCENT
from coursemill.functions.lists import let
from coursemill.functions.text import trim_search_term
from coursemill.operators.courses import with_rgb
from coursemill.operators.events import (
    EVENT_ORDER,
    PAGE_KINDS,
    SEARCH,
    SELECT_COURSE,
    is_kind,
    filter_valid_events,
    session_timeline,
)
from coursemill.operators.menus import matching_positions, menu_status, search_texts
from coursemill.operators.sessions import (
    PAGE_COLUMNS,
    RESUMED,
    PageStart,
    last_states,
    value_or_restored,
    valid_accent,
)
from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.plans.timeline import SLICE, Timeline, total_over_key, running_count

MAX_EVENTS_PER_ROW = 2000

_PAGE_STATE_FIELDS = ("term", "stored_id", "shown_pos")


def build_course_lookup(courses: DataFrame) -> DataFrame:
    """Map each `course_id` to the course it opens. The null id is the fallback for unknown ids."""
    lookup_key = F.explode(F.array("id", F.lit(None))).alias("course_id")
    first_positions = (
        courses.select(lookup_key, "course_pos").groupBy("course_id").min("course_pos")
    )
    ids = F.col("assignments.id").alias("ids")
    texts = search_texts().alias("texts")
    resolved = courses.join(
        first_positions.toDF("course_id", "course_pos"), "course_pos"
    )
    return resolved.select("course_id", "course_pos", valid_accent(), ids, texts)


class Replayer:
    """Computes final page states against a single catalog.

    For repeated use, pass a materialised result of `build_course_lookup`.
    """

    def __init__(self, courses: DataFrame, course_lookup: DataFrame):
        self._courses = courses
        self._openings = course_lookup
        self._start = PageStart.on_load(courses)
        initial_state = _page_state_struct(
            F.lit(""), F.get("ids", 0), F.when(F.size("ids") > 0, 0)
        )
        self._folded = F.aggregate(
            F.sort_array("tail"), F.coalesce("restored", initial_state), _apply_event
        )

    def with_accents(self, events: DataFrame) -> DataFrame:
        """Add the `accent` that each course click sets, if any, and null out unknown ids in `arg`."""
        accent_lookup = self._openings.select("course_id", F.struct("accent")).toDF(
            "arg", "of"
        )
        accent = F.when(F.isnull("of"), self._start.accent).otherwise(
            F.col("of.accent")
        )
        clicks = skew_safe_join(
            events.filter(is_kind(SELECT_COURSE)), accent_lookup, "arg"
        ).withColumns(
            {
                "arg": F.when(F.isnotnull("of"), F.col("arg")),
                "accent": value_or_restored(events, accent, "accent"),
            }
        )
        return union_by_name(clicks.drop("of"), events.filter(~is_kind(SELECT_COURSE)))

    def final_pages(
        self,
        timeline: Timeline,
        events: DataFrame,
        should_apply: Column,
        **aggregations: Column,
    ) -> DataFrame:
        """Return each session's final page with its `accent`, `course_id` and `aggregations`.

        `events` are the timeline's deduplicated rows with accents. Only events matching
        `should_apply` update the page, and their timeline order must be chronological.
        """
        sessions = timeline.store(
            _summarize_sessions(timeline, events, should_apply, aggregations)
        )
        course_lookup = self._openings.drop("accent")
        pages = skew_safe_join(sessions, course_lookup, "course_id").withColumn(
            "page", self._folded
        )
        if not (oversized := sessions.filter(F.isnull("tail"))).isEmpty():
            fallback_events = skew_safe_join(
                events.filter(should_apply).drop(SLICE),
                oversized,
                "session_id",
                "left_semi",
            )
            fallback_timeline = Timeline(
                timeline.store(fallback_events),
                "session_id",
                EVENT_ORDER,
                timeline.store,
            )
            fallback_states = last_states(
                fallback_timeline, self._courses, self._start
            ).select("session_id", F.struct(*_PAGE_STATE_FIELDS).alias("traced"))
            pages = pages.join(fallback_states, "session_id", "left")
            pages = pages.withColumn("page", F.coalesce("page", "traced"))
        accent = F.coalesce("accent", self._start.accent, F.lit(DEFAULT_ACCENT))
        status = menu_status(F.isnotnull("shown_pos"))
        pages = pages.select("*", "page.*").withColumns(
            {"accent": accent, "status": status}
        )
        return with_rgb(pages, "accent").select(
            "session_id",
            *PAGE_COLUMNS,
            "accent_rgb",
            *aggregations,
            "accent",
            "course_id",
        )


def _summarize_sessions(
    timeline: Timeline, events: DataFrame, should_apply: Column, aggregations: dict
) -> DataFrame:
    """Return one row per session. Its `tail` of searches and selections is null if oversized."""
    sort_key = F.struct(*EVENT_ORDER)
    is_click = should_apply & is_kind(SELECT_COURSE)
    scanned = timeline.scan(
        events,
        reset=total_over_key(F.max, F.when(is_click, sort_key)),
        n_steps=total_over_key(F.sum, F.lit(1)),
        step=running_count(),
    )
    is_reset = sort_key == F.col("reset")
    in_tail = should_apply & (F.isnull("reset") | (sort_key > F.col("reset")))
    within_limit = F.col("n_steps") - F.col("step") < MAX_EVENTS_PER_ROW
    event = F.struct("step", is_kind(SEARCH).alias("is_search"), "arg")
    restored_state = F.lit(None)
    if RESUMED in events.columns:
        saved_state = F.struct(*(f"{RESUMED}.{name}" for name in _PAGE_STATE_FIELDS))
        restored_state = F.when(is_reset & F.isnotnull(RESUMED), saved_state)
    agg_exprs = {
        "course_id": F.max(F.when(is_reset, F.col("arg"))),
        "restored": F.max(restored_state).cast(
            "struct<term: string, stored_id: string, shown_pos: int>"
        ),
        "accent": F.max_by(
            "accent", F.when(is_click & F.isnotnull("accent"), F.col("step"))
        ),
        "tail": F.when(
            ~F.bool_or(in_tail & ~within_limit),
            F.collect_list(F.when(in_tail & within_limit, event)),
        ),
        **aggregations,
    }
    return (
        scanned.groupBy("session_id")
        .agg(*agg_exprs.values())
        .toDF("session_id", *agg_exprs)
    )


def _page_state_struct(*values: Column) -> Column:
    return F.struct(
        *(value.alias(name) for name, value in zip(_PAGE_STATE_FIELDS, values))
    )


def _apply_event(page: Column, event: Column) -> Column:
    """Apply a search or selection to the page state, using the course's `ids` and `texts` columns."""
    is_search = event["is_search"]
    term = F.when(is_search, trim_search_term(event["arg"])).otherwise(page["term"])
    target_id = F.when(is_search, page["stored_id"]).otherwise(event["arg"])

    def build_next_state(position: Column) -> Column:
        shown_id = F.get("ids", position)
        return (
            F.when(
                is_search & position.isNull(),
                _page_state_struct(term, page["stored_id"], position),
            )
            .when(
                is_search | (shown_id == target_id),
                _page_state_struct(term, shown_id, position),
            )
            .otherwise(page)
        )

    return let(
        let(
            F.lower(term),
            lambda normalized_term: _displayed_position(target_id, normalized_term),
        ),
        build_next_state,
    )


def _displayed_position(target_id: Column, term: Column) -> Column:
    """Return the position of the first match with `target_id`, falling back to the first match.

    Usually only the target's search text has to be checked, which avoids a full scan.
    """

    def select_match(matches: Column) -> Column:
        id_matches = F.filter(
            matches, lambda position: F.get("ids", position) == target_id
        )
        return F.coalesce(F.get(id_matches, 0), F.get(matches, 0))

    target_pos = F.array_position("ids", target_id).cast("int") - 1
    fallback_pos = let(matching_positions("texts", term), select_match)
    return F.when(F.get("texts", target_pos).contains(term), target_pos).otherwise(
        fallback_pos
    )


def session_replay(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the final page state and event count for each session."""
    timeline = session_timeline(filter_valid_events(events, *PAGE_KINDS), "kind", "arg")
    replayer = Replayer(courses, build_course_lookup(courses))
    events = timeline.distinct(replayer.with_accents(timeline.rows))
    pages = replayer.final_pages(timeline, events, F.lit(True), n_events=F.count("*"))
    return pages.drop("accent", "course_id")
