"""User engagement metrics within a course: searches, menu clicks, dwell time and command copies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.clock import interval_literal, interval_to_micros
from coursemill.functions.text import normalize_term, trim_search_term
from coursemill.operators import flatten
from coursemill.operators.courses import resolve_course
from coursemill.operators.events import (
    CLICK_ATTRIBUTION_WINDOW,
    COPY_COMMAND,
    IDLE_LIMIT,
    OPEN_FILE,
    PAGE_KINDS,
    SEARCH,
    SELECT_ASSIGNMENT,
    SELECT_COURSE,
    is_kind,
    filter_valid_events,
    session_timeline,
)
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.operators.menus import with_menu_entry
from coursemill.operators.sessions import (
    last_course_click,
    page_states,
    with_search_box,
)
from coursemill.plans.timeline import following, latest, previous, running_count

# Maximum gap between consecutive keystrokes of the same search.
TYPING_GAP = timedelta(seconds=2)


def _arg_for_kinds(*kinds: str) -> Column:
    """Return `arg` for the given event kinds and null otherwise, to avoid shuffling long links."""
    return F.when(is_kind(*kinds), F.col("arg")).alias("arg")


def typed_searches(events: DataFrame) -> DataFrame:
    """Return one row per keystroke burst, with its final search term and whether a click followed.

    Any non-search event ends a burst. `course_id` is the session's most recently requested id.
    """
    timeline = session_timeline(
        filter_valid_events(events), "kind", _arg_for_kinds(SEARCH, SELECT_COURSE)
    )
    event = F.struct("kind", "ts")

    def is_kind_within(event_col: str, kind: str, max_gap: timedelta) -> Column:
        gap = F.abs(F.col(f"{event_col}.ts") - F.col("ts"))
        return F.col(f"{event_col}.kind").eqNullSafe(kind) & (
            gap <= interval_literal(max_gap)
        )

    burst_boundaries = (
        timeline.scan(
            timeline.distinct(),
            step=running_count(),
            before=previous(event),
            after=following(event),
            click=last_course_click(),
        )
        .filter(is_kind(SEARCH))
        .select(
            *timeline.group,
            *timeline.order,
            "step",
            "arg",
            F.col("click.arg").alias("course_id"),
            (~is_kind_within("before", SEARCH, TYPING_GAP)).alias("starts"),
            (~is_kind_within("after", SEARCH, TYPING_GAP)).alias("ends"),
            is_kind_within("after", SELECT_ASSIGNMENT, CLICK_ATTRIBUTION_WINDOW).alias(
                "clicked"
            ),
        )
        .filter("starts OR ends")
    )
    burst_start = latest(F.when(F.col("starts"), F.struct("ts", "step")))
    return (
        timeline.scan(timeline.pin(burst_boundaries), first=burst_start)
        .filter("ends")
        .select(
            "event_id",
            "session_id",
            F.col("first.ts").alias("started_at"),
            (F.col("step") - F.col("first.step") + 1).alias("n_inputs"),
            normalize_term("arg").alias("term"),
            "clicked",
            "course_id",
        )
    )


def course_funnel(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Count course visits by funnel stage: search, assignment click, file open or command copy."""
    # False on course selection and true on a non-blank search, so the latest value gives the stage.
    search_flag = F.when(is_kind(SELECT_COURSE), False).when(
        is_kind(SEARCH) & (trim_search_term("arg") != ""), True
    )
    timeline = session_timeline(
        filter_valid_events(events),
        "kind",
        _arg_for_kinds(SELECT_COURSE),
        search_flag.alias("search_mark"),
    )
    step = F.col("step")
    first_click_step = F.min(
        F.when(is_kind(SELECT_ASSIGNMENT) & F.col("searched"), step)
    )
    last_use_step = F.max(F.when(is_kind(OPEN_FILE, COPY_COMMAND), step))
    course_visits = (
        timeline.scan(
            timeline.distinct(),
            step=running_count(),
            stay=last_course_click(),
            searched=latest(F.col("search_mark")),
        )
        .filter(F.col("stay").isNotNull())
        .groupBy("session_id", "stay.event_id", F.col("stay.arg").alias("course_id"))
        .agg(
            F.max("searched").alias("searched"),
            first_click_step.isNotNull().alias("picked"),
            (last_use_step > first_click_step).alias("used"),
        )
    )
    stage_counts = [
        F.count_if(stage).alias(f"n_{stage}")
        for stage in ("searched", "picked", "used")
    ]
    by_course = resolve_course(course_visits, courses).groupBy("course_pos")
    return by_course.agg(F.count("*").alias("n_stays"), *stage_counts)


def menu_rank_clicks(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute impressions, clicks and click rate per menu rank, with and without a search."""
    timeline = session_timeline(filter_valid_events(events, *PAGE_KINDS), "kind", "arg")
    clicks = (
        with_search_box(timeline)
        .filter(is_kind(SELECT_ASSIGNMENT))
        .groupBy("course_id", "box", "arg")
        .count()
    )
    # Count each click twice: at the last rank of its menu and at the clicked rank.
    click_count = F.col("count")
    zero = F.lit(0).cast("bigint")
    last_rank = F.col("n_matches").cast("int")
    clicked_rank = F.col("chosen.place") + 1
    rank_counts = F.stack(
        F.lit(2), last_rank, click_count, zero, clicked_rank, zero, click_count
    )
    histogram = (
        with_menu_entry(timeline.pin(clicks), courses, F.col("arg"))
        .filter(F.col("chosen").isNotNull())
        .select(
            (F.col("term") != "").alias("filtered"),
            rank_counts.alias("mark", "ending", "clicked"),
        )
        .groupBy("filtered", "mark")
        .agg(F.sum("ending").alias("ending"), F.sum("clicked").alias("clicked"))
    )
    # The histogram is bounded by the menu length, so these window partitions are small.
    rank_window = Window.partitionBy("filtered").orderBy(F.desc("mark"))
    n_clicked = F.when(F.col("rank") == F.col("mark"), F.col("clicked")).otherwise(0)
    return (
        histogram.withColumn("n_offered", F.sum("ending").over(rank_window))
        .withColumn("from_rank", F.lead("mark", default=0).over(rank_window) + 1)
        .withColumn("rank", F.explode(F.sequence("from_rank", "mark")))
        .select("filtered", "rank", "n_offered", n_clicked.alias("n_clicked"))
        .withColumn("click_rate", F.col("n_clicked") / F.col("n_offered"))
    )


def assignment_dwell(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute view counts and dwell time per assignment, including assignments with no views."""
    timeline = session_timeline(filter_valid_events(events, *PAGE_KINDS), "kind", "arg")
    duration = F.col("until") - F.col("ts")
    states = page_states(timeline, courses, until=following(F.col("ts"))).select(
        *timeline.group,
        *timeline.order,
        F.struct("course_pos", F.col("shown_pos").alias("assignment_pos")).alias(
            "shown"
        ),
        F.when(
            duration <= interval_literal(IDLE_LIMIT), interval_to_micros(duration)
        ).alias("dwell"),
    )
    view_metrics = (
        timeline.scan(timeline.pin(states), before=previous(F.col("shown")))
        .filter(F.col("shown.assignment_pos").isNotNull())
        .groupBy("shown.course_pos", "shown.assignment_pos")
        .agg(
            F.count_if(~F.col("shown").eqNullSafe(F.col("before"))).alias("n_views"),
            F.countDistinct("session_id").alias("n_sessions"),
            F.sum("dwell").alias("dwell_micros"),
        )
    )
    all_assignments = flatten.assignments(courses, "id").select(*ASSIGNMENT_KEY)
    return all_assignments.join(view_metrics, ASSIGNMENT_KEY, "left").fillna(0)


def copied_commands(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Count copy events per command, only for commands listed by the displayed assignment."""
    timeline = session_timeline(
        filter_valid_events(events, *PAGE_KINDS, COPY_COMMAND),
        "kind",
        _arg_for_kinds(*PAGE_KINDS),
        _arg_for_kinds(COPY_COMMAND).alias("command"),
    )
    return (
        page_states(timeline, courses, "command")
        .filter("command != ''")
        .groupBy("course_pos", F.col("shown_pos").alias("assignment_pos"), "command")
        .agg(
            F.count("*").alias("n_copies"),
            F.countDistinct("session_id").alias("n_sessions"),
        )
        .join(flatten.commands(courses), [*ASSIGNMENT_KEY, "command"], "left_semi")
    )
