"""Session-based next-course recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.models.rules import mine_association_rules
from coursemill.operators.courses import resolve_course
from coursemill.operators.events import filter_valid_events, session_timeline
from coursemill.operators.traffic import course_clicks
from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.plans.ranking import number_rows, top_per_group
from coursemill.plans.timeline import following, previous, running_count
from coursemill.sources.folders import Scratch

# Sessions with at least this many courses have their last course held out from training.
MIN_COURSES_TO_HOLD_OUT = 3

# Multiply the scan depth by this factor when a rule list has yielded too few unseen courses.
DEPTH_GROWTH_FACTOR = 4


def course_sequences(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each session's distinct courses by first click, with `step`, `before`, `held_out`."""
    timeline = session_timeline(filter_valid_events(course_clicks(events)), "course_id")
    click = F.struct(*timeline.order, *timeline.group[1:])
    first_clicks = (
        resolve_course(timeline.rows, courses)
        .filter("found")
        .groupBy("session_id", "course_pos")
        .agg(F.min(click).alias("first"))
        .select("session_id", "course_pos", "first.*")
    )
    course = F.col("course_pos")
    held_out = F.isnull("after") & (F.col("step") >= MIN_COURSES_TO_HOLD_OUT)
    return timeline.scan(
        first_clicks,
        step=running_count(),
        before=previous(course),
        after=following(course),
    ).select("session_id", "course_pos", "step", "before", held_out.alias("held_out"))


def _popular_candidates(
    history: DataFrame, courses: DataFrame, limit: int
) -> DataFrame:
    """Return the n + `limit` most popular courses, ranked by `place`, for a session with n courses.

    At least `limit` of them are unseen in the session. Each history row adds one rank, so no row
    holds an array that grows with the session.
    """
    session_counts = history.groupBy("course_pos").count()
    negated_count = (-F.coalesce("count", F.lit(0))).alias("obscurity")
    popularity = courses.join(session_counts, "course_pos", "left").select(
        "course_pos", negated_count
    )
    ranked_courses = number_rows(popularity, ["obscurity", "course_pos"], "place")
    step = F.col("step")
    ranks = F.sequence(F.when(step == 1, step).otherwise(step + limit), step + limit)
    requested_ranks = history.select("session_id", F.explode(ranks).alias("place"))
    return skew_safe_join(requested_ranks, ranked_courses, "place", "inner").select(
        "session_id", "course_pos", "place"
    )


def _ranked(rules: DataFrame) -> DataFrame:
    """Add each rule's rank within its `cue` as `place`. A group may be as large as the catalog."""
    order = ["cue", "weakness", "item"]
    numbered = number_rows(
        rules.withColumn("weakness", -F.col("strength")), order, "place"
    )
    offsets = numbered.groupBy("cue").agg((F.min("place") - 1).alias("before"))
    rank = (F.col("place") - F.col("before")).alias("place")
    return skew_safe_join(numbered, offsets, "cue").select(
        "cue", rank, "item", "strength"
    )


def _rule_candidates(
    history: DataFrame, rules: DataFrame, limit: int, scratch: Scratch
) -> DataFrame:
    """Scan the rules of each session's courses, strongest first, for `limit` unseen courses each."""
    seen = history.select(
        "session_id", F.col("course_pos").alias("item"), F.lit(0).alias("is_new")
    )
    pending = history.select(
        "session_id", F.col("course_pos").alias("cue"), F.lit(0).alias("n_new")
    )
    results, depth = [], 0
    while not results or not pending.isEmpty():
        next_depth = DEPTH_GROWTH_FACTOR * depth or 2 * limit
        requested_ranks = pending.withColumn(
            "place", F.explode(F.sequence(F.lit(depth + 1), F.lit(next_depth)))
        )
        matched_rules = skew_safe_join(
            requested_ranks, rules, ["cue", "place"], "inner"
        )
        flagged = matched_rules.join(seen, ["session_id", "item"], "left").fillna(
            1, "is_new"
        )
        results.append(scratch.keep(flagged))
        pending = (
            results[-1]
            .groupBy("session_id", "cue")
            .agg(
                (F.max("n_new") + F.sum("is_new")).alias("n_new"),
                F.max("place").alias("place"),
            )
            .filter((F.col("n_new") < limit) & (F.col("place") == next_depth))
        )
        depth = next_depth
    unseen = union_by_name(*results).filter("is_new = 1")
    return unseen.select("session_id", F.col("item").alias("course_pos"), "strength")


def recommend_courses(
    events: DataFrame, courses: DataFrame, limit: int = 5, smoothing: float = 2.0
) -> DataFrame:
    """Return the `limit` unseen courses that each session is most likely to open.

    Association rules link each course to those opened immediately before or after it, and a
    candidate is scored by its strongest rule. Popular courses fill any remaining slots, with
    negative scores.
    """
    scratch = Scratch(events.sparkSession, "recommendations")
    history = scratch.keep(course_sequences(events, courses).filter("NOT held_out"))
    symmetric_pairs = F.stack(F.lit(2), "before", "course_pos", "course_pos", "before")
    neighbours = history.filter(F.col("before").isNotNull()).select(
        symmetric_pairs.alias("cue", "item")
    )
    rules = scratch.keep(
        _ranked(mine_association_rules(neighbours, neighbours, smoothing))
    )
    fallbacks = (
        _popular_candidates(history, courses, limit)
        .join(history, ["session_id", "course_pos"], "left_anti")
        .select("session_id", "course_pos", (-F.col("place")).alias("strength"))
    )
    scores = (
        union_by_name(_rule_candidates(history, rules, limit, scratch), fallbacks)
        .groupBy("session_id", "course_pos")
        .agg(F.max("strength").alias("score"))
    )
    history_sizes = history.groupBy("session_id").agg(F.count("*").alias("n_known"))
    return (
        top_per_group(scores, ["session_id"], [F.desc("score"), "course_pos"], limit)
        .join(history_sizes, "session_id")
        .select("session_id", "rank", "n_known", "course_pos", "score")
    )
