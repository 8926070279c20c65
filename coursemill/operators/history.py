"""Version history, diffs and impact analysis for catalog edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.operators import flatten
from coursemill.operators.courses import assignment_count, first_course_position
from coursemill.operators.edits import (
    DELETE,
    EDIT_ORDER,
    accepted_versions,
    live_courses,
    get_latest_versions,
    parse_edits,
    baseline_versions,
)
from coursemill.operators.events import SELECT_COURSE, is_kind
from coursemill.operators.serving import serve_requests
from coursemill.plans.intervals import min_active_value, value_as_of
from coursemill.plans.joins import union_by_name
from coursemill.plans.timeline import Timeline, following, running_count
from coursemill.sources.folders import materialize

COMPARED_FIELDS = ("title", "date", "summary", "tags", "preview", "run", "files")

FALLBACK_KEY = "first course"


def _latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest version of each edited position, materialised to parse bodies only once."""
    return materialize(get_latest_versions(accepted_versions(parse_edits(edits))))


def course_history(courses: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every version of each course position with its validity interval (SCD Type 2)."""

    def summarize_versions(versions: DataFrame) -> DataFrame:
        return versions.select(
            "course_pos",
            *EDIT_ORDER,
            "is_deleted",
            F.col("id").alias("course_id"),
            "name",
            assignment_count().alias("n_assignments"),
        )

    edited_versions = materialize(
        summarize_versions(accepted_versions(parse_edits(edits)))
    )
    versions = union_by_name(
        summarize_versions(baseline_versions(courses)), edited_versions
    )
    timeline = Timeline(versions, "course_pos", EDIT_ORDER)
    is_live = ~F.col("is_deleted")
    intervals = timeline.scan(
        timeline.distinct(),
        version=running_count(is_live),
        valid_to=following(F.col("committed_at")),
    )
    return intervals.filter(is_live).select(
        "course_pos",
        F.col("version").cast("int"),
        "edit_id",
        F.col("committed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "course_id",
        "name",
        "n_assignments",
    )


def catalog_diff(courses: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the assignments that the edits added, removed, changed or moved.

    Assignments are keyed by course position and id. For duplicate ids, the first occurrence is used.
    """

    def deduplicate_assignments(catalog: DataFrame, alias: str) -> DataFrame:
        entry = F.struct("assignment_pos", *COMPARED_FIELDS)
        return (
            flatten.assignments(catalog)
            .filter(F.col("assignment_id").isNotNull())
            .groupBy("course_pos", "assignment_id")
            .agg(F.min_by(entry, "assignment_pos").alias(alias))
        )

    latest_versions = _latest_edits(edits)
    before = deduplicate_assignments(
        courses.join(latest_versions, "course_pos", "left_semi"), "old"
    )
    after = deduplicate_assignments(live_courses(latest_versions), "new")
    old, new = F.col("old"), F.col("new")
    changed_fields = F.concat_ws(
        ",", *(F.when(~old[f].eqNullSafe(new[f]), f) for f in COMPARED_FIELDS)
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_fields != "", "changed")
        .when(old["assignment_pos"] != new["assignment_pos"], "moved")
    )
    return (
        before.join(after, ["course_pos", "assignment_id"], "full")
        .withColumn("change", change_type)
        .filter(F.col("change").isNotNull())
        .select(
            "course_pos",
            "assignment_id",
            "change",
            old["assignment_pos"].alias("old_pos"),
            new["assignment_pos"].alias("new_pos"),
            F.when(F.col("change") == "changed", changed_fields).alias(
                "changed_fields"
            ),
        )
    )


def edit_impact(requests: DataFrame, courses: DataFrame, edits: DataFrame) -> DataFrame:
    """Return requests whose course, status or displayed assignment would change with the edits."""
    compared_cols = ("course_pos", "status", "shown_id")

    def get_responses(catalog: DataFrame, alias: str) -> DataFrame:
        responses = serve_requests(requests, catalog)
        return responses.select("request_id", F.struct(*compared_cols).alias(alias))

    latest_versions = _latest_edits(edits)
    merged = union_by_name(
        courses.join(latest_versions, "course_pos", "left_anti"),
        live_courses(latest_versions),
    )
    sides = ("old", "new")
    output_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in compared_cols
        for side in sides
    ]
    return (
        get_responses(courses, "old")
        .join(get_responses(merged, "new"), "request_id")
        .filter(F.col("old") != F.col("new"))
        .select("request_id", *output_cols)
    )


def _id_key(id_col: str) -> Column:
    """Build a non-null lookup key from a course id. It never collides with `FALLBACK_KEY`."""
    return F.coalesce(F.concat(F.lit("id "), id_col), F.lit("no id"))


def _lookup_intervals(courses: DataFrame, edits: DataFrame) -> DataFrame:
    """Key each version's validity interval by id, and by `FALLBACK_KEY` if it could be first."""
    # A position can never be first if an earlier baseline course is never deleted.
    deleted = edits.filter(F.col("op") == DELETE).select("course_pos").distinct()
    first_undeleted_pos = first_course_position(
        courses.join(deleted, "course_pos", "left_anti")
    )
    lookup_keys = F.array(
        F.when(F.col("course_id").isNotNull(), _id_key("course_id")),
        F.when(F.col("may_be_first"), FALLBACK_KEY),
    )
    return (
        course_history(courses, edits)
        .withColumn(
            "may_be_first",
            F.coalesce(F.col("course_pos") <= first_undeleted_pos, F.lit(True)),
        )
        .select(
            F.explode(F.array_compact(lookup_keys)).alias("key"),
            F.struct("course_pos", "edit_id", "n_assignments").alias("value"),
            F.col("valid_from").alias("start"),
            F.col("valid_to").alias("end"),
        )
    )


def clicks_as_of(events: DataFrame, courses: DataFrame, edits: DataFrame) -> DataFrame:
    """Resolve each click to the course version that was active at the time of the click.

    The active version for each id and for the fallback is computed from the edits, independently
    of the clicks. Each click then needs only an as-of lookup of the latest change.
    """
    changes = materialize(
        min_active_value(materialize(_lookup_intervals(courses, edits)))
    )
    clicks = events.filter(is_kind(SELECT_COURSE) & F.col("ts").isNotNull()).select(
        _id_key("arg").alias("key"),
        F.col("ts").alias("at"),
        F.col("event_id").alias("id"),
    )
    is_matched = F.col("value").isNotNull()
    fallback_key = F.when(~is_matched, FALLBACK_KEY)
    id_results = materialize(
        value_as_of(clicks, changes).withColumn("key", fallback_key)
    )
    fallback_results = value_as_of(
        id_results.filter(~is_matched), changes.filter(F.col("key") == FALLBACK_KEY)
    )
    return union_by_name(
        id_results.filter(is_matched).withColumn("found", F.lit(True)),
        fallback_results.withColumn("found", F.lit(False)),
    ).select(F.col("id").alias("event_id"), "found", "value.*")
