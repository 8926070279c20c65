"""Load committed course edits and merge them into the catalog.

An edit upserts or deletes the whole course at a position. For each position, the accepted edit with
the greatest (`committed_at`, `edit_id`) takes precedence, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.lists import array_length
from coursemill.operators.courses import assignment_count
from coursemill.plans.joins import union_by_name
from coursemill.plans.ranking import top_per_group
from coursemill.sources.documents import with_parsed_json
from coursemill.sources.folders import Scratch
from coursemill.sources.schemas import COURSE_DOCUMENT, COURSES
from coursemill.sources.versions import VersionStore, publish_tables

UPSERT = "upsert"
DELETE = "delete"

EDIT_ORDER = ["committed_at", "edit_id"]

# The site cannot render a course that is missing any of these fields.
REQUIRED_FIELDS = ("id", "code", "name", "summary", "assignments")


def parse_edits(edits: DataFrame) -> DataFrame:
    """Parse and validate edits, setting `status`, `course` for upserts and `body` if rejected."""
    body, course = F.col("body"), F.col("course")
    has_required_fields = F.least(
        *(course[field].isNotNull() for field in REQUIRED_FIELDS)
    )
    status = (
        F.when(F.col("op") == DELETE, DELETE)
        .when(~F.col("op").eqNullSafe(UPSERT), "bad_op")
        .when(course.isNull(), "malformed")
        .when(has_required_fields, UPSERT)
        .otherwise("incomplete")
    )
    return (
        with_parsed_json(edits, body, COURSE_DOCUMENT, "course")
        .withColumn("status", status)
        .select(
            "edit_id",
            "committed_at",
            "course_pos",
            "op",
            "status",
            F.when(F.col("status") == UPSERT, course).alias("course"),
            F.when(~_is_accepted(), body).alias("body"),
        )
    )


def _is_accepted() -> Column:
    return F.col("status").isin(UPSERT, DELETE)


def accepted_versions(parsed_edits: DataFrame) -> DataFrame:
    """Return accepted edits as course rows with `committed_at`, `edit_id` and `is_deleted`."""
    is_deleted = (F.col("status") == DELETE).alias("is_deleted")
    return parsed_edits.filter(_is_accepted()).select(
        "course_pos", "course.*", *EDIT_ORDER, is_deleted
    )


def rejected_edits(parsed_edits: DataFrame) -> DataFrame:
    """Return deduplicated rejected edits with their raw `body` and the reason in `status`."""
    return parsed_edits.filter(~_is_accepted()).drop("course").distinct()


def baseline_versions(courses: DataFrame) -> DataFrame:
    """Convert courses to the `accepted_versions` schema. Null timestamps sort before any edit."""
    return courses.select(
        *COURSES.fieldNames(),
        F.lit(None).cast("timestamp_ntz").alias("committed_at"),
        F.lit(None).cast("bigint").alias("edit_id"),
        F.lit(False).alias("is_deleted"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each course position, which may be a tombstone."""
    return top_per_group(
        versions, ["course_pos"], list(map(F.desc, EDIT_ORDER)), 1
    ).drop("rank")


def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new versions into a table with one version per position.

    Deletes are kept as tombstones so that an older, late-arriving edit cannot restore the course.
    Only the versions of edited courses are sorted.
    """
    edited_keys = incoming.select("course_pos").distinct()
    candidates = union_by_name(
        existing.join(edited_keys, "course_pos", "left_semi"), incoming
    )
    return union_by_name(
        existing.join(edited_keys, "course_pos", "left_anti"),
        get_latest_versions(candidates),
    )


def live_courses(versions: DataFrame) -> DataFrame:
    """Return the non-deleted courses and their `edit_id` from a table of latest versions."""
    return versions.filter(~F.col("is_deleted")).select(
        *COURSES.fieldNames(), "edit_id"
    )


def load_edits(edits: DataFrame, root: str) -> DataFrame:
    """Publish accepted edits as a typed table, quarantine the rest and return a report on both."""
    with Scratch(edits.sparkSession, "edits") as scratch:
        parsed_edits = scratch.keep(parse_edits(edits.distinct()))
        tables = publish_tables(
            root,
            accepted=accepted_versions(parsed_edits),
            quarantine=rejected_edits(parsed_edits),
        )
    is_upsert = ~F.col("is_deleted")
    n_files = array_length(F.flatten(F.array_compact("assignments.files")))
    accepted = tables["accepted"].select(
        "edit_id",
        F.when(is_upsert, UPSERT).otherwise(DELETE).alias("status"),
        F.col("id").alias("course_id"),
        "code",
        "name",
        F.when(is_upsert, assignment_count()).alias("n_assignments"),
        F.when(is_upsert, n_files).alias("n_files"),
    )
    return union_by_name(accepted, tables["quarantine"].select("edit_id", "status"))


def merge_catalog(courses: DataFrame, edits: DataFrame, root: str) -> DataFrame:
    """Merge edits into the catalog stored at `root` and return the published courses.

    The first run starts from `courses`; later runs continue from the stored catalog.
    """
    spark = courses.sparkSession
    store = VersionStore(spark, root)
    existing = store.read("catalog") if store.latest() else baseline_versions(courses)
    with Scratch(spark, "edits") as scratch:
        parsed_edits = scratch.keep(parse_edits(edits))
        tables = publish_tables(
            root,
            catalog=merge_versions(existing, accepted_versions(parsed_edits)),
            quarantine=rejected_edits(parsed_edits),
        )
    return live_courses(tables["catalog"])
