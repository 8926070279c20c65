"""Flatten the nested catalog into rows.

Order is significant in the catalog, so each row includes its zero-based position and those of its
parents. Null arrays produce no rows; a null element keeps its position and has null fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.sources.schemas import ASSIGNMENT

ASSIGNMENT_KEY = ["course_pos", "assignment_pos"]


def entries(*fields: str) -> Column:
    """Project a course's assignments to `fields`, renaming `id` to `assignment_id`.

    Exploding the original array would read every nested field from Parquet.
    """
    assignments_col = F.col("assignments")
    return F.arrays_zip(
        *(assignments_col[f].alias("assignment_id" if f == "id" else f) for f in fields)
    )


def assignments(
    courses: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per assignment with `fields` (default: all) and the course columns in `keep`."""
    projected = entries(*(fields or ASSIGNMENT.fieldNames()))
    return courses.select(
        "course_pos",
        F.col("id").alias("course_id"),
        *keep,
        F.posexplode(projected).alias("assignment_pos", "entry"),
    ).select(*ASSIGNMENT_KEY, "course_id", "entry.*", *keep)


def tags(courses: DataFrame) -> DataFrame:
    """Return one row per assignment tag, without normalisation."""
    tag = F.posexplode("tags").alias("tag_pos", "tag")
    exploded = assignments(courses, "id", "tags").select(
        *ASSIGNMENT_KEY, "assignment_id", tag
    )
    return exploded.select(*ASSIGNMENT_KEY, "tag_pos", "assignment_id", "tag")


def attachments(courses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per attachment, with the course columns in `keep`."""
    return (
        assignments(courses, "files", keep=keep)
        .select(*ASSIGNMENT_KEY, *keep, F.posexplode("files").alias("file_pos", "file"))
        .select(*ASSIGNMENT_KEY, "file_pos", "file.label", "file.path", *keep)
    )


def run_groups(courses: DataFrame) -> DataFrame:
    """Return one row per run group, with its raw label and array of commands."""
    return (
        assignments(courses, "run")
        .select(*ASSIGNMENT_KEY, F.posexplode("run").alias("group_pos", "group"))
        .select(*ASSIGNMENT_KEY, "group_pos", "group.label", "group.commands")
    )


def commands(courses: DataFrame) -> DataFrame:
    """Return one row per command. Commands are treated as text and never executed."""
    command = F.posexplode("commands").alias("command_pos", "command")
    return run_groups(courses).select(*ASSIGNMENT_KEY, "group_pos", command)


def references(courses: DataFrame) -> DataFrame:
    """Return one row per file reference (attachment or preview) in the catalog."""
    preview_paths = F.when(F.col("preview").isNotNull(), F.array("preview.path"))
    paths_by_source = F.stack(
        F.lit(2), F.lit("file"), F.col("files.path"), F.lit("preview"), preview_paths
    )
    return (
        assignments(courses, "preview", "files")
        .select(*ASSIGNMENT_KEY, paths_by_source.alias("source", "paths"))
        .select(
            *ASSIGNMENT_KEY, "source", F.posexplode("paths").alias("file_pos", "path")
        )
    )
