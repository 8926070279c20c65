"""Views for the assignment detail panel: text, attachments, commands and the preview."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions import labels, paths
from coursemill.functions.lists import array_length, array_or_empty
from coursemill.functions.text import decode_text, or_default
from coursemill.operators import flatten
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.plans.joins import skew_safe_join, union_by_name

PREVIEW_COLUMNS = ["preview_type", "preview_label", "preview_link"]


def run_label(label: Column) -> Column:
    """Return a run group's label, falling back to the default."""
    return or_default(label, labels.DEFAULT_RUN_LABEL)


def _panel_text_columns() -> list[Column]:
    coalesced_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("date", "summary")
    ]
    return [F.col("title"), *coalesced_cols]


def assignment_detail(courses: DataFrame) -> DataFrame:
    """Return each assignment's text fields and flags for which panel sections have content."""
    fields = ("title", "date", "summary", "preview", "run", "files")
    return flatten.assignments(courses, *fields).select(
        *ASSIGNMENT_KEY,
        *_panel_text_columns(),
        (array_length("files") > 0).alias("has_files"),
        (array_length("run") > 0).alias("has_run"),
        paths.preview_type("preview.path").isNotNull().alias("has_preview"),
    )


def assignment_files(courses: DataFrame) -> DataFrame:
    """Return each attachment with its link, or a placeholder row if an assignment has none."""
    return (
        flatten.assignments(courses, "files")
        .select(*ASSIGNMENT_KEY, F.posexplode_outer("files").alias("file_pos", "file"))
        .select(
            *ASSIGNMENT_KEY,
            "file_pos",
            F.col("file_pos").isNotNull().alias("has_file"),
            "file.label",
            "file.path",
            paths.encode_link("file.path").alias("link"),
        )
    )


def run_commands(courses: DataFrame) -> DataFrame:
    """Return each command with its group's label. An empty group still produces one row."""
    return (
        flatten.run_groups(courses)
        .withColumn("label", run_label(F.col("label")))
        .select("*", F.posexplode_outer("commands").alias("command_pos", "command"))
        .select(*ASSIGNMENT_KEY, "group_pos", "command_pos", "label", "command")
    )


def with_preview(assignments: DataFrame) -> DataFrame:
    """Add the preview's type, label and link, all null if no preview is shown."""
    path = F.col("preview.path")
    has_preview = F.col("preview_type").isNotNull()
    return assignments.withColumn("preview_type", paths.preview_type(path)).withColumns(
        {
            "preview_label": F.when(
                has_preview, or_default(F.col("preview.label"), path)
            ),
            "preview_link": F.when(has_preview, paths.encode_link(path)),
        }
    )


def with_loaded_preview(assignments: DataFrame, files: DataFrame) -> DataFrame:
    """Add the preview columns, `preview_status` and, for code previews, `preview_text`."""
    # Filter first so that only files supported by the code viewer are decoded and shuffled.
    decoded_files = files.filter(paths.preview_type("path") == paths.CODE).select(
        F.col("path").alias("_path"),
        decode_text(F.col("content")).alias("preview_text"),
    )
    status = (
        F.when(F.col("preview_type").isNull(), "hidden")
        .when(F.col("preview_type") == paths.IFRAME, "not_loaded")
        .when(F.col("preview_text").isNull(), "load_failed")
        .otherwise("ok")
    )
    previews = with_preview(assignments)
    is_code = F.col("preview_type").eqNullSafe(paths.CODE)
    code_previews = previews.filter(is_code).withColumn("_path", F.col("preview.path"))
    loaded = skew_safe_join(code_previews, decoded_files, "_path").drop("_path")
    return union_by_name(loaded, previews.filter(~is_code)).withColumn(
        "preview_status", status
    )


def preview_resolve(courses: DataFrame) -> DataFrame:
    """Return each assignment's preview visibility, type, label and link."""
    return with_preview(flatten.assignments(courses, "preview")).select(
        *ASSIGNMENT_KEY,
        F.col("preview_type").isNotNull().alias("is_shown"),
        *PREVIEW_COLUMNS,
    )


def preview_content(courses: DataFrame, files: DataFrame) -> DataFrame:
    """Return each visible preview with its load status and, if available, its file's text."""
    visible_previews = flatten.assignments(courses, "preview").filter(
        paths.preview_type("preview.path").isNotNull()
    )
    return with_loaded_preview(visible_previews, files).select(
        *ASSIGNMENT_KEY,
        "preview.path",
        "preview_type",
        F.col("preview_status").alias("status"),
        F.col("preview_text").alias("text"),
    )


def assignment_pages(courses: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per assignment with all of its detail panel fields."""
    return with_loaded_preview(flatten.assignments(courses), files).select(
        *ASSIGNMENT_KEY,
        *_panel_text_columns(),
        array_or_empty("tags").alias("tags"),
        F.transform(array_or_empty("files.path"), paths.encode_link).alias(
            "file_links"
        ),
        F.transform(array_or_empty("run.label"), run_label).alias("run_labels"),
        F.flatten(F.array_compact(array_or_empty("run.commands"))).alias("commands"),
        *PREVIEW_COLUMNS,
        "preview_status",
        "preview_text",
    )
