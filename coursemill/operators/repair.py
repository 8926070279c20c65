"""Repair mismatched file paths (Unicode form or case) and `cd` targets (Unicode form only)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.lists import array_or_empty
from coursemill.operators import flatten
from coursemill.operators.files import link_audit, run_folders
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.plans.joins import union_by_name
from coursemill.sources.folders import Scratch
from coursemill.sources.in_place import publish_in_place

COMMAND = "command"

# Matches a `cd` command up to its target, including spaces and the opening quote if it is closed.
_CD_PREFIX_PATTERN = r'(?s)\Acd ++(?:"(?=.*" *\z))?'


def plan_repairs(courses: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per mismatch found by the audits, with its `old_value` and `new_value`."""
    links = link_audit(courses, files).filter(F.isnotnull("suggestion"))
    prefix = F.regexp_extract("command", _CD_PREFIX_PATTERN, 0)
    suffix = F.substr("command", F.length(prefix) + F.length("target") + 1)
    commands = run_folders(courses, files).filter("status = 'form_mismatch'")
    return union_by_name(
        links.select(
            *ASSIGNMENT_KEY,
            "source",
            "file_pos",
            F.col("path").alias("old_value"),
            F.col("suggestion").alias("new_value"),
        ),
        commands.select(
            *ASSIGNMENT_KEY,
            F.lit(COMMAND).alias("source"),
            "group_pos",
            "command_pos",
            F.col("command").alias("old_value"),
            F.concat(prefix, "nearest", suffix).alias("new_value"),
        ),
    )


def apply_changes(courses: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to the nested catalog, preserving nulls, order and all other values."""
    is_command = F.col("source") == COMMAND

    def build_replacement_map(condition: Column) -> Column:
        return F.map_from_entries(
            F.collect_set(F.when(condition, F.struct("old_value", "new_value")))
        )

    def repair_path(file_ref: Column) -> Column:
        return file_ref.withField(
            "path", F.coalesce(F.col("new_paths")[file_ref["path"]], file_ref["path"])
        )

    def repair_run_group(group: Column) -> Column:
        commands = F.transform(
            group["commands"], lambda c: F.coalesce(F.col("new_commands")[c], c)
        )
        return group.withField("commands", commands)

    def repair_assignment(assignment: Column) -> Column:
        return (
            assignment.withField("preview", repair_path(assignment["preview"]))
            .withField("run", F.transform(assignment["run"], repair_run_group))
            .withField("files", F.transform(assignment["files"], repair_path))
        )

    replacements = changes.groupBy("course_pos").agg(
        build_replacement_map(~is_command).alias("new_paths"),
        build_replacement_map(is_command).alias("new_commands"),
    )
    return (
        courses.join(replacements, "course_pos", "left")
        .withColumn("assignments", F.transform("assignments", repair_assignment))
        .select(courses.columns)
    )


def repair_catalog(courses: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Publish the repaired `courses` and the `changes` log, and return a summary per assignment."""
    with Scratch(courses.sparkSession, "repair") as scratch:
        changes = scratch.keep(plan_repairs(courses, files))
        repaired = apply_changes(courses, changes)
        tables = publish_in_place(root, {"courses": repaired, "changes": changes})
    count_exprs = {
        "n_paths_fixed": F.count_if(F.col("source") != COMMAND),
        "n_commands_fixed": F.count_if(F.col("source") == COMMAND),
    }
    repair_counts = (
        tables["changes"]
        .groupBy(*ASSIGNMENT_KEY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    summary = flatten.assignments(tables["courses"], "preview", "run", "files").select(
        *ASSIGNMENT_KEY,
        array_or_empty("files.path").alias("file_paths"),
        F.col("preview.path").alias("preview_path"),
        F.flatten(F.array_compact(array_or_empty("run.commands"))).alias("commands"),
    )
    return summary.join(repair_counts, ASSIGNMENT_KEY, "left").fillna(
        0, list(count_exprs)
    )
