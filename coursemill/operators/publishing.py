"""Publish the nested catalog as flat tables for downstream jobs and SQL users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators import flatten
from coursemill.plans.joins import union_by_name

# Maps each published child table to the column that reports its row count.
COUNT_COLUMNS = {
    "assignments": "n_assignments",
    "assignment_tags": "n_tags",
    "attachments": "n_files",
    "run_groups": "n_run_groups",
    "commands": "n_commands",
}
TABLE_NAMES = ("courses", *COUNT_COLUMNS)


def flat_tables(courses: DataFrame) -> dict[str, DataFrame]:
    """Return the six tables to publish, keyed by name."""
    return {
        "courses": courses.drop("assignments"),
        "assignments": flatten.assignments(
            courses, "id", "title", "date", "summary", "preview"
        ),
        "assignment_tags": flatten.tags(courses),
        "attachments": flatten.attachments(courses),
        "run_groups": flatten.run_groups(courses).drop("commands"),
        "commands": flatten.commands(courses),
    }


def published_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows per course in each published child table."""
    child_rows = union_by_name(
        *(
            tables[name].select("course_pos", F.lit(name).alias("table"))
            for name in COUNT_COLUMNS
        )
    )
    counts = child_rows.groupBy("course_pos").agg(
        *(
            F.count_if(F.col("table") == name).alias(count_col)
            for name, count_col in COUNT_COLUMNS.items()
        )
    )
    return (
        tables["courses"]
        .select("course_pos", F.col("id").alias("course_id"))
        .join(counts, "course_pos", "left")
        .fillna(0, list(COUNT_COLUMNS.values()))
    )
