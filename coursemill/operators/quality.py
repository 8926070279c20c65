"""Data quality checks for catalog content that would break the page or render incorrectly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions import markup
from coursemill.operators import flatten
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.plans.joins import skew_safe_join, union_by_name

VALID_ACCENT = r"\A(?:#?(?:[0-9a-fA-F]{3}){1,2})?\z"


def _explode_violations(**rules: Column) -> Column:
    """Emit one `rule` row for each violation condition that is true."""
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return F.explode(F.array_compact(violations)).alias("rule")


def _find_shadowed_duplicates(
    df: DataFrame, key_cols: list[str], position_col: str
) -> DataFrame:
    """Find rows that a lookup can never return because an earlier row has the same key."""
    keyed_rows = df.dropna(subset=key_cols)
    duplicate_keys = (
        keyed_rows.groupBy(*key_cols)
        .agg(F.min(position_col).alias("first_pos"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        skew_safe_join(keyed_rows, duplicate_keys, key_cols, "inner")
        .filter(F.col(position_col) > F.col("first_pos"))
        .withColumn("rule", F.lit("shadowed_id"))
    )


def validate_catalog(courses: DataFrame) -> DataFrame:
    """Return one row per rule violation. `assignment_pos` is null for course-level violations."""
    course_violations = _explode_violations(
        missing_id=F.isnull("id"),
        missing_code=F.isnull("code"),
        missing_name=F.isnull("name"),
        missing_summary=F.isnull("summary"),
        missing_assignments=F.isnull("assignments.id"),
        bad_accent=~F.col("accent").rlike(VALID_ACCENT),
    )
    assignment_violations = _explode_violations(
        missing_id=F.isnull("assignment_id"),
        missing_title=F.isnull("title"),
        missing_preview_path=F.col("preview").isNotNull() & F.isnull("preview.path"),
        missing_file_path=F.exists("files.path", lambda path: path.isNull()),
    )
    assignments = flatten.assignments(courses, "id", "title", "preview", "files")
    assignment_ids = flatten.assignments(courses, "id")
    return union_by_name(
        courses.select("course_pos", course_violations),
        assignments.select(*ASSIGNMENT_KEY, assignment_violations),
        _find_shadowed_duplicates(
            courses.select("course_pos", "id"), ["id"], "course_pos"
        ),
        _find_shadowed_duplicates(
            assignment_ids, ["course_pos", "assignment_id"], "assignment_pos"
        ),
    ).select(*ASSIGNMENT_KEY, "rule")


def markup_audit(courses: DataFrame) -> DataFrame:
    """Find HTML tags and entities in values that cards and menus render unescaped."""

    def unpivot_fields(
        df: DataFrame, key_cols: list[str], prefix: str, *fields: str
    ) -> DataFrame:
        prefixed_cols = [F.col(field).alias(f"{prefix}_{field}") for field in fields]
        return df.select(*key_cols, *prefixed_cols).unpivot(
            key_cols, None, "field", "value"
        )

    assignments = flatten.assignments(courses, "title", "summary")
    rendered_values = union_by_name(
        unpivot_fields(courses, ["course_pos"], "course", "code", "name", "summary"),
        unpivot_fields(assignments, ASSIGNMENT_KEY, "assignment", "title", "summary"),
    )
    value = F.col("value")
    return rendered_values.select(
        *ASSIGNMENT_KEY,
        "field",
        markup.has_tag(value).alias("has_tag"),
        markup.has_entity(value).alias("has_entity"),
        markup.escape_text(value).alias("escaped"),
    ).filter("has_tag OR has_entity")
