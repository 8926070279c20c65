"""Usage counts for tags and attachment types across the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.paths import preview_type
from coursemill.functions.text import normalize_term, normalize_tags
from coursemill.operators import flatten
from coursemill.plans.joins import skew_safe_join


def tag_facets(courses: DataFrame) -> DataFrame:
    """Return each normalized tag's assignment and course counts and its most frequent spelling."""
    tag_counts = (
        flatten.assignments(courses, "tags")
        .select("course_pos", F.explode(normalize_tags("tags")).alias("tag"))
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_assignments"),
            F.countDistinct("course_pos").alias("n_courses"),
        )
    )
    spellings = (
        flatten.assignments(courses, "tags")
        .select(F.explode("tags").alias("spelling"))
        .groupBy("spelling")
        .count()
        .groupBy(normalize_term("spelling").alias("tag"))
        .agg(
            F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias("label"),
            F.count("*").alias("n_spellings"),
        )
    )
    return tag_counts.join(spellings, "tag").select(
        "tag", "label", "n_assignments", "n_courses", "n_spellings"
    )


def tag_pairs(courses: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of tags on the same assignment.

    Assignments are pre-aggregated by tag list, so each distinct list is exploded once, and only
    into pairs that appear in the result. This avoids a self-join on assignments.
    """
    tag_lists = (
        flatten.assignments(courses, "tags")
        .groupBy(normalize_tags("tags").alias("tags"))
        .agg(F.count("*").alias("n"))
    )
    n_tagged = tag_lists.agg(F.sum(F.when(F.size("tags") > 0, F.col("n")))).scalar()
    tag_counts = (
        tag_lists.select(F.explode("tags").alias("tag"), "n").groupBy("tag").sum("n")
    )
    remaining_tags = F.slice("tags", F.col("index") + 2, F.size("tags"))
    pairs = (
        tag_lists.select("tags", "n", F.posexplode("tags").alias("index", "tag_a"))
        .select("tag_a", F.explode(remaining_tags).alias("tag_b"), "n")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n").alias("n_both"))
    )
    pairs = skew_safe_join(pairs, tag_counts.toDF("tag_a", "n_a"), "tag_a")
    pairs = skew_safe_join(pairs, tag_counts.toDF("tag_b", "n_b"), "tag_b")
    count_product = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.withColumn(
        "lift", F.col("n_both").cast("double") * n_tagged / count_product
    )


def attachment_type_rollup(courses: DataFrame) -> DataFrame:
    """Count attachments by course code and viewer, with subtotals and a grand total."""
    grouping_levels = F.lit(["code_viewer", "code", "viewer", "all"])
    return (
        flatten.attachments(courses, keep=["code"])
        .withColumn("viewer", F.coalesce(preview_type("path"), F.lit("none")))
        .cube("code", "viewer")
        .agg(
            grouping_levels[F.grouping_id().cast("int")].alias("level"),
            F.count("*").alias("n_files"),
            F.countDistinct("path").alias("n_paths"),
            F.countDistinct("course_pos").alias("n_courses"),
        )
        .select("level", "code", "viewer", "n_files", "n_paths", "n_courses")
    )
