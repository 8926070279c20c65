"""Group courses into connected components based on shared attachments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators import flatten
from coursemill.plans.components import connected_components
from coursemill.plans.joins import skew_safe_join


def course_families(courses: DataFrame) -> DataFrame:
    """Return each course's family: its connected component over shared attachment paths.

    Courses that share a path are linked only to the first of them. This gives the same components
    as linking every pair, with at most one edge per attachment.
    """
    course_paths = (
        flatten.attachments(courses).filter("path != ''").select("path", "course_pos")
    )
    shared_paths = (
        course_paths.groupBy("path")
        .agg(F.min("course_pos").alias("target"), F.max("course_pos").alias("last"))
        .filter("target != last")
    )
    edges = skew_safe_join(
        course_paths, shared_paths, "path", "inner"
    ).withColumnRenamed("course_pos", "source")
    members = connected_components(edges).toDF("course_pos", "component")
    families = members.groupBy("component").agg(
        F.min("course_pos").alias("family_pos"), F.count("*").alias("family_size")
    )
    return courses.join(
        skew_safe_join(members, families, "component"), "course_pos", "left"
    ).select(
        "course_pos",
        F.coalesce("family_pos", "course_pos").alias("family_pos"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )
