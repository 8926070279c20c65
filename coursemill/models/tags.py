"""Tag suggestions for assignments, based on the words in their title and summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import normalize_tags, words
from coursemill.models.rules import mine_association_rules
from coursemill.operators import flatten
from coursemill.operators.flatten import ASSIGNMENT_KEY
from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.plans.ranking import top_per_group
from coursemill.sources.folders import materialize

# Every fifth course is held out for evaluation.
HOLDOUT_MODULUS = 5


def suggest_tags(
    courses: DataFrame, limit: int = 3, smoothing: float = 3.0
) -> DataFrame:
    """Return the `limit` most likely tags from the training set for each assignment.

    A tag's score is the confidence of its most predictive word, so one strong predictor outweighs
    many weak ones. The most frequent tags fill any remaining slots, with negative scores.
    """
    assignments = materialize(
        flatten.assignments(courses, "title", "summary", "tags").select(
            *ASSIGNMENT_KEY,
            words("title", "summary").alias("words"),
            normalize_tags("tags").alias("tags")
        )
    )
    held_out = F.col("course_pos") % HOLDOUT_MODULUS == 0
    training = assignments.filter(~held_out & (F.size("tags") > 0))
    antecedents = training.select(F.explode("words").alias("cue"), "tags")
    rules = mine_association_rules(
        antecedents.withColumn("item", F.explode("tags")), antecedents, smoothing
    )
    top_rules = top_per_group(rules, ["cue"], [F.desc("strength"), "item"], limit)
    predicted = skew_safe_join(
        assignments.withColumn("cue", F.explode("words")), top_rules, "cue", "inner"
    ).select(*ASSIGNMENT_KEY, F.col("item").alias("tag"), "strength")

    tag_counts = training.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    fallback = F.struct("tag", (-1 / F.col("count")).alias("strength"))
    top_tags = (
        tag_counts.orderBy(F.desc("count"), "tag")
        .limit(limit)
        .agg(F.collect_list(fallback))
    )
    fallbacks = assignments.withColumn("common", top_tags.scalar()).select(
        *ASSIGNMENT_KEY, F.inline("common")
    )
    score = F.max("strength").alias("score")
    scores = (
        union_by_name(predicted, fallbacks).groupBy(*ASSIGNMENT_KEY, "tag").agg(score)
    )
    return top_per_group(
        scores, ASSIGNMENT_KEY, [F.desc("score"), "tag"], limit
    ).select(*ASSIGNMENT_KEY, "rank", held_out.alias("held_out"), "tag", "score")
