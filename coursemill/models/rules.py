"""Association rules, mined and applied with joins and counts.

Every observed pair of antecedent (`cue`) and consequent (`item`) is a rule. An item's score is the
highest confidence of any rule that predicts it. The top k items for a set of antecedents are
therefore contained in the union of each antecedent's top k, so a model can read only those rules
and still produce the exact ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.plans.joins import skew_safe_join


def mine_association_rules(
    cooccurrences: DataFrame, occurrences: DataFrame, smoothing: float
) -> DataFrame:
    """Return rules as `cue`, `item` and `strength`, a confidence between 0 and 1.

    `cooccurrences` has one row per co-occurrence of an antecedent and an item, and `occurrences`
    has one row per occurrence of the antecedent. `smoothing` is a pseudocount added to the
    denominator, which penalizes rules with low support.
    """
    antecedent_counts = occurrences.groupBy("cue").agg(F.count("*").alias("n_seen"))
    confidence = (F.col("count") / (F.col("n_seen") + smoothing)).alias("strength")
    pair_counts = cooccurrences.groupBy("cue", "item").count()
    return skew_safe_join(pair_counts, antecedent_counts, "cue", "inner").select(
        "cue", "item", confidence
    )
