"""Click prediction for typed searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.attention import typed_searches
from coursemill.operators.menus import with_menu
from coursemill.plans.joins import skew_safe_join
from coursemill.sources.folders import materialize

# Every fifth session is held out for evaluation.
HOLDOUT_MODULUS = 5

# Bin edges for each feature, with the most predictive feature first.
FEATURE_BINS = {
    "n_matches": (1, 2, 3, 5, 9),
    "term_length": (2, 3, 6),
    "n_inputs": (2, 5),
}


def predict_search_clicks(
    events: DataFrame, courses: DataFrame, smoothing: float = 50.0
) -> DataFrame:
    """Predict the click probability of every typed search with a non-empty term.

    The model is a tree of click-through rates over binned features, all known when typing ends.
    Each node's rate is shrunk toward its parent's with a pseudocount of `smoothing`, so sparse and
    unseen nodes stay calibrated. Training is a single aggregation into a fixed number of groups.
    """
    nonempty_searches = materialize(typed_searches(events).filter("term != ''"))
    bins = {
        f"{name}_band": sum((F.col(name) >= edge).cast("int") for edge in edges)
        for name, edges in FEATURE_BINS.items()
    }
    searches = materialize(
        with_menu(nonempty_searches.withColumnRenamed("term", "box"), courses)
        .withColumn("term_length", F.length("term"))
        .withColumns({"held_out": F.col("session_id") % HOLDOUT_MODULUS == 0, **bins})
        .select("event_id", "held_out", "clicked", *bins)
    )
    is_training = ~F.col("held_out")
    bin_counts = searches.groupBy(*bins).agg(
        F.count_if(is_training).alias("n_searches"),
        F.count_if(is_training & F.col("clicked")).alias("n_clicks"),
    )
    # The top level uses a weak prior: a rate of 0.5 with a pseudocount of two searches.
    rate, prior_weight = F.lit(0.5), 2.0
    for depth in range(1, len(bins) + 1):
        window = Window.partitionBy(*list(bins)[:depth])
        n_clicks = F.sum("n_clicks").over(window)
        n_searches = F.sum("n_searches").over(window)
        rate = (n_clicks + prior_weight * rate) / (n_searches + prior_weight)
        prior_weight = smoothing
    model = bin_counts.select(*bins, rate.alias("p_click"))
    # Safe to broadcast: the model has one row per bin combination, regardless of data size.
    return skew_safe_join(searches, F.broadcast(model), list(bins)).drop(*bins)
