"""Weighted PageRank, iterated until convergence.

A node's score is a uniform base score, from teleportation and dangling nodes, plus its inflow
along edges. The base score is computed once per pass of several steps, which avoids a global
aggregation in each step without changing the fixed point.

Edges are partitioned by source once. After that, only the scores are shuffled for each join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.sources.folders import Scratch, held, materialize

STEPS_PER_PASS = 8

# A node whose out-degree exceeds this is a hub. Its edges are salted into buckets of this size.
HUB_EDGES = 100_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute a `score` per `node`. Scores sum to 1, with total error at most about `tolerance`.

    `edges` has `source`, `target` and a positive `weight`, and should be materialized.
    """
    score, out_weight = F.col("score"), F.col("total")
    teleport_sum = F.sum(
        score * F.when(out_weight.isNull(), 1.0).otherwise(1 - damping)
    )
    with Scratch(nodes.sparkSession, "page-rank") as scratch:
        scores = scratch.keep(_initial_scores(nodes, edges, damping))
        n_nodes, total_mass, teleport_mass, max_degree = scores.agg(
            F.count("*"), F.sum(score), teleport_sum, F.max("degree")
        ).first()
        has_hub = (max_degree or 0) > HUB_EDGES
        key = ["source", "lane"] if has_hub else ["source"]
        stored_transitions = scratch.keep(
            _build_transitions(edges, scores, damping, has_hub)
        )

        # Each pass scales the error by at most this factor, so its delta bounds the remaining error.
        contraction_factor = damping**STEPS_PER_PASS
        with held(_repartition_by_key(stored_transitions, key)) as transitions:
            error = 1.0 if transitions.count() else 0.0
            while error > tolerance:
                scores = scratch.keep(
                    _run_pass(scores, transitions, key, teleport_mass / n_nodes)
                )
                delta_sum = F.sum(F.abs(score - F.col("before")))
                total_mass, teleport_mass, delta = scores.agg(
                    F.sum(score), teleport_sum, delta_sum
                ).first()
                error = (
                    delta / total_mass * contraction_factor / (1 - contraction_factor)
                )
        normalized = F.try_divide(score, F.lit(total_mass))
        return materialize(scores.select("source", normalized).toDF("node", "score"))


def _initial_scores(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each node as `source`, with outgoing `total` weight, `degree` and initial `score`.

    When weights are observed transition counts, incoming weight already approximates a node's rank.
    """
    incoming = edges.select(
        F.col("target").alias("source"), F.col("weight").alias("entering")
    )
    total_weight = F.coalesce(edges.agg(F.sum("weight")).scalar(), F.lit(1))
    base_score = (1 - damping) * total_weight / max(nodes.count(), 1)
    return (
        union_by_name(nodes.toDF("source"), edges, incoming)
        .groupBy("source")
        .agg(
            F.sum("weight").alias("total"),
            F.count("weight").alias("degree"),
            F.sum("entering").alias("entering"),
        )
        .withColumn("score", base_score + damping * F.coalesce("entering", F.lit(0)))
    )


def _salt_count() -> Column:
    return F.greatest(F.ceil(F.col("degree") / HUB_EDGES), F.lit(1)).alias("n_lanes")


def _build_transitions(
    edges: DataFrame, scores: DataFrame, damping: float, has_hub: bool
) -> DataFrame:
    """Return edges with a salt (`lane`), source score `share` and target salt count (`n_lanes`)."""
    transitions = skew_safe_join(edges, scores, "source").select(
        "source",
        F.pmod(F.xxhash64("target"), _salt_count()).alias("lane"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    if not has_hub:
        return transitions.withColumn("n_lanes", F.lit(1))
    hubs = scores.select(F.col("source").alias("target"), _salt_count()).filter(
        "n_lanes > 1"
    )
    return skew_safe_join(transitions, hubs, "target").fillna({"n_lanes": 1})


def _repartition_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Co-partition `df` with aggregates on `key`, so that joining them needs no shuffle."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def _run_pass(
    scores: DataFrame, transitions: DataFrame, key: list[str], base_score: float
) -> DataFrame:
    """Run `STEPS_PER_PASS` iterations and return the new scores, with the old ones in `before`."""
    score = base_score + F.coalesce("inflow", F.lit(0.0))
    inflow = scores.select("source", _salt_count(), F.col("score") - base_score)
    for _ in range(STEPS_PER_PASS):
        inflow = inflow.toDF("source", "own_lanes", "inflow")
        if "lane" in key:
            salts = F.sequence(F.lit(0), F.col("own_lanes") - 1)
            inflow = inflow.withColumn("lane", F.explode(salts))
        joined = transitions.join(inflow.hint("shuffle_hash"), key, "left")
        inflow = joined.groupBy("target").agg(
            F.max("n_lanes"), F.sum(score * F.col("share"))
        )
    inflow = inflow.toDF("source", "own_lanes", "inflow")
    return scores.join(inflow.hint("shuffle_hash"), "source", "left").select(
        "source",
        "total",
        "degree",
        score.alias("score"),
        F.col("score").alias("before"),
    )
