"""Multi-source shortest hop counts, using a breadth-first search that shuffles only the frontier.

The edges and each set of newly visited nodes are partitioned once and cached. Each iteration joins
the frontier to them in the JVM. Lost partitions are recomputed from materialized tables.

A long chain would need one iteration per edge, so after the first few iterations each one also adds
shortcut edges of twice the length through nodes with a low out-degree (path doubling). Shortcuts
represent real paths, and a node is revisited if a shorter path reaches it later, so they affect
only the number of iterations.
"""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.session import parallelism
from coursemill.sources.folders import Scratch, materialize

PASSES_BEFORE_SHORTCUTS = 4
MAX_SHORTCUT_BRANCHES = 4
MIN_EDGES_PER_TASK = 50_000


def hop_counts(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from the distinct `start_nodes`, with its minimum `hops`.

    `edges` has `source` and `target`. Extra columns in `start_nodes` identify independent searches.
    """
    spark = edges.sparkSession
    key_cols = start_nodes.columns
    with Scratch(spark, "hops") as scratch, ExitStack() as cleanup:
        longest_edges = scratch.keep(edges.select("source", "target").distinct())
        n_edges, length = longest_edges.count(), 1
        n_tasks = min(parallelism(spark), n_edges // MIN_EDGES_PER_TASK + 2)

        def partition_and_cache(df: DataFrame, *cols: str) -> DataFrame:
            df = df.repartition(n_tasks, *cols).sortWithinPartitions(*cols).persist()
            cleanup.callback(df.unpersist)
            df.count()
            return df

        weighted_edges = partition_and_cache(
            longest_edges.withColumn("length", F.lit(length)), "source"
        )
        frontiers = [scratch.keep(start_nodes.withColumn("hops", F.lit(0)))]
        # Only start nodes with outgoing edges need to take part in the iterations.
        source_nodes = longest_edges.select(F.col("source").alias("node")).distinct()
        frontier = scratch.keep(
            skew_safe_join(frontiers[0], source_nodes, "node", "left_semi")
        )
        visited = partition_and_cache(frontier, *key_cols)
        for iteration in count(1):
            frontier = scratch.keep(
                _relax_frontier(frontier, weighted_edges, visited, n_tasks)
            )
            if frontier.isEmpty():
                break
            frontiers.append(frontier)
            visited = visited.union(partition_and_cache(frontier, *key_cols))
            if iteration >= PASSES_BEFORE_SHORTCUTS and 2 * length <= n_edges:
                longest_edges, length = (
                    scratch.keep(_build_shortcuts(longest_edges)),
                    2 * length,
                )
                weighted_edges = weighted_edges.union(
                    partition_and_cache(
                        longest_edges.withColumn("length", F.lit(length)), "source"
                    )
                )
        return materialize(
            union_by_name(*frontiers)
            .groupBy(*key_cols)
            .agg(F.min("hops").alias("hops"))
        )


def _relax_frontier(
    frontier: DataFrame, edges: DataFrame, visited: DataFrame, n_tasks: int
) -> DataFrame:
    """Return the frontier's neighbours that are unvisited or now reachable in fewer hops."""
    key_cols = frontier.drop("hops").columns
    sources = frontier.select(F.col("node").alias("source")).distinct()
    out_edges = edges.join(
        sources.repartition(n_tasks, "source"), "source", "left_semi"
    )
    candidates = (
        skew_safe_join(
            frontier, out_edges.withColumnRenamed("source", "node"), "node", "inner"
        )
        .withColumn("node", F.col("target"))
        .groupBy(*key_cols)
        .agg(F.min(F.col("hops") + F.col("length")).alias("hops"))
        .repartition(n_tasks, *key_cols)
    )
    known = visited.toDF(*(f"known_{name}" for name in visited.columns))
    key_conditions = [F.col(name) == F.col(f"known_{name}") for name in key_cols]
    return candidates.join(
        known, [*key_conditions, F.col("known_hops") <= F.col("hops")], "left_anti"
    )


def _build_shortcuts(edges: DataFrame) -> DataFrame:
    """Join consecutive edges into shortcuts where both source nodes have a low out-degree."""
    low_degree_nodes = (
        edges.groupBy("source").count().filter(F.col("count") <= MAX_SHORTCUT_BRANCHES)
    )
    edges = skew_safe_join(edges, low_degree_nodes, "source", "left_semi")
    edge_pairs = skew_safe_join(
        edges.toDF("source", "via"), edges.toDF("via", "target"), "via", "inner"
    )
    return edge_pairs.filter("source != target").select("source", "target").distinct()
