"""Distribute each source's block quota across shards, as a global random shuffle would.

The root of a binary tree holds all quotas. Each node assigns its left child a multivariate
hypergeometric sample sized to that child's share of blocks, and its right child the remainder.
This balances blocks across shards and meets quotas exactly while operating only on counts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.lists import let
from coursemill.llm.columns import hash_bucket, integer_divide
from coursemill.session import parallelism

# Maximum number of sources tracked per node. Additional sources go into separate trees.
SOURCES_PER_TREE = 256

# Number of tree levels between repartitions of the nodes.
LEVELS_PER_STAGE = 8

# Outcomes beyond this many standard deviations from the mean are negligible in double precision.
TAIL_DEVIATIONS = 9


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the `quota` of each `source_no` into a block range (`first`, `count`) per `shard`.

    A source's ranges are disjoint and cover its quota. Shard block counts differ by at most one
    for each group of SOURCES_PER_TREE sources.
    """
    first = F.lit(0).cast("bigint").alias("first")
    full_range = F.struct("source_no", first, F.col("quota").alias("count"))
    nodes = (
        quotas.groupBy(
            integer_divide(F.col("source_no"), SOURCES_PER_TREE).alias("tree")
        )
        .agg(F.sort_array(F.collect_list(full_range)).alias("ranges"))
        .withColumns(
            {
                "leaf": F.lit(0).cast("bigint"),
                "n_leaves": F.lit(n_shards).cast("bigint"),
            }
        )
    )
    n_tasks = parallelism(quotas.sparkSession)
    left_counts = _sample_left_counts(seed)
    children = _explode_children()
    for level in range(1, math.ceil(math.log2(n_shards)) + 1):
        nodes = (
            nodes.withColumn("drawn", left_counts)
            .select("tree", children)
            .filter("n_leaves > 0")
        )
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(n_tasks, "tree", "leaf")
    # Offset each tree's starting shard so that remainder blocks do not skew the shard sizes.
    shard = ((F.col("leaf") + hash_bucket(n_shards, "tree")) % n_shards).cast("int")
    leaves = nodes.repartition(n_tasks, "tree", "leaf")
    return leaves.select(shard.alias("shard"), F.inline("ranges")).filter("count > 0")


def _sample_left_counts(seed: int) -> Column:
    """Sample the block counts for a node's left child, with one conditional draw per source."""

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), counts.alias("drawn")
        )

    def sample_source(acc: Column, block_range: Column) -> Column:
        source_seed = F.xxhash64(
            F.lit(seed), "leaf", "n_leaves", block_range["source_no"]
        )
        return let(
            sample_hypergeometric(
                block_range["count"], acc["population"], acc["draws"], source_seed
            ),
            lambda n: make_state(
                acc["population"] - block_range["count"],
                acc["draws"] - n,
                F.array_append(acc["drawn"], n),
            ),
        )

    total = F.aggregate("ranges.count", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    left_total = integer_divide(
        total * integer_divide(F.col("n_leaves"), 2), F.col("n_leaves")
    )
    initial_state = make_state(total, left_total, F.array().cast("array<bigint>"))
    return F.aggregate("ranges", initial_state, sample_source)["drawn"]


def _explode_children() -> Column:
    def slice_range(blocks: Column, offset: Column, count: Column) -> Column:
        return blocks.withField("first", blocks["first"] + offset).withField(
            "count", count
        )

    def make_child(leaf: Column, n_leaves: Column, slice_fn) -> Column:
        ranges = F.zip_with("ranges", "drawn", slice_fn)
        return F.struct(
            leaf.alias("leaf"), n_leaves.alias("n_leaves"), ranges.alias("ranges")
        )

    leaf, n_leaves = F.col("leaf"), F.col("n_leaves")
    half = integer_divide(n_leaves, 2)
    left = make_child(leaf, half, lambda blocks, n: slice_range(blocks, F.lit(0), n))
    right = make_child(
        leaf + half,
        n_leaves - half,
        lambda blocks, n: slice_range(blocks, n, blocks["count"] - n),
    )
    return F.inline(F.array(left, right))


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` in `population` occur in `draws` without replacement.

    Uses the Gumbel-max trick: add Gumbel noise to each outcome's log-probability and take the
    argmax. The noise is a hash of `seed`, so the result is deterministic across task retries.
    """
    mean = draws.cast("double") * successes / F.greatest(population, F.lit(1))
    max_deviation = F.ceil(TAIL_DEVIATIONS * (F.sqrt(mean) + 2))
    outcomes = F.sequence(
        F.greatest(
            F.floor(mean) - max_deviation, draws - population + successes, F.lit(0)
        ),
        F.least(F.floor(mean) + max_deviation, successes, draws),
    )

    def make_state(log_prob: Column, best: Column) -> Column:
        return F.struct(log_prob.alias("log_chance"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("key"), outcome.cast("bigint").alias("outcome"))

    def update_state(acc: Column, n: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, n), 12) + 0.5) / 2.0**52
        candidate = make_candidate(acc["log_chance"] - F.log(-F.log(uniform)), n)
        remaining_failures = population - successes - draws + n
        next_ratio = (successes - n) / (n + 1) * (draws - n) / (remaining_failures + 1)
        return make_state(
            acc["log_chance"] + F.log(next_ratio), F.greatest(acc["best"], candidate)
        )

    initial_state = make_state(F.lit(0.0), make_candidate(F.lit(-math.inf), F.lit(0)))
    return F.aggregate(outcomes, initial_state, update_state)["best"]["outcome"]
