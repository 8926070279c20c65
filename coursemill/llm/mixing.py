"""Weighted source mixing, where each output shard is a representative sample of the mix.

1. A word budget is allocated to sources by weight. Each source is capped at a maximum number of
   epochs, and any shortfall is redistributed among the others.
2. A source's documents are sorted by hash and repeated once per epoch, and the sequence is split
   into fixed-size blocks. A document belongs to the block containing its midpoint. The sequence
   is truncated at the target, which determines the source's block quota.
3. A splitting tree distributes the quotas across shards. Each shard takes a disjoint range of a
   permutation of the source's blocks, then shuffles its documents.

Planning uses only document sizes. Each source's documents are distributed across many tasks, as is
the source table, which may have as many rows as the corpus. All randomness is hash-based, so reruns
and task retries are deterministic.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.columns import index_range, integer_divide
from coursemill.llm.ordering import with_running_totals
from coursemill.llm.splitting_tree import split_quotas
from coursemill.plans.joins import skew_safe_join
from coursemill.session import parallelism
from coursemill.sources.folders import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORDS_PER_SHARD = 1 << 24

# Multiplying by a prime modulo the quota is a permutation, unless the prime divides the quota.
_STRIDE = 1_000_000_007

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    `budget` is the mix size as a multiple of the corpus word count, and `max_epochs` caps how often
    a source is repeated. If `n_shards` is unset, it is derived from the mix and cluster sizes. The
    shard count affects only where a document is placed, never whether it is sampled.
    """

    budget: float = 1.0
    max_epochs: float = 4.0
    n_shards: int | None = None
    block_words: int = 4096
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self):
        if min(self.budget, self.max_epochs, self.block_words) <= 0:
            raise ValueError(
                "The budget, the epochs and the block length must be positive."
            )

    @property
    def origin(self) -> Column:
        """The composite key of an input row: id, source and text hash."""
        return F.struct(
            F.col(self.id_column).alias("id"),
            F.col(self.source_column).alias("source"),
            F.xxhash64(self.text_column).alias("text_hash"),
        ).alias("origin")


@dataclass(frozen=True)
class _MixPlan:
    documents: DataFrame
    draws: DataFrame
    n_shards: int


def create_weight_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Convert a weight mapping to the (`source`, `weight`) DataFrame the mix operators expect."""
    rows = [
        F.struct(
            F.lit(source).cast("string").alias("source"),
            F.lit(float(weight)).alias("weight"),
        )
        for source, weight in weights.items()
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample `docs` by source weight, repeating rows as needed, with one shuffled shard per partition.

    Documents are never split, so a source deviates from its target by at most half a document.
    Null is treated as a regular source. Sources without a positive weight are excluded, as are
    texts that are null or have no words. Every row counts, including duplicates and null ids; rows
    with the same id, source and text are interchangeable. Empty input returns an empty DataFrame.
    Rows are returned unchanged with no added columns, so column names cannot collide.
    """
    return _build_shuffled_shards(
        docs, _build_plan(docs, weights, config), config
    ).select("row.*")


def mix_report(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the same shards as `mix_sources` and report how each input row was sampled.

    Returns the id, the row's `size` in words, its source's `source_size` and `target`, and `taken`,
    the sampled word count including repeats. `shards` and `slots` are parallel arrays holding each
    copy's shard and its zero-based position in that shard's shuffled order.
    """
    plan = _build_plan(docs, weights, config)
    position = F.struct(
        F.spark_partition_id().alias("shard"),
        (F.monotonically_increasing_id() % _IDS_PER_PARTITION).alias("slot"),
    )
    word_count = _count_words(F.col(f"row.{config.text_column}")).alias("words")
    samples = _build_shuffled_shards(docs, plan, config).select(
        "row_no", word_count, position.alias("place")
    )
    sample_stats = samples.groupBy("row_no").agg(
        F.sum("words").alias("taken"),
        F.sort_array(F.collect_list("place")).alias("places"),
    )
    return plan.documents.join(sample_stats, "row_no", "left").select(
        F.col("origin.id").alias(config.id_column),
        *("size", "source_size", "target"),
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("places.shard", F.array()).alias("shards"),
        F.coalesce("places.slot", F.array()).alias("slots"),
    )


def _build_shuffled_shards(
    docs: DataFrame, plan: _MixPlan, config: MixConfig
) -> DataFrame:
    """Return each sampled `row` and its `row_no`, partitioned by shard and in shuffled order."""
    # Match the stored key's type so the join adds no cast, which would shuffle the texts again.
    row_key = config.origin.cast(plan.draws.schema["origin"].dataType).alias("origin")
    unique_docs = docs.select(row_key, F.struct("*").alias("row")).dropDuplicates(
        ["origin"]
    )
    return (
        unique_docs.join(
            plan.draws.select("origin", "row_no", "shard", "turn"), "origin"
        )
        .select("row", "row_no", "shard", "turn")
        .repartitionById(plan.n_shards, "shard")
        .sortWithinPartitions("turn")
        .select("row", "row_no")
    )


def _count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _build_plan(docs: DataFrame, weights: DataFrame, config: MixConfig) -> _MixPlan:
    spark = docs.sparkSession
    seed = F.lit(config.seed)
    scratch = Scratch(spark, "mix")
    word_count = _count_words(F.col(config.text_column))
    doc_sizes = scratch.keep(
        docs.select(
            config.origin,
            word_count.alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    ).withColumns({"source": F.col("origin.source"), "lot": F.xxhash64(seed, "origin")})

    sources = _compute_source_targets(doc_sizes, weights, config, scratch)
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = config.n_shards or max(
        1,
        min(parallelism(spark), n_blocks),
        n_blocks * config.block_words // WORDS_PER_SHARD,
    )
    last_block = F.col("first") + F.col("count") - 1
    block_assignments = split_quotas(sources, n_shards, config.seed).select(
        "source_no", "shard", F.explode(F.sequence("first", last_block)).alias("block")
    )

    order_by = ["source", "lot", "row_no"]
    doc_offsets = with_running_totals(
        doc_sizes.filter("size > 0"), order_by, {"at": "size"}, scratch
    )
    start = F.col("at") - F.col("source_start") + F.col("epoch") * F.col("source_size")
    midpoint = start + integer_divide(F.col("size"), 2)
    shift = F.pmod(F.xxhash64(seed, "source_no"), "quota")
    block = (
        integer_divide(midpoint, config.block_words).cast("decimal(20)") * _STRIDE
        + shift
    )
    samples = (
        skew_safe_join(doc_offsets, sources, "source")
        .withColumn(
            "epoch", F.explode(index_range(F.lit(math.ceil(config.max_epochs))))
        )
        .filter(start + F.col("size") / 2 < F.col("target"))
        .select(
            *("row_no", "origin", "size", "source_no"),
            F.try_mod(block, "quota").cast("bigint").alias("block"),
            F.xxhash64(seed, "source_no", start).alias("turn"),
        )
        .join(block_assignments, ["source_no", "block"])
    )
    return _MixPlan(skew_safe_join(doc_sizes, sources, "source"), samples, n_shards)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Return one row per source with its index, size, start offset, target and block quota."""
    weight = F.max("weight").cast("double").alias("weight")
    positive_weights = weights.filter("weight > 0").groupBy("source").agg(weight)
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.lit(1).alias("one")
    )
    sum_columns = {"source_no": "one", "source_start": "source_size"}
    weighted = skew_safe_join(source_sizes, positive_weights, "source").fillna(
        {"weight": 0.0}
    )
    sources = scratch.keep(
        with_running_totals(weighted, ["source"], sum_columns, scratch)
    )
    target = F.least(
        _source_word_cap(config),
        F.col("weight") * _solve_words_per_weight(sources, config),
    )
    return sources.select(
        *("source", "source_size", *sum_columns),
        target.alias("target"),
        F.ceil(target / config.block_words).alias("quota"),
    )


def _source_word_cap(config: MixConfig) -> Column:
    return F.col("source_size") * float(config.max_epochs)


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Compute words per unit of weight by water-filling, redistributing capped sources' excess.

    Each iteration runs one aggregation and halves either the excess or the uncapped weight, so it
    converges quickly. Weights are summed as decimals so the result does not depend on row order.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = _source_word_cap(config) <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        updated = (
            total_words * config.budget - capped_words * config.max_epochs
        ) / float(uncapped_weight)
        if updated <= words_per_weight:
            return words_per_weight
        words_per_weight = updated
