import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coursemill.llm import queries, splitting_tree
from coursemill.llm.corpus import DEFAULT_MIX_CONFIG, assign_round_robin_weights
from coursemill.llm.mixing import (
    MixConfig,
    mix_report,
    mix_sources,
    create_weight_table,
)
from coursemill.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.support import uses_python_udf, with_conflicting_columns
from tests.support import make_df, get_executed_plan, collect_rows, settings

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def expected_rebalanced_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while uncapped_weights := {s: w for s, w in weights.items() if s not in capped}:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        caps = {source: max_epochs * sizes[source] for source in uncapped_weights}
        newly_capped = {s: cap for s, cap in caps.items() if scale * weights[s] > cap}
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped
    return capped


def test_sample_sources_are_within_half_a_document_of_target(
    spark, sample_corpus, sample_documents
):
    result_df = queries.source_mix(spark, sample_corpus)
    rows = sorted(result_df.collect())
    rows_by_source = defaultdict(list)
    for row, doc in zip(rows, sample_documents, strict=True):
        assert row.size == len(doc["text"].encode().split())
        assert row.taken == row.size * len(row.shards) <= 2 * row.size
        rows_by_source[doc["source"]].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in expected_rebalanced_targets(sizes, weights, 1.5, 2).items():
        source_rows = rows_by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert not uses_python_udf(result_df)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_rows = sorted(queries.source_mix(spark, sample_corpus).collect())
    assert [row[:5] for row in rerun_rows] == [row[:5] for row in rows]


def test_thousands_of_sources_meet_targets_across_partitions(spark):
    sizes = {f"site{n:04}": 1 + n * n % 97 for n in range(3000)} | {
        "\uffff": 5,
        "😀": 9,
        None: 70,
    }
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    # AQE would otherwise coalesce these small partitions into a single task.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights_df = assign_round_robin_weights(docs_df)
        assert weights_df.select(F.spark_partition_id()).distinct().count() > 1
        report_rows = sorted(
            mix_report(docs_df, weights_df, DEFAULT_MIX_CONFIG).collect()
        )
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)}
    targets = expected_rebalanced_targets(sizes, weights, 1.5, 2)
    assert [row.target for row in report_rows] == pytest.approx(
        [targets[source] for source in sizes]
    )
    assert all(abs(row.taken - row.target) <= row.size / 2 for row in report_rows)


def test_every_shard_is_shuffled_and_representative(spark):
    rows = [
        (n, "one two three four", "hot" if n < 1500 else "rare") for n in range(2000)
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    weights_df = create_weight_table(spark, {"hot": 1, "rare": 1})
    config = MixConfig(n_shards=5, block_words=8)
    mixed_rows = (
        mix_sources(docs_df, weights_df, config)
        .withColumn("shard", F.spark_partition_id())
        .collect()
    )
    for shard in range(5):
        sources = [row.source for row in mixed_rows if row.shard == shard]
        assert len(sources) == 400 and 150 < sources.count("rare") < 250
        assert sum(a != b for a, b in zip(sources, sources[1:])) > 150
    copy_counts = Counter((row.source, row.doc_id) for row in mixed_rows)
    assert Counter((s, n) for (s, _), n in copy_counts.items()) == {
        ("hot", 1): 1000,
        ("rare", 2): 500,
    }
    assert collect_rows(mix_sources(docs_df.repartition(7), weights_df, config)) == [
        r[:3] for r in mixed_rows
    ]


def test_report_is_derived_from_shuffled_shards(spark):
    rows = [(n, "w " * (n % 7), "hot" if n < 150 else "rare") for n in range(200)]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    weights_df = create_weight_table(spark, {"hot": 1, "rare": 1})
    config = MixConfig(n_shards=3, block_words=8)
    mixed_df = mix_sources(docs_df, weights_df, config).withColumn(
        "shard", F.spark_partition_id()
    )
    positions = defaultdict(list)
    word_counts = Counter()
    shard_sizes = Counter()
    for row in mixed_df.collect():
        positions[row.doc_id].append((row.shard, shard_sizes[row.shard]))
        word_counts[row.doc_id] += len(row.text.split())
        shard_sizes[row.shard] += 1
    report_df = mix_report(docs_df, weights_df, config)
    assert "Sort [turn" in get_executed_plan(report_df)
    actual = {
        row.doc_id: (row.taken, list(zip(row.shards, row.slots)))
        for row in report_df.collect()
    }
    assert actual == {
        doc_id: (word_counts[doc_id], positions[doc_id]) for doc_id in range(200)
    }


def test_handles_edge_case_rows_and_infeasible_budget(spark, at_scale):
    included_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c\u00a0d", "s"),
        (2, "w " * 300_000, "s"),
    ]
    excluded_rows = [
        (3, None, "s"),
        (4, " ", "blank"),
        (5, "e", "unweighted"),
        (6, "f", "zero"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, included_rows + excluded_rows),
        "shard",
        "size",
        "turn",
    )
    weights_df = create_weight_table(
        spark, {None: 1, "s": 2, "blank": 1, "zero": 0, "absent": 9}
    )
    mixed_df = mix_sources(
        docs_df, weights_df, MixConfig(budget=10, max_epochs=3, n_shards=2)
    )
    assert mixed_df.columns == docs_df.columns
    assert get_executed_plan(mixed_df).count("hashpartitioning(origin") == 2
    assert "hashpartitioning(cast(origin" not in get_executed_plan(mixed_df)
    assert Counter(
        collect_rows(mixed_df.select("doc_id", "text", "source"))
    ) == Counter(included_rows * 3)
    assert mix_report(docs_df.limit(0), weights_df).isEmpty()


def test_splitting_tree_meets_quotas_exactly_with_balanced_shards(spark, monkeypatch):
    monkeypatch.setattr(splitting_tree, "SOURCES_PER_TREE", 3)
    monkeypatch.setattr(splitting_tree, "LEVELS_PER_STAGE", 2)
    quotas = [5_000_000_000, 0, 1, 70_001, 13]
    quotas_df = make_df(spark, "source_no int, quota bigint", enumerate(quotas))
    end_offsets = [0] * len(quotas)
    shard_sizes = Counter()
    for shard, source, start_offset, count in collect_rows(
        split_quotas(quotas_df, 7, 0), "first"
    ):
        assert start_offset == end_offsets[source]
        end_offsets[source] += count
        shard_sizes[shard] += count
    assert end_offsets == quotas
    assert (
        len(shard_sizes) == 7
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 2
    )


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(F.lit(7), F.lit(20), F.lit(15), F.col("id"))
    observed_counts = dict(
        collect_rows(spark.range(40_000).groupBy(sample_col.alias("n")).count())
    )
    for n in range(8):
        probability = math.comb(7, n) * math.comb(13, 15 - n) / math.comb(20, 15)
        assert abs(observed_counts.get(n, 0) - 40_000 * probability) <= 4 * math.sqrt(
            40_000 * probability
        )
