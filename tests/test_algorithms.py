"""Test graph, interval and substring algorithms against brute force on adversarial inputs."""

import random

import numpy as np
import pytest

from coursemill.plans import components, page_rank, reachability, substrings
from coursemill.plans.intervals import min_active_value, value_as_of
from coursemill.plans.substrings import BROADCAST_CHARS_SETTING, count_substring_matches
from tests.support import make_df, collect_rows, settings, shuffled_bytes


@pytest.fixture
def scattered(spark, monkeypatch):
    """Keep small graphs partitioned across many tasks so no single task can solve them locally."""
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 100)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "60",
    }
    with settings(spark, conf_overrides):
        yield


def test_connected_components_of_long_chain_hub_and_pairs(spark, scattered):
    chain = random.Random(0).sample(range(1000), 1000)
    hub = list(range(2000, 2500))
    pairs = [[node, node + 1] for node in range(3000, 3020, 2)]
    edges = [*zip(chain, chain[1:]), *((hub[7], node) for node in hub), *pairs, *pairs]
    nodes_by_component = {}
    edges_df = make_df(spark, "source long, target long", edges)
    for node, label in collect_rows(components.connected_components(edges_df)):
        nodes_by_component.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        hub,
        *pairs,
    ]


def test_hop_counts_on_long_chain_with_cycles_and_shortcut(spark, scattered):
    nodes = [f"page {i:04d}" for i in range(600)]
    edges = [*zip(nodes, nodes[1:]), *zip(nodes[1:], nodes), ("island", nodes[5])]
    edges += [(nodes[0], "via"), ("via", nodes[40])]
    edges_df = make_df(spark, "source string, target string", edges)
    hops_df = reachability.hop_counts(
        make_df(spark, "node string", [(nodes[0],)]), edges_df
    )
    expected = {node: min(i, 2 + abs(i - 40)) for i, node in enumerate(nodes)}
    assert dict(collect_rows(hops_df)) == expected | {"via": 1}


def test_hop_count_iterations_do_not_reshuffle_edges(spark, at_scale):
    def measure_shuffle_bytes(depth: int) -> int:
        chain_df = spark.range(depth).selectExpr("id AS source", "id + 1 AS target")
        unreachable_df = spark.range(100, 50_000).selectExpr(
            "xxhash64(id)", "xxhash64(-id)"
        )
        start_df = spark.range(1).toDF("node")
        edges_df = chain_df.union(unreachable_df)
        return shuffled_bytes(
            spark, lambda: reachability.hop_counts(start_df, edges_df)
        )

    assert measure_shuffle_bytes(3) < 1.05 * measure_shuffle_bytes(0)


@pytest.mark.parametrize("hub_edges", [page_rank.HUB_EDGES, 3])
def test_page_rank_matches_exact_solution(spark, monkeypatch, hub_edges):
    monkeypatch.setattr(page_rank, "HUB_EDGES", hub_edges)
    # The graph has a hub, a closed cycle, dangling nodes and an isolated node (9).
    edges = [(0, node, node) for node in range(1, 9)] + [
        (1, 2, 1),
        (2, 1, 1),
        (3, 0, 5),
        (3, 4, 1),
    ]
    weights = np.zeros((10, 10))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(10) - 0.4 * transition_matrix.T, np.full(10, 0.06)
    )
    edges_df = make_df(spark, "source long, target long, weight long", edges)
    scores_df = page_rank.page_rank(spark.range(10).toDF("node"), edges_df, damping=0.4)
    assert [score for _, score in collect_rows(scores_df, "node")] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("hub_edges", [page_rank.HUB_EDGES, 300])
def test_page_rank_iterations_do_not_reshuffle_edges(
    spark, at_scale, monkeypatch, hub_edges
):
    monkeypatch.setattr(page_rank, "HUB_EDGES", hub_edges)
    monkeypatch.setattr(page_rank, "STEPS_PER_PASS", 1)
    edge_exprs = (
        "id div 400 AS source",
        "id % 400 AS target",
        "1 + pmod(hash(id), 999) AS weight",
    )
    nodes_df = spark.range(400).toDF("node")
    edges_df = spark.range(400 * 400).selectExpr(*edge_exprs)

    def measure_single_pass_shuffle() -> int:
        return shuffled_bytes(
            spark, lambda: page_rank.page_rank(nodes_df, edges_df, tolerance=0.9)
        )

    single_step_bytes = measure_single_pass_shuffle()
    monkeypatch.setattr(page_rank, "STEPS_PER_PASS", 5)
    assert single_step_bytes < measure_single_pass_shuffle() < 1.1 * single_step_bytes


def test_min_active_value_with_overlapping_intervals(spark, at_scale):
    rng = random.Random(0)
    intervals = []
    for value in range(300):
        start = rng.randrange(400)
        intervals.append(
            (rng.choice("aab"), value, start, start + rng.randrange(value // 20 + 2))
        )
    intervals += [("a", 1000, None, 100), ("b", 1000, 300, None), ("c", 5, None, None)]
    lookups = [(key, time) for key in "abcd" for time in range(-1, 420)]

    def brute_force_min(key: str, time: int) -> int | None:
        active_values = (
            value
            for interval_key, value, start, end in intervals
            if interval_key == key
            and (start is None or start <= time)
            and (end is None or time < end)
        )
        return min(active_values, default=None)

    changes_df = min_active_value(
        make_df(spark, "key string, value int, start int, end int", intervals)
    )
    lookups_df = make_df(
        spark,
        "id long, key string, at int",
        [(n, *lookup) for n, lookup in enumerate(lookups)],
    )
    actual = value_as_of(lookups_df, changes_df).orderBy("id").collect()
    assert [row.value for row in actual] == [
        brute_force_min(*lookup) for lookup in lookups
    ]


@pytest.mark.parametrize(
    "broadcast_chars", ["0", "100000"], ids=["shards", "broadcast"]
)
def test_counts_substring_matches_for_varying_term_lengths(
    spark, monkeypatch, broadcast_chars
):
    monkeypatch.setattr(substrings, "CHARS_PER_AUTOMATON", 2500)
    monkeypatch.setattr(substrings, "CHARS_PER_SCAN", 100)
    rng = random.Random(0)
    owners = [
        (
            owner,
            [
                "".join(rng.choices("a한🌱\n.", k=rng.randrange(60)))
                for _ in range(owner % 4)
            ],
        )
        for owner in rng.sample(range(-20, 20), 40)
    ]
    owners.append((99, ["a" * 5000 + "far end"]))
    texts = [
        (owner, pos, text)
        for owner, owner_texts in owners
        for pos, text in enumerate(owner_texts)
    ]
    terms = {
        text[-length:] for _, _, text in texts for length in (1, 2, 3, 15, 16, 17, 40)
    } - {""}
    terms |= {term + "a" for term in terms}
    expected = []
    for term in terms:
        if hits := [(owner, pos) for owner, pos, text in texts if term in text]:
            expected.append((term, len(hits), len(dict(hits)), *min(hits)))
    with settings(spark, {BROADCAST_CHARS_SETTING: broadcast_chars}):
        result_df = count_substring_matches(
            make_df(spark, "owner long, texts array<string>", owners),
            make_df(spark, "term string", [(term,) for term in terms]),
        )
        assert sorted(collect_rows(result_df)) == sorted(expected)
