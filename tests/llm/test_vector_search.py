import math

import numpy as np
import pyarrow as pa
import pytest

from coursemill.llm import queries, vector_index
from coursemill.llm.pivot_search import build_pivot_index, top_inner_products
from coursemill.llm.projection_search import (
    build_projection_index,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, read_rows, collect_rows

EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [2.0]),
    (3, [2.0, 0.0]),
    (4, [0.0, 0.0]),
    (5, None),
    (6, [1.0, None]),
    (7, [math.nan, 1.0]),
    (8, [math.inf, 1.0]),
    (9, []),
    (None, [9.0, 9.0]),
]


def make_vectors_df(spark, points: np.ndarray):
    table = pa.table({"vec_id": range(len(points)), "embedding": list(points)})
    return spark.createDataFrame(table)


def sample_points(corpus_dir: str) -> np.ndarray:
    rows = sorted(read_rows(corpus_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert [row["vec_id"] for row in rows] == list(range(len(rows)))
    return np.array([row["embedding"] for row in rows])


def clustered_points(count: int) -> np.ndarray:
    """Generate tight clusters with varying norms, where a third of the points are duplicates."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * rng.uniform(20, 60, size=(12, 1))
    points = centres[rng.integers(12, size=count)] + rng.normal(size=(count, 16)) * 3
    points[::3] = points[0]
    return points


def brute_force_top_k(
    points: np.ndarray, query_stride: int, k: int, cost_fn
) -> list[tuple]:
    return [
        (query_id, rank, vec_id, cost)
        for query_id in range(0, len(points), query_stride)
        for rank, (cost, vec_id) in enumerate(
            sorted(
                (c, n)
                for n, c in enumerate(cost_fn(points[query_id]).tolist())
                if n != query_id
            )[:k],
            1,
        )
    ]


def exact_top_inner_products(
    points: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    return [
        (*hit, -cost)
        for *hit, cost in brute_force_top_k(
            points, query_stride, k, lambda q: -points @ q
        )
    ]


def assert_high_recall(
    actual: list[tuple], points: np.ndarray, query_stride: int, k: int
) -> None:
    exact = brute_force_top_k(
        points, query_stride, k, lambda q: np.linalg.norm(points - q, axis=1)
    )
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in exact]
    assert actual == sorted(actual, key=lambda hit: (hit[0], hit[3], hit[2]))
    assert all(
        math.isclose(d, math.dist(points[q], points[n])) for q, _, n, d in actual
    )
    true_positives = {(q, n) for q, _, n, _ in actual} & {
        (q, n) for q, _, n, _ in exact
    }
    assert len(true_positives) >= 0.9 * len(exact)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(vector_index, "COMPONENTS_PER_PART", 16 * 700)
    monkeypatch.setattr(vector_index, "QUERIES_PER_LANE", 40)


def test_sample_top_inner_products_match_brute_force(spark, sample_corpus):
    points = np.floor(64 * sample_points(sample_corpus)).astype(np.int64)
    result_df = queries.quantised_top_products(spark, sample_corpus)
    assert sorted(collect_rows(result_df)) == exact_top_inner_products(points, 20, 20)


def test_top_inner_products_are_exact_across_partitions_with_ties(spark, small_tasks):
    points = clustered_points(5000).astype(np.int64)
    vectors_df = make_vectors_df(spark, points)
    index = build_pivot_index(vectors_df, sample_size=300)
    expected = exact_top_inner_products(points, 50, 7)
    assert index.parts.max() > 1
    assert (
        sorted(
            collect_rows(
                top_inner_products(index, vectors_df.filter("vec_id % 50 = 0"), 7)
            )
        )
        == expected
    )

    query_vectors = vector_index.Vectors(
        points[::50], index.method.locate(points[::50])[1]
    )
    kth_costs = np.array([[-score] for _, rank, _, score in expected if rank == 7])
    assert (
        index.method.least_costs(query_vectors, index.directory) > kth_costs
    ).mean() > 0.3


@pytest.mark.parametrize("skip_own", [True, False])
@pytest.mark.parametrize(
    ("build", "search"),
    [
        (build_pivot_index, top_inner_products),
        (build_projection_index, nearest_neighbours),
    ],
)
def test_duplicate_vectors_break_ties_by_lowest_id(spark, build, search, skip_own):
    # Scoring these duplicates pairwise would produce 1.6 billion ties.
    vectors_df = make_vectors_df(spark, np.ones((40_000, 4)))
    result_df = search(build(vectors_df), vectors_df, 2, skip_own=skip_own).select(
        "query_id", "rank", "vec_id"
    )
    assert sorted(collect_rows(result_df)) == [
        (query_id, rank, vec_id)
        for query_id in range(40_000)
        for rank, vec_id in zip(
            (1, 2), (n for n in range(3) if n != query_id or not skip_own)
        )
    ]


def test_integer_scores_exceed_double_precision_and_saturate_at_int64(spark):
    large_value = 2**31 + 1
    vectors_df = make_df(
        spark,
        "vec_id int, embedding array<bigint>",
        enumerate([[large_value], [large_value], [2**62]]),
    )
    result_df = top_inner_products(
        build_pivot_index(vectors_df), vectors_df.filter("vec_id = 0"), 5
    )
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, large_value * large_value),
    ]


def test_sample_neighbours_have_high_recall(spark, sample_corpus):
    actual = sorted(collect_rows(queries.embedding_neighbours(spark, sample_corpus)))
    assert_high_recall(actual, sample_points(sample_corpus), 100, 10)


@pytest.mark.parametrize("clustered", [True, False])
def test_neighbours_have_high_recall_across_partitions(spark, small_tasks, clustered):
    gaussian_points = np.random.default_rng(0).normal(size=(5000, 48))
    points = clustered_points(5000) if clustered else gaussian_points
    vectors_df = make_vectors_df(spark, points)
    result_df = nearest_neighbours(
        build_projection_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), 10
    )
    assert_high_recall(sorted(collect_rows(result_df)), points, 50, 10)


@pytest.mark.parametrize(
    ("build", "search", "expected"),
    [
        (
            build_pivot_index,
            top_inner_products,
            [(2, 2.0), (3, 2.0), (4, 0.0), (9, 0.0)],
        ),
        (build_projection_index, nearest_neighbours, [(2, 1.0), (3, 1.0)]),
    ],
)
def test_handles_edge_case_vectors_and_empty_inputs(spark, build, search, expected):
    vectors_df = with_conflicting_columns(
        make_df(spark, "vec_id int, embedding array<float>", EDGE_CASE_VECTORS),
        "vector",
    )
    index = build(vectors_df)
    result_df = search(
        index, vectors_df.filter("vec_id IN (1, 5, 6, 7, 8) OR vec_id IS NULL"), 10
    )
    assert sorted(collect_rows(result_df)) == [
        (1, rank, *hit) for rank, hit in enumerate(expected, 1)
    ]
    assert search(index, vectors_df.limit(0), 3).isEmpty()
    assert search(build(vectors_df.limit(0)), vectors_df, 3).isEmpty()


@pytest.mark.parametrize(("degrees", "value"), [(1, 3.841), (6, 12.592), (30, 43.773)])
def test_chi_square_quantiles_match_reference_values(degrees, value):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(value, abs=1e-3)
