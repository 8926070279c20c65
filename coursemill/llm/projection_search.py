"""Approximate Euclidean nearest-neighbour search using Gaussian projections (Sun et al., 2014).

The normal distribution is 2-stable: with m projections, a pair's squared projected distance is its
squared true distance times a chi-square variable with m degrees of freedom. The projections are
indexed by a kd-tree, whose upper levels partition the vectors across tasks.

A query visits the tree's leaves in order of projected distance and verifies candidates against the
original vectors. It stops at the first leaf for which

    chi_square_cdf(projected distance^2 / k-th best distance^2)  >  confidence,

since a point nearer than the k-th best would already have been found with that probability.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.vector_index import (
    BoundingBoxes,
    VectorIndex,
    Vectors,
    squared_distances,
    select_valid_vectors,
)

VECTORS_PER_LEAF = 128

# Rounding tolerance for squared projected distances, relative to the squared norms involved.
TOLERANCE = 1e-12


def build_projection_index(
    rows: DataFrame,
    *,
    n_projections: int = 12,
    confidence: float = 0.97,
    sample_size: int = 20_000,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all valid vectors, fitting the upper tree levels on at most `sample_size` of them.

    A search finds each true neighbour with probability at least `confidence`, for any dataset.
    """
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie between 0 and 1.")
    fit = partial(_Projections.fit, n_projections, confidence, seed)
    return VectorIndex.build(
        _select_nonzero_vectors(rows, id_column, vector_column), fit, sample_size
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` approximate neighbours per query as `query_id`, `rank`, `vec_id`, `score`.

    The score is the exact distance, with ties broken by the smaller id. `skip_own` excludes the
    entry with the query's id. Zero or empty vectors indicate failed embeddings and are ignored.
    An empty index or query table returns no rows. See `vector_index` for how null, ragged and
    duplicate rows are handled.
    """
    return index.search(
        _select_nonzero_vectors(queries, id_column, vector_column), k, skip_own
    ).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("cost").alias("score")
    )


def _select_nonzero_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    nonzero_df = rows.filter(F.exists(vector_column, lambda x: x != 0))
    return select_valid_vectors(nonzero_df, id_column, vector_column, "double")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the lower incomplete gamma series."""

    def cdf(x: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(x) + 100))
        return sum(
            math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _Projections:
    """Random projections as index keys. `axes` and `cuts` store the upper kd-tree (root node 1)."""

    directions: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    critical_value: float

    @classmethod
    def fit(
        cls,
        n_projections: int,
        confidence: float,
        seed: int,
        sample: np.ndarray,
        n_cells: int,
    ) -> "_Projections":
        directions = np.random.default_rng(seed).standard_normal(
            (sample.shape[1], n_projections)
        )
        n_leaves = 1 << (n_cells.bit_length() - 1)
        axes = np.zeros(n_leaves, int)
        cuts = np.zeros(n_leaves)
        keys_by_node = {1: sample @ directions}
        for node in range(1, n_leaves):
            if len(keys := keys_by_node.pop(node)):
                axes[node] = keys.var(axis=0).argmax()
                cuts[node] = np.median(keys[:, axes[node]])
            is_right = keys[:, axes[node]] > cuts[node]
            keys_by_node |= {2 * node: keys[~is_right], 2 * node + 1: keys[is_right]}
        return cls(
            directions, axes, cuts, chi_square_quantile(confidence, n_projections)
        )

    @property
    def n_keys(self) -> int:
        return self.directions.shape[1]

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = points[:, : len(self.directions)] @ self.directions
        rows = np.arange(len(keys))
        nodes = np.ones(len(keys), int)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (keys[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes), keys

    def group(self, keys: np.ndarray) -> list[np.ndarray]:
        leaves, stack = [], [np.arange(len(keys))]
        while stack:
            if len(rows := stack.pop()) <= VECTORS_PER_LEAF:
                leaves.append(rows)
            else:
                axis_values = keys[rows, keys[rows].var(axis=0).argmax()]
                stack += np.array_split(rows[np.argsort(axis_values, kind="stable")], 2)
        return leaves

    def _least_likely(
        self, queries: Vectors, projected_sq_dists: np.ndarray
    ) -> np.ndarray:
        """Return the true distance below which the chi-square test rejects a projected distance."""
        tolerance = TOLERANCE * np.square(queries.keys).sum(axis=1, keepdims=True)
        return np.sqrt(
            np.maximum(projected_sq_dists - tolerance, 0) / self.critical_value
        )

    def least_costs(self, queries: Vectors, boxes: BoundingBoxes) -> np.ndarray:
        sq_dists = sum(
            np.square(key[:, None] - np.clip(key[:, None], low, high))
            for key, low, high in zip(queries.keys.T, boxes.low.T, boxes.high.T)
        )
        return self._least_likely(queries, sq_dists)

    def examine(self, queries: Vectors, limits: np.ndarray, group: Vectors) -> tuple:
        lower_bounds = self._least_likely(
            queries, squared_distances(queries.keys, group.keys)
        )
        query_idx, vector_idx = np.nonzero(~(lower_bounds > limits[:, None]))
        distances = np.zeros(len(query_idx))
        for chunk in np.array_split(
            np.arange(len(query_idx)), len(query_idx) // 1024 + 1
        ):
            diffs = queries.points[query_idx[chunk]] - group.points[vector_idx[chunk]]
            distances[chunk] = np.sqrt(np.square(diffs).sum(axis=1))
        within_limit = distances <= limits[query_idx]
        return (
            query_idx[within_limit],
            vector_idx[within_limit],
            distances[within_limit],
        )
