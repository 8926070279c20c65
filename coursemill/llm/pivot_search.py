"""Exact top-k inner product search over a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are
sorted by distance and grouped into annuli. By the triangle inequality, a query at distance `gap`
from an annulus is at least that far from every vector x in it, so

    query . x  <=  (|query|^2 + |x|^2 - gap^2) / 2.

A query scans annuli in descending order of this bound and stops once it falls below the k-th best
score. The amount of pruning depends on how clustered the vectors are; the result is always exact.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from coursemill.llm.vector_index import (
    BoundingBoxes,
    VectorIndex,
    Vectors,
    squared_distances,
    select_valid_vectors,
)

VECTORS_PER_ANNULUS = 256
LLOYD_STEPS = 5

# Bounds are relaxed by this fraction of the squared norms, well above any floating-point error.
TOLERANCE = 1e-6

_INT64_MAX = np.iinfo(np.int64).max


def build_pivot_index(
    rows: DataFrame,
    *,
    sample_size: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all valid vectors, fitting the pivots on a sample of at most `sample_size`."""
    is_integral = isinstance(
        rows.select(vector_column).schema[0].dataType.elementType, IntegralType
    )
    vectors = select_valid_vectors(
        rows, id_column, vector_column, "bigint" if is_integral else "double"
    )
    return VectorIndex.build(vectors, _Pivots.fit, sample_size)


def top_inner_products(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query: `query_id`, `rank`, `vec_id`, `score`.

    Ties are broken by smallest id. `skip_own` excludes the entry with the same id as the query.
    Queries are cast to the index's element type. Integer scores are exact and saturate at the
    64-bit limits. An empty index or query table returns no rows. See `vector_index` for how null,
    ragged and duplicate rows are handled.
    """
    query_vectors = select_valid_vectors(
        queries, id_column, vector_column, index.element
    )
    return index.search(query_vectors, k, skip_own).select(
        "query_id",
        "rank",
        F.col("id").alias("vec_id"),
        (0 - F.col("cost")).alias("score"),
    )


@dataclass(frozen=True)
class _Pivots:
    """K-means pivots that key each vector by pivot distance and norm. Costs are negated scores."""

    centres: np.ndarray
    n_keys = 2

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> "_Pivots":
        pivots = cls(np.unique(sample[:n_cells], axis=0))
        for _ in range(LLOYD_STEPS):
            cells = pivots._nearest(sample)
            sums = np.zeros_like(pivots.centres)
            np.add.at(sums, cells, sample)
            nonempty_cells, sizes = np.unique(cells, return_counts=True)
            pivots = cls(sums[nonempty_cells] / sizes[:, None])
        return pivots

    def _nearest(self, points: np.ndarray) -> np.ndarray:
        blocks = np.array_split(points, len(points) // 1024 + 1)
        return np.concatenate(
            [squared_distances(b, self.centres).argmin(axis=1) for b in blocks]
        )

    def _real(self, points: np.ndarray) -> np.ndarray:
        """Truncate to the index dimension and cast to float; extra components only multiply zeros."""
        return points[:, : self.centres.shape[1]].astype(float)

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = self._real(points)
        cells = self._nearest(points)
        return cells, np.linalg.norm([points - self.centres[cells], points], axis=2).T

    def group(self, keys: np.ndarray) -> list[np.ndarray]:
        distance_order = np.argsort(keys[:, 0], kind="stable")
        return np.array_split(distance_order, -(-len(keys) // VECTORS_PER_ANNULUS))

    def least_costs(self, queries: Vectors, boxes: BoundingBoxes) -> np.ndarray:
        centres = self.centres[boxes.cells]
        distance = np.sqrt(squared_distances(self._real(queries.points), centres))
        gap = np.maximum(
            0, np.maximum(boxes.low[:, 0] - distance, distance - boxes.high[:, 0])
        )
        sq_norms = np.square(queries.keys[:, 1:]) + np.square(boxes.high[:, 1])
        return (np.square(gap) - sq_norms) / 2 - TOLERANCE * (
            sq_norms + np.square(centres).sum(axis=1)
        )

    def examine(self, queries: Vectors, max_costs: np.ndarray, group: Vectors) -> tuple:
        approx_scores = self._real(queries.points) @ self._real(group.points).T
        error_margin = TOLERANCE * queries.keys[:, 1] * group.keys[:, 1].max()
        query_idx, vector_idx = np.nonzero(
            approx_scores >= -(max_costs + error_margin)[:, None]
        )
        # Rescore pairwise so integer scores are exact and identical float vectors score the same.
        scores = np.zeros(len(query_idx), group.points.dtype)
        for batch in np.array_split(
            np.arange(len(query_idx)), len(query_idx) // 4096 + 1
        ):
            scores[batch] = (
                queries.points[query_idx[batch]] * group.points[vector_idx[batch]]
            ).sum(axis=1)
        if scores.dtype.kind == "i":
            approx_scores = approx_scores[query_idx, vector_idx]
            (
                scores[approx_scores >= _INT64_MAX],
                scores[approx_scores <= -_INT64_MAX],
            ) = (_INT64_MAX, -_INT64_MAX)
        return query_idx, vector_idx, -scores
