"""Distributed index shared by exact and approximate nearest-neighbour search.

A search method assigns each vector a cell and a few key coordinates. The index is a materialized
table of these, plus a directory of each cell's size and bounding box. A search has two phases. Each
query first searches one part of its own cell to get an upper bound on the cost. It is then routed
to every cell whose bounding box may contain a better match, and the per-cell results are merged.

To handle skew, large cells are split into hash buckets (`part`), as are their queries (`lane`), so
a task holds a bounded number of both even if a third of all vectors are identical. Only the method
and the directory are broadcast. Duplicates are cheap: identical queries are searched once, and a
task scores only as many identical entries as fit in one result, since ties go to the smaller id.

Rows with a null id, or with a vector that is null or has a null or non-finite component, are
dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
Columns other than the id and the vector are ignored.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import Batches, to_list_array
from coursemill.llm.columns import index_range, array_literal, hash_bucket
from coursemill.plans.joins import skew_safe_join
from coursemill.plans.ranking import top_per_group
from coursemill.session import parallelism
from coursemill.sources.folders import materialize

MAX_CELLS = 4096
COMPONENTS_PER_PART = 1 << 21
QUERIES_PER_LANE = 4096
QUERIES_PER_BLOCK = 256


class Vectors(NamedTuple):
    """A batch of vectors, one per row, with their key coordinates."""

    points: np.ndarray
    keys: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.points[rows], self.keys[rows])


class BoundingBoxes(NamedTuple):
    """The cell and the minimum and maximum key coordinates of each group of vectors."""

    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SearchMethod(Protocol):
    """Interface for vector search methods. A lower cost is a better match."""

    n_keys: int

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cell and key coordinates."""

    def group(self, keys: np.ndarray) -> list[np.ndarray]:
        """Split the rows of one cell into small groups with tight bounding boxes."""

    def least_costs(self, queries: Vectors, boxes: BoundingBoxes) -> np.ndarray:
        """Return the assumed lower bound on the cost for each query and bounding box."""

    def examine(self, queries: Vectors, limits: np.ndarray, group: Vectors) -> tuple:
        """Return query indices, group row indices and costs of pairs that may be within `limits`."""


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    """Return the `id` and `vector` of valid rows, one per id, with `element_type` components."""
    vector = F.col(vector_column)
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        df.filter(F.col(id_column).isNotNull() & is_finite)
        .groupBy(F.col(id_column).cast("bigint").alias("id"))
        .agg(F.min(vector).cast(f"array<{element_type}>").alias("vector"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their cells and keys, materialized for the application's lifetime."""

    entries: DataFrame
    method: SearchMethod
    width: int
    directory: BoundingBoxes
    parts: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        fit: Callable[[np.ndarray, int], SearchMethod],
        sample_size: int,
    ) -> "VectorIndex":
        """Call `fit` with up to `sample_size` vectors and a cell count, then index all vectors."""
        vectors = materialize(vectors)
        n_rows, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        width = max_length or 1
        oversampled = vectors.filter(
            F.pmod(F.xxhash64("id"), max(n_rows, 1)) < 2 * sample_size
        )
        sample = oversampled.orderBy(F.hash("id"), "id").limit(sample_size).toArrow()
        points = (
            _to_padded_matrix(sample["vector"], width)
            if len(sample)
            else np.zeros((1, width))
        )
        method = fit(points.astype(float), min(MAX_CELLS, math.isqrt(n_rows) // 12 + 1))

        entries = materialize(_assign_cells(vectors, method, width))
        keys = [F.col("keys")[i] for i in range(method.n_keys)]
        cell_stats = (
            entries.groupBy("cell")
            .agg(
                F.ceil(F.count("*") * width / COMPONENTS_PER_PART).alias("parts"),
                F.array(*map(F.min, keys)).alias("low"),
                F.array(*map(F.max, keys)).alias("high"),
            )
            .toArrow()
        )
        low, high = (
            _to_padded_matrix(cell_stats[bound], method.n_keys)
            for bound in ("low", "high")
        )
        directory = BoundingBoxes(cell_stats["cell"].to_numpy(), low, high)
        return cls(
            entries, method, width, directory, _to_cell_array(cell_stats, "parts")
        )

    @property
    def element(self) -> str:
        return self.entries.schema["vector"].dataType.elementType.simpleString()

    def search(self, queries: DataFrame, k: int, skip_own: bool) -> DataFrame:
        """Return each query's top `k` as `query_id`, `id`, `cost`, `rank`; smaller ids win ties."""
        queries = materialize(queries)
        unique_queries = queries.groupBy("vector").agg(F.min("id").alias("id"))
        # Identical queries share a result but each excludes its own id, so fetch one extra match.
        results = (
            self._ranked(unique_queries, k + skip_own)
            .groupBy(F.col("query_id").alias("id"))
            .agg(
                F.sort_array(F.collect_list(F.struct("rank", "id", "cost"))).alias(
                    "best"
                )
            )
        )
        hits = (
            F.filter("best", lambda hit: hit["id"] != F.col("id"))
            if skip_own
            else "best"
        )
        return (
            skew_safe_join(
                queries,
                unique_queries.join(results, "id").drop("id"),
                "vector",
                "inner",
            )
            .select(F.col("id").alias("query_id"), F.posexplode(F.slice(hits, 1, k)))
            .select("query_id", "col.id", "col.cost", (F.col("pos") + 1).alias("rank"))
        )

    def _ranked(self, queries: DataFrame, k: int) -> DataFrame:
        task = _SearchTask(self.method, self.width, self.directory, k)
        initial_probes = _assign_cells(queries, self.method, self.width).select(
            "id",
            "vector",
            "keys",
            F.lit(math.inf).alias("limit"),
            F.array("cell").alias("cells"),
        )
        routed = self._meet(
            initial_probes, np.minimum(self.parts, 1), task.route, initial_probes.schema
        )
        hits = self._meet(
            routed,
            self.parts,
            task.answer,
            f"query_id bigint, id bigint, cost {self.element}",
        )
        return top_per_group(hits, ["query_id"], ["cost", "id"], k)

    def _meet(
        self, queries: DataFrame, n_parts: np.ndarray, func: Callable, schema
    ) -> DataFrame:
        """Cogroup queries with the first `n_parts` parts of each of their `cells`; apply `func`."""

        def lookup_by_cell(values: np.ndarray):
            return F.get(array_literal(values), "cell")

        probes = (
            materialize(queries).withColumn("cell", F.explode("cells")).drop("cells")
        )
        lane_counts = probes.groupBy("cell").agg(
            F.ceil(F.count("*") / QUERIES_PER_LANE).alias("lanes")
        )
        n_lanes = _to_cell_array(lane_counts.toArrow(), "lanes")
        n_parts = np.maximum(n_parts, 1)
        probes = probes.withColumn(
            "part", F.explode(index_range(lookup_by_cell(n_parts)))
        ).withColumn("lane", hash_bucket(lookup_by_cell(n_lanes), "id"))
        entries = (
            self.entries.withColumn(
                "part", hash_bucket(lookup_by_cell(self.parts), "id")
            )
            .filter(
                (lookup_by_cell(n_lanes) > 0)
                & (F.col("part") < lookup_by_cell(n_parts))
            )
            .withColumn("lane", F.explode(index_range(lookup_by_cell(n_lanes))))
        )
        # Each cogroup is compute-heavy for its size, so Spark must not coalesce the partitions.
        n_groups = int(n_lanes @ n_parts)
        n_tasks = max(
            1, n_groups // 4, min(2 * n_groups, parallelism(queries.sparkSession))
        )
        group_keys = ("cell", "part", "lane")
        left, right = (
            df.repartition(n_tasks, *group_keys).groupBy(*group_keys)
            for df in (probes, entries)
        )
        return left.cogroup(right).applyInArrow(
            lambda query_table, entry_table: func(query_table, entry_table), schema
        )


def _to_cell_array(table: pa.Table, name: str) -> np.ndarray:
    values = np.zeros(MAX_CELLS, np.int64)
    values[table["cell"].to_numpy()] = table[name].to_numpy()
    return values


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _assign_cells(vectors: DataFrame, method: SearchMethod, width: int) -> DataFrame:
    schema = f"{vectors.schema.toDDL()}, cell int, keys array<double>"
    return vectors.mapInArrow(partial(_assign_cells_in_batches, method, width), schema)


def _assign_cells_in_batches(
    method: SearchMethod, width: int, batches: Batches
) -> Batches:
    for batch in batches:
        cells, keys = method.locate(_to_padded_matrix(batch["vector"], width))
        keys = to_list_array(np.arange(len(batch) + 1) * method.n_keys, keys.ravel())
        yield batch.append_column("cell", pa.array(cells, pa.int32())).append_column(
            "keys", keys
        )


class _TopK:
    """Tracks each query's top `k` entries so far and the cost threshold for new candidates."""

    def __init__(self, limits: np.ndarray, k: int, cost_type: np.dtype):
        self.limits = limits.copy()
        self._costs = np.zeros((len(limits), k), cost_type)
        self._ids = np.zeros((len(limits), k), np.int64)
        self._taken = np.zeros((len(limits), k), bool)

    def held(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, ranks = np.nonzero(self._taken[queries])
        return (
            queries[rows],
            self._ids[queries[rows], ranks],
            self._costs[queries[rows], ranks],
        )

    def offer(self, *candidates: np.ndarray) -> None:
        """Merge candidates, given as arrays of query indices, ids and costs, into the top `k`."""
        k = self._ids.shape[1]
        queries, ids, costs = map(
            np.concatenate, zip(candidates, self.held(np.unique(candidates[0])))
        )
        order = np.lexsort((ids, costs, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k = order[ranks < k]
        kth = order[ranks == k - 1]
        slots = queries[top_k], ranks[ranks < k]
        self._ids[slots], self._costs[slots], self._taken[slots] = (
            ids[top_k],
            costs[top_k],
            True,
        )
        self.limits[queries[kth]] = np.minimum(self.limits[queries[kth]], costs[kth])


@dataclass(frozen=True)
class _SearchTask:
    """Searches one part of a cell for one hash bucket of queries."""

    method: SearchMethod
    width: int
    directory: BoundingBoxes
    k: int

    def route(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        """Return each query with its cost upper bound and the cells that may hold better matches."""
        query_vectors = self._vectors(queries, self.width)
        limits = self._best(queries, query_vectors, entries).limits
        cells = []
        for start in range(0, len(queries), QUERIES_PER_BLOCK):
            block = slice(start, start + QUERIES_PER_BLOCK)
            is_pruned = (
                self.method.least_costs(query_vectors.take(block), self.directory).T
                > limits[block]
            )
            cells += [self.directory.cells[~column] for column in is_pruned.T]
        routed = queries.select(["id", "vector", "keys"]).append_column(
            "limit", pa.array(limits)
        )
        return routed.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    def answer(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        top_k = self._best(queries, self._vectors(queries, self.width), entries)
        rows, ids, costs = top_k.held(np.arange(len(queries)))
        return pa.table(
            {"query_id": queries["id"].take(rows), "id": ids, "cost": costs}
        )

    def _vectors(self, table: pa.Table, width: int) -> Vectors:
        return Vectors(
            _to_padded_matrix(table["vector"], width),
            _to_padded_matrix(table["keys"], self.method.n_keys),
        )

    def _best(
        self, queries: pa.Table, query_vectors: Vectors, entries: pa.Table
    ) -> _TopK:
        """Scan groups in lower-bound order per query, pruning any that cannot improve its top `k`."""
        top_k = _TopK(queries["limit"].to_numpy(), self.k, query_vectors.points.dtype)
        if not len(queries) or not len(entries):
            return top_k
        entries = entries.sort_by("id")
        entry_vectors = self._vectors(entries, query_vectors.points.shape[1])
        candidates = _limit_duplicates(entry_vectors.points, self.k)
        ids, entry_vectors = entries["id"].to_numpy()[candidates], entry_vectors.take(
            candidates
        )
        groups = self.method.group(entry_vectors.keys)
        boxes = BoundingBoxes(
            np.full(len(groups), entries["cell"][0].as_py()),
            np.array([entry_vectors.keys[rows].min(axis=0) for rows in groups]),
            np.array([entry_vectors.keys[rows].max(axis=0) for rows in groups]),
        )
        lower_bounds = self.method.least_costs(query_vectors, boxes).T
        # Probe 1, 2, 4, ... groups per query in each round, so a group scan can batch many queries.
        rounds = np.log2(lower_bounds.argsort(axis=0).argsort(axis=0) + 1).astype(
            np.int8
        )
        for round_index in range(rounds.max() + 1):
            for rows, in_round, group_bounds in zip(
                groups, rounds == round_index, lower_bounds
            ):
                if len(
                    active_queries := np.flatnonzero(
                        in_round & ~(group_bounds > top_k.limits)
                    )
                ):
                    query_indices, entry_indices, costs = self.method.examine(
                        query_vectors.take(active_queries),
                        top_k.limits[active_queries],
                        entry_vectors.take(rows),
                    )
                    top_k.offer(
                        active_queries[query_indices], ids[rows[entry_indices]], costs
                    )
        return top_k


def _limit_duplicates(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first `k` occurrences of each distinct row."""
    rows = points.view(f"V{points.itemsize * points.shape[1]}").ravel()
    order = np.argsort(rows, kind="stable")
    return np.delete(
        np.arange(len(rows)), order[k:][rows[order[k:]] == rows[order[:-k]]]
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances. Fast, but only as precise as the rows' squared norms."""
    squared_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return np.maximum(squared_norms - 2 * left @ right.T, 0)
