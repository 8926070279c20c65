"""Near-duplicate document detection using a multi-index Hamming join of MinHash signatures.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share a join key (see `minhash`) form a bucket whose leader is its smallest node.
   Buckets with the same leader are merged into a neighbourhood, so near-duplicates are compared
   once rather than once per key.
3. Neighbourhoods are hash-partitioned into tiles of bounded size, with the leader replicated to
   each. One task filters a tile's candidate pairs by sketch. Only the remaining nodes are joined
   to their texts, and a second task verifies their edges on the full shingle sets. It skips pairs
   that are already connected, so a tile emits fewer edges than it has nodes.
4. This fully resolves single-tile neighbourhoods and connects a very large near-duplicate group in
   linear time. In multi-tile neighbourhoods, nodes still outside the largest component are then
   compared with all others, again by tile. No pairs are lost to capping or sampling.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import Batches, kernel_udf, text_or_empty
from coursemill.llm.columns import index_range, hash_bucket
from coursemill.llm.frames import broadcast_if_small
from coursemill.llm.minhash import SKETCH_TYPE, Similarity, Sketches
from coursemill.plans.components import connected_components
from coursemill.plans.joins import skew_safe_join, union_by_name
from coursemill.session import parallelism
from coursemill.sources.folders import Scratch, materialize

# A node uses one slot of its tile's capacity per this many shingles, rounded up.
SHINGLES_PER_TILE_SLOT = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    tile_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (its component's smallest id) and `kept`.

    Texts are split on ASCII whitespace, with A-Z lowercased. By default, two texts match if their
    sets of five-word shingles have a Jaccard similarity of at least 0.8. Texts are never truncated,
    and one shorter than the shingle size becomes a single shingle.

    A text that is null or has no words matches nothing. Every row is returned and compared on its
    own text, even if its id is duplicated. `component_id` is null only if all ids in the group are.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    assignments = _assign_representatives(
        docs, similarity, tile_size, id_column, text_column
    )
    return assignments.select(
        F.col("origin.id").alias(id_column),
        "n_shingles",
        F.col("keeper.id").alias("component_id"),
        F.col("origin.id").eqNullSafe(F.col("keeper.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    tile_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id from each group of `find_near_duplicate_groups`.

    Exactly one row per group is returned, unchanged, even if rows or ids are duplicated.
    """
    duplicates = materialize(
        _assign_representatives(docs, similarity, tile_size, id_column, text_column)
        .groupBy("origin", (F.col("origin") == F.col("keeper")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    n_keys, n_retained_keys = duplicates.agg(F.count("*"), F.count_if("stays")).first()
    keyed_docs = docs.select(
        _row_key(id_column, text_column), F.struct("*").alias("row")
    )
    deduped = keyed_docs.join(
        broadcast_if_small(duplicates.select("origin"), n_keys), "origin", "left_anti"
    )
    if n_retained_keys:
        deduped = union_by_name(
            deduped,
            _deduplicate_by_origin(
                keyed_docs, duplicates.filter("stays"), n_retained_keys
            ),
        )
    return deduped.select("row.*")


def _row_key(id_column: str, text_column: str) -> Column:
    """Build the composite key of an input row. It sorts by id, with nulls last."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    ).alias("origin")


def _deduplicate_by_origin(df: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Return one row per `origin` in `keys`. If `keys` is small, only matching rows are shuffled."""
    distinct_keys = broadcast_if_small(keys.select("origin").distinct(), max_keys)
    return df.join(distinct_keys, "origin", "left_semi").dropDuplicates(["origin"])


def _assign_representatives(
    docs: DataFrame,
    similarity: Similarity | None,
    tile_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `origin` and `n_shingles`, with its group's smallest origin as `keeper`."""
    spark = docs.sparkSession
    similarity = similarity or Similarity.jaccard()
    texts = docs.select(
        _row_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    sketch_udf = kernel_udf(spark, SKETCH_TYPE, similarity.sketcher)
    with Scratch(spark, "near-duplicates") as scratch:
        sketches = scratch.keep(
            texts.select("origin", sketch_udf(F.col("text")).alias("set")).select(
                "origin", "set.*"
            )
        )
        nodes = scratch.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min(F.struct("origin", "n_shingles", "sketch")).alias("first"))
            .select("digest", "first.*", F.monotonically_increasing_id().alias("node"))
        )
        components = _ComponentFinder(texts, similarity, tile_size, scratch).components(
            nodes
        )
        labelled = _with_component(nodes.select("node", "digest", "origin"), components)
        representatives = labelled.groupBy("component").agg(
            F.min("origin").alias("keeper")
        )
        digest_lookup = skew_safe_join(labelled, representatives, "component").select(
            "digest", "keeper"
        )
        return materialize(
            skew_safe_join(sketches, digest_lookup, "digest").select(
                "origin", "n_shingles", F.coalesce("keeper", "origin").alias("keeper")
            )
        )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


class _ComponentFinder:
    """Finds the connected components of the near-duplicate graph."""

    def __init__(
        self, texts: DataFrame, similarity: Similarity, tile_size: int, scratch: Scratch
    ):
        self._texts = texts
        self._similarity = similarity
        self._tile_size = tile_size
        self._scratch = scratch

    def components(self, nodes: DataFrame) -> DataFrame:
        members = self._scratch.keep(
            self._neighbourhoods(nodes)
            .join(nodes.drop("digest"), "node")
            .withColumn("seats", F.ceil(F.col("n_shingles") / SHINGLES_PER_TILE_SLOT))
        )
        large_groups = self._scratch.keep(
            members.groupBy("leader")
            .agg(self._n_tiles(F.sum("seats")).alias("n_tiles"))
            .filter("n_tiles > 1")
        )
        edges = self._confirmed(self._shortlist(self._own_tiles(members, large_groups)))
        components = connected_components(edges)
        if large_groups.isEmpty():
            return components
        large_group_members = _with_component(
            skew_safe_join(members, large_groups, "leader", "inner"), components
        )
        candidates = self._shortlist(
            self._remaining_tiles(self._scratch.keep(large_group_members))
        )
        if candidates.isEmpty():
            return components
        known_edges = components.toDF(*edges.columns)
        return connected_components(known_edges.union(self._confirmed(candidates)))

    def _n_tiles(self, n_slots: Column) -> Column:
        return F.ceil(n_slots / self._tile_size)

    def _neighbourhoods(self, nodes: DataFrame) -> DataFrame:
        """Return the distinct (`leader`, `node`) pairs of all buckets with more than one node."""
        keys = nodes.select("node", "n_shingles", "sketch").mapInArrow(
            partial(_generate_join_keys, self._similarity), "key bigint, node bigint"
        )
        buckets = keys.groupBy("key").agg(
            F.min("node").alias("leader"), F.count("*").alias("size")
        )
        members = skew_safe_join(
            keys, buckets.filter("size > 1").drop("size"), "key", "inner"
        )
        return members.select("leader", "node").distinct()

    def _own_tiles(self, members: DataFrame, large_groups: DataFrame) -> DataFrame:
        """Assign each member to one tile of its neighbourhood, replicating the leader to all."""
        n_tiles = F.coalesce("n_tiles", F.lit(1))
        tiles = F.when(
            F.col("node") == F.col("leader"), index_range(n_tiles)
        ).otherwise(F.array(hash_bucket(n_tiles, "leader", "node")))
        assignments = skew_safe_join(members, large_groups, "leader").withColumn(
            "column", F.explode(tiles)
        )
        return assignments.withColumns(
            dict(
                row=F.lit(0),
                component=F.col("node"),
                asks=F.lit(True),
                answers=F.lit(True),
            )
        )

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to a grid of tiles for the second pass.

        Members outside the largest component form the probe side (`asks`) and are hashed to a grid
        row. All members form the build side (`answers`) and are hashed to a grid column.
        """
        unresolved_groups = (
            members.groupBy("leader", "component")
            .agg(F.sum("seats").alias("seats"))
            .groupBy("leader")
            .agg(
                F.max(F.struct("seats", "component"))["component"].alias("main"),
                self._n_tiles(F.sum("seats") - F.max("seats")).alias("n_rows"),
            )
            .filter("n_rows > 0")
        )

        def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
            side_flags = F.lit(is_probe).alias("asks"), F.lit(not is_probe).alias(
                "answers"
            )
            return F.struct(row.alias("row"), column.alias("column"), *side_flags)

        n_rows = F.col("n_rows")
        n_columns = F.col("n_tiles")
        node_row = hash_bucket(n_rows, "node")
        node_column = hash_bucket(n_columns, "node")
        build_tiles = F.transform(
            index_range(n_rows), lambda row: assign_tile(row, node_column, False)
        )
        probe_tiles = F.transform(
            index_range(n_columns), lambda column: assign_tile(node_row, column, True)
        )
        assignments = F.when(
            F.col("component") == F.col("main"), build_tiles
        ).otherwise(F.concat(build_tiles, probe_tiles))
        return skew_safe_join(members, unresolved_groups, "leader", "inner").select(
            "*", F.inline(assignments)
        )

    def _shortlist(self, assignments: DataFrame) -> DataFrame:
        """Keep the rows whose sketch is close to one from another component in the same tile."""
        tiled_nodes = assignments.select(
            F.xxhash64("leader", "row", "column").alias("tile"),
            *("node", "component", "asks", "answers", "origin", "n_shingles", "sketch"),
        )
        filter_fn = partial(_filter_candidates, self._similarity)
        return self._scratch.keep(
            _partition_by_tile(tiled_nodes).mapInArrow(filter_fn, tiled_nodes.schema)
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates on their full shingle sets and return each tile's spanning forest."""
        texts = _deduplicate_by_origin(self._texts, candidates, candidates.count())
        verify_fn = partial(_verify_candidates, self._similarity)
        return _partition_by_tile(
            candidates.join(texts, "origin").drop("origin")
        ).mapInArrow(verify_fn, "source bigint, target bigint")


def _partition_by_tile(df: DataFrame) -> DataFrame:
    # Comparison is CPU-heavy for its input size, so Spark must not coalesce these partitions.
    partitioned = df.repartition(parallelism(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "node")


def _generate_join_keys(similarity: Similarity, batches: Batches) -> Batches:
    for batch in batches:
        keys = similarity.keys(Sketches(batch, similarity).signatures)
        nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
        yield pa.record_batch({"key": keys.ravel(), "node": nodes})


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by tile so that no tile spans a batch boundary."""
    buffer = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        if last_tile_start := np.searchsorted(tiles, tiles[-1]):
            yield pa.Table.from_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_tiles(table: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice with its probe-side and build-side row indices."""
    tiles, is_probe, is_build = (
        table[name].to_numpy() for name in ("tile", "asks", "answers")
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(tiles)]
    ):
        rows = np.arange(start, end)
        yield slice(start, end), rows[is_probe[start:end]], rows[is_build[start:end]]


def _filter_candidates(similarity: Similarity, batches: Batches) -> Batches:
    for table in _rebatch_by_tile(batches):
        sketches = Sketches(table, similarity)
        components = table["component"].to_numpy()
        is_candidate = np.zeros(len(table), bool)
        for _, probe_rows, build_rows in _iter_tiles(table):
            for row in probe_rows:
                matches = sketches.close_to(
                    row, build_rows[components[build_rows] != components[row]]
                )
                if len(matches):
                    is_candidate[row] = is_candidate[matches] = True
        yield from table.filter(is_candidate).to_batches()


def _verify_candidates(similarity: Similarity, batches: Batches) -> Batches:
    for table in _rebatch_by_tile(batches):
        pairs = np.array(
            list(_iter_spanning_edges(table, similarity)), np.intp
        ).reshape(-1, 2)
        nodes = table["node"].to_numpy()
        yield pa.record_batch(
            {"source": nodes[pairs[:, 0]], "target": nodes[pairs[:, 1]]}
        )


def _iter_spanning_edges(
    table: pa.Table, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    sketches = Sketches(table, similarity)
    texts = table["text"].cast(pa.binary())
    components = table["component"].to_numpy().copy()
    get_shingles = cache(lambda row: similarity.shingles(texts[row].as_py()))
    for tile_slice, probe_rows, build_rows in _iter_tiles(table):
        get_shingles.cache_clear()
        labels = components[tile_slice]
        for row in probe_rows.tolist():
            unconnected = build_rows[components[build_rows] != components[row]]
            for other in (
                sketches.close_to(row, unconnected).tolist() if len(unconnected) else ()
            ):
                is_unconnected = components[other] != components[row]
                if is_unconnected and similarity.links(
                    get_shingles(row), get_shingles(other)
                ):
                    labels[labels == components[other]] = components[row]
                    yield row, other
