"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

Each pass rehashes the nodes and merges each one into the lowest-hash node that any task finds
connected to it. A task's local search acts as a partial aggregate: it covers at least both
endpoints of each edge, regardless of partitioning. The graph therefore shrinks geometrically even
if it is one long chain, and a high-degree node's edges never need to be in a single partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.plans.joins import skew_safe_join
from coursemill.sources.folders import Scratch, materialize

# Approximate number of edges that a task buffers at a time.
EDGES_IN_MEMORY = 1_000_000

_ENDPOINT_COLUMNS = ("source", "target")


def connected_components(
    edges: DataFrame, single_task_threshold: int = 100_000
) -> DataFrame:
    """Label each `node` with its `component`, given edges with bigint `source` and `target`.

    The label is one of the component's nodes. Once the graph has at most `single_task_threshold`
    edges, the final pass runs in a single task.
    """
    single_task_threshold = min(single_task_threshold, EDGES_IN_MEMORY)
    with Scratch(edges.sparkSession, "components") as scratch:
        merges = []
        while (
            edges := scratch.keep(_deduplicate_edges(edges))
        ).count() > single_task_threshold:
            merges.append(scratch.keep(_merge_targets(edges, salt=len(merges))))
            for endpoint in _ENDPOINT_COLUMNS:
                joined = skew_safe_join(
                    edges, merges[-1].toDF(endpoint, "into"), endpoint
                )
                edges = joined.drop(endpoint).withColumnRenamed("into", endpoint)
        labels = _merge_targets(edges.coalesce(1), salt=len(merges)).toDF(
            "node", "component"
        )
        # A merge target missing from later passes already represents its entire component.
        for merge in reversed(merges):
            labels = skew_safe_join(
                merge, labels.toDF("into", "component"), "into"
            ).select("node", F.coalesce("component", "into").alias("component"))
        return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical = edges.filter("source != target").select(
        F.least(*_ENDPOINT_COLUMNS), F.greatest(*_ENDPOINT_COLUMNS)
    )
    return canonical.toDF(*_ENDPOINT_COLUMNS).distinct()


def _merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Map each `node` to its merge target (`into`) for this pass."""
    return (
        edges.withColumns(
            {
                f"{endpoint}_hash": F.xxhash64(endpoint, F.lit(salt))
                for endpoint in _ENDPOINT_COLUMNS
            }
        )
        .mapInArrow(_contract_partition, "node bigint, into bigint")
        .groupBy("node")
        .agg(F.min_by("into", F.xxhash64("into", F.lit(salt))).alias("into"))
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_IN_MEMORY:
            yield _contract(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-hash node reachable through the given edges."""
    endpoints = np.concatenate([edges[endpoint] for endpoint in _ENDPOINT_COLUMNS])
    hashes = np.concatenate(
        [edges[f"{endpoint}_hash"] for endpoint in _ENDPOINT_COLUMNS]
    )
    # The hash is collision-free for bigints, so nodes can be indexed in hash order.
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    left, right = np.split(node_indices, 2)
    root = np.arange(len(first_indices))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    nodes = endpoints[first_indices]
    return pa.record_batch({"node": nodes, "into": nodes[root]})
