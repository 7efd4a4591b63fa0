"""Compute connected components without loading the whole graph into a single task or machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import materialize_lookup
from marketframe.workspace import truncate_lineage

EDGE_SCHEMA = "node long, parent long"
_EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node ID in its component, given (`node`, `parent`) edges.

    Root nodes are omitted from the result. Each iteration repoints every edge to its parent's minimum
    parent (pointer jumping), which halves long paths, and then merges the edges within each partition.
    Edges are never collected by parent, so one huge component is distributed as evenly as many small ones.
    """
    edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        edges = truncate_lineage(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_edges, EDGE_SCHEMA)
        )
        as_child = edges.select(
            F.col("node").alias("parent"), F.col("parent").alias("above")
        )
        as_parent = edges.select("parent", F.lit(None).alias("above"))
        parent_updates = materialize_lookup(
            as_child.union(as_parent)
            .groupBy("parent")
            .agg(F.min("above").alias("above"), F.count("*").alias("links"))
            .filter(F.col("above").isNotNull() & (F.col("links") > 1))
        )
        if parent_updates.isEmpty():
            return edges
        edges = edges.join(parent_updates, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (`left`, `right`) pair in place. `roots` maps each element to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_root_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root."""
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[roots[is_non_root]]}
    )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_batches(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(edge_batches)
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoints.reshape(2, len(edges)))
        return build_root_edges(nodes, roots)

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _EDGES_PER_BATCH:
            yield merge_batches(pending)
            # Carry over the last edge in case its node has more edges in the next batch.
            pending = [batch[-1:]]
    if pending:
        yield merge_batches(pending)
