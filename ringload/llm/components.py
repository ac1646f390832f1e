"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.llm.frames import Workspace, keep

_EDGE_BATCH_SIZE = 1_000_000


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(a, b)`` to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    root = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)`` of longs, labelling each component by its smallest node.

    The smallest node of each component is omitted. Edges are undirected and may contain duplicates.
    Each task holds a bounded number of edges in memory. High-degree nodes only go through aggregations,
    which combine map-side, and joins, whose skewed partitions are split by adaptive query execution.
    """
    with Workspace(edges.sparkSession) as workspace:
        stars = workspace.save(_contract_locally(edges))
        while not _is_star_forest(stars):
            previous, stars = stars, workspace.save(
                _contract_locally(_small_star(_large_star(stars)))
            )
            workspace.release(previous)
        return keep(
            stars.select(
                F.col("a").alias("node"), F.col("b").alias("component")
            ).distinct()
        )


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract edges within each partition, in batches. Every output edge points from ``a`` to a smaller ``b``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, num_edges = [], 0
        for batch in batches:
            buffered.append(batch)
            num_edges += len(batch)
            if num_edges >= _EDGE_BATCH_SIZE:
                yield _contract_batches(buffered)
                buffered, num_edges = [], 0
        if num_edges:
            yield _contract_batches(buffered)

    return (
        edges.select("a", "b")
        .hint("rebalance", "a", "b")
        .mapInArrow(contract_partition, "a long, b long")
    )


def _contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.concat_batches(batches)
    return pa.record_batch(
        list(compute_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())),
        ["a", "b"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("a").alias("b")).agg(
        F.min("b").alias("smallest")
    )
    return edges.join(min_neighbours, "b", "left").select(
        "a", F.coalesce("smallest", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    source = F.when(F.col("b") == F.col("smallest"), F.col("a")).otherwise(F.col("b"))
    return edges.join(min_neighbours, "a").select(
        source.alias("a"), F.col("smallest").alias("b")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one parent. Parents get a self-loop, so they pass only if they are roots."""
    parents = edges.union(edges.select("b", "b"))
    return (
        parents.groupBy("a")
        .agg((F.min("b") != F.max("b")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )
