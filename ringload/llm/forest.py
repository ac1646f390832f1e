"""Near-duplicate embedding detection using a forest of random-projection spill trees (Liu et al., 2004)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import bind, column
from ringload.llm.arrays import (
    to_list_array,
    to_matrix,
    group_indices_by_key,
    splitmix64,
)
from ringload.llm.components import connected_components, compute_star_edges
from ringload.llm.frames import Workspace, keep
from ringload.llm.vectors import group_duplicates, deduplicate_by_id

# Size of the pool of random directions. Each split selects one based on its position in the tree.
_NUM_DIRECTIONS = 1024
# Core radius, in spill margins. A vector this close to its group's centroid would spill at over 25% of all splits.
_CORE_MARGINS = 3
_LINK_SCHEMA = "a long, b long, links long"


def link_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    group_col: str | None = None,
    num_trees: int = 12,
    leaf_size: int = 256,
    spill: float = 0.5,
    tile_rows: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors with a double-precision cosine similarity of at least ``threshold``, per ``group_col`` value.

    Each tree recursively bisects a group with random hyperplanes through its centroid until the expected leaf size
    is ``leaf_size``. A vector near a hyperplane is assigned to both sides. ``spill`` sets that margin, in standard
    deviations of the projected distance between a pair at the threshold. With the defaults and vectors spread over
    the sphere, a split separates such a pair 1.3% of the time, and at depth 30 the chance that every tree misses it
    is about one in a million. Vectors so close to the centroid that they would spill repeatedly are not split: they
    form a single leaf, together with every vector that is close enough to link with them.

    Vectors are compared within leaves, and each pair is counted only in the first leaf it shares. Exact duplicates
    are collapsed into one vector. A leaf larger than ``tile_rows``, such as a large cluster of near-duplicates, is
    compared in tiles across many tasks, which emit link counts and spanning edges rather than all pairs.

    Returns one row per id: ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``.
    Vectors that are null, all zero, contain a null or non-finite value, or have a null group are never linked, nor
    are vectors of different dimensions. Rows with a null id are dropped, duplicate ids are reduced to one row (see
    :func:`deduplicate_by_id`), and other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    group_key = column(group_col) if group_col else F.lit(0)
    with Workspace(embeddings.sparkSession) as workspace:
        deduped = workspace.save(
            deduplicate_by_id(embeddings, id_col, vector_col, group_key.alias("label"))
        )
        valid = (
            deduped.dropna()
            .withColumn("group", F.struct("label", F.size("vector").alias("width")))
            .drop("label")
        )
        members = workspace.save(group_duplicates(valid, ["group", "vector"]))
        nodes = members.filter("id = node").drop("id")
        assigned = workspace.save(
            _assign_leaves(
                nodes, num_trees, leaf_size, math.sqrt(2 - 2 * threshold), spill, seed
            )
        )
        matches = workspace.save(_compare(assigned, threshold, tile_rows))
        with workspace.owning():
            components = connected_components(matches.filter("b is not null"))
        degrees = matches.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        id_to_node = deduped.select("id").join(
            members.select("id", "node", "copies"), "id", "left"
        )
        component_id = F.coalesce("component", "node", "id")
        return keep(
            id_to_node.withColumn("node", F.coalesce("node", "id"))
            .join(degrees, "node", "left")
            .join(components, "node", "left")
            .select(
                F.col("id").alias("vec_id"),
                (
                    F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
                ).alias("n_links"),
                component_id.alias("component_id"),
                (F.col("id") == component_id).alias("kept"),
            )
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _assign_leaves(
    nodes: DataFrame,
    num_trees: int,
    leaf_size: int,
    max_dist: float,
    spill: float,
    seed: int,
) -> DataFrame:
    """Return each node with the sorted ids of its ``leaves``. Linked unit vectors are at most ``max_dist`` apart."""
    vector = F.col("vector").cast("array<double>")
    max_abs = F.array_max(F.transform(vector, lambda value: F.abs(value)))
    scaled_vector = bind(
        max_abs, lambda divisor: F.transform(vector, lambda value: value / divisor)
    )
    scaled = nodes.select("group", scaled_vector.alias("v"))
    norms = scaled.withColumn(
        "norm",
        F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, value: acc + value * value)),
    )
    # Round the means so that the hyperplanes do not depend on floating-point summation order.
    centroids = (
        norms.select("group", "norm", F.posexplode_outer("v"))
        .groupBy("group", "pos")
        .agg(
            F.round(F.avg(F.col("col") / F.col("norm")), 6).alias("mean"),
            F.count("*").alias("size"),
        )
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            ),
            F.max("size").alias("size"),
        )
    )
    depth = F.greatest(F.ceil(F.log2(F.col("size") / leaf_size)), F.lit(0)).alias(
        "depth"
    )
    root = F.xxhash64("group").alias("root")
    tree_inputs = nodes.join(centroids, "group").select(
        "node", "copies", "vector", "centre", depth, root
    )

    def find_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, indices in group_indices_by_key(
                pc.list_value_length(batch["vector"]).to_numpy()
            ):
                sub_batch = batch.take(indices)
                points = _l2_normalize(to_matrix(sub_batch["vector"])) - to_matrix(
                    sub_batch["centre"]
                )
                directions = np.random.default_rng([seed, dim]).standard_normal(
                    (_NUM_DIRECTIONS, dim)
                )
                roots = sub_batch["root"].to_numpy()
                depths = sub_batch["depth"].to_numpy()
                leaves = _traverse_trees(
                    points,
                    roots,
                    depths,
                    directions,
                    num_trees,
                    max_dist,
                    spill * max_dist,
                )
                yield sub_batch.select(["node", "copies", "vector"]).append_column(
                    "leaves", leaves
                )

    vector_type = nodes.schema["vector"].dataType.simpleString()
    return tree_inputs.mapInArrow(
        find_leaves, f"node long, copies long, vector {vector_type}, leaves array<long>"
    )


def _traverse_trees(
    points: np.ndarray,
    roots: np.ndarray,
    depths: np.ndarray,
    directions: np.ndarray,
    num_trees: int,
    max_dist: float,
    margin: float,
) -> pa.ListArray:
    """Route all points outside the core down each tree. A branch id is a hash of its parent's id and its side."""
    radii = np.linalg.norm(points, axis=1)
    outside_core = np.flatnonzero(radii > _CORE_MARGINS * margin)
    near_core = radii <= _CORE_MARGINS * margin + max_dist + 1e-9
    point_indices = [np.flatnonzero(near_core)]
    leaf_ids = [roots[near_core]]
    for tree in range(num_trees):
        rows = outside_core
        branches = splitmix64(roots[outside_core] ^ tree)
        for level in range(depths.max()):
            projections = np.einsum(
                "ij,ij->i",
                points[rows],
                directions[branches % np.uint64(_NUM_DIRECTIONS)],
            )
            at_leaf = depths[rows] <= level
            below = ~at_leaf & (projections <= margin)
            above = ~at_leaf & (projections >= -margin)
            rows = np.concatenate([rows[at_leaf], rows[below], rows[above]])
            branches = np.concatenate(
                [
                    branches[at_leaf],
                    splitmix64(branches[below]),
                    splitmix64(~branches[above]),
                ]
            )
        point_indices.append(rows)
        leaf_ids.append(branches.view(np.int64))
    point_indices = np.concatenate(point_indices)
    leaf_ids = np.concatenate(leaf_ids)
    return to_list_array(
        leaf_ids[np.lexsort((leaf_ids, point_indices))], np.bincount(point_indices)
    )


def _compare(placed: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Compare vectors per leaf, emitting partial link counts ``(a, null, links)`` and spanning edges ``(a, b, 0)``."""
    exploded = placed.withColumn("leaf", F.explode("leaves"))
    leaf_sizes = exploded.groupBy("leaf").count().filter("count > 1")
    tiled = exploded.join(
        leaf_sizes.select("leaf", F.ceil(F.col("count") / tile_rows).alias("tiles")),
        "leaf",
    )
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    tiled = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_pair_cols = {
        "low": F.least("tile", "other"),
        "high": F.greatest("tile", "other"),
    }
    tile_pairs = tiled.withColumns(tile_pair_cols).drop("tiles", "other")

    def compare_tiles(key: tuple, rows: pa.Table) -> pa.Table:
        leaf, low, high = (scalar.as_py() for scalar in key)
        tiles = rows["tile"].to_numpy()
        unit_vectors = _l2_normalize(to_matrix(rows["vector"]))
        left = np.flatnonzero(tiles == low)
        right = np.flatnonzero(tiles == high)
        is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if low == high:
            is_match = np.triu(is_match, 1)
        left_mask = is_match.any(axis=1)
        right_mask = is_match.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        is_match = is_match[np.ix_(left_mask, right_mask)] & ~_shares_earlier_leaf(
            rows["leaves"].combine_chunks(), leaf, left, right
        )

        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        degrees = np.bincount(
            np.r_[left, right],
            np.r_[is_match @ copies[right], copies[left] @ is_match],
            len(nodes),
        )
        pairs = np.nonzero(is_match)
        a, b = compute_star_edges(left[pairs[0]], right[pairs[1]])
        linked = np.flatnonzero(degrees)
        counts = {
            "a": nodes[linked],
            "b": pa.nulls(len(linked), pa.int64()),
            "links": degrees[linked].astype(np.int64),
        }
        spanning_edges = {
            "a": nodes[a],
            "b": nodes[b],
            "links": np.zeros(len(a), np.int64),
        }
        return pa.concat_tables([pa.table(counts), pa.table(spanning_edges)])

    return tile_pairs.groupBy("leaf", "low", "high").applyInArrow(
        compare_tiles, _LINK_SCHEMA
    )


def _shares_earlier_leaf(
    leaves: pa.ListArray, leaf: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs that share a leaf with an id smaller than ``leaf``."""
    sides = [leaves.take(rows) for rows in (left, right)]
    leaf_ids = [side.flatten().to_numpy() for side in sides]
    shared = np.intersect1d(*(ids[ids < leaf] for ids in leaf_ids))
    membership = []
    for side, ids in zip(sides, leaf_ids):
        is_shared = np.isin(ids, shared)
        membership.append(np.zeros((len(side), len(shared)), np.float32))
        membership[-1][
            pc.list_parent_indices(side).to_numpy()[is_shared],
            np.searchsorted(shared, ids[is_shared]),
        ] = 1
    return membership[0] @ membership[1].T > 0
