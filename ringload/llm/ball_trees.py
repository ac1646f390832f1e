"""Executor-side assignment of integer points to codebook entries, using the anchors hierarchy (Moore, 2000)."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Floating-point tolerance for pruning entries, relative to the squared distances being compared.
_TOLERANCE = 1e-6
_NO_CHILD = -1


class BallTree(NamedTuple):
    """Array-backed ball tree. Node 0 is the root, and each node's ball is centred on the mean of its points.

    Attributes:
        points: ordered so that each node covers ``count`` consecutive points beginning at its ``start``.
        rows: each point's index in the input.
        children: the two child indices of each node, or -1 for a leaf.
        sums: the sum of each node's points.
    """

    points: np.ndarray
    rows: np.ndarray
    children: np.ndarray
    start: np.ndarray
    count: np.ndarray
    sums: np.ndarray
    radius: np.ndarray

    def places(self, node: int) -> slice:
        return slice(self.start[node], self.start[node] + self.count[node])


def build_tree(points: np.ndarray, leaf_size: int) -> BallTree:
    """Build a ball tree middle-out: partition the points into anchors, merge them bottom-up, then recurse into each.

    A node whose points are all identical stays a leaf, regardless of its size.
    """
    coordinates = points.astype(np.float64)
    children = [(_NO_CHILD, _NO_CHILD)]
    count = [len(points)]
    leaf_rows = {0: np.arange(len(points))}
    stack = [0]

    def add_node(
        size: int, child_pair: tuple[int, int] = (_NO_CHILD, _NO_CHILD)
    ) -> int:
        children.append(child_pair)
        count.append(size)
        return len(count) - 1

    while stack:
        node = stack.pop()
        rows = leaf_rows[node]
        if len(rows) <= leaf_size:
            continue
        max_anchors = max(2, min(math.isqrt(len(rows)), -(-len(rows) // leaf_size)))
        labels, pivots, radii = _select_anchors(coordinates[rows], max_anchors)
        if len(pivots) == 1:
            continue
        anchors = [add_node(size) for size in np.bincount(labels)]
        leaf_rows |= {
            anchor: rows[labels == label] for label, anchor in enumerate(anchors)
        }
        stack += anchors
        *merges, (left, right) = _iter_ball_merges(pivots, radii)
        for target, source in merges:
            child_pair = anchors[target], anchors[source]
            anchors[target] = add_node(
                count[child_pair[0]] + count[child_pair[1]], child_pair
            )
        children[node] = anchors[left], anchors[right]
        del leaf_rows[node]
    return _finalize_tree(points, np.array(children), np.array(count), leaf_rows)


def _select_anchors(
    points: np.ndarray, max_anchors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select anchors by farthest-first traversal. Return each point's anchor label, and the anchors' pivots and radii.

    By the triangle inequality, a point within half the distance between its pivot and the new pivot cannot be closer
    to the new one, so it is skipped.
    """
    pivots = [0]
    labels = np.zeros(len(points), np.int64)
    distances = _euclidean_distances(points, points[0])
    while len(pivots) < max_anchors and distances[farthest := distances.argmax()] > 0:
        candidates = np.flatnonzero(
            2 * distances
            > _euclidean_distances(points[pivots], points[farthest])[labels]
        )
        new_distances = _euclidean_distances(points[candidates], points[farthest])
        is_closer = new_distances < distances[candidates]
        labels[candidates[is_closer]], distances[candidates[is_closer]] = (
            len(pivots),
            new_distances[is_closer],
        )
        pivots.append(farthest)
    np.maximum.at(radii := np.zeros(len(pivots)), labels, distances)
    return labels, points[pivots], radii


def _iter_ball_merges(
    pivots: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Greedily merge the pair with the smallest enclosing ball until one ball remains.

    Yields ``(target, source)`` index pairs. The merged ball replaces ``target``.
    """

    def compute_enclosing_radii(ball: int) -> np.ndarray:
        merged_radii = (
            _euclidean_distances(pivots, pivots[ball]) + radii + radii[ball]
        ) / 2
        merged_radii[ball] = np.inf
        return np.maximum(merged_radii, np.maximum(radii, radii[ball]))

    costs = np.array([compute_enclosing_radii(ball) for ball in range(len(radii))])
    for _ in range(len(radii) - 1):
        target, source = divmod(costs.argmin(), len(radii))
        direction = pivots[source] - pivots[target]
        pivots[target] += (
            direction
            * (costs[target, source] - radii[target])
            / (np.linalg.norm(direction) or 1)
        )
        radii[target], radii[source] = costs[target, source], np.inf
        costs[source] = costs[:, source] = np.inf
        costs[target] = costs[:, target] = compute_enclosing_radii(target)
        yield target, source


def _finalize_tree(
    points: np.ndarray,
    children: np.ndarray,
    count: np.ndarray,
    leaf_rows: dict[int, np.ndarray],
) -> BallTree:
    """Order the points by leaf, and precompute each node's sum and radius."""
    start, stack = np.zeros(len(count), np.int64), [0]
    while stack:
        if (node := stack.pop()) not in leaf_rows:
            left, right = children[node]
            start[left], start[right] = start[node], start[node] + count[left]
            stack += [left, right]
    rows = np.concatenate(
        [leaf_rows[leaf] for leaf in sorted(leaf_rows, key=start.__getitem__)]
    )
    points = points[rows]
    node_points = [points[offset : offset + size] for offset, size in zip(start, count)]
    sums = np.array([members.sum(axis=0) for members in node_points])
    radius = np.array(
        [
            _euclidean_distances(members, total / len(members)).max()
            for members, total in zip(node_points, sums)
        ]
    )
    return BallTree(points, rows, children, start, count, sums, radius)


class Codebook:
    """Integer codebook entries, with pairwise distances precomputed for :func:`assign_nearest_entries`."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.coordinates = entries.astype(np.float64)
        # Ties go to the lower index, so only the first occurrence of a duplicate entry is a candidate.
        self.distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        self.apart = np.array(
            [
                _euclidean_distances(self.coordinates, entry)
                for entry in self.coordinates
            ]
        )


def assign_nearest_entries(
    tree: BallTree, codebook: Codebook
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield nodes that partition the points, each with its points' nearest entries. Ties go to the lower index.

    Each node inherits its parent's candidates and prunes those that, everywhere in its ball, are farther away than
    the candidate nearest its centre. If one candidate remains, the node is yielded with only that entry and its
    points are not scanned. A leaf with several candidates compares its points against them exactly.
    """
    max_abs = float(max(np.abs(tree.points).max(), np.abs(codebook.entries).max()))
    # Matrix multiplication is much faster in float64 than in int64, and is exact below 2^53.
    exact_dtype = (
        np.float64 if 3 * tree.points.shape[1] * max_abs**2 < 2**53 else np.int64
    )
    entries = codebook.entries.astype(exact_dtype)
    squared_norms = (entries**2).sum(axis=1)
    centres = tree.sums / tree.count[:, None]
    stack = [(0, codebook.distinct)]
    while stack:
        node, candidates = stack.pop()
        squared_distances = (
            _euclidean_distances(codebook.coordinates[candidates], centres[node]) ** 2
        )
        nearest = squared_distances.argmin()
        # Upper bound on how much the difference of two squared distances can change within one radius of the centre.
        margin = 2 * tree.radius[node] * codebook.apart[candidates[nearest], candidates]
        candidates = candidates[
            squared_distances
            <= (squared_distances[nearest] + margin) * (1 + _TOLERANCE)
        ]
        if len(candidates) == 1:
            yield node, candidates
        elif tree.children[node, 0] == _NO_CHILD:
            dot_products = (
                tree.points[tree.places(node)].astype(exact_dtype)
                @ entries[candidates].T
            )
            yield node, candidates[
                (squared_norms[candidates] - 2 * dot_products).argmin(axis=1)
            ]
        else:
            stack += [(child, candidates) for child in tree.children[node]]


def entry_totals(tree: BallTree, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the points assigned to each entry, using cached totals for single-entry nodes."""
    counts = np.zeros(len(codebook.entries), np.int64)
    sums = np.zeros_like(codebook.entries)
    for node, assignments in assign_nearest_entries(tree, codebook):
        is_single_entry = len(assignments) == 1
        np.add.at(counts, assignments, tree.count[node] if is_single_entry else 1)
        np.add.at(
            sums,
            assignments,
            tree.sums[node] if is_single_entry else tree.points[tree.places(node)],
        )
    return counts, sums


def nearest_entries(
    tree: BallTree, codebook: Codebook
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest entry and the squared distance to it, in input order."""
    nearest = np.empty(len(tree.points), np.int64)
    for node, assignments in assign_nearest_entries(tree, codebook):
        nearest[tree.places(node)] = assignments
    squared_distances = ((tree.points - codebook.entries[nearest]) ** 2).sum(axis=1)
    input_order = np.argsort(tree.rows)
    return nearest[input_order], squared_distances[input_order]


def _euclidean_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
