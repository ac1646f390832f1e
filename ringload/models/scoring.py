"""Executor-side recommendation scoring: update users' top-k lists with one block of items."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize these functions with the task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Users and items per matrix multiplication, small enough for the result to fit in the CPU cache.
_TILE_USERS, _TILE_ITEMS = 512, 1024
# Allows for float32 rounding error when pruning items by their score upper bound.
BOUND_SLACK = 1.001


def update_top_k(users: pa.Table, items: pa.Table, length: int) -> pa.Table:
    """Merge a block of items into each user's ``item_ids`` and ``scores``, sorted by descending score.

    A user's ``seen`` items are excluded. Lists are padded to ``length`` with scores of negative infinity. A user
    stays ``open`` if an item whose norm is at most the block's minimum could still enter their list.
    """
    top_k = users.select(users.schema.names[:4]).append_column(
        "open", pa.repeat(False, len(users))
    )
    if not len(users) or not len(items):
        return top_k
    item_ids = items[0].to_numpy()
    item_vectors = _to_matrix(items[1].combine_chunks())
    item_norms = np.linalg.norm(item_vectors, axis=1)
    norm_order = np.lexsort((item_ids, -item_norms))
    item_ids = item_ids[norm_order]
    item_vectors = item_vectors[norm_order]
    id_order = np.argsort(item_ids)
    updated_batches = []
    for batch in users.to_batches(_TILE_USERS):
        user_vectors = _to_matrix(batch["factors"])
        top_ids, top_scores = (
            _to_matrix(batch["item_ids"]).copy(),
            _to_matrix(batch["scores"]).copy(),
        )
        seen_rows = pc.list_parent_indices(batch["seen"]).to_numpy()
        seen_cols = id_order[
            np.searchsorted(
                item_ids, batch["seen"].flatten().to_numpy(), sorter=id_order
            )
        ]
        _update_top_k_in_place(
            user_vectors,
            top_ids,
            top_scores,
            seen_rows,
            seen_cols,
            item_ids,
            item_vectors,
        )
        offsets = np.arange(0, top_ids.size + 1, length, dtype=np.int32)
        merged = [
            pa.ListArray.from_arrays(offsets, values.ravel())
            for values in (top_ids, top_scores)
        ]
        can_improve = (
            np.linalg.norm(user_vectors, axis=1) * item_norms.min() * BOUND_SLACK
            > top_scores[:, -1]
        )
        updated_batches.append(
            pa.record_batch(
                [batch[0], batch["factors"], *merged, can_improve], top_k.schema.names
            )
        )
    return pa.Table.from_batches(updated_batches)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _update_top_k_in_place(
    user_vectors: np.ndarray,
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    seen_rows: np.ndarray,
    seen_cols: np.ndarray,
    item_ids: np.ndarray,
    item_vectors: np.ndarray,
) -> None:
    length = top_ids.shape[1]
    user_norms = np.linalg.norm(user_vectors, axis=1)
    for start in range(0, len(item_ids), _TILE_ITEMS):
        # This tile's first item has the largest remaining norm, and a score is at most the product of the norms.
        can_improve = (
            user_norms * np.linalg.norm(item_vectors[start]) * BOUND_SLACK
            > top_scores[:, -1]
        )
        if not can_improve.any():
            return
        tile_scores = (
            user_vectors[can_improve] @ item_vectors[start : start + _TILE_ITEMS].T
        )
        seen_mask = (
            (seen_cols >= start)
            & (seen_cols < start + _TILE_ITEMS)
            & can_improve[seen_rows]
        )
        tile_scores[
            (np.cumsum(can_improve) - 1)[seen_rows[seen_mask]],
            seen_cols[seen_mask] - start,
        ] = -np.inf

        has_better_item = tile_scores.max(axis=1) > top_scores[can_improve, -1]
        rows = np.flatnonzero(can_improve)[has_better_item]
        tile_scores = tile_scores[has_better_item]
        top_cols = np.argpartition(
            tile_scores, -min(length, tile_scores.shape[1]), axis=1
        )[:, -length:]
        merged_scores = np.hstack(
            [top_scores[rows], np.take_along_axis(tile_scores, top_cols, axis=1)]
        )
        merged_ids = np.hstack([top_ids[rows], item_ids[start + top_cols]])
        order = np.argsort(-merged_scores, axis=1, kind="stable")[:, :length]
        top_scores[rows], top_ids[rows] = (
            np.take_along_axis(merged, order, axis=1)
            for merged in (merged_scores, merged_ids)
        )
