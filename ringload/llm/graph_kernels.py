"""Per-task kernels for building and searching a k-NN graph. Edges are ``(node, neighbour, score, fresh)``."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringload.llm.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    to_padded_matrix,
    group_indices_by_key,
    splitmix64,
)

BEAM_SCHEMA = (
    "query long, floor double, candidates array<long>, entries binary, walking boolean, "
    "nodes array<long>, scores array<double>"
)
SCORED_ENTRIES_SCHEMA = "query long, entries binary"
_BEAM_ENTRY_DTYPE = np.dtype([("node", "<i8"), ("score", "<f8"), ("fresh", "?")])
_PIVOT_BATCH_SIZE = 128
_QUERY_BATCH_SIZE = 256
_PROPOSAL_BATCH_SIZE = 2_000_000
_MAX_DIRECTIONS = 1024
_QUANTIZATION_LEVELS = 2**15 - 1


def edge_table(node: np.ndarray, neighbour: np.ndarray, score: np.ndarray) -> pa.Table:
    """Build a table of newly discovered edges, all marked ``fresh``."""
    fresh = np.ones(len(node), bool)
    return pa.table(
        {
            "node": node,
            "neighbour": neighbour,
            "score": score.astype(np.float32),
            "fresh": fresh,
        }
    )


def empty_edge_table() -> pa.Table:
    return edge_table(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def rank_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its group. Equal keys must be contiguous."""
    indices = np.arange(len(keys))
    is_group_start = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    return indices - np.maximum.accumulate(np.where(is_group_start, indices, 0))


def _numbered(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each row's index into them, sorting only the distinct values."""
    encoded = ids.combine_chunks().dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def top_k_edges(edges: pa.Table, k: int) -> pa.Table:
    """Return each node's top ``k`` distinct edges by descending score. A rediscovered edge does not become fresh."""
    sources, targets = (_numbered(edges[name])[1] for name in ("node", "neighbour"))
    edge_keys = sources * len(edges) + targets
    order = np.argsort(2 * edge_keys + edges["fresh"].to_numpy())
    order = order[np.diff(edge_keys[order], prepend=-1) != 0]
    # Floats reinterpreted as integers keep their order once the non-sign bits of negative values are flipped.
    bits = edges["score"].to_numpy()[order].view(np.int32)
    order = order[
        np.argsort(
            (sources[order] << 32) - (bits ^ (bits >> 31 & 2**31 - 1)), kind="stable"
        )
    ]
    return edges.take(order[rank_within_groups(sources[order]) < k])


def quantize_vectors(members: pa.Table, dim: int, scale: float) -> pa.Table:
    """Quantize vectors to int16 with a per-vector scale, ``unit``.

    This is precise enough for edge selection, and dot products cannot overflow.
    """
    vectors = to_padded_matrix(members["vector"], dim)
    max_abs = np.abs(vectors).max(axis=1)
    quantized = np.rint(vectors / max_abs[:, None] * _QUANTIZATION_LEVELS).astype(
        np.int16
    )
    step_sizes = (max_abs / scale / _QUANTIZATION_LEVELS).astype(np.float32)
    quantized_lists = pa.FixedSizeListArray.from_arrays(quantized.ravel(), dim)
    return pa.table(
        {"node": members["node"], "unit": step_sizes, "levels": quantized_lists}
    )


def assign_cells(
    members: pa.Table, dim: int, num_cells: int, num_tables: int
) -> pa.ListArray:
    """Assign each member to one of roughly ``num_cells`` cells in each of ``num_tables`` hash tables.

    A cell contains the vectors that are nearest to the same random directions. The first table hashes only the
    node id, so that outliers also get candidate neighbours.
    """
    vectors = to_padded_matrix(members["vector"], dim)
    vectors = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    depth = max(math.ceil(math.log(num_cells, _MAX_DIRECTIONS)), 1)
    cell_ids = [splitmix64(members["node"].to_numpy()) % np.uint64(num_cells)]
    for table_index in range(1, num_tables):
        cell_id = splitmix64(np.full(len(vectors), table_index))
        rng = np.random.default_rng(table_index)
        for directions in rng.standard_normal(
            (depth, dim, math.ceil(num_cells ** (1 / depth))), np.float32
        ):
            nearest = (
                vectors @ (directions / np.linalg.norm(directions, axis=0))
            ).argmax(axis=1)
            cell_id = splitmix64(cell_id + nearest.astype(np.uint64))
        cell_ids.append(cell_id)
    return to_list_array(
        np.stack(cell_ids, axis=1).view(np.int64).ravel(),
        np.full(len(vectors), num_tables),
    )


def brute_force_knn(members: pa.Table, degree: int) -> pa.Table:
    """Find each member's top ``degree`` neighbours within a small group by scoring all pairs."""
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    vectors = to_matrix(members["levels"]) * members["unit"].to_numpy()[:, None]
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    k = min(degree, len(nodes) - 1)
    top_k = np.argpartition(scores, -k, axis=1)[:, len(nodes) - k :]
    return edge_table(
        np.repeat(nodes, k),
        nodes[top_k].ravel(),
        np.take_along_axis(scores, top_k, 1).ravel(),
    )


def build_neighbourhoods(
    edges: pa.Table, reverse_edges: pa.Table, degree: int
) -> pa.Table:
    """Merge each pivot's outgoing edges with its top ``degree`` reverse edges."""
    return top_k_edges(
        pa.concat_tables([edges, top_k_edges(reverse_edges, degree)]), 2 * degree
    )


def with_score_thresholds(members: pa.Table, edges: pa.Table, degree: int) -> pa.Table:
    """Add ``floor``, the score a proposed edge must exceed: the member's ``degree``-th best score, or -inf if none."""
    worst_edges = edges.filter(
        rank_within_groups(edges["node"].to_numpy()) == degree - 1
    )
    thresholds = worst_edges["score"].take(
        pc.index_in(members["node"], value_set=worst_edges["node"])
    )
    return members.append_column("floor", thresholds.fill_null(-np.inf))


def local_join(neighbourhoods: pa.Table, members: pa.Table, degree: int) -> pa.Table:
    """Run the NN-Descent local join, proposing edges between the neighbours of each pivot.

    A pair is proposed if at least one of its edges to the pivot is fresh and its score exceeds that of the node's
    current worst edge.
    """
    nodes, step_sizes, thresholds = (
        members[name].to_numpy() for name in ("node", "unit", "floor")
    )
    quantized = to_matrix(members["levels"])
    ranks = rank_within_groups(neighbourhoods["node"].to_numpy())
    pivots = np.cumsum(ranks == 0) - 1
    adjacency = np.full((pivots[-1] + 1, ranks.max() + 1), -1)
    adjacency[pivots, ranks] = pc.index_in(
        neighbourhoods["neighbour"], value_set=members["node"]
    ).to_numpy()
    fresh = np.zeros(adjacency.shape, bool)
    fresh[pivots, ranks] = neighbourhoods["fresh"].to_numpy()

    proposals = [empty_edge_table()]
    num_buffered = 0
    width = adjacency.shape[1]
    for start in range(0, len(adjacency), _PIVOT_BATCH_SIZE):
        batch = adjacency[start : start + _PIVOT_BATCH_SIZE]
        is_fresh = fresh[start : start + _PIVOT_BATCH_SIZE].ravel()
        vectors = quantized.take(batch, axis=0) * step_sizes[batch][:, :, None]
        scores = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        flat_indices = np.flatnonzero(
            scores > np.where(batch >= 0, thresholds[batch], np.inf)[:, :, None]
        )
        left = flat_indices // width
        right = flat_indices // width**2 * width + flat_indices % width
        batch = batch.ravel()
        is_valid = (
            (is_fresh[left] | is_fresh[right]) & (batch[right] >= 0) & (left != right)
        )
        node = nodes[batch[left[is_valid]]]
        neighbour = nodes[batch[right[is_valid]]]
        proposals.append(
            edge_table(node, neighbour, scores.ravel()[flat_indices[is_valid]])
        )
        num_buffered += len(node)
        if num_buffered > max(_PROPOSAL_BATCH_SIZE, len(proposals[0])):
            proposals = [top_k_edges(pa.concat_tables(proposals), degree)]
            num_buffered = 0
    return top_k_edges(pa.concat_tables(proposals), degree)


def build_block_adjacency(edges: pa.Table, members: pa.Table) -> pa.Table:
    """Build an adjacency list for each ``node`` with edges into a block. ``places`` holds indices into ``members``."""
    sources, codes = _numbered(edges["node"])
    member_indices = pc.index_in(
        edges["neighbour"], value_set=members["node"]
    ).to_numpy()
    return pa.table(
        {
            "node": sources,
            "places": to_list_array(
                member_indices[np.argsort(codes)], np.bincount(codes)
            ),
        }
    )


def score_candidates(
    requests: pa.Table, members: pa.Table, adjacency: pa.Table | None, limit: int
) -> pa.Table:
    """Return each query's top ``limit`` candidates in a block that can enter its beam, scored in double precision.

    If ``adjacency`` is given, the candidates' neighbours are scored instead. A single-precision pass prunes only
    those that miss the cutoff by more than its rounding error.
    """
    nodes = members["node"].to_numpy()
    vectors = to_padded_matrix(members["vector"])
    if adjacency is None:
        adjacency = pa.table(
            {
                "node": nodes,
                "places": to_list_array(
                    np.arange(len(nodes)), np.ones(len(nodes), int)
                ),
            }
        )
    dim = vectors.shape[1]
    scale = np.abs(vectors).max()
    neighbour_lists = adjacency["places"].combine_chunks()
    vectors_f32 = (vectors / scale).astype(np.float32)
    last_seen = np.empty(len(nodes), np.int64)
    error_bound = (
        (dim + 4) * 2.0**-22 * np.linalg.norm(vectors_f32, axis=1).max() * dim**0.5
    )
    adjacency_rows = pc.index_in(
        pc.list_flatten(requests["candidates"]), value_set=adjacency["node"]
    ).combine_chunks()
    offsets = lengths_to_offsets(
        pc.list_value_length(requests["candidates"]).to_numpy()
    )
    query_ids, payloads = [], []
    for start in range(0, len(requests), _QUERY_BATCH_SIZE):
        batch = requests.slice(start, _QUERY_BATCH_SIZE)
        bounds = offsets[start : start + _QUERY_BATCH_SIZE + 1]
        neighbours = neighbour_lists.take(adjacency_rows[bounds[0] : bounds[-1]])
        splits = lengths_to_offsets(
            pc.list_value_length(neighbours).fill_null(0).to_numpy()
        )[bounds[1:-1] - bounds[0]]
        candidates_by_query = np.split(
            neighbours.flatten().to_numpy().astype(np.int64), splits
        )
        queries = to_padded_matrix(batch["vector"], dim)
        max_abs = np.abs(queries).max(axis=1)
        thresholds = batch["floor"].to_numpy() / max_abs / scale
        queries_f32 = (queries / max_abs[:, None]).astype(np.float32)
        for i, (query_id, candidates) in enumerate(
            zip(batch["query"].to_pylist(), candidates_by_query)
        ):
            last_seen[candidates] = positions = np.arange(len(candidates))
            candidates = candidates[last_seen[candidates] == positions]
            approx_scores = vectors_f32.take(candidates, axis=0) @ queries_f32[i, :dim]
            mask = approx_scores >= thresholds[i] - error_bound
            if np.count_nonzero(mask) > limit:
                mask &= (
                    approx_scores
                    >= np.partition(approx_scores, -limit)[-limit] - error_bound
                )
            if len(candidates := candidates[mask]):
                entries = np.empty(len(candidates), _BEAM_ENTRY_DTYPE)
                entries["node"], entries["fresh"] = nodes[candidates], True
                entries["score"] = np.einsum(
                    "ij,j->i", vectors.take(candidates, axis=0), queries[i, :dim]
                )
                query_ids.append(query_id)
                payloads.append(entries.tobytes())
    return pa.table(
        {
            "query": pa.array(query_ids, pa.int64()),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def advance_beams(
    partial_beams: pa.Table, beam_size: int, num_expansions: int, k: int
) -> pa.Table:
    """Merge each query's entries into its beam and pick the top ``num_expansions`` unexpanded nodes as ``candidates``.

    ``floor`` is the minimum score required to enter the beam. A query with no candidates left has finished:
    ``walking`` is false, and only the ``nodes`` and ``scores`` of its top ``k`` results are retained.
    """
    payloads = partial_beams["entries"].to_pylist()
    rows = []
    for query_id, indices in group_indices_by_key(partial_beams["query"].to_numpy()):
        entries = np.frombuffer(
            b"".join(payloads[i] for i in indices), _BEAM_ENTRY_DTYPE
        )
        order = np.lexsort((entries["fresh"], entries["node"]))
        nodes = entries["node"][order]
        order = order[np.r_[True, nodes[1:] != nodes[:-1]]]
        beam = entries.take(
            order[np.argsort(-entries["score"][order], kind="stable")[:beam_size]]
        )
        frontier = np.flatnonzero(beam["fresh"])[:num_expansions]
        beam["fresh"][frontier] = False
        threshold = beam["score"][-1] if len(beam) == beam_size else -np.inf
        top_k = beam[: 0 if len(frontier) else k]
        state = beam.tobytes() if len(frontier) else None
        rows.append(
            (
                query_id,
                threshold,
                beam["node"][frontier],
                state,
                len(frontier) > 0,
                top_k["node"].copy(),
                top_k["score"].copy(),
            )
        )
    ids_type = pa.list_(pa.int64())
    scores_type = pa.list_(pa.float64())
    dtypes = (
        pa.int64(),
        pa.float64(),
        ids_type,
        pa.binary(),
        pa.bool_(),
        ids_type,
        scores_type,
    )
    names = [field.split()[0] for field in BEAM_SCHEMA.split(", ")]
    return pa.table(
        [pa.array(values, dtype) for values, dtype in zip(zip(*rows), dtypes)], names
    )
