"""Find each item's nearest neighbours by cosine similarity, without an all-pairs comparison.

Items are clustered into Voronoi cells around sampled centroids. Each item first searches its own cell to get a
similarity threshold, then probes only the cells whose boundary is close enough to contain a better match.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.models.training import ITEM
from ringload.operators.numbering import top_n_per_group
from ringload.sources.local import create_local_dataframe
from ringload.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An omitted item's similarity never exceeds that of the last listed neighbour by more than this.
TOLERANCE = 1e-6
# Centroids are collected to the driver and sent to every task. Past this limit, cells grow and are searched in tiles.
_MAX_CELLS = 2**16
_MAX_PRODUCTS_PER_CHUNK = 2**21
_PAIRS_SCHEMA = f"{ITEM} long, other long, similarity double"


def similar_items(
    items_df: DataFrame, length: int, cell_items: int = 2048
) -> DataFrame:
    """Add ``similar_ids`` and ``similarities``, most similar first, to each row of ``item_id`` and ``factors``.

    Results are exact to within ``TOLERANCE``, and shorter than ``length`` only if there are fewer other items. A zero
    vector has similarity 0 with every vector. Large cells are split into tiles of up to about twice ``cell_items``;
    an item whose top matches are all duplicates of its own vector probes no other tile.
    """
    num_cells = min(items_df.count() // cell_items + 1, _MAX_CELLS)
    centres = _normalize(
        items_df.orderBy(F.xxhash64(ITEM)).limit(num_cells).toArrow()["factors"]
    )
    nearest_centroid_udf = F.arrow_udf(
        lambda vectors: _nearest_centroids(vectors, centres), "long"
    )
    clustered_df = materialize(
        items_df.select(ITEM, "factors", nearest_centroid_udf("factors").alias("cell"))
    )

    tile_counts = np.zeros(len(centres), np.int64)
    for cell, size in clustered_df.groupBy("cell").count().collect():
        tile_counts[cell] = -(-size // (2 * cell_items))
    layout = zip(
        range(len(tile_counts)),
        tile_counts.tolist(),
        (np.cumsum(tile_counts) - tile_counts).tolist(),
    )
    layout = F.broadcast(
        create_local_dataframe(
            items_df.sparkSession, layout, "cell long, tiles long, first_tile long"
        )
    )
    tile = F.col("first_tile") + F.pmod(F.xxhash64(ITEM), "tiles")
    tiled_df = clustered_df.join(layout, "cell").select(
        ITEM, "factors", tile.alias("tile")
    )

    def search_tiles(queries_df: DataFrame) -> DataFrame:
        candidates_by_tile = tiled_df.toDF("other", "vector", "host_tile").groupBy(
            "host_tile"
        )
        cogrouped = queries_df.groupBy("tile").cogroup(candidates_by_tile)
        return cogrouped.applyInArrow(
            lambda queries, candidates: _top_k_similar(queries, candidates, length),
            _PAIRS_SCHEMA,
        )

    same_tile_df = materialize(search_tiles(tiled_df.withColumn("bar", F.lit(-np.inf))))
    thresholds_df = same_tile_df.groupBy(ITEM).agg(
        F.when(F.count("*") == length, F.min("similarity")).alias("bar")
    )
    probes_df = tiled_df.join(thresholds_df, ITEM, "left").fillna({"bar": -np.inf})
    replicate = partial(
        _replicate_to_candidate_tiles,
        centres=centres,
        cell_of_tile=np.repeat(np.arange(len(tile_counts)), tile_counts),
    )
    cross_tile_df = search_tiles(probes_df.mapInArrow(replicate, probes_df.schema))

    top_k_df = top_n_per_group(
        same_tile_df.union(cross_tile_df),
        [ITEM],
        [F.desc("similarity"), F.asc("other")],
        length,
    )
    neighbour = F.struct("position", "other", "similarity")
    neighbours_df = top_k_df.groupBy(ITEM).agg(
        F.sort_array(F.collect_list(neighbour)).alias("_list")
    )
    output_cols = {
        "similar_ids": F.coalesce("_list.other", F.array()),
        "similarities": F.coalesce("_list.similarity", F.array()).cast("array<float>"),
    }
    return (
        items_df.join(neighbours_df, ITEM, "left")
        .withColumns(output_cols)
        .drop("_list")
    )


def _normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the L2-normalized vectors as matrix rows. Zero vectors are unchanged."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    matrix = values.reshape(len(vectors), len(values) // max(len(vectors), 1))
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _chunk_slices(num_rows: int, products_per_row: int) -> Iterator[slice]:
    chunk_size = max(1, _MAX_PRODUCTS_PER_CHUNK // max(products_per_row, 1))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _nearest_centroids(vectors: pa.Array, centres: np.ndarray) -> pa.Array:
    unit_vectors = _normalize(vectors)
    nearest = [
        (unit_vectors[rows] @ centres.T).argmax(axis=1)
        for rows in _chunk_slices(len(unit_vectors), len(centres))
    ]
    return pa.array(np.concatenate(nearest))


def _replicate_to_candidate_tiles(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray, cell_of_tile: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a copy of each item for every other tile that may contain a match above its threshold (``bar``).

    Items in another cell lie beyond the hyperplane that bisects the two centroids. For an item at distance d from
    that hyperplane, their cosine similarity is at most ``sqrt(1 - d^2)``.
    """
    for batch in batches:
        for chunk in (
            batch[rows] for rows in _chunk_slices(len(batch), len(cell_of_tile))
        ):
            unit_vectors = _normalize(chunk["factors"])
            own_tiles = chunk["tile"].to_numpy()
            own_centres = centres[cell_of_tile[own_tiles]]
            margin = (unit_vectors * own_centres).sum(
                axis=1, keepdims=True
            ) - unit_vectors @ centres.T
            centre_dist_sq = (
                (own_centres**2).sum(axis=1, keepdims=True)
                + (centres**2).sum(axis=1)
                - 2 * own_centres @ centres.T
            )
            upper_bound_sq = (unit_vectors**2).sum(
                axis=1, keepdims=True
            ) - margin.clip(0) ** 2 / (centre_dist_sq.clip(0) + 1e-12)
            should_probe = (
                np.sqrt(upper_bound_sq.clip(0))[:, cell_of_tile]
                > chunk["bar"].to_numpy()[:, None] + TOLERANCE
            )
            should_probe[np.arange(len(chunk)), own_tiles] = False
            row_indices, target_tiles = np.nonzero(should_probe)
            yield chunk.take(row_indices).set_column(
                chunk.schema.get_field_index("tile"), "tile", pa.array(target_tiles)
            )


def _top_k_similar(queries: pa.Table, candidates: pa.Table, length: int) -> pa.Table:
    """Return up to ``length`` most similar candidates per query that exceed its threshold (``bar``)."""
    query_ids = queries[ITEM].to_numpy()
    thresholds = queries["bar"].to_numpy()
    candidate_ids = candidates["other"].to_numpy()
    query_vectors = _normalize(queries["factors"])
    candidate_vectors = _normalize(candidates["vector"])
    k = min(length, len(candidates))
    matches = [(query_ids[:0], candidate_ids[:0], np.empty(0))]
    for rows in _chunk_slices(len(query_ids) if k else 0, len(candidate_ids)):
        similarities = np.where(
            query_ids[rows, None] == candidate_ids,
            -np.inf,
            query_vectors[rows] @ candidate_vectors.T,
        )
        top_indices = np.argpartition(similarities, -k, axis=1)[:, -k:]
        similarities = np.take_along_axis(similarities, top_indices, axis=1)
        is_match = similarities > thresholds[rows, None]
        matches.append(
            (
                query_ids[rows][np.nonzero(is_match)[0]],
                candidate_ids[top_indices[is_match]],
                similarities[is_match],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), [ITEM, "other", "similarity"]
    )
