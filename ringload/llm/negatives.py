"""Hard negative mining for contrastive training: find rows of other labels that score just below an anchor's positives."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import column
from ringload.llm import bit_codes
from ringload.llm.arrays import to_list_array, to_matrix, group_indices_by_key
from ringload.llm.frames import Workspace, keep
from ringload.llm.vectors import to_fixed_point, is_finite
from ringload.operators.lookup import join_lookup_tables
from ringload.operators.numbering import top_n_per_group

_RESULT_COLUMNS = ["anchor_id", "band", "id", "score"]
# Lower bound on the block size when blocks are shrunk to use all cores.
_MIN_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class _SearchConfig:
    """Settings for one search pass of all anchors, over rows with either the same label or a different label."""

    same_label: bool
    count: int
    block_rows: int
    block_anchors: int
    seed: int


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    block_rows: int = 32_768,
    block_anchors: int = 4096,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Find the top same-label rows for each id in ``anchors``, and the hardest negatives for each of those positives.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives are the top
    ``positives`` other rows with its label. Each positive's negatives are the top ``negatives`` rows of other labels
    that score between ``min_percent`` and 100 percent of its score, so a positive that scores below zero has none.

    The result is exact. Every row is stored with a one-bit code (see :mod:`ringload.llm.bit_codes`) that bounds its
    score, and rows ruled out by their bounds are not scored. This pruning works best on clustered vectors. Anchors
    and rows are hash-partitioned by id into blocks of about ``block_anchors`` and ``block_rows``, so a skewed label
    or a large set of duplicates is spread across tasks. Neither the block sizes nor ``seed`` affect the result.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id, label or vector, or with a null or non-finite component, are excluded;
    zero vectors are included. Vectors of different lengths are not compared. Rows are deduplicated by id, keeping the
    smallest by vector and label. Other columns are ignored, and the result is empty if either input is empty. A
    vector whose scores would overflow 64 bits fails the job (see :func:`to_fixed_point`).
    """
    if (
        min(positives, negatives, block_rows, block_anchors) < 1
        or not 0 <= min_percent < 100
    ):
        raise ValueError(
            "counts and block sizes must be positive, and min_percent from 0 to 99"
        )
    rows = embeddings.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).alias("vector"),
        column(label_col).alias("label"),
    )
    valid_rows = rows.dropna().filter(is_finite(F.col("vector")))
    deduped = (
        valid_rows.groupBy("id")
        .agg(F.min(F.struct("vector", "label")).alias("row"))
        .select("id", "row.*")
    )
    shared_args = block_rows, block_anchors, seed
    with Workspace(embeddings.sparkSession) as workspace:
        encoded = workspace.save(_encode_vectors(deduped, scale, seed))
        anchor_ids = anchors.select(column(id_col).cast("long").alias("id")).distinct()
        anchor_rows = workspace.save(
            encoded.select("id", "label", "vector").join(anchor_ids, "id", "semi")
        )

        unbounded_band = F.array(
            _score_band(F.col("id"), F.lit(-(2**63)), F.lit(2**63 - 1))
        )
        top_positives = _top_k_per_band(
            anchor_rows.withColumn("bands", unbounded_band),
            encoded,
            _SearchConfig(True, positives, *shared_args),
            workspace,
        )
        top_positives = workspace.save(top_positives.filter(F.col("score") >= 0))

        min_score = F.call_function(
            "div", F.col("score").cast("decimal(19, 0)") * min_percent + 99, F.lit(100)
        )
        negative_bands = F.collect_list(
            _score_band(F.col("id"), min_score, F.col("score"))
        ).alias("bands")
        anchors_with_bands = workspace.save(
            anchor_rows.join(
                top_positives.groupBy(F.col("anchor_id").alias("id")).agg(
                    negative_bands
                ),
                "id",
            )
        )
        hard_negatives = _top_k_per_band(
            anchors_with_bands,
            encoded,
            _SearchConfig(False, negatives, *shared_args),
            workspace,
        )

        positive_scores = top_positives.select(
            "anchor_id",
            F.col("id").alias("band"),
            F.col("score").alias("positive_score"),
        )
        return keep(
            hard_negatives.join(positive_scores, ["anchor_id", "band"]).select(
                "anchor_id",
                F.col("band").alias("positive_id"),
                F.col("position").alias("rank"),
                F.col("id").alias("negative_id"),
                "positive_score",
                F.col("score").alias("negative_score"),
            )
        )


def _score_band(name: Column, low: Column, high: Column) -> Column:
    return F.struct(name.alias("name"), low.alias("low"), high.alias("high"))


def _encode_vectors(rows: DataFrame, scale: int, seed: int) -> DataFrame:
    """Convert each ``vector`` to fixed point and add the fields of its binary code."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, indices in group_indices_by_key(
                pc.list_value_length(batch["vector"]).to_numpy()
            ):
                group = batch.take(indices)
                vectors = to_fixed_point(to_matrix(group["vector"]), scale)
                bits, alignment, norm = bit_codes.encode(
                    vectors, bit_codes.random_rotation(width, seed)
                )
                list_arrays = [
                    to_list_array(matrix.ravel(), [matrix.shape[1]] * len(group))
                    for matrix in (vectors, bits.view(np.int64))
                ]
                column_names = ["id", "label", "vector", *bit_codes.BinaryCodes._fields]
                yield pa.record_batch(
                    [group["id"], group["label"], *list_arrays, alignment, norm],
                    column_names,
                )

    label_type = rows.schema["label"].dataType.simpleString()
    code_schema = "bits array<long>, alignment double, norm double"
    return rows.mapInArrow(
        encode_batches,
        f"id long, label {label_type}, vector array<long>, {code_schema}",
    )


def _top_k_per_band(
    anchors: DataFrame, rows: DataFrame, config: _SearchConfig, workspace: Workspace
) -> DataFrame:
    """Return the top-scoring rows within each of an anchor's ``bands``, as ``_RESULT_COLUMNS`` plus ``position``."""
    pool_cols = {
        "width": F.size("vector"),
        "pool": F.xxhash64(F.size("vector"), *["label"] * config.same_label),
    }
    anchors = anchors.withColumns(pool_cols)
    rows = rows.withColumns(pool_cols)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_blocks = F.least(F.lit(cores), F.ceil(F.count("*") / _MIN_BLOCK_ROWS))
    row_block_counts = rows.groupBy("pool").agg(
        F.greatest(F.ceil(F.count("*") / config.block_rows), min_blocks).alias(
            "row_blocks"
        )
    )
    anchor_block_counts = anchors.groupBy("pool").agg(
        F.ceil(F.count("*") / config.block_anchors).alias("anchor_blocks")
    )
    lookup_tables = {
        "pool": workspace.save(row_block_counts.join(anchor_block_counts, "pool"))
    }

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_cols = {
            f"{side}_block": F.pmod(F.xxhash64("id"), f"{side}_blocks"),
            f"{other_side}_block": F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
            ),
        }
        return (
            join_lookup_tables(df, lookup_tables, row_bytes=32)
            .withColumns(block_cols)
            .drop("row_blocks", "anchor_blocks")
        )

    group_keys = ["width", "pool", "anchor_block", "row_block"]
    cogrouped = (
        assign_blocks(anchors, "anchor", "row")
        .groupBy(group_keys)
        .cogroup(assign_blocks(rows, "row", "anchor").groupBy(group_keys))
    )
    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    block_results = cogrouped.applyInArrow(
        lambda anchor_block, row_block: _search_block(anchor_block, row_block, config),
        schema,
    )
    return top_n_per_group(
        block_results,
        ["anchor_id", "band"],
        [F.desc("score"), F.asc("id")],
        config.count,
    )


def _search_block(anchors: pa.Table, rows: pa.Table, config: _SearchConfig) -> pa.Table:
    results = [np.empty((0, len(_RESULT_COLUMNS)), np.int64)]
    if len(anchors) and len(rows):
        ids = rows["id"].to_numpy()
        vectors = to_matrix(rows["vector"])
        bits = to_matrix(rows["bits"]).view(np.uint64)
        codes = bit_codes.BinaryCodes(
            bits, rows["alignment"].to_numpy(), rows["norm"].to_numpy()
        )
        rotation = bit_codes.random_rotation(vectors.shape[1], config.seed)
        distinct_labels = rows["label"].unique()
        row_labels, anchor_labels = (
            pc.index_in(side["label"], distinct_labels).fill_null(-1).to_numpy()
            for side in (rows, anchors)
        )
        anchor_records = zip(
            anchors["id"].to_numpy(),
            anchor_labels,
            to_matrix(anchors["vector"]),
            anchors["bands"].to_pylist(),
        )
        for anchor_id, label, query, bands in anchor_records:
            candidates = np.flatnonzero(
                ((row_labels == label) == config.same_label) & (ids != anchor_id)
            )
            band_limits = np.array([(band["low"], band["high"]) for band in bands])
            score_bounds = bit_codes.compute_score_bounds(query, codes, rotation)
            scored_indices, scores = bit_codes.rerank_candidates(
                query, band_limits, config.count, vectors, candidates, score_bounds
            )
            scored_ids = ids[scored_indices]
            for band in bands:
                top_indices = bit_codes.top_k_in_band(
                    scored_ids, scores, band["low"], band["high"], config.count
                )
                results.append(
                    np.column_stack(
                        np.broadcast_arrays(
                            anchor_id,
                            band["name"],
                            scored_ids[top_indices],
                            scores[top_indices],
                        )
                    )
                )
    return pa.table(list(np.concatenate(results).T), _RESULT_COLUMNS)
