"""Product quantization of vectors (Jegou et al., 2011) using exact k-means over ball trees."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ringload.functions.columns import column, columns
from ringload.llm.arrays import to_list_array, to_matrix, to_padded_matrix
from ringload.llm.ball_trees import (
    BallTree,
    Codebook,
    build_tree,
    entry_totals,
    nearest_entries,
)
from ringload.llm.frames import Workspace, keep
from ringload.llm.vectors import to_fixed_point, is_finite

# Capped because the driver and every task hold the codebooks, and each task also holds pairwise centroid distances.
MAX_ENTRIES = 1024
# Keep files small, since readers decode a whole file of trees at once.
_BLOCKS_PER_FILE = 8
_TREE_SCHEMA = ", ".join(
    f"{name} array<{'double' if name == 'radius' else 'long'}>"
    for name in BallTree._fields
)


class ProductCodes(NamedTuple):
    """The quantized rows and their integer ``codebooks``, indexed by subspace, centroid and dimension."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decoded(self, code: Column) -> Column:
        """Reconstruct the vector for ``code`` on the input scale, including any padding."""
        # Use the midpoint, since a fixed-point integer n represents the interval [n / scale, (n + 1) / scale).
        centroids = (self.codebooks + 0.5) / self.scale

        def decode(codes: pa.Array) -> pa.Array:
            vectors = centroids[np.arange(len(centroids)), to_matrix(codes)]
            return to_list_array(vectors.ravel(), np.full(len(codes), vectors[0].size))

        return F.arrow_udf(decode, "array<double>")(code)


def compress_vectors(
    embeddings: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    carried: Sequence[str] = (),
    leaf_size: int = 64,
    block_values: int = 2**19,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ProductCodes:
    """Split vectors into ``parts`` equal contiguous subvectors, fit a codebook per subspace, and encode each vector.

    Each component x is converted to ``floor(scale * x)``. Codebooks are initialized from the ``entries`` rows with
    the smallest ids. Each k-means iteration assigns every subvector to its nearest centroid (ties go to the lower
    index) and updates each centroid to the floor of its cluster mean; centroids of empty clusters are unchanged. A
    final assignment produces the codes. All of this uses integer arithmetic, so the result does not depend on
    partitioning, ``leaf_size`` or ``block_values``.

    Rows are processed within their existing partitions, in blocks of about ``block_values`` components. Each block
    gets one ball tree per subspace (see :mod:`ringload.llm.ball_trees`), which is written to shared storage once and
    reused in every iteration. Vectors are never shuffled: each task emits one count and sum per centroid, and
    duplicate vectors collapse into a single ball.

    ``codes`` contains ``vec_id``, ``code`` (a zero-based centroid index per subspace), ``error`` (squared distance,
    summed over subspaces) and, if ``carried`` lists passthrough columns, a ``carried`` struct holding them. Other
    columns are ignored.

    Vectors that are null or contain a null or non-finite value are dropped. All other rows are used and returned,
    including duplicates and rows with a null id; during initialization, ties on id are broken by vector and null ids
    sort last. Vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``. With fewer rows
    than ``entries`` the codebooks are smaller, and empty input produces empty codebooks. The job fails if a vector's
    distances would overflow 64 bits (see :func:`to_fixed_point`).
    """
    if min(parts, leaf_size, block_values) < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"parts and sizes must be positive, and entries from 1 to {MAX_ENTRIES}"
        )
    passthrough_cols = [F.struct(*columns(carried)).alias("carried")] if carried else []
    member = F.struct(column(id_col).cast("long").alias("vec_id"), *passthrough_cols)
    vectors = embeddings.select(
        member.alias("member"), column(vector_col).cast("array<double>").alias("vector")
    )
    vectors = vectors.filter(is_finite(F.col("vector")))

    subvector_dim = max(
        1, -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    )
    seed_rows = (
        vectors.orderBy(F.asc_nulls_last("member.vec_id"), "vector")
        .limit(entries)
        .toArrow()
    )
    codebooks = _split_subvectors(
        seed_rows["vector"].combine_chunks(), parts, subvector_dim, scale
    )
    member_type = vectors.schema["member"].dataType
    rows_per_block = max(1, block_values // (parts * subvector_dim))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in np.array_split(
                np.arange(len(batch)), -(-len(batch) // rows_per_block)
            ):
                block = batch.take(indices)
                trees = [
                    build_tree(points, leaf_size)
                    for points in _split_subvectors(
                        block["vector"], parts, subvector_dim, scale
                    )
                ]
                yield pa.record_batch(
                    [
                        to_list_array(block["member"], [len(block)]),
                        _serialize_trees(trees),
                    ],
                    ["members", "trees"],
                )

    with Workspace(embeddings.sparkSession) as workspace:
        schema = (
            StructType()
            .add("members", ArrayType(member_type))
            .add("trees", ArrayType(StructType.fromDDL(_TREE_SCHEMA)))
        )
        blocks = workspace.save(
            vectors.mapInArrow(build_trees, schema), rows_per_file=_BLOCKS_PER_FILE
        )
        for _ in range(rounds):
            codebooks = _update_codebooks(blocks, codebooks)
        codes = _assign_codes(blocks, codebooks, member_type)
        codes = codes.select(
            "member.vec_id",
            "code",
            "error",
            *["member.carried"] * len(passthrough_cols),
        )
        return ProductCodes(keep(codes), codebooks, scale)


def _split_subvectors(
    vectors: pa.ListArray, parts: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Return zero-padded fixed-point subvectors, indexed by subspace, row and dimension."""
    padded = to_padded_matrix(vectors, parts * subvector_dim)
    return (
        to_fixed_point(padded, scale)
        .reshape(len(vectors), parts, subvector_dim)
        .transpose(1, 0, 2)
        .copy()
    )


def _serialize_trees(trees: Sequence[BallTree]) -> pa.ListArray:
    """Serialize a block's trees into a single Arrow list value, flattening each matrix."""
    fields = [
        to_list_array(
            np.concatenate(arrays, axis=None), [array.size for array in arrays]
        )
        for arrays in zip(*trees)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, BallTree._fields), [len(trees)]
    )


def _deserialize_trees(trees: pa.ListScalar) -> Iterator[BallTree]:
    """Yield the trees serialized by :func:`_serialize_trees`."""
    for serialized in trees.values:
        flat = BallTree(
            *(serialized[name].values.to_numpy() for name in BallTree._fields)
        )
        node_fields = {
            name: getattr(flat, name).reshape(len(flat.count), -1)
            for name in ("children", "sums")
        }
        yield flat._replace(
            points=flat.points.reshape(len(flat.rows), -1), **node_fields
        )


def _update_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the new codebooks. Collects at most one row per codebook value."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prepared_codebooks = list(map(Codebook, codebooks))
        counts = np.zeros_like(codebooks)
        sums = np.zeros_like(codebooks)
        for trees in (trees for batch in batches for trees in batch["trees"]):
            for subspace, (count, total) in enumerate(
                map(entry_totals, _deserialize_trees(trees), prepared_codebooks)
            ):
                counts[subspace] += count[:, None]
                sums[subspace] += total
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [flat_indices, counts.flat[flat_indices], sums.flat[flat_indices]],
            ["cell", "count", "sum"],
        )

    partial_totals = blocks.select("trees").mapInArrow(
        aggregate_partition, "cell long, count long, sum long"
    )
    totals = partial_totals.groupBy("cell").agg(F.sum("count"), F.sum("sum")).toArrow()
    flat_indices, counts, sums = (values.to_numpy() for values in totals.columns)
    updated = codebooks.copy()
    updated.flat[flat_indices] = sums // counts
    return updated


def _assign_codes(
    blocks: DataFrame, codebooks: np.ndarray, member_type: StructType
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared_codebooks = list(map(Codebook, codebooks))
        for batch in batches:
            for members, trees in zip(batch["members"], batch["trees"]):
                nearest, errors = zip(
                    *map(nearest_entries, _deserialize_trees(trees), prepared_codebooks)
                )
                codes = to_list_array(
                    np.column_stack(nearest).astype(np.int32).ravel(),
                    [len(nearest)] * len(members),
                )
                yield pa.record_batch(
                    [codes, sum(errors), members.values], ["code", "error", "member"]
                )

    return blocks.mapInArrow(
        encode_partition,
        StructType.fromDDL("code array<int>, error long").add("member", member_type),
    )
