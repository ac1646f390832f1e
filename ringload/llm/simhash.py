"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007)."""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import column
from ringload.llm.components import connected_components
from ringload.llm.frames import (
    Workspace,
    null_safe_id_key,
    keep,
    text_or_empty,
    row_as_struct,
)
from ringload.sources.local import create_local_dataframe

_SEED = 42
_BITS = 64
_HASH_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text, or zero if it has no words.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` (long), ``component_id`` (the smallest id in the group) and ``text_hash``,
    which distinguishes rows that share an id. There is one output row per input row, including duplicates. Null
    and empty texts have a fingerprint of zero and are grouped normally. Rows with a null id are also grouped
    normally, but never supply the ``component_id``. Other columns are ignored, and empty input produces no rows.
    Each text is hashed whole in a single task, which needs about 100 bytes of memory per word.

    Fingerprints are deduplicated before the search. ``bucket_limit`` does not affect the result: oversized
    buckets are split recursively without losing any pairs (see :func:`find_close_pairs`).
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.select(["doc_id", "text_hash"]).append_column(
                "fingerprint", values
            )

    texts = documents.select(
        column(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    fingerprints = keep(
        texts.mapInArrow(
            compute_fingerprints, "doc_id long, text_hash long, fingerprint long"
        )
    )
    with Workspace(documents.sparkSession) as workspace:
        distinct_fingerprints = workspace.save(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        with workspace.owning():
            components = connected_components(
                find_close_pairs(
                    distinct_fingerprints, max_distance, bucket_limit, workspace
                )
            )
        with_roots = distinct_fingerprints.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "fingerprint").alias("root"),
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        groups = keep(
            with_roots.join(component_ids, "root").select("fingerprint", "component_id")
        )
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "text_hash"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`simhash_groups` group, preserving all columns.

    If several rows share that id, only one is kept. Rows with a null id are kept only if all ids in the group are null.
    """
    groups = simhash_groups(
        documents, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    representatives = (
        groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(null_safe_id_key("doc_id").alias("id"), "fingerprint")
        .agg(F.min("text_hash").alias("hash"))
    )
    keyed_rows = documents.select(
        null_safe_id_key(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("hash"),
        row_as_struct(documents).alias("row"),
    )
    # The join and the deduplication use the same keys, so the texts are shuffled only once.
    join_keys = ["id", "hash"]
    return (
        keyed_rows.join(representatives.hint("shuffle_hash"), join_keys, "semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int, workspace: Workspace
) -> DataFrame:
    """Return each pair ``(a, b)`` of distinct ``fingerprint`` values within Hamming distance ``max_distance`` once.

    The bits are split into ``max_distance + 2`` blocks, so a close pair must match on at least two, and each
    combination of two blocks forms a bucket key. Buckets larger than ``bucket_limit`` are split recursively on their
    unmasked bits. This terminates because only a few distinct fingerprints can match on nearly all bits.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be between 0 and 8")
    max_bucket_size = max(bucket_limit, 2 ** (max_distance + 1))
    spark = fingerprints.sparkSession
    # Start with an empty mask. A literal would be constant-folded, turning the hash join below into a nested loop join.
    empty_mask = F.col("fingerprint").bitwiseAND(0).alias("mask")
    pending = fingerprints.select(
        "fingerprint", empty_mask, F.array().cast("array<long>").alias("skipped")
    )
    masks, pairs = [0], []
    while masks:
        refinements = [
            refinement
            for mask in masks
            for refinement in _refine_mask(mask, max_distance)
        ]
        refinements_df = create_local_dataframe(
            spark, refinements, "mask long, finer long, passed array<long>"
        )
        entries = pending.join(F.broadcast(refinements_df), "mask").select(
            "fingerprint",
            F.col("finer").alias("mask"),
            F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bits"),
            F.concat("skipped", "passed").alias("skipped"),
        )
        entries = entries.withColumn("bucket", F.xxhash64("mask", "bits", "skipped"))
        bucket_sizes = (
            entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        candidates = workspace.save(entries.join(bucket_sizes, "bucket"))
        pairs.append(
            _verify_bucket_pairs(
                candidates.filter(F.col("size") <= max_bucket_size), max_distance
            )
        )
        pending = candidates.filter(F.col("size") > max_bucket_size).select(
            "fingerprint", "mask", "skipped"
        )
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return reduce(DataFrame.unionByName, pairs)


def _refine_mask(mask: int, max_distance: int) -> Iterator[tuple[int, int, list[int]]]:
    """Yield ``(mask, refined mask, skipped earlier blocks)`` for each way to extend ``mask`` by two blocks."""
    free_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    num_blocks = max_distance + 2
    blocks = [
        _to_signed_long(sum(1 << bit for bit in free_bits[index::num_blocks]))
        for index in range(num_blocks)
    ]
    for first, second in combinations(range(num_blocks), 2):
        skipped_blocks = [blocks[index] for index in range(second) if index != first]
        yield mask, mask | blocks[first] | blocks[second], skipped_blocks


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _verify_bucket_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    """Self-join buckets to find close pairs, emitting each only from the bucket of its first two matching blocks."""
    left = entries.select("bucket", "skipped", F.col("fingerprint").alias("a"))
    right = entries.select("bucket", F.col("fingerprint").alias("b"))
    differing_bits = F.col("a").bitwiseXOR(F.col("b"))
    return (
        left.join(right, "bucket")
        .filter(
            (F.col("a") > F.col("b")) & (F.bit_count(differing_bits) <= max_distance)
        )
        .filter(
            F.forall("skipped", lambda block: differing_bits.bitwiseAND(block) != 0)
        )
        .select("a", "b")
    )
