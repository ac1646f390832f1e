"""Score documents by the cross-entropy difference between two n-gram models (Moore and Lewis, 2010)."""

import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import column
from ringload.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    group_indices_by_key,
    splitmix64,
)
from ringload.llm.exchange import (
    exchange,
    encode_nullable_ids,
    decode_nullable_ids,
    pack,
    encode_skewed_ints,
    decode_skewed_ints,
    unpack,
)
from ringload.llm.frames import Workspace, keep, text_or_empty

_BLOCK_BYTES = 4 * 2**20
_TEXT_BYTES_PER_BUCKET = 32 * 2**20
_GRAMS_PER_BUCKET = 2_000_000
# Token IDs start at 1 because 0 is reserved for padding lower-order n-grams.
_START, _END, _UNKNOWN, _FIRST_WORD = 1, 2, 3, 4
_ENCODED_BLOCK_SCHEMA = "state binary, tokens array<long>, ends array<long>, unknown array<long>, bucket_words map<long, long>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double"
)


class CorpusTotals(NamedTuple):
    """Vocabulary size, plus ``[target, background]`` counts of all tokens, end tokens and unknown tokens."""

    words: int
    tokens: np.ndarray
    ends: np.ndarray
    unknown: np.ndarray


class Block(NamedTuple):
    """A batch of dictionary-encoded documents.

    ``numbers`` holds each token's index into ``words``, which holds the global IDs of the block's vocabulary.
    ``counts`` holds each word's corpus-wide frequency in the target (row 0) and the background (row 1).
    """

    doc_ids: pa.Array
    in_target: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def packed(self) -> bytes:
        doc_arrays = (*encode_nullable_ids(self.doc_ids), self.in_target, self.lengths)
        return pack(
            *doc_arrays,
            np.diff(self.words, prepend=0),
            *self.counts,
            *encode_skewed_ints(self.numbers),
        )

    @classmethod
    def unpacked(cls, state: bytes) -> "Block":
        arrays = unpack(state)
        doc_ids, id_nulls, in_target, lengths, word_id_deltas, *counts = (
            array.astype(np.int64) for array in arrays[:-3]
        )
        token_ids = decode_skewed_ints(*arrays[-3:]).astype(np.int64)
        return cls(
            decode_nullable_ids(doc_ids, id_nulls),
            in_target,
            lengths,
            token_ids,
            np.cumsum(word_id_deltas),
            np.array(counts),
        )


def score_documents(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    prior: float = 200.0,
    block_bytes: int = _BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each document by its similarity to the target documents, relative to the whole corpus.

    The target model is trained on the documents whose ID is in ``target_ids``, and the background model on all
    documents. Both use the same ``order``, vocabulary and smoothing, and background counts are scaled to the
    target size. The vocabulary contains every word that occurs at least twice in the corpus; all other words map
    to a single unknown token. Word and n-gram counts are exact and stay distributed: each block of documents
    fetches only the counts it needs. Each order backs off to the next lower one with ``prior`` pseudo-counts.
    Scoring is leave-one-out: a document's own counts are excluded, so being in the target gives it no advantage.

    Returns one row per input row with ``doc_id``, ``n_tokens`` (words plus an end token), ``target_loss`` and
    ``background_loss`` (mean bits per token) and ``score`` (``target_loss - background_loss``; lower is closer to
    the target). Text is split on whitespace, and words are lowercased and stripped of surrounding punctuation.

    A null or empty text consists of just the end token. Duplicate rows are each counted and scored; duplicate or
    null target IDs have no effect. With no target text, the target model is uniform. Other columns are ignored,
    and empty input returns no rows. A text larger than ``block_bytes`` gets its own block, so it must fit in one
    task's memory. Lowercasing maps code points one-to-one, so a dotted capital I becomes a plain i.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    targets_df = target_ids.select(
        column(id_col).cast("long").alias("doc_id"), F.lit(True).alias("target")
    ).distinct()
    docs_df = documents.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    with Workspace(spark) as workspace:
        labeled_df = docs_df.join(
            targets_df.hint("shuffle_hash"), "doc_id", "left"
        ).fillna({"target": False})
        texts_df = workspace.save(
            labeled_df.withColumn("text", F.make_valid_utf8("text"))
        )
        encoded_df = workspace.save(_encode_words(texts_df, block_bytes))
        workspace.release(texts_df)
        corpus_totals = _compute_corpus_totals(encoded_df)
        bucket_count = (
            1 + int(corpus_totals.tokens[1]) * (order - 1) // _GRAMS_PER_BUCKET
        )

        def build_ngram_requests(
            batch: pa.RecordBatch,
        ) -> tuple[bytes, dict[int, bytes]]:
            state = batch["text"][0].as_py()
            block = Block.unpacked(state)
            ngrams, ngram_indices = _unique_ngrams(block, order)
            weights = np.broadcast_to(
                np.repeat(block.in_target, block.lengths), ngram_indices.shape
            )
            counts = [
                np.bincount(ngram_indices.ravel(), w, ngrams.shape[1]).astype(np.int64)
                for w in (weights.ravel(), None)
            ]
            messages = {
                bucket: pack(
                    np.diff(ngrams[0, indices], prepend=0),
                    *ngrams[1:, indices],
                    *(c[indices] for c in counts),
                )
                for bucket, indices in group_indices_by_key(
                    _assign_buckets(ngrams, bucket_count)
                )
            }
            return state, messages

        def score_block(state: bytes, replies: dict[int, bytes]) -> pa.Table:
            block = Block.unpacked(state)
            ngrams, ngram_indices = _unique_ngrams(block, order)
            ngram_totals = np.zeros((2, ngrams.shape[1]), np.int64)
            for bucket, indices in group_indices_by_key(
                _assign_buckets(ngrams, bucket_count)
            ):
                ngram_totals[:, indices] = unpack(replies[bucket])
            losses = _compute_cross_entropy(
                block, ngram_indices, ngram_totals, corpus_totals, prior
            )
            column_names = ["doc_id", "n_tokens", "target_loss", "background_loss"]
            return pa.table([block.doc_ids, block.lengths, *losses], column_names)

        # Each saved row is already a full block, so use a block size of 1 to keep rows from being batched together.
        scores_df = keep(
            exchange(
                encoded_df.select(F.col("state").alias("text")),
                1,
                build_ngram_requests,
                _aggregate_ngram_counts,
                score_block,
                _SCORES_SCHEMA,
            )
        )
    return scores_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into a vocabulary (most frequent first) and each token's vocabulary index and document index."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    normalized = pc.utf8_lower(
        pc.utf8_trim(encoded.dictionary, string.punctuation)
    ).dictionary_encode()
    word_indices = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
    non_empty = pc.binary_length(normalized.dictionary).to_numpy()[word_indices] > 0
    counts = np.bincount(word_indices[non_empty], minlength=len(normalized.dictionary))
    frequency_order = np.argsort(-counts, kind="stable")
    vocabulary = normalized.dictionary.take(
        frequency_order[: np.count_nonzero(counts)]
    ).cast(pa.binary())
    return (
        vocabulary,
        np.argsort(frequency_order)[word_indices[non_empty]],
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
    )


def _encode_words(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Encode texts as token IDs, returning one row per serialized :class:`Block` with its partial :class:`CorpusTotals`."""
    bucket_count = (
        1
        + (texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // _TEXT_BYTES_PER_BUCKET
    )

    def build_word_requests(block: pa.RecordBatch) -> tuple[bytes, dict[int, bytes]]:
        vocabulary, word_indices, doc_indices = _words(block["text"])
        in_target = block["target"].to_numpy(zero_copy_only=False)
        counts = [
            np.bincount(indices, minlength=len(vocabulary))
            for indices in (word_indices[in_target[doc_indices]], word_indices)
        ]
        bucket_ids = (
            np.fromiter(
                map(zlib.crc32, vocabulary.to_pylist()), np.int64, len(vocabulary)
            )
            % bucket_count
        )
        messages = {}
        for bucket, indices in group_indices_by_key(bucket_ids):
            data, offsets = from_binary_array(vocabulary.take(indices))
            messages[bucket] = pack(
                data, np.diff(offsets), counts[0][indices], counts[1][indices]
            )
        doc_arrays = (
            *encode_nullable_ids(block["doc_id"]),
            in_target.astype(np.uint8),
            np.bincount(doc_indices, minlength=len(block)),
        )
        return (
            pack(*doc_arrays, bucket_ids, *encode_skewed_ints(word_indices)),
            messages,
        )

    def encode_block(state: bytes, replies: dict[int, bytes]) -> pa.Table:
        doc_ids, id_nulls, in_target, lengths, bucket_ids, *encoded_indices = unpack(
            state
        )
        # One column per special token and word in the block: global ID, target count and background count.
        vocab_table = np.zeros((3, _FIRST_WORD + len(bucket_ids)), np.int64)
        bucket_vocab_sizes = {}
        vocab_table[0, :_FIRST_WORD] = range(_FIRST_WORD)
        for bucket, indices in group_indices_by_key(bucket_ids):
            ranks, *counts, vocab_size = (
                array.astype(np.int64) for array in unpack(replies[bucket])
            )
            token_ids = np.where(
                counts[1] > 1, _FIRST_WORD + ranks * bucket_count + bucket, _UNKNOWN
            )
            vocab_table[:, _FIRST_WORD + indices], bucket_vocab_sizes[bucket] = [
                token_ids,
                *counts,
            ], int(vocab_size[0])
        global_ids, first_indices, local_ids = np.unique(
            vocab_table[0], return_index=True, return_inverse=True
        )
        token_ids = np.insert(
            local_ids[_FIRST_WORD + decode_skewed_ints(*encoded_indices)],
            lengths_to_offsets(lengths)[1:],
            _END,
        )
        lengths = lengths.astype(np.int64) + 1
        block = Block(
            decode_nullable_ids(doc_ids, id_nulls),
            in_target,
            lengths,
            token_ids,
            global_ids,
            vocab_table[1:, first_indices],
        )
        tokens_by_model = (token_ids[np.repeat(in_target > 0, lengths)], token_ids)
        partial_totals = {
            "tokens": [len(tokens) for tokens in tokens_by_model],
            "ends": [np.count_nonzero(tokens == _END) for tokens in tokens_by_model],
            "unknown": [
                np.count_nonzero(tokens == _UNKNOWN) for tokens in tokens_by_model
            ],
        }
        return pa.table(
            {
                "state": [block.packed()],
                **{
                    name: pa.array([pair], pa.list_(pa.int64()))
                    for name, pair in partial_totals.items()
                },
                "bucket_words": pa.array(
                    [list(bucket_vocab_sizes.items())], pa.map_(pa.int64(), pa.int64())
                ),
            }
        )

    return exchange(
        texts_df,
        block_bytes,
        build_word_requests,
        _rank_words,
        encode_block,
        _ENCODED_BLOCK_SCHEMA,
    )


def _rank_words(messages: list[bytes]) -> Iterator[bytes]:
    """Yield one reply per block with its words' ranks and total counts, and the bucket's vocabulary size.

    Words are ranked by count with ties broken by word, so ranks do not depend on message order.
    """
    payloads = [unpack(message) for message in messages]
    encoded = pa.concat_arrays(
        [
            to_binary_array(payload[0], lengths_to_offsets(payload[1]))
            for payload in payloads
        ]
    ).dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    totals = [
        np.bincount(
            word_indices, np.concatenate([payload[i] for payload in payloads])
        ).astype(np.int64)
        for i in (2, 3)
    ]
    word_counts = pa.table({"count": totals[1], "word": encoded.dictionary})
    ranks = np.argsort(
        pc.sort_indices(
            word_counts, [("count", "descending"), ("word", "ascending")]
        ).to_numpy()
    )
    in_vocab = totals[1] > 1
    ranks = np.where(in_vocab, ranks, 0)
    vocab_size = np.array([np.count_nonzero(in_vocab)])
    for indices in np.split(
        word_indices, np.cumsum([len(payload[1]) for payload in payloads])[:-1]
    ):
        yield pack(ranks[indices], totals[0][indices], totals[1][indices], vocab_size)


def _compute_corpus_totals(encoded_df: DataFrame) -> CorpusTotals:
    vocab_size = (
        encoded_df.select(F.explode("bucket_words"))
        .distinct()
        .agg(F.sum("value"))
        .first()[0]
    )
    sum_exprs = [
        F.array(*(F.coalesce(F.sum(F.col(name)[i]), F.lit(0)) for i in (0, 1)))
        for name in CorpusTotals._fields[1:]
    ]
    return CorpusTotals(
        vocab_size or 0, *map(np.array, encoded_df.agg(*sum_exprs).first())
    )


def _lag_within_text(values: np.ndarray, lengths: np.ndarray, fill_value) -> np.ndarray:
    """Lag values by one position within each text, using ``fill_value`` for the first position."""
    shifted = np.roll(values, 1, axis=-1)
    shifted[..., lengths_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def _unique_columns(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique columns of a token ID matrix and the inverse indices."""
    keys = ngrams[0]
    for token_ids in ngrams[1:]:
        base = int(token_ids.max(initial=0)) + 1
        # Replace keys with dense ranks before they overflow int64, so any n-gram order works with any vocabulary size.
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + token_ids
    keys, inverse = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams[:, unique_indices], inverse


def _unique_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique n-grams (n >= 2) as sorted columns and, for each n, the index of the one ending at each token."""
    ngrams = np.zeros((order, order - 1, len(block.numbers)), np.int64)
    lagged_ids = block.numbers
    for lag in range(order):
        ngrams[order - 1 - lag, max(lag - 1, 0) :] = lagged_ids
        lagged_ids = _lag_within_text(lagged_ids, block.lengths, _START)
    distinct_ngrams, inverse = _unique_columns(ngrams.reshape(order, -1))
    return block.words[distinct_ngrams], inverse.reshape(ngrams.shape[1:])


def _assign_buckets(ngrams: np.ndarray, bucket_count: int) -> np.ndarray:
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for token_ids in ngrams:
        hashes = splitmix64(hashes + token_ids.astype(np.uint64))
    return (hashes % np.uint64(bucket_count)).astype(np.min_scalar_type(bucket_count))


def _aggregate_ngram_counts(messages: list[bytes]) -> Iterator[bytes]:
    """Sum a bucket's n-gram counts across blocks and yield one reply per block with the totals for its n-grams."""
    payloads = [unpack(message) for message in messages]
    _, ngram_indices = _unique_columns(
        np.hstack(
            [
                [np.cumsum(payload[0], dtype=np.int64), *payload[1:-2]]
                for payload in payloads
            ]
        )
    )
    totals = [
        np.bincount(
            ngram_indices, np.concatenate([payload[i] for payload in payloads])
        ).astype(np.int64)
        for i in (-2, -1)
    ]
    for indices in np.split(
        ngram_indices, np.cumsum([len(payload[0]) for payload in payloads])[:-1]
    ):
        yield pack(totals[0][indices], totals[1][indices])


def _compute_cross_entropy(
    block: Block,
    places: np.ndarray,
    ngram_totals: np.ndarray,
    corpus_totals: CorpusTotals,
    prior: float,
) -> list[np.ndarray]:
    """Return each text's leave-one-out cross-entropy, in bits per token, under the target and background models."""
    token_ids = block.numbers
    lengths = block.lengths
    in_target = block.in_target
    unigram_counts = block.counts.copy()
    unigram_counts[:, _END], unigram_counts[:, _UNKNOWN] = (
        corpus_totals.ends,
        corpus_totals.unknown,
    )
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    in_doc_counts = []
    for keys in (token_ids, *places):
        _, inverse, occurrences = np.unique(
            doc_indices * (keys.max() + 1) + keys,
            return_inverse=True,
            return_counts=True,
        )
        in_doc_counts.append(occurrences[inverse])
    token_totals = corpus_totals.tokens
    vocab_size = corpus_totals.words + _FIRST_WORD - _END
    losses = []
    for model, doc_in_model in enumerate((in_target, np.ones_like(in_target))):
        scale = token_totals[0] / token_totals[model] if token_totals[0] else 1.0
        token_in_model = doc_in_model[doc_indices]
        count = unigram_counts[model][token_ids] - token_in_model * in_doc_counts[0]
        probability = (scale * count + 1) / (
            scale * (token_totals[model] - token_in_model * lengths[doc_indices])
            + vocab_size
        )
        for keys, occurrences in zip(places, in_doc_counts[1:]):
            # An n-gram is always followed by a token unless it ends the text, so its count doubles as the context count.
            context_count = _lag_within_text(
                count, lengths, corpus_totals.ends[model] - doc_in_model
            )
            count = ngram_totals[model][keys] - token_in_model * occurrences
            probability = (scale * count + prior * probability) / (
                scale * context_count + prior
            )
        losses.append(np.bincount(doc_indices, -np.log2(probability)) / lengths)
    return losses
