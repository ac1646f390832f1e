"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ringload.functions.columns import column
from ringload.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
    release_memory,
    iter_text_blocks,
)
from ringload.llm.exchange import pack, encode_skewed_ints, decode_skewed_ints, unpack
from ringload.llm.frames import Workspace, keep, materialize_blocks, select_text_bytes

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 8 * 2**20
# Per block: document ids, word counts per document, distinct words, and each occurrence's index into them (compressed).
_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, words array<binary>, slots binary"
)
# Maximum count and byte length of the broadcast words. With their token ids they take at most 42 MiB.
_HOT_WORDS, _HOT_WORD_BYTES = 2**18, 32
_ID_BATCH_SIZE = 2**18
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to ranks, which serve as both token ids and merge order."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-rank adjacent pair, leftmost first. A heap keeps long words fast."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merges = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := ranks.get(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        for left, right in ((prev_starts[start], end), (start, ends[end])):
            if (
                left >= 0
                and right <= size
                and (rank := ranks.get(word[left:right])) is not None
            ):
                heapq.heappush(merges, (rank, left, right))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    hot_words: int = _HOT_WORDS,
    block_bytes: int = _BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids`` (``array<int>``). Special token strings are treated as plain text.

    Texts are pre-tokenized, and each block of documents is materialized with its distinct words and their positions.
    The words are exploded and deduplicated, so that each is encoded once for the whole corpus. Their token ids are
    joined back and reassembled by position. Up to ``hot_words`` words that occur in the most blocks are broadcast, and
    the rest use a shuffle join; this split does not affect the result. The positions are never shuffled.

    A null or empty text produces no token ids. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with a
    null id are encoded normally, other columns are ignored, and an empty input produces an empty output. A text longer
    than ``block_bytes`` is never split across blocks, so it must fit in a single task's memory.
    """
    pattern = regex.compile(vocabulary.pattern)
    if pattern.groups:
        raise ValueError("the split pattern may hold only non-capturing groups")

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pretokenize_block(block, pattern)
            for block in iter_text_blocks(batches, block_bytes)
        )

    blocks = select_text_bytes(documents, id_col, text_col).mapInArrow(
        pretokenize, _BLOCK_SCHEMA
    )
    blocks = materialize_blocks(
        blocks.withColumn("block", F.monotonically_increasing_id()), "block"
    )
    words = blocks.select(
        F.col("block").alias("asked_by"), F.posexplode("words").alias("slot", "word")
    )
    with Workspace(documents.sparkSession) as workspace:
        lexicon = workspace.save(_encode_distinct(words, vocabulary))
        short_words = lexicon.filter(F.length("word") <= _HOT_WORD_BYTES)
        hot_lexicon = workspace.save(
            short_words.filter("count > 1")
            .orderBy(F.desc("count"), "word")
            .limit(hot_words)
            .drop("count")
        )
        hot_broadcast = documents.sparkSession.sparkContext.broadcast(
            hot_lexicon.toArrow()
        )
        rare_words = words.join(F.broadcast(hot_lexicon.select("word")), "word", "anti")
        rare_ids = keep(
            rare_words.join(lexicon.hint("merge"), "word").select(
                "asked_by", "slot", "ids"
            )
        )

    def reassemble(block: pa.Table, rare_lookup: pa.Table) -> pa.Table:
        release_memory()
        return _assemble_token_ids(block, hot_broadcast.value, rare_lookup)

    cogrouped = blocks.groupBy("block").cogroup(rare_ids.groupBy("asked_by"))
    return cogrouped.applyInArrow(reassemble, "doc_id long, ids array<int>")


def _pretokenize_block(block: pa.RecordBatch, pattern: regex.Pattern) -> pa.RecordBatch:
    """Pre-tokenize a block of texts and dictionary-encode it into a single row."""
    pretokens = [
        pa.array(pattern.findall(text.as_py().decode(errors="replace")), pa.string())
        for text in block["text"]
    ]
    dict_array = pa.concat_arrays(pretokens).cast(pa.binary()).dictionary_encode()
    words = dict_array.dictionary
    indices = dict_array.indices.to_numpy()
    lengths = pa.array(map(len, pretokens), pa.int64())
    # Giving frequent words small indices makes the slots compress well, and words compress best when sorted.
    sort_keys = pa.table({"rarity": -np.frexp(np.bincount(indices))[1], "word": words})
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    slots = pack(*encode_skewed_ints(np.argsort(order).astype(np.int32)[indices]))
    list_columns = (
        to_list_array(values, np.array([len(values)]))
        for values in (block["doc_id"], lengths, words.take(order))
    )
    return pa.record_batch(
        [*list_columns, [slots]], ["doc_ids", "lengths", "words", "slots"]
    )


def _encode_distinct(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` with its row ``count`` and token ``ids``."""
    ranks_broadcast = words.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    @F.arrow_udf("array<int>")
    def encode(distinct_words: pa.Array) -> pa.Array:
        ranks = ranks_broadcast.value
        return pa.array(
            [encode_word(word, ranks) for word in distinct_words.to_pylist()],
            pa.list_(pa.int32()),
        )

    return words.groupBy("word").count().withColumn("ids", encode("word"))


def _assemble_token_ids(
    block: pa.Table, hot_lookup: pa.Table, rare_lookup: pa.Table
) -> pa.Table:
    """Assemble the token ids of a block's documents, looking up hot words by value and all other words by slot."""
    doc_ids, lengths, words = (
        block[name][0].values for name in ("doc_ids", "lengths", "words")
    )
    slots = decode_skewed_ints(*unpack(block["slots"][0].as_py()))
    lookup_indices = (
        pc.index_in(words, value_set=hot_lookup["word"]).fill_null(-1).to_numpy().copy()
    )
    lookup_indices[rare_lookup["slot"].to_numpy()] = len(hot_lookup) + np.arange(
        len(rare_lookup)
    )
    lookup_ids = pa.chunked_array(
        [*hot_lookup["ids"].chunks, *rare_lookup["ids"].chunks], hot_lookup["ids"].type
    ).combine_chunks()
    ordered_ids = lookup_ids.take(lookup_indices).take(slots)
    token_counts = np.diff(
        ordered_ids.offsets.to_numpy()[lengths_to_offsets(lengths.to_numpy())]
    )
    return pa.table(
        {"doc_id": doc_ids, "ids": to_list_array(ordered_ids.flatten(), token_counts)}
    )


def decode_documents(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` to bytes in ``output_col``, replacing any existing column of that name.

    The id-to-bytes lookup table is bounded by the vocabulary size, so it is broadcast and no shuffle is needed.
    A null list decodes to null, and a null or unknown id to the bytes of U+FFFD.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [
            tokens_by_id.get(token_id, _REPLACEMENT_CHAR_BYTES)
            for token_id in range(max(tokens_by_id) + 2)
        ],
        pa.binary(),
    )
    tokens_broadcast = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode_chunk(ids: pa.Array) -> pa.Array:
        unknown_id = len(tokens_broadcast.value) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = from_binary_array(
            tokens_broadcast.value.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        decoded = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pc.if_else(ids.is_null(), None, decoded)

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        end_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )[1:]
        chunk_bounds = [
            0,
            *np.flatnonzero(np.diff(end_offsets // _ID_BATCH_SIZE)) + 1,
            len(ids),
        ]
        decoded = pa.concat_arrays(
            [decode_chunk(ids[start:stop]) for start, stop in pairwise(chunk_bounds)]
        )
        release_memory()
        return decoded

    return encoded.withColumn(output_col, decode(column(ids_col)))
