"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringload.llm.arrays import iter_text_blocks
from ringload.llm.frames import keep, select_text_bytes
from ringload.llm.tokenizing import TextEncoder

_ID_BYTES = 4
_BLOCK_BYTES = 4 * 2**20
_SEQUENCES_PER_BATCH = 1024
# Number of partitions whose open windows are merged by a single task.
_MERGE_FAN_IN = 16
_MERGED_ID_OFFSET = 1 << 62
_SCHEMA = (
    "sequence_id long, ids binary, "
    "pieces array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>, leftover boolean"
)
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenWindows:
    """Best-fit packer holding at most ``max_open`` partially filled sequences, sorted by remaining capacity."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity, self._limit = capacity, max_open
        self._windows: list[tuple[int, int, list[Piece]]] = []
        self._arrivals = count()

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add the piece to the best-fitting window and return the window closed as a result, if any."""
        if piece.length == self._capacity:
            return [piece]
        index = bisect_left(self._windows, (piece.length,))
        closed = None
        if index < len(self._windows):
            remaining, _, pieces = self._windows.pop(index)
        else:
            remaining, pieces = self._capacity, []
            if len(self._windows) == self._limit:
                closed = self._windows.pop(0)[2]
        pieces.append(piece)
        if remaining == piece.length:
            return pieces
        insort(self._windows, (remaining - piece.length, next(self._arrivals), pieces))
        return closed

    def pack(self, pieces: Iterable[Piece]) -> Iterator[tuple[list[Piece], bool]]:
        """Yield ``(pieces, is_leftover)`` for each window as it closes, then for the windows still open."""
        for piece in pieces:
            if closed := self.place(piece):
                yield closed, False
        yield from ((pieces, True) for _, _, pieces in self._windows)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    open_windows: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Documents are split only at multiples of ``capacity`` tokens. Each partition keeps up to ``open_windows``
    sequences open, adds each piece to the best-fitting one, and closes the fullest when the piece fits in none.
    Sequences still open at the end are repacked, longest piece first, with the leftovers of adjacent partitions.

    Returns one row per sequence: ``sequence_id`` (unique, not consecutive), ``ids`` (little-endian unsigned
    32-bit integers, unpadded), ``length``, ``padding`` (up to ``capacity``; zero if the length is a power of
    two) and ``pieces``, each with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``offset``.

    A null or empty text yields only ``end_id``. All rows are packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces no sequences. Each text is tokenized whole in a single task,
    so it must fit in that task's memory. ``tokenizer_path`` is read on the driver; executors do not need access to it.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_and_split(
            iter_text_blocks(batches, _BLOCK_BYTES),
            TextEncoder(tokenizer_json.value),
            capacity,
            end_id,
        )
        yield from _to_record_batches(
            OpenWindows(capacity, open_windows).pack(pieces),
            TaskContext.get().partitionId() << 32,
        )

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        pieces = sorted(
            _unpack_sequences(leftovers.sort_by("sequence_id")),
            key=lambda piece: -piece.length,
        )
        windows = OpenWindows(capacity, len(leftovers)).pack(pieces)
        return pa.Table.from_batches(
            _to_record_batches(windows, _MERGED_ID_OFFSET | key[0].as_py() << 32)
        )

    texts = select_text_bytes(documents, id_col, text_col)
    packed = keep(texts.mapInArrow(pack_partition, _SCHEMA))
    merge_key = F.floor(F.shiftright("sequence_id", 32) / _MERGE_FAN_IN).alias(
        "neighbours"
    )
    merged = (
        packed.filter("leftover")
        .select("*", merge_key)
        .groupBy("neighbours")
        .applyInArrow(merge_leftovers, _SCHEMA)
    )
    length = (F.length("ids") / _ID_BYTES).cast("long")
    padding = F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length)
    sequences = packed.filter("not leftover").union(merged)
    return sequences.select(
        "sequence_id", "ids", length.alias("length"), padding.alias("padding"), "pieces"
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""

    def with_ids(piece: Column) -> Column:
        start, size = (
            (piece[name] * _ID_BYTES).cast("int") for name in ("offset", "length")
        )
        return piece.withField("ids", F.substring("ids", start + 1, size))

    return sequences.select(
        "sequence_id", F.inline_outer(F.transform("pieces", with_ids))
    )


def _tokenize_and_split(
    blocks: Iterable[pa.RecordBatch], encoder: TextEncoder, capacity: int, end_id: int
) -> Iterator[Piece]:
    for block in blocks:
        encoded = encoder.encode(block["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.flatten().to_numpy().astype("<u4"), offsets[1:], end_id)
        bounds = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, doc_start, doc_end in zip(
            block["doc_id"].to_pylist(), bounds, bounds[1:]
        ):
            for start in range(doc_start, doc_end, capacity):
                stop = min(start + capacity, doc_end)
                yield Piece(
                    doc_id,
                    start - doc_start,
                    stop - start,
                    doc_end - doc_start,
                    ids[start:stop].tobytes(),
                )


def _unpack_sequences(sequences: pa.Table) -> Iterator[Piece]:
    for ids, pieces in zip(
        sequences["ids"].to_pylist(), sequences["pieces"].to_pylist()
    ):
        for piece in pieces:
            start = piece.pop("offset") * _ID_BYTES
            yield Piece(**piece, ids=ids[start : start + piece["length"] * _ID_BYTES])


def _to_record_batches(
    windows: Iterator[tuple[list[Piece], bool]], first_id: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(windows, _SEQUENCES_PER_BATCH)):
        yield pa.record_batch(
            {
                "sequence_id": pa.array(
                    range(first_id, first_id + len(chunk)), pa.int64()
                ),
                "ids": [b"".join(piece.ids for piece in pieces) for pieces, _ in chunk],
                "pieces": pa.array(
                    [list(_pieces_with_offsets(pieces)) for pieces, _ in chunk],
                    pa.list_(_PIECE_TYPE),
                ),
                "leftover": [is_leftover for _, is_leftover in chunk],
            }
        )
        first_id += len(chunk)


def _pieces_with_offsets(pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset
        offset += piece.length
