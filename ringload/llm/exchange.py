"""A corpus-wide join for keys that occur billions of times, such as words and n-grams.

Shuffling one row per occurrence would move several times the size of the corpus and send each hot key to a
single task. Instead, each block of documents deduplicates its keys, sends one request per key bucket, and keeps
the key positions in its own state. Each bucket responds to its requests, and the responses are regrouped by block.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.llm.arrays import release_memory, iter_text_blocks

RequestFn = Callable[[pa.RecordBatch], tuple[bytes, Mapping[int, bytes]]]
RespondFn = Callable[[list[bytes]], Iterable[bytes]]
FinalizeFn = Callable[[bytes, dict[int, bytes]], pa.Table]

_MESSAGE_SCHEMA = "block long, route long, payload binary"


def exchange(
    texts: DataFrame,
    block_bytes: int,
    request_fn: RequestFn,
    respond_fn: RespondFn,
    finalize_fn: FinalizeFn,
    schema: str,
) -> DataFrame:
    """Run the request, respond and finalize stages over a DataFrame with a binary ``text`` column.

    ``request_fn`` maps a block to its state and its requests keyed by bucket. ``respond_fn`` receives all requests
    for one bucket and returns one response per request, in order. ``finalize_fn`` receives a block's state and its
    responses keyed by bucket.

    Block ids are derived from block content. If the input order is nondeterministic, a retried task may produce
    different blocks. In that case ``finalize_fn`` fails on missing responses; it never reads another block's.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(iter_text_blocks(batches, block_bytes)):
            state, requests = request_fn(block)
            block_id = (
                xxhash.xxh64_intdigest(state, partition_id << 32 | block_index) >> 1
            )
            # The state gets its own negative route, distinct from every bucket, and passes through unchanged.
            yield pa.record_batch(
                {
                    "block": pa.array([block_id] * (len(requests) + 1), pa.int64()),
                    "route": pa.array([-1 - block_id, *requests], pa.int64()),
                    "payload": [state, *requests.values()],
                }
            )

    def respond(messages: pa.Table) -> pa.Table:
        if messages["route"][0].as_py() < 0:
            return messages
        return messages.set_column(
            2,
            "payload",
            pa.array(respond_fn(messages["payload"].to_pylist()), pa.binary()),
        )

    def finalize_block(messages: pa.Table) -> pa.Table:
        payloads = dict(
            zip(messages["route"].to_pylist(), messages["payload"].to_pylist())
        )
        result = finalize_fn(payloads.pop(-1 - messages["block"][0].as_py()), payloads)
        release_memory()
        return result

    responses = (
        texts.mapInArrow(emit_requests, _MESSAGE_SCHEMA)
        .groupBy(F.col("route"))
        .applyInArrow(respond, _MESSAGE_SCHEMA)
    )
    return responses.groupBy("block").applyInArrow(finalize_block, schema)


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress integer arrays. Bytes are grouped by significance (byte shuffle) to compress better."""
    downcast = [array.astype(_narrowest_dtype(array), copy=False) for array in arrays]
    header = np.array(
        [
            len(downcast),
            *(n for array in downcast for n in (ord(array.dtype.char), len(array))),
        ],
        "<u4",
    )
    byte_planes = (
        array.view(np.uint8).reshape(len(array), array.itemsize).T.tobytes()
        for array in downcast
    )
    return zstandard.compress(b"".join([header.tobytes(), *byte_planes]), 3)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack`. Each array is returned in the narrowest dtype that fits its values."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    num_arrays = int(data[:4].view("<u4")[0])
    offset, arrays = 4 + 8 * num_arrays, []
    for type_code, length in data[4:offset].view("<u4").reshape(num_arrays, 2).tolist():
        dtype = np.dtype(chr(type_code))
        byte_planes = data[offset : offset + length * dtype.itemsize].reshape(
            dtype.itemsize, length
        )
        arrays.append(np.ascontiguousarray(byte_planes.T).view(dtype).ravel())
        offset += length * dtype.itemsize
    return arrays


def _narrowest_dtype(array: np.ndarray) -> np.dtype:
    if not len(array):
        return np.dtype(np.uint8)
    return (
        np.dtype(np.int64)
        if array.min() < 0 or array.max() >= 2**32
        else np.min_scalar_type(array.max())
    )


def encode_nullable_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode nullable longs as a value array and a null mask for :func:`pack`."""
    return ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(
        zero_copy_only=False
    ).astype(np.uint8)


def decode_nullable_ids(values: np.ndarray, null_mask: np.ndarray) -> pa.Array:
    """The inverse of :func:`encode_nullable_ids`."""
    return pa.array(values.astype(np.int64), mask=null_mask.astype(bool))


def encode_skewed_ints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split mostly small integers into high-byte, low-byte and overflow arrays, grouping bytes by distribution."""
    high = values >> 8
    return (
        np.minimum(high, 255),
        (values & 255)[np.argsort(high > 0, kind="stable")],
        high[high >= 255] - 255,
    )


def decode_skewed_ints(
    high: np.ndarray, low: np.ndarray, overflow: np.ndarray
) -> np.ndarray:
    """The inverse of :func:`encode_skewed_ints`."""
    values = high.astype(np.int32)
    values[high == 255] += overflow
    values <<= 8
    values[np.argsort(high > 0, kind="stable")] += low
    return values
