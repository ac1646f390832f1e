"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a binary array from a buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(array: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a binary array. Inverse of :func:`to_binary_array`."""
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        array.offset : array.offset + len(array) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert variable-length lists to a zero-padded float64 matrix with one row per list."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    return zip(distinct_keys.tolist(), np.split(order, starts[1:]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks with about ``block_bytes`` of ``text`` each. Longer texts are never split."""
    pending, pending_bytes = [], 0
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts still count toward the block size.
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 32
        )
        start = 0
        while start < len(end_offsets):
            start_offset = end_offsets[start - 1] if start else 0
            stop = min(
                int(
                    np.searchsorted(
                        end_offsets, start_offset + block_bytes - pending_bytes
                    )
                )
                + 1,
                len(end_offsets),
            )
            pending.append(batch.slice(start, stop - start))
            pending_bytes = pending_bytes + end_offsets[stop - 1] - start_offset
            start = stop
            if pending_bytes >= block_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
                release_memory()
    if pending:
        yield pa.concat_batches(pending)
    release_memory()
