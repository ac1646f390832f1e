"""The store's partition hash: the first 64 bits of MurmurHash3 x64-128 with seed 0.

It differs from the reference algorithm in one respect: the last ``length mod 16`` bytes are
sign-extended before mixing. Neither ``hash`` nor ``xxhash64`` computes it, so this module has two
implementations. Keys of up to eight bytes are hashed with SQL arithmetic inside whole-stage codegen;
keys of any length are hashed with NumPy, one Arrow batch at a time.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MurmurHash3 x64-128 constants. The KEY_* and STATE_* pairs hold one value per 64-bit lane.
KEY_MULTIPLIERS = (0x87C37B91114253D5, 0x4CF5AD432745937F)
KEY_ROTATIONS = (31, 33)
STATE_ROTATIONS = (27, 31)
STATE_ADDENDS = (0x52DCE729, 0x38495AB5)
FINAL_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
BLOCK_BYTES = 16

_LOW_32_BITS_MASK = "4294967295L"


def short_key_hash_projections(
    width: int, h1_col: str, h2_col: str
) -> list[dict[str, str]]:
    """Build SQL projections that replace the long column ``h1_col`` with the hash of its ``width`` low-order bytes.

    ``h2_col`` names a temporary column. Each step references the previous one several times, so the steps
    must remain separate projections: a single inlined expression would grow exponentially.
    """
    signed_bytes = (
        f"(({h1_col} << {64 - 8 * (width - i)}) >> 56)" for i in range(width)
    )
    word = " ^ ".join(f"({byte} << {8 * i})" for i, byte in enumerate(signed_bytes))
    rotated = (
        f"(({h1_col} << {KEY_ROTATIONS[0]}) | ({h1_col} >>> {64 - KEY_ROTATIONS[0]}))"
    )
    mixed = f"({h1_col} ^ {width})"
    return [
        {h1_col: word},
        {h1_col: _times(h1_col, KEY_MULTIPLIERS[0])},
        {h1_col: _times(rotated, KEY_MULTIPLIERS[1])},
        {
            h1_col: _wrapping_add_sql(mixed, f"{width}L"),
            h2_col: _wrapping_add_sql(mixed, f"{2 * width}L"),
        },
        *(
            {lane: _times(_xor_shift_sql(lane), factor) for lane in (h1_col, h2_col)}
            for factor in FINAL_MULTIPLIERS
        ),
        {h1_col: _wrapping_add_sql(_xor_shift_sql(h1_col), _xor_shift_sql(h2_col))},
    ]


def _xor_shift_sql(value: str) -> str:
    return f"({value} ^ ({value} >>> 33))"


def _wrapping_add_sql(left: str, right: str) -> str:
    """Build SQL for addition modulo 2^64, using 32-bit halves because ANSI mode raises on overflow."""
    low = f"(({left} & {_LOW_32_BITS_MASK}) + ({right} & {_LOW_32_BITS_MASK}))"
    return _combine_halves_sql(f"({left} >> 32) + ({right} >> 32)", low)


def _times(value: str, factor: int) -> str:
    """Build SQL for multiplication modulo 2^64, using 32-bit halves whose products fit in a signed long."""
    factor_low = _to_signed_int32(factor)
    factor_high = _to_signed_int32((factor - factor_low) >> 32)
    low = f"(({value} & {_LOW_32_BITS_MASK}) * {factor_low}L)"
    cross_terms = (
        f"({value} >> 32) * {factor_low}L",
        f"({value} & {_LOW_32_BITS_MASK}) * {factor_high}L",
    )
    return _combine_halves_sql(
        " + ".join(f"(({product}) & {_LOW_32_BITS_MASK})" for product in cross_terms),
        low,
    )


def _combine_halves_sql(high: str, low: str) -> str:
    return f"((({high} + ({low} >> 32)) << 32) | ({low} & {_LOW_32_BITS_MASK}))"


def _to_signed_int32(number: int) -> int:
    return (number + 2**31) % 2**32 - 2**31


def hash_keys(keys: pa.Array) -> pa.Array:
    """Hash a batch of binary keys to signed longs; null keys yield null."""
    filled_keys = keys.fill_null(b"").cast(pa.large_binary())
    _, offset_buffer, data_buffer = filled_keys.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled_keys.offset : filled_keys.offset + len(filled_keys) + 1
    ]
    data = np.concatenate(
        [np.frombuffer(data_buffer, np.uint8), np.zeros(BLOCK_BYTES, np.uint8)]
    )
    lengths = np.diff(offsets)
    block_counts, tail_lengths = np.divmod(lengths, BLOCK_BYTES)

    h1, h2 = _mix_blocks(data, offsets[:-1], block_counts)
    tail = _tail_words(data, offsets[1:] - tail_lengths, tail_lengths)
    h1 ^= _mix_key(tail[0], 0) ^ lengths.astype(np.uint64)
    h2 ^= _mix_key(tail[1], 1) ^ lengths.astype(np.uint64)
    h1 += h2
    h2 += h1
    hashes = _fmix64(h1) + _fmix64(h2)
    return pa.array(
        hashes.view(np.int64), mask=keys.is_null().to_numpy(zero_copy_only=False)
    )


def _mix_blocks(
    data: np.ndarray, start_offsets: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Return the (h1, h2) state after mixing all full blocks. Step n processes block n of every key that has one."""
    word_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    state = np.zeros((2, len(start_offsets)), np.uint64)
    active_rows = np.arange(len(start_offsets))
    processed_blocks = 0
    for block_count in np.unique(block_counts[block_counts > 0]):
        active_rows = active_rows[block_counts[active_rows] >= block_count]
        block_offsets = (
            start_offsets[active_rows]
            + BLOCK_BYTES * np.arange(processed_blocks, block_count)[:, None]
        )
        h1, h2 = state[:, active_rows]
        for k1, k2 in zip(
            _mix_key(word_view[block_offsets], 0),
            _mix_key(word_view[block_offsets + 8], 1),
        ):
            h1 = (_rotate_left(h1 ^ k1, STATE_ROTATIONS[0]) + h2) * 5 + STATE_ADDENDS[0]
            h2 = (_rotate_left(h2 ^ k2, STATE_ROTATIONS[1]) + h1) * 5 + STATE_ADDENDS[1]
        state[:, active_rows] = h1, h2
        processed_blocks = block_count
    return state


def _tail_words(
    data: np.ndarray, start_offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    words = np.zeros((2, len(start_offsets)), np.int64)
    for i in range(lengths.max(initial=0)):
        signed_bytes = data.view(np.int8)[start_offsets + i].astype(np.int64) * (
            i < lengths
        )
        words[i // 8] ^= signed_bytes << (8 * (i % 8))
    return words.view(np.uint64)


def _mix_key(words: np.ndarray, lane: int) -> np.ndarray:
    rotated = _rotate_left(
        words * np.uint64(KEY_MULTIPLIERS[lane]), KEY_ROTATIONS[lane]
    )
    return rotated * np.uint64(KEY_MULTIPLIERS[1 - lane])


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << bits) | (words >> (64 - bits))


def _fmix64(words: np.ndarray) -> np.ndarray:
    for factor in FINAL_MULTIPLIERS:
        words = (words ^ (words >> 33)) * np.uint64(factor)
    return words ^ (words >> 33)
