"""Task-local repeat detection using word-level suffix arrays and LCP intervals over a block of texts."""

from typing import NamedTuple

import numpy as np


class Repeats(NamedTuple):
    """Start positions of maximal repeats in ascending order, with each repeat's length and occurrence count."""

    start: np.ndarray
    length: np.ndarray
    occurrences: np.ndarray


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its longest common prefix (LCP) array, which has a zero at both ends.

    The last symbol must be unique. Suffixes are sorted by prefix doubling (Manber and Myers, 1993), and each
    round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.empty(size, np.int32)
    ranks_by_round = []
    while True:
        sorter = np.argsort(keys)
        keys, suffixes[tied] = keys[sorter], suffixes[tied][sorter]
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        rank[suffixes[tied]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        if not len(tied):
            return suffixes, _compute_lcp(symbols, suffixes, ranks_by_round)
        starts = suffixes[tied]
        keys = (
            rank[starts].astype(np.int64) * size
            + rank[starts + 2 ** len(ranks_by_round)]
        )
        ranks_by_round.append(rank.copy())


def _compute_lcp(
    symbols: np.ndarray, suffixes: np.ndarray, ranks_by_round: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP array by binary lifting: equal ranks after round k imply a common prefix of 2^k symbols."""
    first_symbols = symbols[suffixes]
    indices = np.flatnonzero(first_symbols[1:] == first_symbols[:-1]) + 1
    left = suffixes[indices - 1]
    right = suffixes[indices]
    prefix_len = np.zeros(len(indices), np.int64)
    for power, rank in reversed(list(enumerate(ranks_by_round))):
        prefix_len[rank[left + prefix_len] == rank[right + prefix_len]] += 2**power
    lcp = np.zeros(len(suffixes) + 1, np.int32)
    lcp[indices] = prefix_len
    return lcp


def maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find repeated spans of at least ``min_length`` symbols that are not contained in a longer repeated span.

    The innermost LCP interval around a suffix contains all occurrences of the longest repeat starting there, so
    that repeat is right-maximal. It is also left-maximal unless the repeat at the previous position is longer.
    Occurrences may overlap.
    """
    suffixes, lcp = suffix_array(symbols)
    lcp[lcp < min_length] = 0
    depth = np.maximum(lcp[:-1], lcp[1:])
    indices = np.flatnonzero(depth)
    repeat_lengths = np.zeros(len(suffixes), np.int32)
    repeat_lengths[suffixes[indices]] = depth[indices]
    indices = indices[repeat_lengths[suffixes[indices] - 1] <= depth[indices]]
    indices = indices[np.argsort(suffixes[indices])]
    count_after = _run_lengths_at_least(lcp, indices + 1, depth[indices])
    count_before = _run_lengths_at_least(
        lcp[::-1], len(suffixes) - indices, depth[indices]
    )
    return Repeats(
        suffixes[indices],
        depth[indices].astype(np.int64),
        count_before + 1 + count_after,
    )


def _run_lengths_at_least(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Count the consecutive values from each start index that are at or above its threshold.

    Thresholds must be positive, and the last value must be zero.
    """
    minima = [values]
    while minima[-1].any():
        minima.append(
            np.minimum(minima[-1], np.roll(minima[-1], -(2 ** (len(minima) - 1))))
        )
    ends = starts.copy()
    for power, window_min in reversed(list(enumerate(minima))):
        ends[window_min[ends] >= thresholds] += 2**power
    return ends - starts


def merge_repeat_spans(repeats: Repeats) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent repeats and return the starts and exclusive ends of the resulting spans."""
    ends = repeats.start + repeats.length
    gaps = np.flatnonzero(repeats.start[1:] > ends[:-1])
    return (
        np.r_[repeats.start[:1], repeats.start[gaps + 1]],
        np.r_[ends[gaps], ends[-1:]],
    )
