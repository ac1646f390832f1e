"""Executor-side inner product bounds from one-bit quantization of rotated vectors (based on Gao and Long, 2024).

A vector's code is the signs of its randomly rotated components, interpreted as a unit vector. The vector decomposes
into a multiple of its code and an orthogonal residual. Popcounts give a query's inner product with the first term, and
the Cauchy-Schwarz inequality bounds its inner product with the second. The bound always holds, so pruning is lossless.
"""

from typing import NamedTuple

import numpy as np

# Number of bit planes a query is quantized to. The bound includes the quantization error.
_QUERY_BITS = 4
# Floating-point tolerance, relative to the product of the two norms.
_TOLERANCE = 1e-6
# Number of rows with the highest estimates that are scored first, to tighten the pruning threshold for the rest.
_INITIAL_RERANK_SIZE = 128


class BinaryCodes(NamedTuple):
    """Per-vector sign ``bits`` packed into 64-bit words, cosine similarity between vector and code, and L2 norm."""

    bits: np.ndarray
    alignment: np.ndarray
    norm: np.ndarray


def random_rotation(dim: int, seed: int) -> np.ndarray:
    """Return a seeded random orthogonal matrix that is identical across tasks."""
    basis, upper_triangular = np.linalg.qr(
        np.random.default_rng([seed, dim]).standard_normal((dim, dim))
    )
    return basis * np.sign(np.diag(upper_triangular))


def encode(vectors: np.ndarray, rotation: np.ndarray) -> BinaryCodes:
    """Quantize each row of a matrix to a binary code. A zero vector has zero alignment."""
    rotated = vectors.astype(np.float64) @ rotation
    norm = np.linalg.norm(rotated, axis=1)
    alignment = np.abs(rotated).sum(axis=1) / np.where(
        norm > 0, norm * np.sqrt(len(rotation)), 1
    )
    return BinaryCodes(_pack_bits(rotated > 0), alignment.clip(max=1), norm)


def compute_score_bounds(
    query: np.ndarray, codes: BinaryCodes, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the query's inner product with each encoded vector."""
    rotated = query.astype(np.float64) @ rotation
    offset = rotated.min(initial=0)
    step = (rotated.max(initial=0) - offset) / (2**_QUERY_BITS - 1) or 1.0
    levels = np.rint((rotated - offset) / step).astype(np.int64)
    quantized = offset + step * levels

    masked_sum = offset * _popcounts(codes.bits)
    for power, plane in enumerate(
        _pack_bits((levels >> np.arange(_QUERY_BITS)[:, None]) & 1)
    ):
        masked_sum += step * 2**power * _popcounts(codes.bits & plane)
    projection = (2 * masked_sum - quantized.sum()) / np.sqrt(max(len(rotation), 1))
    residual_bound = np.sqrt(
        (1 - codes.alignment**2) * (quantized @ quantized - projection**2).clip(0)
    )
    error_bound = (
        residual_bound
        + np.linalg.norm(rotated - quantized)
        + _TOLERANCE * np.linalg.norm(rotated)
    )
    estimate = codes.alignment * projection
    return codes.norm * (estimate - error_bound), codes.norm * (estimate + error_bound)


def rerank_candidates(
    query: np.ndarray,
    bands: np.ndarray,
    k: int,
    vectors: np.ndarray,
    candidates: np.ndarray,
    score_bounds: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that may be in the top ``k`` of a ``(low, high)`` score band, and their integer scores.

    Only rows whose score bounds overlap a band are scored. If the first pass finds at least ``k`` rows in a band, the
    band's lower limit is raised to their ``k``-th highest score.
    """
    lower, upper = score_bounds

    def filter_overlapping(rows: np.ndarray, lows: np.ndarray) -> np.ndarray:
        return rows[
            ((upper[rows] >= lows[:, None]) & (lower[rows] <= bands[:, 1:])).any(axis=0)
        ]

    rows = filter_overlapping(candidates, bands[:, 0])
    if len(rows) <= _INITIAL_RERANK_SIZE:
        return rows, vectors[rows] @ query
    initial, remaining = np.split(
        rows[np.argpartition(-(lower + upper)[rows], _INITIAL_RERANK_SIZE)],
        [_INITIAL_RERANK_SIZE],
    )
    scores = vectors[initial] @ query
    scores_by_band = (
        np.sort(scores[(scores >= low) & (scores <= high)]) for low, high in bands
    )
    thresholds = [
        band_scores[-k] if len(band_scores) >= k else low
        for band_scores, low in zip(scores_by_band, bands[:, 0])
    ]
    remaining = filter_overlapping(remaining, np.array(thresholds))
    return np.r_[initial, remaining], np.r_[scores, vectors[remaining] @ query]


def top_k_in_band(
    ids: np.ndarray, scores: np.ndarray, low: int, high: int, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in ``[low, high]``. Ties go to the smaller id."""
    indices = np.flatnonzero((scores >= low) & (scores <= high))
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), max(64, -(-bits.shape[1] // 64) * 64)), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def _popcounts(words: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.bitwise_count(words), dtype=np.float64)
