"""Hilbert curve keys that place documents with similar tokens close together."""

import numpy as np

from finloom.llm.ragged import Ragged
from finloom.llm.words import odd_multipliers

BUCKET_BITS = 9
KEY_BITS = 60
# With this slope the logistic function approximates the standard normal CDF, so its output is almost uniform.
LOGISTIC_SLOPE = 1.702


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2**bits`` (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    # The interleaved bits are the Gray code of the Hilbert index.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


def document_keys(token_ids: Ragged, dimensions: int, seed: int) -> np.ndarray:
    """Compute a Hilbert key for each row of token ids, independently of the other rows.

    Tokens are counted by feature hashing. The square roots of the relative frequencies form a unit vector,
    which is projected onto ``dimensions`` random directions; each projection is quantized to one curve axis.
    """
    num_buckets = 2**BUCKET_BITS
    bits = min(KEY_BITS // dimensions, 20)
    buckets = (token_ids.values * odd_multipliers("token bucket", 1)[0]) >> np.uint64(
        64 - BUCKET_BITS
    )
    counts = np.bincount(
        token_ids.owners * num_buckets + buckets.view(np.int64),
        minlength=len(token_ids) * num_buckets,
    )
    vectors = np.sqrt(
        counts.reshape(-1, num_buckets) / np.maximum(token_ids.lengths, 1)[:, None]
    )
    directions = np.random.default_rng(seed).normal(size=(num_buckets, dimensions))
    projected = vectors @ (directions - directions.mean(0))
    return hilbert_keys(
        ((2**bits - 1) / (1 + np.exp(-LOGISTIC_SLOPE * projected))).astype(np.int64),
        bits,
    )
