"""Vectorized 64-bit hash functions that are deterministic across processes."""

import numpy as np

from ratemill.functions.draws import GOLDEN_GAMMA, MULTIPLIERS, mix64


def extend(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending the corresponding element of ``following``."""
    mixed = hashes + GOLDEN_GAMMA
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> 32
    mixed *= MULTIPLIERS[1]
    mixed += following.astype(np.uint64, copy=False)
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, in about log2(width) passes."""
    hashes = values.astype(np.uint64, copy=False)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = extend(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return mix64(hashes ^ np.uint64(width))


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
