"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike ``rand``, they don't depend on partitioning, so a retried task produces the same values.
``stream`` distinguishes independent random streams that share a seed.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def random_sort_key(seed: int, stream: str, *keys: Column | str) -> Column:
    """Return a pseudo-random bigint. It is one-to-one in the last key if that is an integer, so ids never collide."""
    return xxhash64(lit(f"{stream}/{seed}"), *keys)


def uniform(seed: int, stream: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_sort_key(seed, stream, *keys), 11) / float(1 << 53)


def random_int_below(
    bound: Column, seed: int, stream: str, *keys: Column | str
) -> Column:
    """Return a pseudo-random integer in [0, bound)."""
    return pmod(random_sort_key(seed, stream, *keys), bound)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer in an array with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed
