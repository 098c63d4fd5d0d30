"""Deletion neighbourhoods and bounded edit distance of single lines."""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np

from ratemill.functions.draws import mix64
from ratemill.llm.batches import find_run_starts
from ratemill.llm.hashing import extend
from ratemill.llm.symbols import code_points


def hash_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes of all variants of a line with up to ``max_edits`` deletions, and hashes of the deleted positions.

    Variants are never materialized: each hash is a weighted sum of the characters, computed from prefix sums.
    """
    symbols = mix64(code_points(line))
    empty_gap_hash = np.zeros(1, np.uint64)
    weights = extend(mix64(np.arange(len(symbols))), empty_gap_hash) | np.uint64(1)
    yield (symbols * weights).sum(keepdims=True), empty_gap_hash
    yield from _iter_deletions(symbols, weights, max_edits, 0, empty_gap_hash)


def _iter_deletions(
    symbols: np.ndarray,
    weights: np.ndarray,
    max_edits: int,
    offset: int,
    gap_hashes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes for deletions at or after ``offset``. A run of equal characters gives one variant whose gap spans the run."""
    if not max_edits or offset == len(symbols):
        return
    weights = weights[: len(symbols) - 1]
    prefix_sums = np.cumulative_sum(symbols[:-1] * weights, include_initial=True)
    shifted_sums = np.cumulative_sum(symbols[1:] * weights, include_initial=True)
    starts = find_run_starts(symbols[offset:]) + offset
    gap_hashes = extend(
        extend(gap_hashes.repeat(len(starts)), starts),
        np.append(starts[1:], len(symbols)),
    )
    yield prefix_sums[starts] + shifted_sums[-1] - shifted_sums[starts], gap_hashes
    if max_edits > 1:
        for start, gap_hash in zip(starts, gap_hashes[:, None]):
            yield from _iter_deletions(
                np.delete(symbols, start), weights, max_edits - 1, start, gap_hash
            )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
