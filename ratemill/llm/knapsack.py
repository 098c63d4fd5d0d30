"""Bounded knapsack selection of documents by length to meet a token budget."""

from collections.abc import Iterator

import numpy as np

# The portion of a budget, in tokens, that is solved exactly by dynamic programming.
EXACT_BUDGET = 1 << 17


def select_within_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    exact_budget: int = EXACT_BUDGET,
) -> np.ndarray:
    """Return how many documents to select per length, given ascending ``lengths`` and their available ``counts``.

    All but ``exact_budget`` tokens of a large budget are allocated in proportion to the counts, which preserves the
    length distribution. A bounded knapsack then matches the remainder as closely as the remaining documents allow.
    Its DP table is no longer than twice the sum of ``exact_budget`` and the maximum length, regardless of the budget.
    """
    allocated = _allocate_proportionally(lengths, counts, max(0, budget - exact_budget))
    return allocated + solve_subset_sum(
        lengths, counts - allocated, budget - int(allocated @ lengths), seed
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of documents at each length, carrying rounding remainders over to shorter lengths."""
    selected = np.zeros_like(counts)
    available_tokens = int(lengths @ counts)
    for idx in np.flatnonzero(lengths)[::-1]:
        length = int(lengths[idx])
        count = int(counts[idx])
        selected[idx] = quota = min(count, count * budget // available_tokens)
        budget = budget - quota * length
        available_tokens = available_tokens - count * length
    return selected


def _binary_split(count: int) -> Iterator[int]:
    """Yield sizes 1, 2, 4, ... and a remainder, whose subset sums cover every integer up to ``count``."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, size * 2


def solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-length counts, capped at ``counts``, with total length closest to the budget. Ties favour the lower total."""
    # The empty selection is off by exactly the budget, so no sum above twice the budget can be the closest.
    max_sum = 2 * budget
    items = [
        (idx, size)
        for idx in np.flatnonzero(lengths)
        for size in _binary_split(min(counts[idx], max_sum // lengths[idx]))
    ]
    np.random.default_rng(seed).shuffle(items)
    reachable = np.arange(max_sum + 1) == 0
    last_item = np.zeros(max_sum + 1, np.int32)
    for item_idx, (idx, size) in enumerate(items):
        if reachable[budget]:
            break
        weight = size * lengths[idx]
        new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_sums], last_item[new_sums] = True, item_idx
    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        idx, size = items[last_item[total]]
        selected[idx] += size
        total -= size * lengths[idx]
    return selected
