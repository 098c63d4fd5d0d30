"""Byte-pair merging of pre-tokens, driven by a hierarchical bitmap over the merge ranks."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from ratemill.llm.batches import find_run_starts

# Sentinel tokens: a boundary between pre-tokens, and a position that was merged into its left neighbour.
BORDER, ABSORBED = -1, -2
# Sentinel rank for adjacent tokens that cannot be merged.
NEVER = np.iinfo(np.int32).max
# Maximum number of bucket positions merged in one vectorised operation.
STEP = 1 << 12


class RankQueue:
    """A bucket priority queue of positions keyed by merge rank, with a two-level bitmap of non-empty buckets.

    Finding the lowest rank takes two find-first-set operations, regardless of how many positions are queued.
    """

    def __init__(self, n_ranks: int) -> None:
        self._shift = (n_ranks.bit_length() + 1) // 2
        self._summary, self._words = 0, [0] * ((n_ranks >> self._shift) + 1)
        self._buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those ranked ``NEVER``."""
        order = ranks.argsort()[: np.count_nonzero(ranks != NEVER)]
        ranks, positions = ranks[order], positions[order]
        starts = find_run_starts(ranks)
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._buckets:
                word_index = rank >> self._shift
                self._words[word_index] |= 1 << rank - (word_index << self._shift)
                self._summary |= 1 << word_index
                self._buckets[rank] = []
            self._buckets[rank].append(positions[start:stop])

    def take_below(self, limit: int) -> tuple[int, np.ndarray] | None:
        """Pop the lowest-ranked bucket as its rank and sorted positions, or return None if none is below ``limit``."""
        if not (summary := self._summary):
            return None
        word_index = (summary & -summary).bit_length() - 1
        bits = self._words[word_index]
        if (
            rank := word_index << self._shift | (bits & -bits).bit_length() - 1
        ) >= limit:
            return None
        self._words[word_index] = bits = bits & bits - 1
        if not bits:
            self._summary = summary & summary - 1
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))


class PairRanks:
    """Looks up the rank of the token formed by concatenating two tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.limit = max(ranks.values()) + 1
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, merged_ranks = zip(*pairs, (np.iinfo(np.int64).max, NEVER))
        self._keys = np.array(keys, np.int64)
        self._merged = np.array(merged_ranks, np.int32)

    def __call__(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._merged[indices], NEVER)


def merge_tokens(tokens: np.ndarray, rank_of: PairRanks) -> np.ndarray:
    """Merge adjacent tokens, lowest rank first and leftmost on ties, until no mergeable pair remains.

    ``tokens`` must have a ``BORDER`` at both ends and between pre-tokens. All pre-tokens share one queue, so the
    cost of finding a rank is amortised over many short pre-tokens just as it is over one long one.
    """
    linked_list = _TokenLinkedList(tokens.copy(), rank_of)
    linked_list.merge_below(rank_of.limit)
    return linked_list.tokens[linked_list.tokens != ABSORBED]


class _TokenLinkedList:
    """A doubly linked list of tokens, each queued by the rank of the pair it forms with the next token.

    The queue uses lazy deletion: a merge leaves stale entries for its neighbours, which are skipped when popped
    because the pair at their position no longer has that rank.
    """

    def __init__(self, tokens: np.ndarray, rank_of: PairRanks) -> None:
        positions = np.arange(len(tokens))
        self.tokens = tokens
        self._rank_of = rank_of
        self._queue = RankQueue(rank_of.limit)
        self._preceding = positions - 1
        self._following = positions + 1
        self._pair_ranks = rank_of(tokens[:-1], tokens[1:])
        self._queue.push(self._pair_ranks, positions)

    def merge_below(self, limit: int) -> None:
        while lowest := self._queue.take_below(limit):
            rank, bucket = lowest
            while len(bucket):
                bucket = bucket[self._merge(rank, bucket[:STEP]) :]
                # A new pair may take priority over the rest of this bucket. Each recursion level works on a longer token.
                self.merge_below(rank)

    def _merge(self, rank: int, entries: np.ndarray) -> int:
        """Merge entries up to and including the first that creates a lower-ranked pair. Return the number consumed."""
        positions = entries[self._pair_ranks[entries] == rank]
        n_consumed = len(entries)
        if not len(positions):
            return n_consumed
        positions = self._without_overlaps(positions)
        prev_pos = self._preceding[positions]
        absorbed_pos = self._following[positions]
        next_pos = self._following[absorbed_pos]
        left_tokens = self.tokens[prev_pos]
        if len(adjacent := (next_pos[:-1] == positions[1:]).nonzero()[0]):
            prev_pos[adjacent + 1], left_tokens[adjacent + 1] = (
                positions[adjacent],
                rank,
            )
        left_ranks = self._rank_of(left_tokens, rank)
        right_ranks = self._rank_of(rank, self.tokens[next_pos])
        if len(
            lower_ranked := (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]
        ):
            arrays = (
                prev_pos,
                positions,
                absorbed_pos,
                next_pos,
                left_ranks,
                right_ranks,
            )
            prev_pos, positions, absorbed_pos, next_pos, left_ranks, right_ranks = (
                arr[: lower_ranked[0] + 1] for arr in arrays
            )
            n_consumed = entries.searchsorted(positions[-1], "right")

        self.tokens[positions], self.tokens[absorbed_pos] = rank, ABSORBED
        self._following[positions], self._preceding[next_pos] = next_pos, positions
        self._pair_ranks[absorbed_pos] = NEVER
        self._pair_ranks[positions] = right_ranks
        self._pair_ranks[prev_pos] = left_ranks
        self._queue.push(
            np.concatenate([left_ranks, right_ranks]),
            np.concatenate([prev_pos, positions]),
        )
        return n_consumed

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, starting with the first, in each run of overlapping pairs such as ``aaaa``."""
        overlaps = self._following[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]
