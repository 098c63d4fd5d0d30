"""Find repeated substrings in a block of bytes, using an LCP array built from its Burrows-Wheeler transform (BWT)."""

import numpy as np

from ratemill.llm.batches import concat_ranges, find_run_starts

# Byte values are offset to reserve two sentinels: the block terminator and the segment separator.
END, SEPARATOR, FIRST_BYTE = 0, 1, 2
SYMBOL_BITS, PACKED_SYMBOLS = 9, 7


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The text must end with a unique ``END``."""
    size = len(symbols)
    padded = np.pad(symbols.astype(np.int64), (0, PACKED_SYMBOLS))
    keys = np.zeros(size, np.int64)
    for offset in range(PACKED_SYMBOLS):
        keys <<= SYMBOL_BITS
        keys |= padded[offset : offset + size]
    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    prefix_length = PACKED_SYMBOLS
    rows = positions = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = positions = positions[order]
        starts = find_run_starts(keys[order])
        sizes = np.diff(starts, append=len(rows))
        ranks[positions] = np.repeat(rows[starts], sizes)
        tied = concat_ranges(starts[sizes > 1], sizes[sizes > 1])
        rows, positions = rows[tied], positions[tied]
        keys = ranks[positions] * size + ranks[positions + prefix_length]
        prefix_length = prefix_length * 2
    return suffixes


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). At each length, the current
    intervals are extended backwards by every symbol in their BWT range. If the row after a new interval has no LCP
    value yet, it is assigned that length, and only those intervals are extended further. LCP values are therefore
    found in increasing order, so the search can stop at ``max_lcp``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_column = bwt[symbol_order]
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[symbol_order] = np.arange(size) << 32
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, sizes = np.array([0]), np.array([size])
    for length in range(max_lcp):
        # The LF mapping sends rows with the same interval and preceding symbol to consecutive rows.
        tagged = np.sort(
            lf_mapping[concat_ranges(starts, sizes)] | np.repeat(starts, sizes)
        )
        rows = tagged >> 32
        edges = find_run_starts(tagged.astype(np.uint32), first_column[rows])
        starts = rows[edges]
        sizes = np.diff(edges, append=len(rows))
        unvisited = np.flatnonzero(lcp[starts + sizes] == max_lcp)
        if not len(unvisited):
            break
        starts = starts[unvisited]
        sizes = sizes[unvisited]
        lcp[starts + sizes] = length
    return lcp[:size]


def find_repeated_spans(
    data: np.ndarray, lengths: np.ndarray, copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and stop of each run of duplicate windows in the block.

    ``data`` holds concatenated segments of the given ``lengths``, and ``copies`` is each segment's occurrence count.
    """
    offsets = np.cumsum(lengths + 1) - lengths - 1
    separated = np.insert(
        data.astype(np.uint16) + FIRST_BYTE, np.cumsum(lengths), SEPARATOR
    )
    symbols = np.append(separated, np.uint16(END))
    window_counts = np.maximum(lengths - window + 1, 0)
    weights = np.zeros(len(symbols), np.int32)
    weights[concat_ranges(offsets, window_counts)] = np.repeat(
        np.minimum(copies, 2), window_counts
    )

    suffixes = build_suffix_array(symbols)
    matching_rows = np.flatnonzero(
        build_bounded_lcp_array(symbols[suffixes - 1], window) == window
    )
    for positions in (suffixes[matching_rows], suffixes[matching_rows - 1]):
        weights[positions] *= 2

    edges = np.flatnonzero(np.diff(weights > 1, prepend=False))
    segment_ids = np.searchsorted(offsets, edges[::2], side="right") - 1
    return (
        segment_ids,
        edges[::2] - offsets[segment_ids],
        edges[1::2] - offsets[segment_ids] + window - 1,
    )
