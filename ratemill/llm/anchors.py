"""Split text into overlapping segments so that identical windows always share the same anchor (minimizer)."""

import numpy as np
from xxhash import xxh3_64_intdigest

from ratemill.llm.batches import find_run_starts
from ratemill.llm.hashing import rolling_hashes, rolling_min

# Long texts are processed in chunks of this many windows.
WINDOWS_PER_STEP = 1 << 16
POSITION_MASK = np.uint64(0xFFFFFFFF)
SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("digest", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("places", "i4"),
    ]
)
SEGMENTS_SCHEMA = (
    "array<struct<anchor bigint, digest bigint, start int, length int, places int>>"
)


def split_by_anchor(text: bytes, window: int, anchor_length: int) -> np.ndarray:
    """Split the text into segments that together cover each sliding window exactly once.

    A window's anchor is the minimum hash of its substrings of ``anchor_length`` bytes, and a segment is a run of
    windows with the same anchor. Segments are shorter than three windows. ``places`` counts a segment's anchor
    positions, so a window can only be a duplicate if its anchor has at least two positions in the corpus.
    """
    data = np.frombuffer(text, np.uint8)
    chunks = [np.empty(0, SEGMENT_DTYPE)]
    for offset in range(0, len(data) - window + 1, WINDOWS_PER_STEP):
        hashes = rolling_hashes(
            data[offset : offset + WINDOWS_PER_STEP + window - 1], anchor_length
        )
        indexed_hashes = hashes & ~POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = rolling_min(indexed_hashes, window - anchor_length + 1)
        run_starts = find_run_starts(minimizers)
        anchors = hashes[minimizers[run_starts] & POSITION_MASK]
        # In periodic text the anchor position changes at every step while its hash stays the same. Merge those runs.
        edges = np.append(
            find_run_starts(anchors, run_starts // window), len(run_starts)
        )
        bounds = np.append(run_starts, len(minimizers))[edges] + offset
        starts, stops = bounds[:-1], bounds[1:] + window - 1
        digests = [
            xxh3_64_intdigest(text[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        segments = np.empty(len(starts), SEGMENT_DTYPE)
        segments["anchor"], segments["digest"] = anchors[edges[:-1]], np.array(
            digests, np.uint64
        )
        segments["start"], segments["length"], segments["places"] = (
            starts,
            stops - starts,
            edges[1:] - edges[:-1],
        )
        chunks.append(segments)
    return chunks[-1] if len(chunks) <= 2 else np.concatenate(chunks)
