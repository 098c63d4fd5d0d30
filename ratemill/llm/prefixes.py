"""Shingling, frequency ordering and adaptive per-document prefix selection for prefix filtering."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ratemill.llm.batches import (
    to_list_array,
    prepare_workers,
    find_run_starts,
    to_struct_array,
)
from ratemill.llm.hashing import rolling_hashes

# Per-task sketches are tree-aggregated slice by slice, starting with branches of MERGE_FAN_IN tasks.
SKETCH_SLICES, MERGE_FAN_IN = 256, 1024
# Noise threshold: a sketch cell is frequent if it exceeds the median cell by this many standard deviations.
NOISE_DEVIATIONS = 4
# Cost model, in units of one joined row: the expected number of documents that share a rare shingle,
# and the cost of verifying one shingle of a candidate.
RARE_PARTNERS, VERIFICATION_COST = 0.25, 0.02
MAX_MATCHES = 32
SLICE_SCHEMA = "branch bigint, slice bigint, cells binary"
SIGNATURE_SCHEMA = (
    "size bigint, digest binary, rarity float, matches int, prefix array<bigint>, kin array<bigint>, "
    "even bigint, odd bigint"
)
# For each ``kin`` blocking key, the offset of the two hash bits that determine whether a shingle is in its subset.
SUBSET_SHIFTS = np.arange(0, 48, 2)
_EMPTY_WORD_HASH = xxh3_64_intdigest(b"")


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles. A text under ``width`` words is one shingle."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words.flatten())
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    for start, stop in pairwise(words.offsets.to_pylist()):
        doc_hashes = hashes[start:stop]
        doc_hashes = doc_hashes[doc_hashes != _EMPTY_WORD_HASH]
        shingles = np.sort(
            rolling_hashes(doc_hashes, min(width, len(doc_hashes))).view(np.int64)
        )
        yield shingles[find_run_starts(shingles)]


def build_frequency_sketch(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """Build a sketch of each shingle's log2 document frequency, with 0 for counts within the noise threshold.

    The sketch uses one byte per value of a shingle's lowest ``bits`` bits, regardless of corpus size.
    """
    prepare_workers(texts.sparkSession)
    n_slices = min(SKETCH_SLICES, 1 << bits // 2)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            shingles = np.concatenate(
                [np.empty(0, np.int64), *shingle_sets(batch["text"], width)]
            )
            np.add.at(counts, shingles & len(counts) - 1, np.uint32(1))
        for slice_id, slice_counts in enumerate(np.split(counts, n_slices)):
            if slice_counts.any():
                yield _slice_row(
                    TaskContext.get().partitionId() // MERGE_FAN_IN,
                    slice_id,
                    slice_counts,
                )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, counts in _sum_slices(batches):
            yield _slice_row(
                0,
                slice_id,
                np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32),
            )

    def quantize_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, counts in _sum_slices(batches):
            median, one_sigma_quantile = np.quantile(counts, [0.5, 0.84])
            excess = np.maximum(counts - median, 1)
            log_freqs = np.log2(excess) * (
                excess > NOISE_DEVIATIONS * (one_sigma_quantile - median)
            )
            yield _slice_row(0, slice_id, log_freqs.astype(np.uint8))

    slices = texts.select("text").mapInArrow(count_shingles, SLICE_SCHEMA)
    for merge_fn in (merge_counts, quantize_counts):
        slices = slices.repartition("branch", "slice").mapInArrow(
            merge_fn, SLICE_SCHEMA
        )
    sketch = np.zeros((n_slices, (1 << bits) // n_slices), np.uint8)
    for _, slice_id, cells in slices.collect():
        sketch[slice_id] = np.frombuffer(cells, np.uint8)
    return sketch.ravel()


def _slice_row(branch_id: int, slice_id: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"branch": [branch_id], "slice": [slice_id], "cells": [cells.tobytes()]}
    )


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    totals = defaultdict(int)
    for batch in batches:
        for slice_id, cells in zip(batch["slice"].to_pylist(), batch["cells"]):
            totals[slice_id] += np.frombuffer(cells.as_buffer(), np.uint32).astype(
                np.int64
            )
    return iter(totals.items())


@dataclass(frozen=True)
class PrefixScheme:
    """Orders shingles by log frequency, then hash. Any fixed order is exact; rarest first yields fewer candidates."""

    grades: np.ndarray
    width: int
    threshold: Fraction

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute each shingle set's size, digest, rare fraction, required matches, prefix, blocking keys and parities.

        Each shingle hashes to one of the 128 bits of ``even`` and ``odd`` and flips it. The Hamming distance between
        two bitmaps is thus a lower bound on the sets' symmetric difference size (Sandes, Teodoro and Melo, 2020).
        """
        sizes = []
        digests = []
        rarities = []
        matches = []
        prefixes = []
        blocking_keys = []
        parities = []
        # Maximum fraction of unshared shingles in each of two equal-sized sets that meet the similarity threshold.
        slack = float((1 - self.threshold) / (1 + self.threshold))
        for shingles in shingle_sets(texts, self.width):
            log_freqs = self.grades[shingles & len(self.grades) - 1]
            max_missing = len(shingles) - math.ceil(self.threshold * len(shingles))
            order = np.argsort(log_freqs, kind="stable")[: max_missing + MAX_MATCHES]
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles))
            rarities.append(1 - np.count_nonzero(log_freqs) / max(len(log_freqs), 1))
            matches.append(
                choose_prefix_extension(log_freqs[order], max_missing, len(shingles))
            )
            prefixes.append(shingles[order[: max_missing + matches[-1]]])
            blocking_keys.append(
                hash_frequent_subsets(shingles[log_freqs > 0])
                if slack / 4 < rarities[-1] <= slack
                else shingles[:0]
            )
            parities.append(
                np.packbits(
                    np.bincount(shingles >> 32 & 127, minlength=128) & 1
                ).tobytes()
            )
        parity_words = np.frombuffer(b"".join(parities), np.int64)
        return to_struct_array(
            size=pa.array(sizes, pa.int64()),
            digest=pa.array(digests, pa.binary()),
            rarity=pa.array(rarities, pa.float32()),
            matches=pa.array(matches, pa.int32()),
            prefix=to_list_array(prefixes, np.int64),
            kin=to_list_array(blocking_keys, np.int64),
            even=pa.array(parity_words[::2]),
            odd=pa.array(parity_words[1::2]),
        )


def hash_frequent_subsets(frequent_shingles: np.ndarray) -> np.ndarray:
    """Build blocking keys by hashing pseudo-random subsets, each about a quarter of the frequent shingles.

    A document on the boundary of a large cluster matches only the few members missing nearly the same shingles.
    These are the members likely to share a key with it: each differing shingle cuts the collision probability by 25%.
    """
    subsets = (
        frequent_shingles[(frequent_shingles >> shift & 3) == 0]
        for shift in SUBSET_SHIFTS
    )
    return np.fromiter(map(np.bitwise_xor.reduce, subsets), np.int64) ^ SUBSET_SHIFTS


def choose_prefix_extension(
    log_freqs: np.ndarray, max_missing: int, set_size: int
) -> int:
    """Return the lowest-cost prefix extension beyond the ``max_missing`` shingles that a matching set may lack.

    ``log_freqs`` must be ascending. Each extra shingle costs one row, plus one per document that shares it. It also
    raises the number of prefix matches required of a candidate by one, leaving fewer candidates to verify.
    """
    if not set_size:
        return 0
    joined_rows = np.cumsum(
        np.where(log_freqs, np.exp2(log_freqs, dtype=float), RARE_PARTNERS)
    )[max_missing:]
    matches = np.arange(1, len(joined_rows) + 1)
    return (
        int(
            np.argmin(
                matches
                + joined_rows
                + VERIFICATION_COST * set_size * joined_rows / matches
            )
        )
        + 1
    )
