"""Multi-probe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ratemill.llm.batches import concat_ranges

ROTATION_STEPS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. The row count must be a power of two."""
    n_rows, n_cols = matrix.shape
    for level in range(n_rows.bit_length() - 1):
        pairs = matrix.reshape(n_rows >> level + 1, 2, n_cols << level)
        matrix = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return matrix.reshape(n_rows, n_cols) * n_rows**-0.5


@dataclass(frozen=True)
class CrossPolytopes:
    """LSH tables for unit vectors. A bucket id encodes the table index and one signed axis per polytope.

    Each polytope has its own pseudo-random rotation. The last may use a subset of the axes, so the number of buckets
    per table can be any power of two.
    """

    signs: np.ndarray
    vertex_bits: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, bits: int, n_tables: int, seed: int
    ) -> "CrossPolytopes":
        """Generate random hash tables with ``2 ** bits`` buckets each."""
        padded_dim = 1 << (dimension - 1).bit_length()
        vertex_bits = tuple(
            min(padded_dim.bit_length(), bits - offset)
            for offset in range(0, bits, padded_dim.bit_length())
        )
        shape = n_tables, len(vertex_bits), ROTATION_STEPS, padded_dim, 1
        return cls(
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), vertex_bits
        )

    @property
    def tables(self) -> int:
        return len(self.signs)

    @property
    def bits(self) -> int:
        return sum(self.vertex_bits)

    def _closeness(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each polytope's bit count and the inner products of the rotated vectors with its signed axes."""
        padded = np.zeros((self.signs.shape[3], len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        for bits, rotation_signs in zip(self.vertex_bits, self.signs[table]):
            rotated = padded
            for sign_flips in rotation_signs:
                rotated = hadamard_transform(rotated * sign_flips)
            projections = rotated[: 1 << bits - 1].T
            yield bits, np.hstack([projections, -projections])

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        bucket_ids = np.tile(np.arange(self.tables), (len(unit_vectors), 1))
        for table in range(self.tables):
            for bits, scores in self._closeness(unit_vectors, table):
                bucket_ids[:, table] = bucket_ids[:, table] << bits | scores.argmax(
                    axis=1
                )
        return bucket_ids

    def probes(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return each vector's top ``n_probes`` buckets in a table by summed inner product, its own bucket first."""
        totals = np.zeros((len(unit_vectors), 1), np.float32)
        bucket_ids = np.full((len(unit_vectors), 1), table)
        rows = np.arange(len(unit_vectors))[:, None]
        for bits, scores in self._closeness(unit_vectors, table):
            vertices = np.argsort(-scores, kind="stable")[:, :n_probes]
            # Prune the search: the i-th best prefix with the j-th best vertex is dominated by i * j - 1 combinations.
            prefix_counts = np.minimum(
                n_probes // np.arange(1, vertices.shape[1] + 1), totals.shape[1]
            )
            prefix_idx = concat_ranges(np.zeros_like(prefix_counts), prefix_counts)
            vertex_idx = np.repeat(vertices, prefix_counts, axis=1)
            sums = totals[:, prefix_idx] + scores[rows, vertex_idx]
            top_idx = np.argsort(-sums, kind="stable")[:, :n_probes]
            totals = sums[rows, top_idx]
            bucket_ids = (bucket_ids[:, prefix_idx] << bits | vertex_idx)[rows, top_idx]
        return bucket_ids
