"""Exact cosine similarity of batches of vectors, in double precision."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Vectors(NamedTuple):
    """Vectors and their norms. Each is scaled losslessly by a power of two to avoid overflow or underflow when squared."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: pa.ListArray, dimension: int) -> "Vectors":
        """Build a batch from finite, non-zero vectors, zero-padding each to ``dimension``."""
        values = np.zeros((len(vectors), dimension))
        values[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(values, np.sqrt(np.einsum("ij,ij->i", values, values)))

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(self, row: int, other: "Vectors", other_rows: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of one vector to the given rows of ``other``. Results are independent of batching."""
        return np.einsum("ij,j->i", other.values[other_rows], self.values[row]) / (
            other.norms[other_rows] * self.norms[row]
        )


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by smallest id."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
