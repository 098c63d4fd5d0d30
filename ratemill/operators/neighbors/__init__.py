"""Exact and approximate nearest-neighbor joins."""

from ratemill.operators.neighbors.join import knn_join, nearest

__all__ = ["nearest"]
