"""Pairwise feature covariances and correlations, computed in a single scan.

One matrix product per block replaces the hundreds of aggregate expressions that SQL would need. Blocks
are centered independently and merged with Chan's parallel algorithm, so large offsets don't reduce precision.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ratemill.functions.arrays import create_local_df, vector
from ratemill.operators.blocks import Block, aggregate_points
from ratemill.operators.statistics import ClassSummary


class Moments(NamedTuple):
    """Count, min, max, mean and scatter matrix of rows with no missing values."""

    size: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        low, high = rows.min(axis=0), rows.max(axis=0)
        mean = np.where(low == high, low, rows.mean(axis=0))
        centered = rows - mean
        return cls(len(rows), low, high, mean, centered.T @ centered)

    def merge(self, other: "Moments") -> "Moments":
        size = self.size + other.size
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.size * other.size / size)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            size, low, high, self.mean + delta * (other.size / size), scatter
        )

    def projected(self, center: np.ndarray, weights: np.ndarray) -> "Moments":
        """Return the moments of ``(rows - center) @ weights``. Min and max are bounds, exact for rescaled features."""
        bounds = np.array(
            [
                (self.low - center)[:, None] * weights,
                (self.high - center)[:, None] * weights,
            ]
        )
        low = bounds.min(axis=0).sum(axis=0)
        high = bounds.max(axis=0).sum(axis=0)
        return Moments(
            self.size,
            low,
            high,
            (self.mean - center) @ weights,
            weights.T @ self.scatter @ weights,
        )

    @property
    def correlations(self) -> np.ndarray:
        """Pearson correlation matrix, with NaN where either feature is constant."""
        norms = np.where(
            self.low < self.high, np.sqrt(np.abs(np.diag(self.scatter))), np.nan
        )
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.clip(self.scatter / np.outer(norms, norms), -1, 1)


def pool_moments(per_class: dict[object, Moments]) -> Moments:
    """Merge per-class moments into overall moments."""
    return reduce(Moments.merge, per_class.values())


def as_class_summary(per_class: dict[object, Moments]) -> ClassSummary:
    """Convert per-class moments to a ``ClassSummary`` of per-feature statistics."""
    rows = [
        (
            np.full(len(stats.mean), stats.size),
            stats.low,
            stats.high,
            stats.mean,
            np.diag(stats.scatter) / stats.size,
        )
        for stats in per_class.values()
    ]
    return ClassSummary(list(per_class), *np.array(rows).transpose(1, 0, 2))


def class_moments(points: DataFrame) -> dict[int, dict[object, Moments]]:
    """Compute moments by variant and class for a point table with no missing values."""

    def compute_block_moments(block: Block) -> Iterator:
        for label in set(block.label.tolist()):
            yield (block.variant, label), Moments.of(block.vector[block.label == label])

    by_variant: dict[int, dict] = {}
    totals = aggregate_points(
        points.select("variant", "label", "vector"),
        compute_block_moments,
        Moments.merge,
    )
    for variant, label in sorted(totals):
        by_variant.setdefault(variant, {})[label] = totals[variant, label]
    return by_variant


def column_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute the moments of columns with no missing values. An empty DataFrame yields a zero scatter matrix."""
    by_variant = class_moments(
        df.selectExpr("0 AS variant", "0 AS label", f"{vector(cols)} AS vector")
    )
    moments = (
        by_variant[0][0]
        if by_variant
        else Moments.of(np.zeros((1, len(cols))))._replace(size=0)
    )
    if incomplete_cols := [
        name for name, mean in zip(cols, moments.mean) if np.isnan(mean)
    ]:
        raise ValueError(
            f"fill or drop the missing values of {', '.join(incomplete_cols)} first"
        )
    return moments


class _PairMoments(NamedTuple):
    """Pairwise-complete moments. Entry (a, b) of each matrix describes feature a over rows that have both a and b."""

    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "_PairMoments":
        present = ~np.isnan(rows)
        median = np.nan_to_num(
            np.sort(rows, axis=0)[present.sum(axis=0) // 2, np.arange(rows.shape[1])]
        )
        centered = np.nan_to_num(rows - median)
        indicators = present.astype(float)
        size = indicators.T @ indicators
        sums = centered.T @ indicators
        mean = sums / np.maximum(size, 1)
        low = np.column_stack(
            [np.fmin.reduce(rows[mask], axis=0, initial=np.inf) for mask in present.T]
        )
        high = np.column_stack(
            [np.fmax.reduce(rows[mask], axis=0, initial=-np.inf) for mask in present.T]
        )
        squares = np.square(centered).T @ indicators - sums * mean
        products = centered.T @ centered - sums * mean.T
        return cls(size, low, high, mean + median[:, None], squares, products)

    def merge(self, other: "_PairMoments") -> "_PairMoments":
        size = self.size + other.size
        delta = other.mean - self.mean
        other_weight = other.size / np.maximum(size, 1)
        return _PairMoments(
            size,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.mean + delta * other_weight,
            self.squares + other.squares + delta * delta * self.size * other_weight,
            self.products + other.products + delta * delta.T * self.size * other_weight,
        )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair using pairwise-complete rows.

    The correlation is NULL if either column is constant over those rows.
    """
    points = df.selectExpr("0 AS variant", f"{vector(cols)} AS vector")
    totals = aggregate_points(
        points, lambda block: [(0, _PairMoments.of(block.vector))], _PairMoments.merge
    )
    moments = totals.get(0) or _PairMoments.of(np.full((1, len(cols)), np.nan))
    norms = np.sqrt(
        np.where(
            (moments.low < moments.high) & (moments.squares > 0),
            moments.squares,
            np.nan,
        )
    )
    corr = np.clip(
        (moments.products + moments.products.T) / (2 * (norms * norms.T)), -1, 1
    )
    rows = [
        (a, b, int(moments.size[i, j]), corr[i, j])
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    ]
    schema = "feature_a string, feature_b string, pair_count bigint, correlation double"
    return create_local_df(df.sparkSession, rows, schema)
