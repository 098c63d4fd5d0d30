"""Per-feature statistics, aggregated in long format.

Unpivoting each row into ``(feature, value)`` pairs lets one small aggregation with map-side combine handle any
number of columns, classes or trials. Results are dictionaries keyed by the tuple of ``by`` values.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratemill.functions.arrays import vector
from ratemill.functions.sql import quote
from ratemill.operators.relational import collect_summary
from ratemill.roles import Roles

MAX_CLASSES = 1_000


class Summary(NamedTuple):
    """Summary statistics for one feature. ``variance`` is the population variance."""

    size: int
    low: float
    high: float
    mean: float
    variance: float

    @classmethod
    def of_all(cls, summaries: Iterable["Summary"]) -> "Summary":
        """Merge partial summaries into one summary of all their values."""
        if not (summaries := [summary for summary in summaries if summary.size]):
            return cls(0, np.inf, -np.inf, 0.0, 0.0)
        sizes, lows, highs, means, variances = zip(*summaries)
        size = sum(sizes)
        low = min(lows)
        high = max(highs)
        mean = low if low == high else float(np.average(means, weights=sizes))
        variance = np.average(
            variances + np.square(np.subtract(means, mean)), weights=sizes
        )
        return cls(size, low, high, mean, float(variance))


def explode_vector(df: DataFrame, *keep_cols: str, source: str = "vector") -> DataFrame:
    """Explode an array into one row per non-null element, with its index ``feature`` and its ``value``."""
    # A plain posexplode would make Catalyst evaluate the whole array a second time to check its size.
    exploded_df = df.selectExpr(
        *map(quote, keep_cols), f"posexplode_outer({source}) AS (feature, value)"
    )
    return exploded_df.filter("value IS NOT NULL")


def cells(df: DataFrame, cols: Sequence[str], *keep_cols: str) -> DataFrame:
    """Unpivot the columns into one row per non-missing value. ``feature`` is the index in ``cols``."""
    return explode_vector(df, *keep_cols, source=vector(cols))


def key_by_column_name[T](
    cols: Sequence[str], feature_stats: Mapping[tuple, T]
) -> dict[str, T | None]:
    """Return the statistics keyed by column name, with ``None`` for a column without values."""
    return {name: feature_stats.get((i,)) for i, name in enumerate(cols)}


def collect_aggregates(
    df: DataFrame, by: Sequence[str], *expressions: str
) -> dict[tuple, tuple]:
    """Evaluate aggregate expressions for a bounded number of groups and collect the results to the driver."""
    fields = ", ".join(f"{expr} AS _{i}" for i, expr in enumerate(expressions))
    aggregated_df = df.groupBy(*map(quote, by)).agg(
        F.expr(f"struct({fields}) AS _values")
    )
    return {row[:-1]: tuple(row[-1]) for row in collect_summary(aggregated_df)}


def summaries(values_df: DataFrame, by: Sequence[str]) -> dict[tuple, Summary]:
    """Compute count, range, mean and variance of ``value`` per group. Constant groups have no rounding error."""
    stats = collect_aggregates(
        values_df,
        by,
        "count(*)",
        "min(value)",
        "max(value)",
        "avg(value)",
        "var_pop(value)",
    )
    return {
        group: Summary(
            size, low, high, *((low, 0.0) if low == high else (mean, variance))
        )
        for group, (size, low, high, mean, variance) in stats.items()
    }


def column_summaries(df: DataFrame, cols: Sequence[str]) -> dict[str, Summary | None]:
    """Return the :class:`Summary` of each numeric column, or None for a column without values."""
    return key_by_column_name(cols, summaries(cells(df, cols), ["feature"]))


def modes(values_df: DataFrame, by: Sequence[str]) -> dict[tuple, float]:
    """Return the most frequent ``value`` per group, breaking ties by the smallest value."""
    counts_df = values_df.groupBy(*by, "value").count()
    return {
        group: mode
        for group, (mode,) in collect_aggregates(
            counts_df, by, "min(struct(-count, value)).value"
        ).items()
    }


def class_sizes(df: DataFrame, label_col: str) -> dict:
    """Return the row count per class, in ascending label order."""
    sizes = dict(collect_summary(df.groupBy(quote(label_col)).count(), MAX_CLASSES))
    if None in sizes:
        raise ValueError(f"{sizes[None]} rows have no {label_col}")
    return dict(sorted(sizes.items()))


@dataclass(frozen=True)
class ClassSummary:
    """The fields of :class:`Summary` as matrices, with a row per class and a column per feature."""

    labels: list
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    @property
    def constant(self) -> np.ndarray:
        return self.low.min(axis=0, initial=np.inf) >= self.high.max(
            axis=0, initial=-np.inf
        )

    @property
    def within_squares(self) -> np.ndarray:
        return (self.size * self.variance).sum(axis=0)

    @property
    def between_squares(self) -> np.ndarray:
        grand_mean = (self.size * self.mean).sum(axis=0) / np.maximum(
            self.size.sum(axis=0), 1
        )
        return np.where(
            self.constant, 0.0, (self.size * (self.mean - grand_mean) ** 2).sum(axis=0)
        )


def class_summary(df: DataFrame, roles: Roles) -> ClassSummary:
    """Compute summary statistics per class and feature in a single scan."""
    labelled_df = df.withColumn("_class", col(quote(roles.label)))
    stats = summaries(
        cells(labelled_df, roles.features, "_class"), ["_class", "feature"]
    )
    labels = sorted({label for label, _ in stats})
    empty_summary = Summary.of_all([])
    rows = [
        stats.get((label, i), empty_summary)
        for label in labels
        for i in range(len(roles.features))
    ]
    return ClassSummary(
        labels,
        *np.transpose(rows).reshape(
            len(empty_summary), len(labels), len(roles.features)
        ),
    )
