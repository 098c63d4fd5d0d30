"""Exact order statistics and quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task. This module instead buckets a large group by
value and uses counts with map-side aggregation to find the buckets containing the requested ranks. Only those are
subdivided, until each is small enough to sort, and only the values in these final ranges are shuffled.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratemill.functions.sql import array_literal, double, quote
from ratemill.operators.relational import with_group_lookup
from ratemill.operators.statistics import (
    Summary,
    collect_aggregates,
    key_by_column_name,
    cells,
)

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# Maximum number of values to sort in a single range.
SORT_LIMIT = 1 << 15
# Bucket limits for one refinement pass: per range, and across all ranges.
MAX_BUCKETS = 1_024
BUCKET_BUDGET = 200_000
# Ranges spanning orders of magnitude use log-scale buckets. This is their expected width in natural log units.
LOG_SPAN = 64
# Well below the logarithm of the smallest positive double.
MIN_LOG = -800

type Summaries = Mapping[tuple, Summary]


class _ValueRange(NamedTuple):
    """A range ``[low, high]`` containing ``size`` of a group's values, with ``before`` values below it."""

    group: tuple
    before: int
    size: int
    low: float
    high: float
    ranks: list[int]


def _with_bucket_index(df: DataFrame, edges: str, max_edges: int) -> DataFrame:
    """Add ``passed``, the number of sorted ``edges`` at or below ``value``, using binary search.

    Each search step is a separate projection, which keeps the search within Spark's generated code.
    """
    step_exprs, index_expr = [], "0"
    for bit in reversed(range(max_edges.bit_length())):
        step_exprs.append(
            f"{index_expr} + IF(get({edges}, {index_expr} + {(1 << bit) - 1}) <= value, {1 << bit}, 0) AS _bit{bit}"
        )
        index_expr = f"_bit{bit}"
    return df.selectExpr("*", *step_exprs, f"{index_expr} AS passed")


class RankedValues:
    """Rank-based lookup on a non-null numeric ``value`` column, grouped by the ``by`` columns.

    Pass precomputed group ``summaries`` to avoid an extra scan.
    """

    def __init__(
        self,
        values: DataFrame,
        by: Sequence[str],
        summaries: Summaries | None = None,
        sort_limit: int = SORT_LIMIT,
    ):
        self._values = values.select(*by, "value")
        self._by = list(by)
        self._kind = dict(values.dtypes)["value"]
        self._sort_limit = sort_limit
        if summaries is None:
            self._extents = collect_aggregates(
                self._values, by, "count(*)", "min(value)", "max(value)"
            )
        else:
            self._extents = {
                group: (summary.size, summary.low, summary.high)
                for group, summary in summaries.items()
            }

    @property
    def sizes(self) -> dict[tuple, int]:
        return {group: size for group, (size, _, _) in sorted(self._extents.items())}

    def at(self, ranks: Mapping[tuple, Iterable[int]]) -> dict[tuple, dict[int, float]]:
        """Return the values at the given zero-based ranks for each group."""
        ranges = [
            _ValueRange(group, 0, *self._extents[group], sorted(set(group_ranks)))
            for group, group_ranks in ranks.items()
        ]
        order_stats: dict[tuple, dict[int, float]] = {group: {} for group in ranks}
        sortable_ranges = []
        while ranges:
            large_ranges = []
            for value_range in ranges:
                if value_range.low == value_range.high or not value_range.ranks:
                    order_stats[value_range.group].update(
                        dict.fromkeys(value_range.ranks, value_range.low)
                    )
                else:
                    (
                        large_ranges
                        if value_range.size > self._sort_limit
                        else sortable_ranges
                    ).append(value_range)
            ranges = self._narrow(sorted(large_ranges)) if large_ranges else []
        if sortable_ranges:
            for value_range, values in self._sort(sorted(sortable_ranges)):
                order_stats[value_range.group].update(zip(value_range.ranks, values))
        return order_stats

    def _within(self, ranges: list[_ValueRange]) -> DataFrame:
        """Return the values in the sorted ranges, each with its range's index ``range_no``, ``low`` and ``high``."""
        lookup_rows, offset = [], 0
        for group, group_ranges in groupby(
            ranges, key=lambda value_range: value_range.group
        ):
            lows, highs = zip(
                *((value_range.low, value_range.high) for value_range in group_ranges)
            )
            lookup_rows.append((*group, offset, lows, highs))
            offset += len(lows)
        lookup_schema = {
            "first_no": "int",
            "lows": f"array<{self._kind}>",
            "highs": f"array<{self._kind}>",
        }
        bucketed_df = _with_bucket_index(
            with_group_lookup(self._values, self._by, lookup_rows, lookup_schema),
            "lows",
            max(len(row[-1]) for row in lookup_rows),
        )
        # Use a generator instead of a filter: predicate pushdown would duplicate the binary search steps.
        range_expr = "struct(first_no + passed - 1 AS range_no, get(lows, passed - 1) AS low, get(highs, passed - 1) AS high)"
        return bucketed_df.selectExpr(
            "value",
            f"inline(IF(value <= get(highs, passed - 1), array({range_expr}), NULL))",
        )

    def _narrow(self, ranges: list[_ValueRange]) -> list[_ValueRange]:
        """Split each range into buckets and keep those that contain a requested rank."""
        num_buckets = max(8, min(MAX_BUCKETS, BUCKET_BUDGET // len(ranges)))
        # Linear and log-scale bucketing both preserve value order and put a range's endpoints in different buckets.
        is_narrow = f"low > 0 AND high < low * {double(math.e**2)} OR high < 0 AND low > high * {double(math.e**2)}"
        linear_bucket = f"floor((value - low) / (high - low) * {num_buckets})"
        magnitude = f"floor((ln(abs(double(value))) - {double(MIN_LOG)}) * {math.ceil(num_buckets / LOG_SPAN)})"
        log_bucket = f"coalesce(bigint(signum(value)) * {magnitude}, 0)"
        bucketed_df = self._within(ranges).selectExpr(
            "*", f"IF({is_narrow}, {linear_bucket}, {log_bucket}) AS piece"
        )
        bucket_stats = collect_aggregates(
            bucketed_df, ["range_no", "piece"], "count(*)", "min(value)", "max(value)"
        )
        narrowed_ranges = []
        cumulative_counts = defaultdict(int)
        for (range_no, _), (size, low, high) in sorted(bucket_stats.items()):
            parent = ranges[range_no]
            start_rank = parent.before + cumulative_counts[range_no]
            cumulative_counts[range_no] += size
            ranks = parent.ranks[
                bisect_left(parent.ranks, start_rank) : bisect_left(
                    parent.ranks, start_rank + size
                )
            ]
            if ranks:
                narrowed_ranges.append(
                    _ValueRange(parent.group, start_rank, size, low, high, ranks)
                )
        return narrowed_ranges

    def _sort(self, ranges: list[_ValueRange]) -> list[tuple[_ValueRange, list[float]]]:
        """Sort each range on an executor and collect only the values at its requested ranks."""
        sorted_df = (
            self._within(ranges)
            .groupBy("range_no")
            .agg(expr("sort_array(collect_list(value)) AS ordered"))
        )
        offsets = [
            (range_no, [rank - value_range.before for rank in value_range.ranks])
            for range_no, value_range in enumerate(ranges)
        ]
        joined_df = with_group_lookup(
            sorted_df, ["range_no"], offsets, {"offsets": "array<int>"}
        )
        rows = joined_df.selectExpr(
            "range_no", "transform(offsets, place -> ordered[place])"
        ).collect()
        return [(ranges[range_no], values) for range_no, values in rows]


def top_n_condition(df: DataFrame, score_col: str, key_col: str, count: int) -> str:
    """Build a SQL predicate matching exactly the ``count`` highest scores, breaking ties by smallest integer key."""

    def get_value_at_rank(rank: int, value_expr: str, condition: str) -> float:
        values = df.filter(condition).selectExpr("0 AS whole", f"{value_expr} AS value")
        return RankedValues(values, ["whole"]).at({(0,): [rank]})[0,][rank]

    if count <= 0:
        return "false"
    score_col = quote(score_col)
    key_col = quote(key_col)
    cutoff = double(
        -get_value_at_rank(count - 1, f"-{score_col}", f"{score_col} IS NOT NULL")
    )
    last_key = get_value_at_rank(
        count - 1 - df.filter(f"{score_col} > {cutoff}").count(),
        key_col,
        f"{score_col} = {cutoff}",
    )
    return f"coalesce({score_col} > {cutoff} OR {score_col} = {cutoff} AND {key_col} <= {last_key}, false)"


def evenly_spaced_probabilities(num_intervals: int) -> list[Fraction]:
    """Return the probabilities ``0, 1/num_intervals, ..., 1``."""
    return [Fraction(step, max(num_intervals, 1)) for step in range(num_intervals + 1)]


def _place(probability: Fraction, size: int) -> tuple[int, int, float]:
    """Return a quantile's lower and upper ranks, and the interpolation weight of the upper rank."""
    lower_rank, remainder = divmod(
        probability.numerator * (size - 1), probability.denominator
    )
    return lower_rank, lower_rank + (remainder > 0), remainder / probability.denominator


def quantiles(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[Fraction] | Callable[[tuple], Sequence[Fraction]],
    summaries: Summaries | None = None,
) -> dict[tuple, list[float]]:
    """Compute quantiles of ``value`` per group, interpolating linearly at zero-based position ``p * (n - 1)``.

    ``probabilities`` is either one list for all groups or a function that returns the list for a given group.
    """
    ranked_values = RankedValues(values, by, summaries)
    positions = {}
    for group, size in ranked_values.sizes.items():
        positions[group] = [
            _place(p, size)
            for p in (
                probabilities(group) if callable(probabilities) else probabilities
            )
        ]
    order_stats = ranked_values.at(
        {
            group: [rank for *ranks, _ in group_positions for rank in ranks]
            for group, group_positions in positions.items()
        }
    )
    return {
        group: [
            by_rank[lower] + (by_rank[upper] - by_rank[lower]) * weight
            for lower, upper, weight in positions[group]
        ]
        for group, by_rank in order_stats.items()
    }


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[Fraction],
    relative_error: float | None = None,
) -> dict[str, list[float] | None]:
    """Compute exact quantiles for each column, or approximate them in a single scan if ``relative_error`` is set."""
    if relative_error is None:
        return key_by_column_name(
            cols, quantiles(cells(df, cols), ["feature"], probabilities)
        )
    approx_expr = f"percentile_approx(value, {array_literal([float(p) for p in probabilities])}, {math.ceil(1 / relative_error)})"
    approx_quantiles = collect_aggregates(cells(df, cols), ["feature"], approx_expr)
    return key_by_column_name(
        cols, {group: estimates for group, (estimates,) in approx_quantiles.items()}
    )
