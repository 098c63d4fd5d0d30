"""DuckDB SQL reference implementations of the individual preprocessing steps."""

from ratemill.plans.records import FEATURES, NUMERIC, INTEGER_FEATURES
from ratemill.plans.records_sql import (
    ENCODED,
    CODES,
    PREPARED,
    RAW,
    render_per_column,
    long,
    pivot_wide,
    without_nan,
)


def _numeric_transform_sql(aggregates: str, value_expr: str) -> str:
    """Build SQL that replaces each numeric value ``v`` in the training and test tables with ``value_expr``.

    The expression can reference ``aggregates``, which are computed per feature from the training values.
    """
    transformed_sql = f"(SELECT dataset, id, feature, {value_expr} AS v FROM cells LEFT JOIN fitted USING (feature))"
    return f"""(
        WITH cells AS {long(ENCODED, NUMERIC)},
        fitted AS (SELECT feature, {aggregates} FROM cells WHERE dataset = 'train' AND v IS NOT NULL GROUP BY feature)
        FROM {pivot_wide(transformed_sql, "dataset, id", NUMERIC)})"""


_PASSTHROUGH = {
    name: name if name in INTEGER_FEATURES else without_nan(name) for name in FEATURES
}
_ENCODED = _PASSTHROUGH | {name: f"({expr})::INT" for name, expr in CODES.items()}
ENCODE_CATEGORIES = f"""
SELECT dataset, id, {", ".join(f"{expr} AS {name}" for name, expr in _ENCODED.items())}, rate FROM {RAW}
"""

ONE_HOT_ENCODE = f"""
SELECT dataset, id, x30, [(category = x30)::INT FOR category IN categories] AS indicators,
       NOT list_contains(categories, x30) AS is_unseen
FROM {RAW}, (SELECT list_sort(list(DISTINCT x30)) AS categories FROM train_raw)
"""

_SCALED = "(v - centre) / if(spread = 0, 1, spread)"
MINMAX_SCALE = _numeric_transform_sql(
    "min(v) AS centre, max(v) - min(v) AS spread", _SCALED
)
STANDARD_SCALE = _numeric_transform_sql(
    "avg(v) AS centre, stddev_pop(v) AS spread", _SCALED
)
ROBUST_SCALE = _numeric_transform_sql(
    "median(v) AS centre, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS spread",
    _SCALED,
)

L2_NORMALIZE = f"""
SELECT dataset, id, {render_per_column("@ / if(norm = 0, 1, norm) AS @")}
FROM (SELECT *, sqrt({render_per_column("@ * @", separator=" + ")}) AS norm FROM {PREPARED})
"""


def _evenly_spaced_quantiles(num_intervals: str) -> str:
    """Build SQL for each feature's training quantile (``mark``) at every ``step`` from 0 to ``num_intervals``."""
    return f"""(
        SELECT feature, step, parts, step * (len(ordered) - 1) AS place, ordered[place // parts + 1] AS low,
               low + coalesce(ordered[place // parts + 2] - low, 0) * (place % parts / parts) AS mark
        FROM (SELECT feature, list_sort(list(v)) AS ordered, {num_intervals} AS parts, unnest(range({num_intervals} + 1)) AS step
              FROM cells WHERE dataset = 'train' AND v IS NOT NULL GROUP BY feature))"""


QUANTILE_TRANSFORM = f"""
WITH cells AS MATERIALIZED {long(ENCODED, NUMERIC)},
knots AS (
    SELECT feature, mark, parts, min(step) AS first_step, max(step) AS last_step,
           lead(mark) OVER (PARTITION BY feature ORDER BY mark) AS next_mark
    FROM {_evenly_spaced_quantiles("(SELECT least(600, count(*)) - 1 FROM train_raw)")} GROUP BY feature, mark, parts),
levels AS (
    SELECT dataset, id, cells.feature, CASE
        WHEN v IS NULL OR cells.feature NOT IN (SELECT feature FROM knots) THEN NULL
        WHEN mark IS NULL OR (v = mark AND first_step = 0) THEN 0
        WHEN next_mark IS NULL THEN 1
        WHEN v = mark THEN (first_step + last_step) / 2 / parts
        ELSE (last_step + (v - mark) / (next_mark - mark)) / parts END AS v
    FROM cells ASOF LEFT JOIN knots ON cells.feature = knots.feature AND v >= mark)
FROM {pivot_wide("levels", "dataset, id", NUMERIC)}
"""

BIN_UNIFORM = _numeric_transform_sql(
    "min(v) AS low, max(v) AS high",
    "CASE WHEN v + low IS NULL THEN NULL WHEN low = high THEN 0 "
    "ELSE greatest(0, least(15, floor((v - low) / (high - low) * 16))) END::INT",
)

BIN_QUANTILE = f"""
WITH cells AS MATERIALIZED {long(ENCODED, NUMERIC)},
apart AS (
    FROM {_evenly_spaced_quantiles("16")}
    QUALIFY coalesce(mark - lag(mark) OVER (PARTITION BY feature ORDER BY step), 1) > 1e-8),
edges AS (SELECT feature, list_sort(list(mark))[2:-2] AS inside FROM apart GROUP BY feature),
codes AS (
    SELECT dataset, id, feature, if(v IS NULL, NULL, len([edge FOR edge IN inside IF edge <= v]))::INT AS v
    FROM cells LEFT JOIN edges USING (feature))
FROM {pivot_wide("codes", "dataset, id", NUMERIC)}
"""

_IMPUTE_AGGREGATES = {
    "mean": "avg(v)",
    "median": "median(v)",
    "most_frequent": "list_mode(list_sort(list(v)))",
}
IMPUTE_SIMPLE = " UNION ALL ".join(
    f"SELECT '{strategy}' AS strategy, * FROM {_numeric_transform_sql(f'{aggregate} AS fill', 'coalesce(v, fill)')}"
    for strategy, aggregate in _IMPUTE_AGGREGATES.items()
)
