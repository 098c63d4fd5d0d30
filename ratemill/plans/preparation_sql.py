"""Brute-force DuckDB SQL reference implementations of the preprocessing jobs that don't fit a model."""

from ratemill.plans.records import CATEGORICAL, INTEGER_FEATURES
from ratemill.plans.records_sql import (
    ENCODED,
    ENCODED_TRAIN,
    IS_COMPLETE,
    NAN_EUCLIDEAN_DISTANCE,
    render_per_column,
    long,
    outlier_factors,
    pivot_wide,
)


def _minmax_scaled(source: str) -> str:
    scaled_sql = f"""(
        SELECT dataset, id, rate, feature, (v - low) / if(low = high, 1, high - low) AS v FROM {long(source)}
        JOIN (SELECT feature, min(v) AS low, max(v) AS high FROM {long(source)} WHERE dataset = 'train' GROUP BY ALL)
        USING (feature))"""
    return pivot_wide(scaled_sql, "dataset, id, rate")


def _knn_imputed(source: str, k: int) -> str:
    return f"""(
        WITH given AS MATERIALIZED (FROM {source}),
        cells AS MATERIALIZED {long("given")},
        pairs AS MATERIALIZED (
            SELECT a.dataset, a.id, b.id AS donor, {NAN_EUCLIDEAN_DISTANCE} AS distance
            FROM (FROM given WHERE NOT ({IS_COMPLETE})) a, given b WHERE b.dataset = 'train'),
        offers AS (SELECT id AS donor, feature, v AS offered FROM cells WHERE dataset = 'train' AND v IS NOT NULL),
        fills AS (
            SELECT dataset, id, feature, list_avg(min_by(offered, (distance, donor), {k})) AS fill
            FROM cells JOIN pairs USING (dataset, id) JOIN offers USING (donor, feature) WHERE v IS NULL GROUP BY ALL),
        filled AS (SELECT * REPLACE (coalesce(v, fill) AS v) FROM cells LEFT JOIN fills USING (dataset, id, feature))
        SELECT * EXCLUDE (rate), rate FROM {pivot_wide("filled", "dataset, id, rate")})"""


PREPARE_SHARED_TABLES = f"""
SELECT * REPLACE ({render_per_column("trunc(@)::BIGINT AS @", INTEGER_FEATURES)}, {render_per_column("@::INT AS @", CATEGORICAL)})
FROM {_knn_imputed(ENCODED, 4)}
"""

INLIER_CTES = f"""
complete AS MATERIALIZED {_minmax_scaled(f"(FROM {ENCODED_TRAIN} WHERE {IS_COMPLETE})")},
factors AS MATERIALIZED {outlier_factors("complete")},
fence AS (SELECT quantile_cont(lof, 0.75) AS q3, q3 + 1.5 * (q3 - quantile_cont(lof, 0.25)) AS cutoff FROM factors),
survivors AS MATERIALIZED (
    FROM {ENCODED} WHERE dataset = 'test' OR id NOT IN (SELECT id FROM factors, fence WHERE lof >= cutoff))
"""

PREPARE_OUTLIER_FREE_TABLES = (
    f"WITH {INLIER_CTES} FROM {_knn_imputed(_minmax_scaled('survivors'), 4)}"
)
