"""Brute-force DuckDB SQL reference implementations of the exact nearest-neighbour jobs."""

from ratemill.plans.preparation_sql import INLIER_CTES
from ratemill.plans.records_sql import DISTANCES, neighbors, outlier_factors

KNN_JOIN = " UNION ALL ".join(
    "SELECT metric, id, neighbor_rank, neighbor_id, distance "
    f"FROM {neighbors('test_prepared', 'train_prepared', 5, metric)}"
    for metric in DISTANCES
)

LOF_FILTER = f"""
SELECT id, rate, coalesce(lof, 1) AS lof, coalesce(lof, 1) <= 1.5 AS kept
FROM train_prepared LEFT JOIN {outlier_factors("train_prepared")} USING (id)
"""

LOF_DENSITY_PROFILE = f"""
WITH scores AS MATERIALIZED (SELECT -lof AS v FROM {outlier_factors("train_prepared")}),
span AS (
    SELECT stddev_samp(v) * pow(count(*), -0.2) AS width, min(v) - 2 * width AS low, max(v) + 2 * width AS high
    FROM scores HAVING min(v) < max(v)),
grid AS (SELECT step::INT AS grid_no, low + step * (high - low) / 99 AS score, width FROM span, range(100) steps(step)),
heights AS (
    SELECT grid_no, score, avg(exp(-pow((score - v) / width, 2) / 2) / width / sqrt(2 * pi())) AS height
    FROM grid, scores GROUP BY ALL)
SELECT grid_no, score, if(height < 1e-12, 0, height) AS density FROM heights
"""

LOF_FENCE_FILTER = (
    f"WITH {INLIER_CTES} SELECT id, rate FROM survivors WHERE dataset = 'train'"
)
