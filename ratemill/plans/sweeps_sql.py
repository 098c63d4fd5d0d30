"""Brute-force DuckDB SQL reference implementation of the k-NN grid search."""

from ratemill.plans.classifiers_sql import INVERSE_DISTANCE_WEIGHT
from ratemill.plans.records_sql import DISTANCES, neighbors, with_folds

_EDGES = " UNION ALL ".join(
    neighbors("folded", "folded", 31, metric, "a.fold_no != b.fold_no")
    for metric in DISTANCES
)

KNN_GRID_SEARCH = f"""
WITH folded AS MATERIALIZED {with_folds("train_prepared", 10)},
edges AS (SELECT *, min(distance) OVER (PARTITION BY metric, id) AS closest FROM ({_EDGES})),
tallies AS (
    SELECT metric, k, weighting, id, neighbor_rate,
           sum(if(weighting = 'uniform', 1, {INVERSE_DISTANCE_WEIGHT}) ORDER BY neighbor_rank) AS weight
    FROM edges, range(1, 32, 2) sizes(k), (VALUES ('uniform'), ('distance')) weightings(weighting)
    WHERE neighbor_rank <= k GROUP BY ALL),
rated AS (
    SELECT metric, k, weighting, id, min_by(neighbor_rate, (-weight, neighbor_rate)) AS predicted
    FROM tallies GROUP BY ALL),
by_fold AS (
    SELECT metric, k, weighting, fold_no, avg((predicted = rate)::INT) AS accuracy
    FROM rated JOIN folded USING (id) GROUP BY ALL),
settings AS (
    SELECT metric, k::INT AS k, weighting, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy
    FROM by_fold GROUP BY ALL)
SELECT *, row_number() OVER (
    ORDER BY round(mean_accuracy, 9) DESC, list_position({list(DISTANCES)}, metric), k, weighting DESC) = 1 AS is_best
FROM settings
"""
