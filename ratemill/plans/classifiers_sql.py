"""DuckDB SQL reference queries for the classifiers that need no solver."""

from ratemill.plans import records_sql as sql
from ratemill.plans.records_sql import PREPARED, long

_FOLD_CELLS = f"""(
    SELECT model, fold_no != model AS fits, id, rate, feature, v
    FROM {long(sql.with_folds(sql.ENCODED_TRAIN, 5))}, range(5) models(model))"""

BASELINE_CLASS_REPORT = f"""
WITH rated AS MATERIALIZED (
    SELECT rate AS truth, class_label AS predicted
    FROM {sql.gaussian_posteriors(sql.median_imputed_and_standardised(_FOLD_CELLS))} JOIN train_raw USING (id)
    WHERE is_predicted),
counts AS (
    SELECT rate, count(*) FILTER (truth = rate) AS support, count(*) FILTER (predicted = rate) AS predicted_count,
           count(*) FILTER (truth = rate AND predicted = rate) AS hits
    FROM rated, (SELECT DISTINCT rate FROM train_raw) GROUP BY rate)
SELECT rate, support, predicted_count, hits / greatest(predicted_count, 1) AS precision_score,
       hits / support AS recall_score, 2 * hits / (support + predicted_count) AS f1_score
FROM counts
"""

# Inverse-distance weight of a neighbour. ``closest`` is the distance to the query row's nearest neighbour.
INVERSE_DISTANCE_WEIGHT = "if(closest = 0, (distance = 0)::DOUBLE, 1 / distance)"

KNN_CLASSIFY = f"""
WITH edges AS (
    SELECT *, min(distance) OVER (PARTITION BY id) AS closest
    FROM {sql.neighbors("test_prepared", "train_prepared", 5)}),
tallies AS (SELECT id, neighbor_rate AS rate, count(*) AS votes, sum({INVERSE_DISTANCE_WEIGHT}) AS weight FROM edges GROUP BY ALL)
SELECT id, min_by(rate, (-votes, rate)) AS predicted_uniform, min_by(rate, (-weight, rate)) AS predicted_weighted
FROM tallies GROUP BY id
"""

_CELLS = f"(SELECT 0 AS model, dataset = 'train' AS fits, id, rate, feature, v FROM {long(PREPARED)})"

GAUSSIAN_NB = f"""
SELECT id, class_label, if(probability < 1e-12, 0, probability) AS probability, is_predicted
FROM {sql.gaussian_posteriors(_CELLS)}
"""

CATEGORICAL_NB = f"""
WITH cells AS MATERIALIZED {_CELLS},
ranges AS (SELECT feature, min(v) AS low, max(v) AS high FROM cells WHERE fits GROUP BY feature),
coded AS (
    SELECT *, if(low = high, 0, greatest(0, least(15, floor((v - low) / (high - low) * 16)))) AS code
    FROM cells JOIN ranges USING (feature)),
widths AS (SELECT feature, max(code) + 1 AS codes FROM coded WHERE fits GROUP BY feature),
counts AS (SELECT feature, code, rate AS class_label, count(*) AS times FROM coded WHERE fits GROUP BY ALL),
classes AS (SELECT rate AS class_label, count(*) AS n FROM train_prepared GROUP BY rate),
scores AS (
    SELECT model, id, class_label, ln(max(n)) + sum(ln((coalesce(times, 0) + 1) / (n + codes))) AS score
    FROM (FROM coded, classes WHERE NOT fits) JOIN widths USING (feature)
    LEFT JOIN counts USING (feature, code, class_label) GROUP BY ALL)
SELECT * EXCLUDE (model) FROM {sql.posteriors("scores")}
"""
