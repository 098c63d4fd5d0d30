"""DuckDB SQL reference queries for the exploration jobs."""

from ratemill.plans.records import CATEGORICAL, NUMERIC, SKEWED, INTEGER_FEATURES
from ratemill.plans.records_sql import ENCODED, ENCODED_TRAIN, IS_COMPLETE, RAW, long

_COUNTS = """count(*) AS row_count, count(*) - count(v) AS null_count, null_count / row_count AS null_ratio,
    count(DISTINCT v) AS distinct_count"""
_QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3"

EXPLORATION_PROFILE = f"""
SELECT dataset, feature AS column_name, if(feature IN {INTEGER_FEATURES}, 'bigint', 'double') AS data_type, {_COUNTS},
       avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value, {_QUARTILES}, max(v) AS max_value
FROM {long(ENCODED, NUMERIC)} GROUP BY dataset, feature
UNION ALL BY NAME
SELECT dataset, feature AS column_name, 'string' AS data_type, {_COUNTS}
FROM {long(RAW, [*CATEGORICAL, "rate"])} WHERE dataset = 'train' OR feature != 'rate' GROUP BY dataset, feature
"""

TABLE_PREVIEW = """
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY id) - 1)::INT AS row_no, * EXCLUDE (dataset)
FROM (SELECT 'train' AS dataset, * EXCLUDE (rate) FROM train_prepared UNION ALL SELECT 'test', * FROM test_prepared)
QUALIFY row_no < 20
"""

CLASS_CROSSTAB = f"""
WITH classes AS (SELECT rate, count(*) AS class_count, sum(count(*)) OVER () AS n FROM train_raw GROUP BY rate)
SELECT feature, v AS category, classes.rate, count(*) FILTER (cells.rate = classes.rate) AS row_count,
       count(*) AS category_count, class_count, count(*) / n AS category_share, class_count / n AS class_share
FROM {long("train_raw", CATEGORICAL)} cells, classes GROUP BY feature, v, classes.rate, class_count, n
"""

FEATURE_HISTOGRAMS = f"""
WITH cells AS (FROM {long(ENCODED_TRAIN)} WHERE v IS NOT NULL),
ranges AS (
    SELECT feature, min(v) - if(min(v) = max(v), 0.5, 0) AS range_low,
           max(v) + if(min(v) = max(v), 0.5, 0) AS range_high
    FROM cells GROUP BY feature),
counts AS (
    SELECT feature, least(49, floor((v - range_low) / (range_high - range_low) * 50))::INT AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (feature) GROUP BY ALL)
SELECT feature, bin_no, range_low, range_high, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (feature, bin_no)
"""

IQR_OUTLIER_RATES = f"""
WITH cells AS {long(f"(FROM {ENCODED_TRAIN} WHERE {IS_COMPLETE})")},
fences AS (
    SELECT feature, {_QUARTILES}, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
           q1 - 3 * (q3 - q1) AS low_extreme, q3 + 3 * (q3 - q1) AS high_extreme
    FROM cells GROUP BY feature),
counts AS (
    SELECT feature, count(*) AS n,
           count(*) FILTER (v NOT BETWEEN low_fence - 1e-9 AND high_fence + 1e-9) AS outlier_count,
           count(*) FILTER (v NOT BETWEEN low_extreme - 1e-9 AND high_extreme + 1e-9) AS extreme_count
    FROM cells JOIN fences USING (feature) GROUP BY feature)
SELECT * EXCLUDE (median_value, n), round_even(10000 * outlier_count / n, 0) / 100 AS outlier_percent,
       round_even(10000 * extreme_count / n, 0) / 100 AS extreme_percent
FROM fences JOIN counts USING (feature) WHERE outlier_count > 0
"""

BOX_STATS = f"""
WITH cells AS (FROM {long(ENCODED_TRAIN)} WHERE v IS NOT NULL),
boxes AS (
    SELECT feature, {_QUARTILES}, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM cells GROUP BY feature)
SELECT feature, count(*) AS value_count, q1, median_value, q3,
       min(v) FILTER (v >= low) AS low_whisker, max(v) FILTER (v <= high) AS high_whisker,
       count(*) FILTER (v < low) AS below_count, count(*) FILTER (v > high) AS above_count
FROM cells JOIN boxes USING (feature) GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH cells AS MATERIALIZED {long(ENCODED_TRAIN)}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.v + b.v) AS pair_count,
       nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (id) GROUP BY ALL
"""

SKEW_TRANSFORMS = f"""
SELECT dataset, id, feature, v AS raw_value, sqrt(if(v >= 0, v, NULL)) AS sqrt_value,
       ln(if(v > 0, v, NULL)) AS log_value
FROM {long(ENCODED, SKEWED)}
"""

RATE_SHARES = """
SELECT rate, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share FROM train_raw GROUP BY rate
"""

COMPLETE_RECORD_RETENTION = f"""
SELECT dataset, count(*) AS rows_before, count(*) FILTER ({IS_COMPLETE}) AS rows_after,
       rows_before - rows_after AS rows_removed, 100 * rows_after / rows_before AS percent_remaining
FROM {ENCODED} GROUP BY dataset
"""

EXTREME_VALUES = f"""
WITH cells AS {long(f"(FROM {ENCODED_TRAIN} WHERE {IS_COMPLETE})")}
SELECT id, feature, v AS value
FROM cells JOIN (SELECT feature, {_QUARTILES} FROM cells GROUP BY feature) USING (feature)
WHERE v NOT BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9
"""
