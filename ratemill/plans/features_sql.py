"""DuckDB SQL reference queries for the filter-based feature selection jobs."""

from ratemill.plans.records_sql import PREPARED, long

_CELLS = f"(SELECT *, feature[2:]::INT AS place FROM {long(PREPARED)} WHERE dataset = 'train')"

ANOVA_SELECTION = f"""
WITH cells AS {_CELLS},
classes AS (SELECT feature, rate, count(*) AS n, avg(v) AS mean, var_pop(v) AS variance FROM cells GROUP BY ALL),
overall AS (SELECT feature, place, avg(v) AS centre, min(v) < max(v) AS varies FROM cells GROUP BY ALL),
scores AS (
    SELECT feature, place, if(varies AND count(*) > 1 AND sum(n) > count(*),
        sum(n * pow(mean - centre, 2)) / (count(*) - 1) / (sum(n * variance) / (sum(n) - count(*))), NULL) AS f_score
    FROM classes JOIN overall USING (feature) GROUP BY feature, place, varies),
ranked AS (SELECT *, coalesce(f_score, -1) AS score, quantile_cont(score, 0.75) OVER () AS cutoff FROM scores)
SELECT feature, f_score, row_number() OVER (ORDER BY score DESC, place DESC) <= 13 AS in_top_k,
       score > cutoff OR (score = cutoff AND row_number() OVER (ORDER BY score DESC, place) <= 9) AS in_percentile
FROM ranked
"""

DROP_COLLINEAR = f"""
WITH cells AS MATERIALIZED {_CELLS},
pairs AS (
    SELECT a.feature, b.place < a.place AS earlier, nullif(abs(corr(a.v, b.v)), 'NaN'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (id) GROUP BY a.feature, a.place, b.place)
SELECT feature, max(r) FILTER (earlier) AS max_abs_r, coalesce(max_abs_r >= 0.7, false) AS dropped
FROM pairs GROUP BY feature
"""
