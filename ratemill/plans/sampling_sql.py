"""DuckDB SQL reference implementations of the non-random splits and resamplers."""

from ratemill.plans.records_sql import DISTANCES, neighbors, with_folds

_MINORITY = "(SELECT rate AS rarest, count(*) AS quota FROM train_prepared GROUP BY rate ORDER BY quota, rate LIMIT 1)"

SPLIT_ORDERED = """
SELECT id, rate, row_number() OVER (ORDER BY id) - 1 AS row_no, row_no >= 7 * count(*) OVER () // 10 AS held_out
FROM train_raw
"""

STRATIFIED_FOLDS = f"SELECT id, rate, fold_no FROM {with_folds('train_raw', 5)}"

BALANCED_CLASS_WEIGHTS = """
SELECT id, rate, count(*) OVER () / (count(DISTINCT rate) OVER () * count(*) OVER (PARTITION BY rate)) AS row_weight
FROM train_raw
"""

NEAR_MISS = f"""
WITH measured AS (
    SELECT a.id, list_avg(max({DISTANCES["euclidean"]}, 3)) AS mean_distance
    FROM train_prepared a, train_prepared b, {_MINORITY} WHERE a.rate != rarest AND b.rate = rarest GROUP BY a.id)
SELECT id, rate, mean_distance, row_number() OVER (PARTITION BY rate ORDER BY mean_distance, id) <= quota AS kept
FROM train_prepared LEFT JOIN measured USING (id), {_MINORITY}
"""

TOMEK_LINKS = f"""
WITH closest AS MATERIALIZED {neighbors("train_prepared", "train_prepared", 1, where="a.id != b.id")},
links AS (
    SELECT one.id, other.id AS partner_id FROM closest one JOIN closest other
    ON one.neighbor_id = other.id AND other.neighbor_id = one.id AND one.neighbor_rate != other.neighbor_rate)
SELECT id, rate, partner_id, partner_id IS NULL OR rate = rarest AS kept
FROM train_prepared LEFT JOIN links USING (id), {_MINORITY}
"""
