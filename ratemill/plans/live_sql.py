"""DuckDB SQL batch queries that reproduce the final output of the streaming jobs."""

from ratemill.plans.records_sql import (
    ENCODED,
    gaussian_posteriors,
    long,
    median_imputed_and_standardised,
)
from ratemill.plans.tracking_sql import TRIAL_TABLES

_CELLS = f"(SELECT 0 AS model, dataset = 'train' AS fits, id, rate, feature, v FROM {long(ENCODED)})"

STREAM_SCORE_RECORDS = f"""
SELECT id, class_label AS predicted, probability
FROM {gaussian_posteriors(median_imputed_and_standardised(_CELLS))} WHERE is_predicted
"""

STREAM_STUDY_STORE = f"""
WITH {TRIAL_TABLES}
SELECT trial_id, study_name, trial_number, model_family, trial_state,
       started_at, logged_at AS updated_at, params, error_text
FROM states
"""

STREAM_TRIAL_ACCURACY = f"""
WITH {TRIAL_TABLES}
SELECT trial_id, count(*) AS row_count, count(*) FILTER (predicted = rate) AS correct_count,
       correct_count / row_count AS accuracy, max(scored_at) AS last_scored_at
FROM judged WHERE split_name = 'validation' GROUP BY trial_id
"""
