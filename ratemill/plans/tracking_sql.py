"""DuckDB SQL reference implementations of the experiment tracking jobs."""

from ratemill.plans.records_sql import without_nan

TRIAL_TABLES = """
states AS (
    SELECT *, min(logged_at) FILTER (trial_state = 'RUNNING') OVER (PARTITION BY trial_id) AS started_at
    FROM trial_log QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY logged_at DESC) = 1),
counted AS (
    FROM trial_predictions
    QUALIFY row_number() OVER (PARTITION BY trial_id, id ORDER BY scored_at DESC) = 1 AND predicted IS NOT NULL),
judged AS (SELECT counted.*, rate FROM counted JOIN train_raw USING (id)),
used_labels AS (SELECT DISTINCT trial_id, split_name, unnest([rate, predicted]) AS label FROM judged),
class_counts AS (
    SELECT trial_id, split_name, label, count(*) FILTER (rate = label) AS support,
           count(*) FILTER (predicted = label) AS named, count(*) FILTER (rate = label AND predicted = label) AS hits
    FROM used_labels JOIN judged USING (trial_id, split_name) GROUP BY ALL),
class_scores AS (
    SELECT *, hits / greatest(named, 1) AS precision_score, hits / greatest(support, 1) AS recall_score,
           if(hits = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score
    FROM class_counts),
scores AS (
    SELECT trial_id, split_name, sum(hits) / sum(support) AS accuracy, avg(f1_score) AS macro_f1,
           sum(f1_score * support) / sum(support) AS weighted_f1, (accuracy + macro_f1) / 2 AS fitness
    FROM class_scores GROUP BY trial_id, split_name),
ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY study_name ORDER BY round(fitness, 9) DESC, trial_number, trial_id))::INT AS trial_rank
    FROM states JOIN scores USING (trial_id) WHERE trial_state = 'COMPLETE' AND split_name = 'validation')
"""

CONFUSION_MATRIX = f"""
WITH {TRIAL_TABLES}
SELECT trial_id, a.label AS true_label, b.label AS predicted_label,
       count(*) FILTER (rate = a.label AND predicted = b.label) AS row_count
FROM used_labels a JOIN used_labels b USING (trial_id, split_name) JOIN judged USING (trial_id, split_name)
WHERE split_name = 'validation' GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {TRIAL_TABLES},
weighted AS (
    SELECT *, unnest([label, 'macro avg', 'weighted avg']) AS report_line, unnest([1, 1, support]) AS weight
    FROM class_scores WHERE split_name IN ('train', 'validation'))
SELECT trial_id, split_name, report_line, sum(precision_score * weight) / sum(weight) AS precision_score,
       sum(recall_score * weight) / sum(weight) AS recall_score, sum(f1_score * weight) / sum(weight) AS f1_score,
       sum(support)::BIGINT AS support
FROM weighted GROUP BY ALL
"""

TRIAL_HISTORY = f"""
WITH {TRIAL_TABLES}
SELECT states.trial_id, study_name, trial_number, trial_state, started_at,
       if(trial_state = 'RUNNING', NULL, logged_at) AS finished_at, params, accuracy, weighted_f1,
       if(trial_state = 'FAIL', -1, fitness) AS fitness
FROM states LEFT JOIN scores
ON scores.trial_id = states.trial_id AND split_name = 'validation' AND trial_state = 'COMPLETE'
"""

BEST_TRIALS = f"""
WITH {TRIAL_TABLES},
training AS (SELECT trial_id, 100 * accuracy AS train_percent FROM scores WHERE split_name = 'train')
SELECT study_name, trial_rank, trial_id, trial_number, fitness, macro_f1, train_percent,
       100 * accuracy AS validation_percent, params
FROM ranked LEFT JOIN training USING (trial_id) WHERE trial_rank <= 5
"""

BEST_TRIAL_SUBMISSIONS = f"""
WITH {TRIAL_TABLES}
SELECT study_name, study_name || '__' || trial_number AS submission, trial_id, id, predicted
FROM ranked JOIN counted USING (trial_id) WHERE trial_rank = 1 AND counted.split_name = 'test'
"""

PREDICTION_DIFF = f"""
WITH {TRIAL_TABLES},
tested AS (FROM counted WHERE split_name = 'test'),
pairs AS (
    SELECT study_name, trial_id,
           lag(trial_id) OVER (PARTITION BY study_name ORDER BY trial_number, trial_id) AS previous_trial_id
    FROM states WHERE trial_state = 'COMPLETE' AND trial_id IN (SELECT trial_id FROM tested)
    QUALIFY previous_trial_id IS NOT NULL)
SELECT study_name, pairs.trial_id, previous_trial_id, id,
       max(predicted) FILTER (tested.trial_id = previous_trial_id) AS previous_label,
       max(predicted) FILTER (tested.trial_id = pairs.trial_id) AS new_label
FROM pairs JOIN tested ON tested.trial_id IN (pairs.trial_id, previous_trial_id)
GROUP BY study_name, pairs.trial_id, previous_trial_id, id HAVING previous_label IS DISTINCT FROM new_label
"""

ENSEMBLE_VOTE = f"""
WITH tallies AS (
    SELECT ensemble_id, id, vote AS predicted, sum(coalesce({without_nan("member_weight")}, 1)) AS vote_weight,
           count(*) AS vote_count
    FROM (SELECT DISTINCT * FROM member_votes) WHERE vote IS NOT NULL GROUP BY ALL)
SELECT *, (sum(vote_count) OVER (PARTITION BY ensemble_id, id))::BIGINT AS member_count
FROM tallies QUALIFY row_number() OVER (PARTITION BY ensemble_id, id ORDER BY vote_weight DESC, predicted) = 1
"""

MEMBER_HOLDOUT_SCORE = """
SELECT *, avg(accuracy) OVER (PARTITION BY ensemble_id) AS ensemble_accuracy FROM (
    SELECT ensemble_id, member_no, count(*) AS holdout_count, avg((vote = rate)::INT) AS accuracy
    FROM (SELECT DISTINCT * FROM member_votes) JOIN train_raw USING (id)
    WHERE NOT in_bag AND vote IS NOT NULL GROUP BY ALL)
"""

LEADERBOARD_SUMMARY = f"""
WITH scores AS (
    SELECT series_name, submission_no, unnest(['public', 'both', 'private', 'both']) AS score_kind,
           unnest([public_score, public_score, private_score, private_score]) AS given
    FROM (SELECT DISTINCT * FROM leaderboard_scores)),
marked AS (
    SELECT *, {without_nan("given")} AS score,
           score = max(score) OVER (PARTITION BY series_name, score_kind) AS is_best
    FROM scores)
SELECT series_name, score_kind, count(score) AS score_count, avg(score) AS mean_score, max(score) AS max_score,
       min(submission_no) FILTER (is_best) AS first_best,
       coalesce(list_sort(list(DISTINCT submission_no) FILTER (is_best)), []) AS best_submissions
FROM marked GROUP BY ALL
"""

BEST_PUBLIC_SUBMISSIONS = f"""
FROM leaderboard_scores WHERE {without_nan("public_score")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_name ORDER BY public_score DESC, submission_no) = 1
"""
