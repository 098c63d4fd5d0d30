"""Experiment tracking jobs that analyse stored trial logs, predictions, ensemble votes and leaderboard scores."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.cluster import materialize
from ratemill.operators import metrics, trials, votes
from ratemill.operators.ordering import top_rows_per_group
from ratemill.operators.relational import salted_join
from ratemill.plans.records import read_table
from ratemill.sources.sinks import Outputs, as_submission
from ratemill.tuning.study import FAILED_SCORE

__all__ = [
    "confusion_matrix",
    "classification_report",
    "trial_history",
    "best_trials",
    "best_trial_submissions",
    "prediction_diff",
    "ensemble_vote",
    "member_holdout_score",
    "leaderboard_summary",
    "best_public_submissions",
]


def _read_trial_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.trial_states(
        read_table(spark, data_dir, "trial_log").drop("model_family", "error_text")
    )


def _read_valid_predictions(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    return trials.valid_predictions(
        read_table(spark, data_dir, "trial_predictions"), *splits
    )


def _with_true_labels(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    return df.join(read_table(spark, data_dir, "train_raw").select("id", "rate"), "id")


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    return _with_true_labels(
        spark, data_dir, _read_valid_predictions(spark, data_dir, *splits)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix for each trial from its latest validation predictions."""
    return metrics.confusion_matrix(
        _read_labelled_predictions(spark, data_dir, "validation"),
        "rate",
        by=["trial_id"],
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1 for each trial's training and validation splits."""
    labelled_predictions = _read_labelled_predictions(
        spark, data_dir, "train", "validation"
    )
    return metrics.classification_report(
        labelled_predictions, "rate", by=["trial_id", "split_name"]
    )


def trial_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each trial's state, timestamps, parameters and validation scores as a semicolon-separated CSV row."""
    scores = metrics.overall_scores(
        _read_labelled_predictions(spark, data_dir, "validation"),
        "rate",
        by=["trial_id"],
    )
    scored_trials = _read_trial_states(spark, data_dir).join(scores, "trial_id", "left")
    history = scored_trials.selectExpr(
        "trial_id",
        "study_name",
        "trial_number",
        "trial_state",
        "started_at",
        "IF(trial_state = 'RUNNING', NULL, updated_at) AS finished_at",
        "params",
        "IF(trial_state = 'COMPLETE', accuracy, NULL) AS accuracy",
        "IF(trial_state = 'COMPLETE', weighted_f1, NULL) AS weighted_f1",
        f"CASE trial_state WHEN 'COMPLETE' THEN fitness WHEN 'FAIL' THEN {FAILED_SCORE} END AS fitness",
    )
    history = materialize(history)
    Outputs(spark, "trial_history", output_dir).csv("history", history, separator=";")
    return history


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top five trials by fitness, with macro F1, train and validation accuracy, and parameters."""
    ranked_trials = trials.rank_trials(
        _read_trial_states(spark, data_dir),
        _read_labelled_predictions(spark, data_dir, "train", "validation"),
        "rate",
        5,
    )
    score_columns = ("fitness", "macro_f1", "train_percent", "validation_percent")
    return ranked_trials.select(
        "study_name", "trial_rank", "trial_id", "trial_number", *score_columns, "params"
    )


def best_trial_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored test predictions of each study's best trial, partitioned by submission."""
    predictions = materialize(
        _read_valid_predictions(spark, data_dir, "validation", "test").drop("scored_at")
    )
    labelled_predictions = _with_true_labels(
        spark, data_dir, predictions.filter("split_name = 'validation'")
    )
    top_trials = trials.rank_trials(
        _read_trial_states(spark, data_dir), labelled_predictions, "rate", 1
    )
    submission_names = top_trials.selectExpr(
        "study_name", "concat(study_name, '__', trial_number) AS submission", "trial_id"
    )
    test_predictions = salted_join(
        predictions.filter("split_name = 'test'"),
        submission_names,
        ["trial_id"],
        ["id"],
    )
    test_predictions = materialize(
        test_predictions.select(*submission_names.columns, "id", "predicted")
    )
    submissions = as_submission(test_predictions, "RATE", keep=["submission"])
    Outputs(spark, "best_trial_submissions", output_dir).csv(
        "submissions", submissions, partition_by=["submission"]
    )
    return test_predictions


def prediction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows whose prediction changed between consecutive completed trials of a study."""
    predictions = materialize(
        _read_valid_predictions(spark, data_dir, "test").select(
            "trial_id", "id", "predicted"
        )
    )
    completed_trials = _read_trial_states(spark, data_dir).filter(
        "trial_state = 'COMPLETE'"
    )
    trial_pairs = trials.consecutive_trials(
        completed_trials.join(predictions.select("trial_id").distinct(), "trial_id")
    )
    join_keys = ("previous_trial_id", "trial_id")
    diff_inputs = (
        salted_join(
            predictions.withColumnRenamed("trial_id", key), trial_pairs, [key], ["id"]
        )
        for key in join_keys
    )
    return metrics.prediction_diff(*diff_inputs, [*trial_pairs.columns, "id"])


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ensemble's stored tree votes into one prediction per record by majority or weighted vote."""
    member_votes = read_table(spark, data_dir, "member_votes").drop("in_bag").distinct()
    return votes.ensemble_vote(
        member_votes, ["ensemble_id", "id"], weight="member_weight"
    )


def member_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree's out-of-bag accuracy and the mean of those accuracies per ensemble."""
    oob_votes = read_table(spark, data_dir, "member_votes").filter(
        "NOT in_bag AND vote IS NOT NULL"
    )
    labelled_votes = _with_true_labels(
        spark,
        data_dir,
        oob_votes.select("ensemble_id", "member_no", "id", "vote").distinct(),
    )
    return votes.member_holdout_scores(
        labelled_votes, "ensemble_id", "member_no", "rate"
    )


def leaderboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each submission series with its mean score, best score and top-scoring submissions."""
    scores = read_table(spark, data_dir, "leaderboard_scores").distinct()
    score_columns = {"public": "public_score", "private": "private_score"}
    return trials.score_summary(scores, "series_name", "submission_no", score_columns)


def best_public_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest submission with the best public score in each series, including its private score."""
    scores = read_table(spark, data_dir, "leaderboard_scores")
    return top_rows_per_group(
        scores, ["series_name"], "public_score", first_by="submission_no"
    )
