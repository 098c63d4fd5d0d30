"""Query hyperparameter search logs: trial states, stored predictions and leaderboard scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratemill.functions.sql import observed, string
from ratemill.operators.metrics import overall_scores
from ratemill.operators.ordering import number_rows, top_rows
from ratemill.operators.relational import with_group_totals

SUBMISSIONS_PER_BUCKET = 4_096


def trial_states(log_df: DataFrame) -> DataFrame:
    """Return each trial's latest log row, with ``updated_at`` and the ``started_at`` of its first RUNNING row.

    This is a plain aggregation, so it also works on streaming DataFrames and tolerates duplicate or late rows.
    """
    detail_cols = ", ".join(
        name for name in log_df.columns if name not in ("trial_id", "logged_at")
    )
    states_df = log_df.groupBy("trial_id").agg(
        expr(f"max_by(struct({detail_cols}), logged_at) AS latest"),
        expr("min(IF(trial_state = 'RUNNING', logged_at, NULL)) AS started_at"),
        expr("max(logged_at) AS updated_at"),
    )
    return states_df.select("trial_id", "latest.*", "started_at", "updated_at")


def latest_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the latest row per trial and record, even if ``predicted`` is NULL. Supports streaming DataFrames."""
    latest_expr = expr("max(struct(scored_at, split_name, predicted)) AS latest")
    return (
        predictions_df.groupBy("trial_id", "id")
        .agg(latest_expr)
        .select("trial_id", "id", "latest.*")
    )


def valid_predictions(predictions_df: DataFrame, *splits: str) -> DataFrame:
    """Return the latest predictions, filtered to non-null labels in the given splits."""
    split_literals = ", ".join(map(string, splits))
    return latest_predictions(predictions_df).filter(
        f"predicted IS NOT NULL AND split_name IN ({split_literals})"
    )


def rank_trials(
    states_df: DataFrame, predictions_df: DataFrame, label_col: str, n: int
) -> DataFrame:
    """Return each study's top n completed trials by validation fitness, given predictions with their true labels."""
    scores_df = overall_scores(predictions_df, label_col, by=["trial_id", "split_name"])
    metrics_df = scores_df.groupBy("trial_id").agg(
        expr("max(fitness) FILTER (WHERE split_name = 'validation') AS fitness"),
        expr("max(macro_f1) FILTER (WHERE split_name = 'validation') AS macro_f1"),
        expr(
            "max(100 * accuracy) FILTER (WHERE split_name = 'train') AS train_percent"
        ),
        expr(
            "max(100 * accuracy) FILTER (WHERE split_name = 'validation') AS validation_percent"
        ),
    )
    eligible_df = states_df.filter("trial_state = 'COMPLETE'").join(
        metrics_df.filter("fitness IS NOT NULL"), "trial_id"
    )
    sort_keys = [F.round("fitness", 9).desc(), "trial_number", "trial_id"]
    return top_rows(eligible_df, ["study_name"], sort_keys, n, "trial_rank")


def consecutive_trials(trials_df: DataFrame) -> DataFrame:
    """Pair each trial with the ``previous_trial_id`` in its study. Large studies are distributed across tasks."""
    sort_keys = ["study_name", "trial_number", "trial_id"]
    numbered_df = number_rows(trials_df.select(*sort_keys), sort_keys)
    lagged_df = numbered_df.selectExpr(
        "study_name", "row_no + 1 AS row_no", "trial_id AS previous_trial_id"
    )
    return numbered_df.join(lagged_df, ["study_name", "row_no"]).select(
        "study_name", "trial_id", "previous_trial_id"
    )


def score_summary(
    df: DataFrame, series_col: str, number_col: str, score_cols: Mapping[str, str]
) -> DataFrame:
    """Return the count, mean and maximum score, and the top-scoring submissions, per series and ``score_kind``.

    ``score_cols`` maps each score kind to its column. The kind ``both`` pools the values of all kinds.
    """
    pairs = ", ".join(
        f"{string(kind)}, {observed(col)}"
        for name, col in score_cols.items()
        for kind in (name, "both")
    )
    long_df = df.selectExpr(
        series_col,
        number_col,
        f"stack({2 * len(score_cols)}, {pairs}) AS (score_kind, score)",
    )
    group_keys = [series_col, "score_kind"]
    with_max_df = with_group_totals(
        long_df,
        group_keys,
        f"{number_col} DIV {SUBMISSIONS_PER_BUCKET}",
        {"max_score": ("max", "score")},
    )
    summary_df = with_max_df.groupBy(*group_keys).agg(
        expr("count(score) AS score_count"),
        expr("avg(score) AS mean_score"),
        expr("max(score) AS max_score"),
        expr(
            f"sort_array(collect_set(IF(score = max_score, {number_col}, NULL))) AS best"
        ),
    )
    return summary_df.selectExpr(
        "* EXCEPT (best)", "get(best, 0) AS first_best", "best AS best_submissions"
    )
