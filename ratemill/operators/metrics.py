"""Classification metrics for any number of groups, such as trials, models or folds.

Rows are first counted by true and predicted label with map-side aggregation. Later steps process
only a few rows per group, regardless of the number of predictions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratemill.functions.sql import quote

SCORES = ("precision_score", "recall_score", "f1_score")


def _confusion_counts(
    df: DataFrame, label_col: str, pred_col: str, by: Sequence[str]
) -> DataFrame:
    pairs_df = df.selectExpr(
        *by,
        f"{quote(label_col)} AS true_label",
        f"{quote(pred_col)} AS predicted_label",
    )
    return pairs_df.groupBy(*pairs_df.columns).agg(expr("count(*) AS row_count"))


def confusion_matrix(
    df: DataFrame, label_col: str, pred_col: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` for every ordered pair of labels seen in a group, including zero counts."""
    counts_expr = "map_from_entries(collect_list(struct(struct(true_label, predicted_label), row_count))) AS counted"
    grouped_df = (
        _confusion_counts(df, label_col, pred_col, by)
        .groupBy(*by)
        .agg(expr(counts_expr))
    )
    labels_expr = (
        "array_union(map_keys(counted).true_label, map_keys(counted).predicted_label)"
    )
    return (
        grouped_df.selectExpr("*", f"explode({labels_expr}) AS true_label")
        .selectExpr("*", f"explode({labels_expr}) AS predicted_label")
        .selectExpr(
            "* EXCEPT (counted)",
            "coalesce(counted[struct(true_label, predicted_label)], 0) AS row_count",
        )
    )


def class_scores(
    df: DataFrame, label_col: str, pred_col: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each true or predicted ``label``. Division by zero yields 0."""
    correct_expr = "IF(true_label = predicted_label, row_count, 0L)"
    unpivot_expr = f"stack(2, true_label, row_count, 0L, {correct_expr}, predicted_label, 0L, row_count, 0L)"
    count_cols = ("support", "predicted_count", "correct_count")
    counts_df = _confusion_counts(df, label_col, pred_col, by).selectExpr(
        *by, f"{unpivot_expr} AS (label, {', '.join(count_cols)})"
    )
    totals_df = counts_df.groupBy(*by, "label").agg(
        *(expr(f"sum({name}) AS {name}") for name in count_cols)
    )
    return totals_df.selectExpr(
        "*",
        "coalesce(try_divide(correct_count, predicted_count), 0D) AS precision_score",
        "coalesce(try_divide(correct_count, support), 0D) AS recall_score",
        "2 * correct_count / (support + predicted_count) AS f1_score",
    )


def classification_report(
    df: DataFrame, label_col: str, pred_col: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """Build a report with one ``report_line`` per label, plus ``macro avg`` and ``weighted avg`` lines."""

    def build_line_expr(name_expr: str, score_template: str, support_expr: str) -> str:
        score_exprs = ", ".join(
            f"{score_template.format(metric)} AS {metric}" for metric in SCORES
        )
        return f"struct({name_expr} AS report_line, {score_exprs}, {support_expr} AS support)"

    macro = build_line_expr("'macro avg'", "avg({})", "sum(support)")
    weighted = build_line_expr(
        "'weighted avg'", "sum({} * support) / sum(support)", "sum(support)"
    )
    lines = f"concat(collect_list({build_line_expr('string(label)', '{}', 'support')}), array({macro}, {weighted})) AS lines"
    reports_df = class_scores(df, label_col, pred_col, by).groupBy(*by).agg(expr(lines))
    return reports_df.selectExpr(*by, "inline(lines)").filter("support IS NOT NULL")


def overall_scores(
    df: DataFrame, label_col: str, pred_col: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``accuracy``, ``macro_f1``, ``weighted_f1`` and ``fitness`` (mean of accuracy and macro F1) per group."""
    agg_exprs = (
        "sum(support) AS row_count",
        "sum(correct_count) / sum(support) AS accuracy",
        "avg(f1_score) AS macro_f1",
        "sum(f1_score * support) / sum(support) AS weighted_f1",
    )
    totals_df = (
        class_scores(df, label_col, pred_col, by)
        .groupBy(*by)
        .agg(*map(expr, agg_exprs))
    )
    return totals_df.selectExpr("*", "(accuracy + macro_f1) / 2 AS fitness")


def prediction_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    pred_col: str = "predicted",
) -> DataFrame:
    """Return the keys whose ``previous_label`` and ``new_label`` differ, including those predicted on only one side."""
    old_labels_df = old_df.selectExpr(*key_cols, f"{quote(pred_col)} AS previous_label")
    new_labels_df = new_df.selectExpr(*key_cols, f"{quote(pred_col)} AS new_label")
    return old_labels_df.join(new_labels_df, list(key_cols), "full").filter(
        "NOT previous_label <=> new_label"
    )
