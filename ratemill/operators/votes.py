"""Aggregate and score the stored votes of ensemble members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratemill.functions.sql import observed, quote
from ratemill.operators.relational import with_group_totals

MEMBERS_PER_BUCKET = 4_096


def ensemble_vote(
    df: DataFrame, by: Sequence[str], vote_col: str = "vote", weight: str | None = None
) -> DataFrame:
    """Return the label with the highest total vote weight per group, breaking ties by the smallest label.

    Only labels that received a vote are considered. Null votes are ignored, and a missing weight defaults to 1.
    """
    weight_expr = f"coalesce({observed(weight)}, 1D)" if weight else "1D"
    valid_df = df.filter(f"{quote(vote_col)} IS NOT NULL")
    totals_df = valid_df.groupBy(*by, expr(f"{quote(vote_col)} AS predicted")).agg(
        expr(f"sum({weight_expr}) AS vote_weight"), expr("count(*) AS vote_count")
    )
    winners_df = totals_df.groupBy(*by).agg(
        expr("min(struct(-vote_weight, predicted, vote_weight, vote_count)) AS winner"),
        expr("sum(vote_count) AS member_count"),
    )
    return winners_df.selectExpr(
        *by,
        "winner.predicted",
        "winner.vote_weight",
        "winner.vote_count",
        "member_count",
    )


def member_holdout_scores(
    df: DataFrame,
    ensemble_col: str,
    member_col: str,
    label_col: str,
    vote_col: str = "vote",
) -> DataFrame:
    """Compute each numbered member's accuracy on the given votes, and the unweighted mean accuracy per ensemble."""
    accuracy_expr = (
        f"count_if({quote(vote_col)} = {quote(label_col)}) / count(*) AS accuracy"
    )
    scores_df = df.groupBy(ensemble_col, member_col).agg(
        expr("count(*) AS holdout_count"), expr(accuracy_expr)
    )
    aggs = {"_summed": ("sum", "accuracy"), "_members": ("sum", "1")}
    with_totals_df = with_group_totals(
        scores_df, [ensemble_col], f"{quote(member_col)} DIV {MEMBERS_PER_BUCKET}", aggs
    )
    return with_totals_df.selectExpr(
        "* EXCEPT (_summed, _members)", "_summed / _members AS ensemble_accuracy"
    )
