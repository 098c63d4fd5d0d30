"""Incrementally update trial state and accuracy tables from streams of log rows and predictions.

Arbitrarily late data is accepted, so there is no watermark and Spark's state store keeps one entry per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratemill.cluster import materialize
from ratemill.operators.relational import align_join, semi_join
from ratemill.operators.trials import trial_states
from ratemill.streaming.tables import UpsertTable, start

ACCURACY_SCHEMA = "trial_id bigint, row_count bigint, correct_count bigint, accuracy double, last_scored_at timestamp"


def track_trial_states(
    log_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> tuple[StreamingQuery, UpsertTable]:
    """Upsert each trial's latest state into the ``trials`` table under ``output_dir``."""
    states_df = trial_states(log_df)
    table = UpsertTable(f"{output_dir}/trials", states_df.schema, ["trial_id"])
    writer = states_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(writer, f"{output_dir}/checkpoint", trigger_interval), table


def _correctness_changes(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the new and previous correctness for each trial and record whose latest prediction changed.

    ``is_correct`` and ``scored_at`` are NULL if the prediction is null or outside the validation split; likewise
    ``was_correct`` and ``was_scored_at`` for the previous prediction. The state stores each record's predictions
    with the timestamp of the micro-batch they arrived in, which is stable across replays.
    """
    timestamped_df = predictions_df.selectExpr(
        "*", "struct(scored_at, split_name, predicted) AS row", "now() AS at"
    )
    history_df = timestamped_df.groupBy("trial_id", "id").agg(
        F.expr("collect_set(struct(row, at)) AS seen")
    )
    latest_exprs = (
        "array_max(seen.row) AS new",
        "array_max(filter(seen, one -> one.at != now()).row) AS old",
    )
    changes_df = (
        history_df.selectExpr("trial_id", "id", *latest_exprs)
        .filter("NOT new <=> old")
        .join(labels_df, "id")
    )

    def build_correctness_exprs(
        struct_col: str, correct_col: str, timestamp_col: str
    ) -> list[str]:
        is_eligible = f"{struct_col}.split_name = 'validation' AND {struct_col}.predicted IS NOT NULL"
        exprs = {
            correct_col: f"{struct_col}.predicted = truth",
            timestamp_col: f"{struct_col}.scored_at",
        }
        return [
            f"IF({is_eligible}, {expr}, NULL) AS {name}" for name, expr in exprs.items()
        ]

    new_exprs = build_correctness_exprs("new", "is_correct", "scored_at")
    old_exprs = build_correctness_exprs("old", "was_correct", "was_scored_at")
    return changes_df.selectExpr("trial_id", "id", *new_exprs, *old_exprs).filter(
        "nvl(is_correct, was_correct) IS NOT NULL"
    )


def track_trial_accuracy(
    predictions_df: DataFrame,
    labels_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, UpsertTable]:
    """Upsert each trial's validation accuracy against ``(id, truth)`` labels into the ``scores`` table.

    Each batch adds its new results to the stored totals and subtracts the results they supersede. Earlier results
    are read only when a trial's most recent counted prediction is retracted, to recompute ``last_scored_at``. A
    trial with no counted predictions left has a ``row_count`` of 0.
    """
    correctness_df = _correctness_changes(predictions_df, labels_df)
    correctness_table = UpsertTable(
        f"{output_dir}/verdicts", correctness_df.schema, ["trial_id", "id"]
    )
    scores_table = UpsertTable(
        f"{output_dir}/scores", StructType.fromDDL(ACCURACY_SCHEMA), ["trial_id"]
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        spark = changes_df.sparkSession
        correctness_table.upsert(changes_df, batch_id)
        deltas_df = (
            correctness_table.changes(spark, batch_id)
            .groupBy("trial_id")
            .agg(
                F.expr("count(is_correct) - count(was_correct) AS more_rows"),
                F.expr("count_if(is_correct) - count_if(was_correct) AS more_correct"),
                F.expr("max(scored_at) AS added_at"),
                F.expr("max(was_scored_at) AS withdrawn_at"),
            )
        )
        totals_df = align_join(
            [deltas_df, scores_table.read(spark, batch_id - 1)], ["trial_id"], "left"
        ).selectExpr(
            "trial_id",
            "nvl(row_count, 0) + more_rows AS row_count",
            "nvl(correct_count, 0) + more_correct AS correct_count",
            "nullif(greatest(last_scored_at, added_at), withdrawn_at) AS last_scored_at",
        )
        totals_df = materialize(totals_df)
        if (
            missing_timestamp_df := totals_df.filter(
                "row_count > 0 AND last_scored_at IS NULL"
            )
        ).count():
            remaining_df = semi_join(
                correctness_table.read(spark, batch_id),
                missing_timestamp_df,
                ["trial_id"],
            )
            timestamps_df = remaining_df.groupBy("trial_id").agg(
                F.max("scored_at").alias("found_at")
            )
            joined_df = align_join([totals_df, timestamps_df], ["trial_id"], "left")
            totals_df = joined_df.withColumn(
                "last_scored_at", coalesce("last_scored_at", "found_at")
            ).drop("found_at")
        scores_table.upsert(
            totals_df.selectExpr(
                "*", "try_divide(correct_count, row_count) AS accuracy"
            ),
            batch_id,
        )

    return (
        start(
            correctness_df.writeStream.outputMode("update").foreachBatch(process_batch),
            f"{output_dir}/checkpoint",
            trigger_interval,
        ),
        scores_table,
    )
