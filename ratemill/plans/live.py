"""Streaming jobs. Each processes all available input and stops; rerun with the same ``output_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.models.naive_bayes import fit_gaussian_nb
from ratemill.operators.impute import fit_simple_imputer
from ratemill.operators.scale import fit_scaler
from ratemill.plans.records import ROLES, SCHEMAS, encode, read_table, table_path
from ratemill.sources.sinks import Outputs
from ratemill.streaming.scoring import load_or_fit_recipe, score_stream
from ratemill.streaming.tables import read_stream
from ratemill.streaming.trials import track_trial_accuracy, track_trial_states
from ratemill.tuning.recipe import FittedRecipe, fit_recipe, feature_stage

__all__ = ["stream_score_records", "stream_study_store", "stream_trial_accuracy"]


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_score_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming test records with a Gaussian naive Bayes model that is fitted on the first run and then reused."""

    def fit() -> FittedRecipe:
        stages = [
            feature_stage(fit_simple_imputer, "median"),
            feature_stage(fit_scaler, "standard"),
            fit_gaussian_nb,
        ]
        return fit_recipe(
            encode(read_table(spark, data_dir, "train_raw")), ROLES, stages
        )

    outputs = Outputs(spark, "stream_score_records", output_dir)
    model = load_or_fit_recipe(spark, outputs.path("model.json"), fit)
    stream_df = encode(_read_table_stream(spark, data_dir, "test_raw", files_per_batch))
    score_stream(
        stream_df, model, "id", outputs.path("predictions"), outputs.path("checkpoint")
    ).awaitTermination()
    return spark.read.schema("id bigint, predicted string, probability double").parquet(
        outputs.path("predictions")
    )


def stream_study_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a durable table of each trial's latest state, tolerating late and duplicate log rows."""
    job_dir = Outputs(spark, "stream_study_store", output_dir).folder
    query, table = track_trial_states(
        _read_table_stream(spark, data_dir, "trial_log", files_per_batch), job_dir
    )
    query.awaitTermination()
    trial_cols = (
        "trial_id",
        "study_name",
        "trial_number",
        "model_family",
        "trial_state",
    )
    return table.read(spark).select(
        *trial_cols, "started_at", "updated_at", "params", "error_text"
    )


def stream_trial_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each trial's validation accuracy, handling duplicate and rescored predictions."""
    job_dir = Outputs(spark, "stream_trial_accuracy", output_dir).folder
    labels_df = read_table(spark, data_dir, "train_raw").selectExpr(
        "id", "rate AS truth"
    )
    query, table = track_trial_accuracy(
        _read_table_stream(spark, data_dir, "trial_predictions", files_per_batch),
        labels_df,
        job_dir,
    )
    query.awaitTermination()
    return table.read(spark).filter("row_count > 0")
