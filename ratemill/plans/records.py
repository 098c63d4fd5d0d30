"""Schemas of the rated-record tables, and the read, preprocessing and write helpers shared by most jobs."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratemill.cluster import run_concurrently, materialize
from ratemill.operators.encode import indicator_encode, ordinal_encode
from ratemill.operators.isolation import flag_anomalies
from ratemill.operators.relational import nan_to_null, union_all, union_tagged
from ratemill.operators.scale import fit_scaler, sqrt_transform
from ratemill.roles import Roles
from ratemill.session import apply_query_settings
from ratemill.sources.sinks import Outputs
from ratemill.tuning.recipe import Stage

FEATURES = tuple(f"x{number}" for number in range(1, 40))
ROLES = Roles(FEATURES, label="rate", id="id", scope=("dataset",))

# The class labels, the levels of the two ordinal features in ascending order, and x30's most frequent category.
RATES = ("A", "B", "C", "D")
LEVELS = {"x24": ("VLOW", "LOW", "MED", "HIGH", "VHIGH"), "x25": ("NO", "YES")}
DOMINANT_CODE = "VTKGN"

CATEGORICAL = ("x24", "x25", "x30")
NUMERIC = tuple(name for name in FEATURES if name not in CATEGORICAL)
INTEGER_FEATURES = ("x1", "x2", "x3", "x5", "x7")
SKEWED = ("x1", "x2", "x3", "x4", "x5", "x7", "x10", "x11")

# Partial rebalancing oversamples the minority class and undersamples the majority class to these fractions of the rows.
OVERSAMPLE_TARGET = ("A", Fraction(110, 633))
UNDERSAMPLE_TARGET = ("B", Fraction(200, 633))
OVERSAMPLE_NEIGHBORS = 9

_DOUBLES = {"id": "bigint"} | dict.fromkeys(FEATURES, "double")
RAW_TYPES = (
    _DOUBLES
    | dict.fromkeys(INTEGER_FEATURES, "bigint")
    | dict.fromkeys(CATEGORICAL, "string")
)
PREPARED_TYPES = _DOUBLES | dict.fromkeys(CATEGORICAL, "int")
_RAW, _PREPARED = (
    ", ".join(map(" ".join, types.items())) for types in (RAW_TYPES, PREPARED_TYPES)
)

SCHEMAS = {
    "train_raw": f"{_RAW}, rate string",
    "test_raw": _RAW,
    "train_prepared": f"{_PREPARED}, rate string",
    "test_prepared": _PREPARED,
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "trial_log": "trial_id bigint, study_name string, trial_number bigint, model_family string, trial_state string, "
    "logged_at timestamp, params string, error_text string",
    "trial_predictions": "trial_id bigint, id bigint, split_name string, predicted string, scored_at timestamp",
    "member_votes": "ensemble_id bigint, member_no bigint, id bigint, vote string, in_bag boolean, "
    "member_weight double",
    "score_logs": "log_name string, log_text string",
    "leaderboard_scores": "series_name string, submission_no bigint, public_score double, private_score double",
    "param_files": "file_name string, param_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` with its declared schema."""
    apply_query_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def encode(raw_df: DataFrame) -> DataFrame:
    """Encode every feature of a raw table as numeric. An unknown level of x24 or x25 fails the job."""
    return indicator_encode(
        ordinal_encode(nan_to_null(raw_df), LEVELS), "x30", DOMINANT_CODE
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw training and test tables."""
    return read_table(spark, data_dir, "train_raw"), read_table(
        spark, data_dir, "test_raw"
    )


def read_encoded_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw tables and encode their features as numeric, without imputing missing values."""
    train_df, test_df = read_raw_tables(spark, data_dir)
    return encode(train_df), encode(test_df)


def read_prepared_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training and test tables that are already encoded, imputed and approximately standardised."""
    return read_table(spark, data_dir, "train_prepared"), read_table(
        spark, data_dir, "test_prepared"
    )


def union_train_test(
    train_df: DataFrame, test_df: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Union both tables, tagging each row's source in ``dataset``. Test rows have no label and are never held out."""
    if cols is not None:
        train_df, test_df = (df.selectExpr("id", *cols) for df in (train_df, test_df))
    if "held_out" in train_df.columns:
        test_df = test_df.selectExpr("*", "false AS held_out")
    return union_tagged({"train": train_df, "test": test_df}, "dataset")


def _training_condition(df: DataFrame) -> str:
    return (
        "(dataset = 'train' AND NOT held_out)"
        if "held_out" in df.columns
        else "(dataset = 'train')"
    )


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training rows of a train/test union, excluding held-out rows."""
    return df.filter(_training_condition(df))


def with_split(df: DataFrame) -> DataFrame:
    """Add a ``split`` column: ``train``, ``validation`` for held-out rows or, in a train/test union, ``test``."""
    default_split_expr = "dataset" if "dataset" in df.columns else "'train'"
    return df.selectExpr(
        "*", f"IF(held_out, 'validation', {default_split_expr}) AS split"
    )


def write_tables(
    outputs: Outputs,
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    as_csv: bool = True,
) -> None:
    """Write a train/test union as separate ``train`` and ``test`` outputs."""
    write = outputs.csv if as_csv else outputs.parquet
    run_concurrently(
        df.sparkSession,
        partial(
            write,
            "train",
            df.filter("dataset = 'train'").selectExpr("id", *features, "rate"),
        ),
        partial(
            write, "test", df.filter("dataset = 'test'").selectExpr("id", *features)
        ),
    )


def fill_from_inliers(df: DataFrame, fit_imputer: Stage, seed: int) -> DataFrame:
    """Square-root transform the skewed features, impute missing values from training inliers, and standardise.

    No rows are dropped. ``is_outlier`` marks rows flagged by an isolation forest and excluded when fitting the imputer.
    """
    sqrt_df = sqrt_transform(df, SKEWED)
    non_training_df = sqrt_df.filter(f"NOT {_training_condition(df)}").selectExpr(
        "*", "false AS is_outlier"
    )
    flagged_df = flag_anomalies(filter_training_rows(sqrt_df), ROLES, seed=seed)
    imputer = fit_imputer(flagged_df.filter("NOT is_outlier"), ROLES)
    imputed_df = materialize(
        imputer.transform(union_all([flagged_df, non_training_df]))
    )
    return fit_scaler(filter_training_rows(imputed_df), FEATURES, "standard").transform(
        imputed_df
    )
