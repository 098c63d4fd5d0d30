"""Exploratory data analysis jobs that compute statistics for summary tables and charts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratemill.cluster import run_concurrently
from ratemill.functions.sql import double
from ratemill.operators import moments, profile
from ratemill.operators.ordering import head
from ratemill.operators.pca import fit_pca
from ratemill.operators.relational import drop_incomplete, melt, select_positions
from ratemill.operators.scale import fit_scaler, log_transform, sqrt_transform
from ratemill.plans import records
from ratemill.plans.records import (
    CATEGORICAL,
    FEATURES,
    NUMERIC,
    SKEWED,
    read_table,
    union_train_test,
)

__all__ = [
    "exploration_profile",
    "approx_feature_profile",
    "table_preview",
    "rate_shares",
    "class_crosstab",
    "complete_record_retention",
    "feature_histograms",
    "iqr_outlier_rates",
    "extreme_values",
    "box_stats",
    "correlation_matrix",
    "skew_transforms",
    "pca_project",
]


def _read_encoded_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.encode(read_table(spark, data_dir, "train_raw"))


def exploration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw tables: data type, null count, distinct count and summary statistics."""
    raw_dfs = records.read_raw_tables(spark, data_dir)
    profile_tasks = (
        partial(profile.table_profile, df, df.columns[1:]) for df in raw_dfs
    )
    return union_train_test(*run_concurrently(spark, *profile_tasks)).drop(
        "value_count"
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric features using sketches in a single scan, for tables too large to profile exactly."""
    profile_df = profile.sketch_profile(
        read_table(spark, data_dir, "train_raw"), NUMERIC
    )
    return profile_df.withColumnRenamed("column_name", "feature")


def table_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the ids and features of the first records of both prepared tables, ordered by id."""
    dfs = (
        select_positions(df, 0, len(FEATURES) + 1)
        for df in records.read_prepared_tables(spark, data_dir)
    )
    return union_train_test(*(head(df, ["id"], rows) for df in dfs))


def rate_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled records per rating to measure class imbalance."""
    return profile.value_counts(read_table(spark, data_dir, "train_raw"), "rate")


def complete_record_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of each raw table would remain if incomplete records were dropped instead of imputed."""
    raw_dfs = records.read_raw_tables(spark, data_dir)
    return union_train_test(
        *(profile.retention_report(df, drop_incomplete(df, FEATURES)) for df in raw_dfs)
    )


def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical feature against the rating, including marginal counts."""
    return profile.class_crosstab(
        read_table(spark, data_dir, "train_raw"), CATEGORICAL, "rate"
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each feature."""
    return profile.histograms(
        _read_encoded_training_table(spark, data_dir), FEATURES, bins=50
    )


def iqr_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IQR outlier counts and rates among complete records, for each feature that has outliers."""
    return profile.outlier_rates(
        _read_encoded_training_table(spark, data_dir), FEATURES
    )


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extreme outliers in complete records: values more than 3 * IQR below Q1 or above Q3."""
    return profile.values_beyond_fences(
        _read_encoded_training_table(spark, data_dir), ["id"], FEATURES, reach=3
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each feature: quartiles, whiskers and outlier counts."""
    return profile.box_stats(_read_encoded_training_table(spark, data_dir), FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature correlation matrix using pairwise-complete records."""
    return moments.correlation_matrix(
        _read_encoded_training_table(spark, data_dir), FEATURES
    )


def skew_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewed features with their square-root and log transforms, to compare the distributions."""
    long_df = melt(
        union_train_test(*records.read_raw_tables(spark, data_dir), SKEWED),
        ["dataset", "id"],
        SKEWED,
        "raw_value",
    )
    values_df = long_df.selectExpr(
        "*", "raw_value AS sqrt_value", "raw_value AS log_value"
    )
    return log_transform(sqrt_transform(values_df, ["sqrt_value"]), ["log_value"])


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the complete, min-max scaled records onto two principal components, to show clusters and outliers."""
    complete_df = drop_incomplete(
        _read_encoded_training_table(spark, data_dir), FEATURES
    )
    scaled_df = fit_scaler(complete_df, FEATURES, "minmax").transform(complete_df)
    pca = fit_pca(scaled_df, FEATURES, 2)
    variance_exprs = (
        f"{double(share)} AS variance_share{i}"
        for i, share in enumerate(pca.variance_shares, start=1)
    )
    return pca.transform(scaled_df).selectExpr(
        "id", "rate", *pca.names, *variance_exprs
    )
