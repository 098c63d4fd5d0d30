"""Individual preprocessing steps, each fitted on the training table and applied to the training and test tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratemill.cluster import run_concurrently, materialize
from ratemill.functions.draws import DEFAULT_SEED
from ratemill.functions.sql import array_mean
from ratemill.operators import scale
from ratemill.operators.bins import fit_quantile_bins, fit_uniform_bins
from ratemill.operators.encode import fit_one_hot
from ratemill.operators.impute import STRATEGIES, NeighborImputer, fit_simple_imputer
from ratemill.operators.power import fit_power_transform
from ratemill.operators.relational import union_tagged
from ratemill.operators.statistics import column_summaries
from ratemill.plans import records
from ratemill.plans.records import FEATURES, NUMERIC, ROLES, union_train_test
from ratemill.sources.sinks import Outputs
from ratemill.tuning.recipe import feature_stage

__all__ = [
    "encode_categories",
    "one_hot_encode",
    "minmax_scale",
    "standard_scale",
    "robust_scale",
    "l2_normalize",
    "quantile_transform",
    "power_transform",
    "bin_uniform",
    "bin_quantile",
    "impute_simple",
    "impute_from_inliers",
    "approx_impute_knn",
]


def _transform_numeric_features(
    spark: SparkSession, data_dir: str, fit: Callable, *arguments: object
) -> DataFrame:
    train, test = records.read_raw_tables(spark, data_dir)
    return fit(train, NUMERIC, *arguments).transform(
        union_train_test(train, test, NUMERIC)
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the two ordinal features as ranks, and the nominal feature as an indicator of its dominant category."""
    return records.encode(union_train_test(*records.read_raw_tables(spark, data_dir)))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the nominal feature in both tables using the categories seen in training."""
    train, test = records.read_raw_tables(spark, data_dir)
    indicators_expr = f"{fit_one_hot(train, ['x30']).indicators('x30')} AS indicators"
    return union_train_test(train, test, ["x30"]).selectExpr(
        "*", indicators_expr, "NOT array_contains(indicators, 1) AS is_unseen"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric features using their training range. Test values may fall outside [0, 1]."""
    return _transform_numeric_features(spark, data_dir, scale.fit_scaler, "minmax")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features using their training mean and population standard deviation."""
    return _transform_numeric_features(spark, data_dir, scale.fit_scaler, "standard")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features using their training median and interquartile range, which are robust to outliers."""
    return _transform_numeric_features(spark, data_dir, scale.fit_scaler, "robust")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each prepared row's feature vector to unit L2 norm."""
    return scale.l2_normalize(
        union_train_test(*records.read_prepared_tables(spark, data_dir), FEATURES),
        FEATURES,
    )


def quantile_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each numeric feature to a uniform distribution using 600 training quantiles."""
    return _transform_numeric_features(spark, data_dir, scale.fit_quantile_map, 600)


def power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a fitted Yeo-Johnson transform to make each prepared feature more Gaussian, then standardise it."""
    train, test = records.read_prepared_tables(spark, data_dir)
    return fit_power_transform(train, FEATURES).transform(
        union_train_test(train, test, FEATURES)
    )


def bin_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each numeric feature into 16 equal-width bins over its training range."""
    return _transform_numeric_features(spark, data_dir, fit_uniform_bins, 16)


def bin_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each numeric feature into at most 16 equal-frequency bins fitted on its training values."""
    return _transform_numeric_features(spark, data_dir, fit_quantile_bins, 16)


def impute_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric features once per strategy: training mean, median and most frequent value."""
    tasks = (
        partial(
            _transform_numeric_features, spark, data_dir, fit_simple_imputer, strategy
        )
        for strategy in STRATEGIES
    )
    return union_tagged(
        dict(zip(STRATEGIES, run_concurrently(spark, *tasks))), "strategy"
    )


def impute_from_inliers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute missing values with medians fitted on inliers, then standardise. Outlier rows are kept in the output."""
    combined = union_train_test(*records.read_encoded_tables(spark, data_dir))
    imputed = records.fill_from_inliers(
        combined, feature_stage(fit_simple_imputer, "median"), seed
    )
    return imputed.selectExpr("dataset", "id", "is_outlier", *FEATURES)


def approx_impute_knn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float = 0.95,
) -> DataFrame:
    """Min-max scale both tables and impute each missing value from four approximate nearest training neighbours.

    Writes the imputed tables and returns one row per missing value, with its donor IDs and imputed value.
    """
    train, test = records.read_encoded_tables(spark, data_dir)
    scaled = materialize(
        scale.fit_scaler(train, FEATURES, "minmax").transform(
            union_train_test(train, test)
        )
    )
    donors = records.filter_training_rows(scaled)
    means = {
        name: summary and summary.mean
        for name, summary in column_summaries(donors, FEATURES).items()
    }
    imputer = NeighborImputer(donors, ROLES, 4, means, recall)
    missing_values = imputer.gaps(scaled)
    records.write_tables(
        Outputs(spark, "approx_impute_knn", output_dir),
        imputer.fill(scaled, missing_values),
        as_csv=False,
    )
    return missing_values.selectExpr(
        "dataset",
        "id",
        "concat('x', feature + 1) AS feature",
        "sort_array(neighbors.id) AS donor_ids",
        f"{array_mean('neighbors.value')} AS filled_value",
    )
