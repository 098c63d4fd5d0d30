"""Jobs that split the labelled records for validation and rebalance their classes for training."""

import math

from pyspark.sql import DataFrame, SparkSession

from ratemill.cluster import materialize
from ratemill.functions.draws import DEFAULT_SEED
from ratemill.operators import oversample, split, undersample
from ratemill.operators.ordering import number_rows, shuffle_rows
from ratemill.operators.relational import with_group_lookup
from ratemill.operators.statistics import class_sizes
from ratemill.plans.records import (
    UNDERSAMPLE_TARGET,
    FEATURES,
    OVERSAMPLE_TARGET,
    OVERSAMPLE_NEIGHBORS,
    ROLES,
    read_table,
)
from ratemill.sources.sinks import Outputs

__all__ = [
    "split_random",
    "split_ordered",
    "split_stratified",
    "stratified_folds",
    "repeated_folds",
    "balanced_class_weights",
    "smote",
    "smote_mixed",
    "smote_nominal",
    "adasyn",
    "undersample_majority",
    "near_miss",
    "tomek_links",
    "smote_tomek",
    "over_under_sample",
]

LINEAGE_COLUMNS = ("id", "rate", "is_synthetic", "parent_id", "neighbor_id", "gap")


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_raw").select("id", "rate")


def _read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_prepared")


def split_random(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle the labelled records and hold out the first 25%."""
    shuffled_df = shuffle_rows(_read_ratings(spark, data_dir), "id", seed)
    return shuffled_df.selectExpr(
        "*",
        f"shuffle_pos < {split.holdout_row_count(0.25, shuffled_df.count())} AS held_out",
    )


def split_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labelled records in id order and hold out the last 30%."""
    numbered_df = number_rows(_read_ratings(spark, data_dir), ["id"])
    row_count = numbered_df.count()
    return numbered_df.selectExpr(
        "*",
        f"row_no >= {row_count - split.holdout_row_count(0.3, row_count)} AS held_out",
    )


def split_stratified(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a random 30% of the labelled records, rounded down and stratified by class."""
    ratings_df = _read_ratings(spark, data_dir)
    sizes = class_sizes(ratings_df, "rate")
    holdout_size = split.holdout_row_count(0.3, sum(sizes.values()), math.floor)
    quota_df = with_group_lookup(
        ratings_df,
        ["rate"],
        list(split.allocate_class_quotas(sizes, holdout_size).items()),
        {"class_quota": "bigint"},
    )
    return split.split_stratified(quota_df, ROLES, holdout_size, seed).select(
        "id", "rate", "class_quota", "held_out"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled records to five folds that are contiguous in id order within each class."""
    return split.stratified_folds(_read_ratings(spark, data_dir), ROLES, 5)


def repeated_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled records to five stratified folds ten times, reshuffling for each repeat."""
    return split.repeated_folds(_read_ratings(spark, data_dir), ROLES, 5, 10, seed)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled record so that all classes contribute equally to training."""
    return split.balanced_class_weights(_read_ratings(spark, data_dir), "rate")


def smote(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Balance the classes with SMOTE, interpolating synthetic records between same-class neighbours."""
    balanced_df = oversample.smote(
        _read_training_table(spark, data_dir), ROLES, seed=seed, recall=recall
    )
    return balanced_df.selectExpr(*LINEAGE_COLUMNS, *FEATURES)


def smote_mixed(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Balance the classes with SMOTE-NC, so that the binary features x25 and x30 remain valid categories."""
    balanced_df = oversample.smote_mixed(
        _read_training_table(spark, data_dir),
        ROLES,
        ["x25", "x30"],
        seed=seed,
        recall=recall,
    )
    return balanced_df.selectExpr(*LINEAGE_COLUMNS, *FEATURES)


def smote_nominal(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Balance the classes with SMOTE-N (all features treated as categorical), then shuffle, as the tree jobs do."""
    balanced_df = oversample.smote_nominal(
        _read_training_table(spark, data_dir), ROLES, seed=seed, recall=recall
    )
    return shuffle_rows(materialize(balanced_df), "id", seed).selectExpr(
        *LINEAGE_COLUMNS[:4], "shuffle_pos", *FEATURES
    )


def adasyn(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Oversample the smaller classes with ADASYN, concentrating synthetic records near class boundaries."""
    balanced_df = oversample.adasyn(
        _read_training_table(spark, data_dir), ROLES, seed=seed, recall=recall
    )
    return balanced_df.selectExpr(*LINEAGE_COLUMNS, *FEATURES)


def undersample_majority(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag the records retained when the majority class is randomly undersampled to about a third of the table."""
    return undersample.undersample_random(
        _read_ratings(spark, data_dir), ROLES, dict([UNDERSAMPLE_TARGET]), seed
    )


def _write_filtered_rows(
    outputs: Outputs, flagged_df: DataFrame, diagnostic_col: str
) -> DataFrame:
    flagged_df = materialize(flagged_df)
    outputs.parquet("kept", flagged_df.filter("kept").drop(diagnostic_col, "kept"))
    return flagged_df.select("id", "rate", diagnostic_col, "kept")


def near_miss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Undersample every class to the minority class size with NearMiss-2 and write the retained records.

    Retains the records with the smallest mean distance to their farthest minority-class records.
    """
    flagged_df = undersample.near_miss(_read_training_table(spark, data_dir), ROLES)
    return _write_filtered_rows(
        Outputs(spark, "near_miss", output_dir), flagged_df, "mean_distance"
    )


def tomek_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Clean class boundaries: write the records that are in the minority class or not part of a Tomek link."""
    flagged_df = undersample.tomek_links(
        _read_training_table(spark, data_dir), ROLES, recall=recall
    )
    return _write_filtered_rows(
        Outputs(spark, "tomek_links", output_dir), flagged_df, "partner_id"
    )


def _report_resampled_rows(outputs: Outputs, resampled_df: DataFrame) -> DataFrame:
    resampled_df = materialize(
        resampled_df.selectExpr(*LINEAGE_COLUMNS, *FEATURES, "kept")
    )
    outputs.report(kept_class_counts=class_sizes(resampled_df.filter("kept"), "rate"))
    return resampled_df


def smote_tomek(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Balance the classes with SMOTE, then flag both records of every Tomek link for removal."""
    resampled_df = undersample.smote_tomek(
        _read_training_table(spark, data_dir), ROLES, seed=seed, recall=recall
    )
    return _report_resampled_rows(
        Outputs(spark, "smote_tomek", output_dir), resampled_df
    )


def over_under_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Partially rebalance by adding synthetic minority-class records and randomly undersampling the majority class."""
    train_df = _read_training_table(spark, data_dir)
    over_targets = dict([OVERSAMPLE_TARGET])
    under_targets = dict([UNDERSAMPLE_TARGET])
    resampled_df = undersample.over_under_sample(
        train_df, ROLES, over_targets, under_targets, OVERSAMPLE_NEIGHBORS, seed, recall
    )
    return _report_resampled_rows(
        Outputs(spark, "over_under_sample", output_dir), resampled_df
    )
