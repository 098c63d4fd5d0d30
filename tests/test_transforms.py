"""Tests for relational helpers, encoders, scalers, imputers and feature selection on small DataFrames."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ratemill.functions.arrays import create_local_df
from ratemill.operators import relational, scale
from ratemill.operators.encode import indicator_encode, ordinal_encode
from ratemill.operators.impute import fit_simple_imputer
from ratemill.operators.moments import correlation_matrix
from tests.support import to_sorted_pandas, make_labelled_df, collect_matrix

MISSING = np.nan


def test_select_cast_filter_and_join_helpers(spark):
    df, _ = make_labelled_df(spark, [(-2.7, 1), (2.7, MISSING), (0, 3)])
    selected_df = relational.select_columns(
        df, keep=["f1", "id", "f0"], drop=["f1"], rename={"f0": "odd `name"}
    )
    assert to_sorted_pandas(relational.cast_columns(selected_df, {"odd `name": "int"}))[
        "odd `name"
    ].tolist() == [-2, 2, 0]
    assert to_sorted_pandas(
        relational.filter_rows(df, "f0 < -1", df.f1 > 2)
    ).id.tolist() == [0, 2]
    keys_df = spark.range(1, 9)
    assert to_sorted_pandas(relational.semi_join(df, keys_df, ["id"])).id.tolist() == [
        1,
        2,
    ]
    assert to_sorted_pandas(relational.anti_join(df, keys_df, ["id"])).id.tolist() == [
        0
    ]
    joined_df = relational.align_join(
        [df.select("id", "label"), df.select("id", "f0").where("id > 0")],
        ["id"],
        "left",
    )
    assert to_sorted_pandas(joined_df).f0.isna().tolist() == [True, False, False]


def test_collect_summary_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5"):
        relational.collect_summary(spark.range(6), limit=5)


def test_indicator_encodes_null_as_zero_and_ordinal_rejects_unknown_levels(spark):
    df = create_local_df(spark, enumerate(["low", None, "LOW"]), "id int, level string")
    assert to_sorted_pandas(indicator_encode(df, "level", "LOW")).level.tolist() == [
        0,
        0,
        1,
    ]
    with pytest.raises(PySparkException, match="unknown level of level"):
        ordinal_encode(df, {"level": ["LOW", "HIGH"]}).collect()


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("minmax", [0, 1 / 9, 2 / 9, 1]),
        ("standard", [-0.848528, -0.565685, -0.282843, 1.697056]),
        ("robust", [-0.5, -1 / 6, 1 / 6, 2.5]),
    ],
)
def test_scalers_handle_offset_constant_and_all_missing_columns(
    spark, method, expected
):
    df, roles = make_labelled_df(
        spark, [(value, value + 1e9, 0.1, MISSING) for value in (1, 2, 3, 10)]
    )
    scaled = collect_matrix(
        scale.fit_scaler(df, roles.features, method).transform(df), roles.features
    )
    np.testing.assert_allclose(
        scaled.T, [expected, expected, [0] * 4, [MISSING] * 4], atol=1e-6
    )


def test_quantile_map_assigns_midpoint_rank_to_tied_quantiles(spark):
    train_df, roles = make_labelled_df(
        spark, [(value, 5, MISSING) for value in (1, 2, 2, 3)]
    )
    test_df, _ = make_labelled_df(
        spark, [(value,) * 3 for value in (0, 1.5, 2, 9, MISSING)]
    )
    ranks = collect_matrix(
        scale.fit_quantile_map(train_df, roles.features).transform(test_df),
        roles.features,
    )
    np.testing.assert_allclose(
        ranks.T, [[0, 1 / 6, 0.5, 1, MISSING], [0, 0, 0, 1, MISSING], [MISSING] * 5]
    )


def reference_yeo_johnson(values: np.ndarray) -> np.ndarray:
    """Return the standardised Yeo-Johnson transform, fitting the exponent by ternary search."""

    def power_transform(exponent: float) -> np.ndarray:
        powers = np.where(values >= 0, exponent, 2 - exponent)
        return np.sign(values) * ((1 + np.abs(values)) ** powers - 1) / powers

    def log_likelihood(exponent: float) -> float:
        return (
            exponent * np.mean(np.sign(values) * np.log1p(np.abs(values)))
            - np.log(power_transform(exponent).var()) / 2
        )

    low, high = -20.1, 20.3
    for _ in range(90):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return (power_transform(low) - power_transform(low).mean()) / power_transform(
        low
    ).std()


def test_imputer_uses_smallest_mode_and_rejects_all_missing_column(spark):
    df, roles = make_labelled_df(
        spark, [(value, MISSING) for value in (3, 3, 1, 1, MISSING)]
    )
    assert to_sorted_pandas(
        fit_simple_imputer(df, ["f0"], "most_frequent").transform(df)
    ).f0.tolist() == [3, 3, 1, 1, 1]
    with pytest.raises(ValueError, match="f1"):
        fit_simple_imputer(df, roles.features, "median")


def test_correlation_is_undefined_when_column_is_constant_on_pairwise_complete_rows(
    spark,
):
    df, roles = make_labelled_df(
        spark,
        [
            (0.1, 1e9 + 1, 2),
            (0.1, 1e9 + 2, 4),
            (0.1, 1e9 + 4, 8),
            (7, MISSING, MISSING),
        ],
    )
    corr = to_sorted_pandas(
        correlation_matrix(df, roles.features), "feature_a", "feature_b"
    ).correlation.to_numpy()
    np.testing.assert_allclose(
        corr.reshape(3, 3), [[1, MISSING, MISSING], [MISSING, 1, 1], [MISSING, 1, 1]]
    )
