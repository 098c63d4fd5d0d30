"""Feature scaling and normalization. Missing values are ignored when fitting and preserved when transforming."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ratemill.functions.arrays import apply_matrix_udf, expand_array_column
from ratemill.functions.sql import double, observed, total, with_expressions
from ratemill.operators.fitted import ColumnExprTransformer, FittedTransformer
from ratemill.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    evenly_spaced_probabilities,
    quantiles,
)
from ratemill.operators.statistics import key_by_column_name, cells, summaries


def sqrt_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Apply a square root transform. Negative values become NULL."""
    return with_expressions(
        df,
        {
            name: f"IF({observed(name)} >= 0, sqrt({observed(name)}), NULL)"
            for name in cols
        },
    )


def log_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Apply a natural log transform. Zero and negative values become NULL."""
    return with_expressions(df, {name: f"ln({observed(name)})" for name in cols})


def l2_normalize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Divide each row by its Euclidean norm. A row of zeros is unchanged."""
    values = [observed(name) for name in cols]
    # Divide by the maximum absolute value first to avoid overflow or underflow when squaring.
    max_abs = (
        f"nullif(greatest(0D, {', '.join(f'abs({value})' for value in values)}), 0D)"
    )
    sum_squares = total(f"coalesce(pow({value} / _peak, 2), 0D)" for value in values)
    norms_df = df.selectExpr("*", f"{max_abs} AS _peak").selectExpr(
        "*", f"coalesce(_peak * sqrt({sum_squares}), 1D) AS _norm"
    )
    return with_expressions(
        norms_df, {name: f"{observed(name)} / _norm" for name in cols}
    ).drop("_peak", "_norm")


def centres_and_spreads(
    values: DataFrame, by: Sequence[str], method: str
) -> dict[tuple, tuple[float, float]]:
    """Compute the ``(center, scale)`` parameters for each group. A zero scale is replaced with 1."""
    if method == "minmax":
        params = {
            group: (stats.low, stats.high - stats.low)
            for group, stats in summaries(values, by).items()
        }
    elif method == "standard":
        params = {
            group: (stats.mean, math.sqrt(stats.variance))
            for group, stats in summaries(values, by).items()
        }
    elif method == "robust":
        params = {
            group: (median, q3 - q1)
            for group, (q1, median, q3) in quantiles(values, by, QUARTILES).items()
        }
    else:
        raise ValueError(f"unknown scaling method {method!r}")
    return {group: (center, scale or 1.0) for group, (center, scale) in params.items()}


def fit_scaler(
    train: DataFrame, cols: Sequence[str], method: str
) -> ColumnExprTransformer:
    """Fit a scaler that applies ``(x - center) / scale`` per column. Results are not clipped.

    ``minmax`` uses the minimum and range, ``standard`` the mean and population standard deviation, and
    ``robust`` the median and interquartile range. A column without training values becomes NULL.
    """
    params_by_col = key_by_column_name(
        cols, centres_and_spreads(cells(train, cols), ["feature"], method)
    )
    return ColumnExprTransformer(
        {
            name: (
                f"({observed(name)} - {double(params[0])}) / {double(params[1])}"
                if params
                else double(None)
            )
            for name, params in params_by_col.items()
        }
    )


def _levels(values: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Interpolate each value's quantile level from the sorted ``landmarks``, from 0 at the first to 1 at the last."""
    levels = np.select(
        [values <= landmarks[0], values >= landmarks[-1]], [0.0, 1.0], np.nan
    )
    interior_mask = (values > landmarks[0]) & (values < landmarks[-1])
    interior_values = values[interior_mask]
    last_idx = np.searchsorted(landmarks, interior_values, side="right") - 1
    first_idx = np.searchsorted(landmarks, landmarks)[last_idx]
    weight = (interior_values - landmarks[last_idx]) / (
        landmarks[last_idx + 1] - landmarks[last_idx]
    )
    levels[interior_mask] = np.where(
        interior_values == landmarks[last_idx],
        (first_idx + last_idx) / 2,
        last_idx + weight,
    ) / (len(landmarks) - 1)
    return levels


def _quantile_level_matrix(
    landmarks: list[np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            _levels(values, col_landmarks)
            for values, col_landmarks in zip(np.ascontiguousarray(matrix.T), landmarks)
        ]
    )


@dataclass(eq=False)
class QuantileMap(FittedTransformer):
    """Quantile transformer that maps columns to [0, 1]. Uses NumPy per batch, as Spark has no ``searchsorted``."""

    landmarks: dict[str, list[float] | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = list(self.landmarks)
        landmark_arrays = [
            np.array(col_landmarks or [np.nan])
            for col_landmarks in self.landmarks.values()
        ]
        levels = apply_matrix_udf(
            dataset,
            cols,
            partial(_quantile_level_matrix, landmark_arrays),
            "array<double>",
        )
        return expand_array_column(
            dataset.withColumn("_levels", levels), cols, "_levels"
        )


def fit_quantile_map(
    train: DataFrame,
    cols: Sequence[str],
    landmarks: int = 600,
    relative_error: float | None = None,
) -> QuantileMap:
    """Fit a transform to the uniform distribution, using evenly spaced training quantiles as landmarks.

    Values between two landmarks are interpolated. A value equal to several tied landmarks gets their mean level.
    """
    probabilities = evenly_spaced_probabilities(
        max(min(landmarks, train.count()) - 1, 0)
    )
    return QuantileMap(column_quantiles(train, cols, probabilities, relative_error))
