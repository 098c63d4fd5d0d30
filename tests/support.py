"""Small synthetic datasets and brute-force reference implementations for tests."""

import json
from collections.abc import Callable
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from ratemill import Roles
from ratemill.functions.arrays import create_local_df


class Job:
    """A job for the ``run`` fixture. Uses the small edge-case tables, or the medium tables if ``medium`` is set."""

    def __init__(self, function: Callable, medium: bool = False, **options):
        self.function = function
        self.medium = medium
        self.options = options
        self.__name__ = function.__name__


def parametrize_jobs(*functions: Callable, **settings):
    """Parametrize a test over the given job functions."""
    return pytest.mark.parametrize(
        "job", [Job(function, **settings) for function in functions]
    )


def make_labelled_df(spark, rows, labels=None, ids=None) -> tuple[DataFrame, Roles]:
    """Return a DataFrame with ``id``, ``label`` and features ``f0``, ``f1``, ..., along with its column roles."""
    rows = np.array(rows, float).reshape(len(rows), -1)
    roles = Roles(tuple(f"f{i}" for i in range(rows.shape[1])))
    schema = "id bigint, label string, " + ", ".join(
        f"{name} double" for name in roles.features
    )
    labels = "A" * len(rows) if labels is None else map(str, labels)
    columns = (range(len(rows)) if ids is None else ids, labels, *rows.T)
    return create_local_df(spark, zip(*columns), schema), roles


def make_blobs(
    sizes=(15, 60, 35), width=4, spread=1.5, seed=0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate shuffled features and labels for overlapping Gaussian classes A, B, C, ..."""
    rng = np.random.default_rng(seed)
    class_ids = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    features = (
        rng.normal(size=(len(class_ids), width))
        + spread * rng.normal(size=(len(sizes), width))[class_ids]
    )
    return features, np.array(list("ABCDEF"))[class_ids]


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or ["id"]))
        .reset_index(drop=True)
    )


def collect_matrix(df: DataFrame, cols) -> np.ndarray:
    return to_sorted_pandas(df)[list(cols)].to_numpy(float)


def read_csv_folder(folder, **options) -> pd.DataFrame:
    parts = (
        pd.read_csv(path, **options) for path in sorted(Path(folder).glob("*.csv"))
    )
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def read_report(folder) -> dict:
    return json.loads(Path(folder, "report.json").read_text())


def pairwise_distances(
    queries: np.ndarray, candidates: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    diffs = np.abs(queries[:, None] - candidates)
    if metric == "shared_euclidean":
        return np.sqrt(
            np.ma.masked_invalid(diffs**2).mean(axis=2).filled(np.inf) * diffs.shape[2]
        )
    return np.linalg.norm(
        diffs, {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}[metric], axis=2
    )


def nearest_neighbor_indices(
    distances: np.ndarray, k: int, allowed: np.ndarray | bool = True
) -> list[list[int]]:
    """Return each row's k nearest neighbors in a square distance matrix, excluding itself and disallowed pairs."""
    distances = np.where(
        allowed & ~np.eye(len(distances), dtype=bool), distances, np.inf
    )
    return [
        [i for i in np.argsort(row, kind="stable")[:k] if row[i] < np.inf]
        for row in distances
    ]


def pairwise_distances_chunked(
    queries: np.ndarray, candidates: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    return np.vstack(
        [
            pairwise_distances(chunk, candidates, metric)
            for chunk in np.array_split(queries, len(queries) // 8 + 1)
        ]
    )


def ordered_folds(one_hot_labels: np.ndarray, num_folds: int) -> np.ndarray:
    """Assign unshuffled stratified folds, given the one-hot labels of rows sorted by id."""
    return (
        (one_hot_labels.cumsum(axis=0) - 1) * num_folds // one_hot_labels.sum(axis=0)
    )[one_hot_labels]


def vote(
    distances: np.ndarray, neighbor_labels: np.ndarray, weighting: str
) -> np.ndarray:
    """Predict each row's class by k-NN vote, given its neighbors' ascending distances and one-hot labels."""
    weights = np.where(
        distances[:, :1] == 0, distances == 0, 1 / np.where(distances, distances, 1)
    )
    return (
        (neighbor_labels * (weights[..., None] if weighting == "distance" else 1))
        .sum(axis=1)
        .argmax(axis=1)
    )


def knn_grid_scores(train: pd.DataFrame) -> dict[tuple, float]:
    """Return the mean 10-fold cross-validation accuracy for each metric, odd k up to 31 and weighting."""
    train, scores = train.sort_values("id"), {}
    features = train.drop(columns=["id", "rate"]).to_numpy()
    labels = pd.get_dummies(train.rate).to_numpy()
    folds = ordered_folds(labels, 10)
    for metric in ("euclidean", "manhattan", "chebyshev"):
        distances = np.where(
            folds[:, None] == folds,
            np.inf,
            pairwise_distances_chunked(features, features, metric),
        )
        neighbors = np.argsort(distances, kind="stable")
        for k, weighting in product(range(1, 32, 2), ("uniform", "distance")):
            predictions = vote(
                np.take_along_axis(distances, neighbors[:, :k], axis=1),
                labels[neighbors[:, :k]],
                weighting,
            )
            scores[metric, k, weighting] = (
                pd.Series(predictions == labels.argmax(axis=1))
                .groupby(folds)
                .mean()
                .mean()
            )
    return scores


def outlier_factors(features: np.ndarray, k: int) -> np.ndarray:
    distances = pairwise_distances(features, features)
    neighbors = np.array(nearest_neighbor_indices(distances, k))
    neighbor_distances = np.take_along_axis(distances, neighbors, axis=1)
    density = 1 / (
        np.maximum(neighbor_distances, neighbor_distances[neighbors, -1]).mean(axis=1)
        + 1e-10
    )
    return density[neighbors].mean(axis=1) / density


def exact_svm(
    kernel: np.ndarray, y: np.ndarray, c: float = 1.0
) -> tuple[np.ndarray, float]:
    """Solve a soft-margin SVM with an interior-point method and return the signed dual coefficients and bias."""
    quadratic = kernel * np.outer(y, y)
    dual = np.full(len(y), c / 2)
    bias = 0.0
    lower_mult, upper_mult = np.ones((2, len(y)))
    while (
        barrier := 0.1 * (dual @ lower_mult + (c - dual) @ upper_mult) / (2 * len(y))
    ) > 1e-9:
        system = quadratic + np.diag(lower_mult / dual + upper_mult / (c - dual))
        residual = (
            1 - quadratic @ dual - bias * y + barrier / dual - barrier / (c - dual)
        )
        unconstrained_delta, bias_direction = np.linalg.solve(
            system, np.column_stack([residual, y])
        ).T
        bias_delta = y @ (unconstrained_delta + dual) / (y @ bias_direction)
        dual_delta = unconstrained_delta - bias_delta * bias_direction
        lower_delta = (barrier - lower_mult * dual_delta) / dual - lower_mult
        upper_delta = (barrier + upper_mult * dual_delta) / (c - dual) - upper_mult
        step_ratios = [
            -dual_delta / dual,
            dual_delta / (c - dual),
            -lower_delta / lower_mult,
            -upper_delta / upper_mult,
        ]
        step = 0.99 / np.max(step_ratios, initial=0.99)
        dual = dual + step * dual_delta
        bias = bias + step * bias_delta
        lower_mult = lower_mult + step * lower_delta
        upper_mult = upper_mult + step * upper_delta
    return dual * y, bias
