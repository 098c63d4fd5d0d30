"""Tests for logistic regression models against optimality conditions and reference solvers."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from ratemill.models.logistic import Logistic, Loss, fit_logistic, train_logistic
from ratemill.models.training import FitSpec, TrainingRows
from ratemill.operators.blocks import Block
from ratemill.operators.points import to_points
from tests.support import make_blobs, to_sorted_pandas, make_labelled_df

ROWS, LABELS = make_blobs((40, 160, 100), width=5, spread=0.8)
CLASSES = np.array(list("ABC"))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_batched_logistic_fits_satisfy_optimality_conditions(spark):
    rows = np.column_stack([ROWS * [1, 30, 0.05, 1, 1], np.zeros(len(ROWS))])
    points = to_points(*make_labelled_df(spark, rows, LABELS)).selectExpr(
        "*", "int(id % 3) AS fold_no"
    )
    configs = [
        Logistic(),
        Logistic(c=1.9),
        Logistic(c=None),
        Logistic(c=0.05, l1_ratio=0.5, balanced=True),
        Logistic(c=0.05, l1_ratio=1.0, one_vs_rest=True),
        Logistic(one_vs_rest=True, intercept=False),
    ]
    fit_specs = [FitSpec(config, fold=fold) for config in configs for fold in (None, 1)]
    with TrainingRows(points, rows_per_task=80) as table:
        models = train_logistic(table, fit_specs, tolerance=1e-12)
    for (config, _, fold), model in zip(fit_specs, models):
        train_mask = np.arange(len(rows)) % 3 != fold
        targets = LABELS[train_mask, None] == CLASSES
        logits = rows[train_mask] @ model.weights.T + model.intercepts
        sample_weight = (
            targets @ (len(targets) / 3 / targets.sum(axis=0))
            if config.balanced
            else np.ones(len(targets))
        )
        residuals = (
            (1 / (1 + np.exp(-logits)) if config.one_vs_rest else softmax(logits))
            - targets
        ) * sample_weight[:, None]
        l1, l2 = (
            (config.l1_ratio / config.c, (1 - config.l1_ratio) / config.c)
            if config.c
            else (0, 0)
        )
        gradient = residuals.T @ rows[train_mask] + l2 * model.weights
        neg_l1_subgradient = np.where(
            model.weights, -l1 * np.sign(model.weights), gradient.clip(-l1, l1)
        )
        np.testing.assert_allclose(gradient, neg_l1_subgradient, atol=2e-3)
        np.testing.assert_allclose(
            residuals.sum(axis=0) if config.intercept else model.intercepts,
            0,
            atol=1e-4,
        )


@pytest.mark.parametrize("one_vs_rest", [False, True])
def test_probabilities_sum_to_one_for_extreme_outliers(spark, one_vs_rest):
    model = fit_logistic(
        *make_labelled_df(spark, ROWS, LABELS), Logistic(one_vs_rest=one_vs_rest)
    )
    predictions = to_sorted_pandas(
        model.transform(
            make_labelled_df(spark, np.vstack([ROWS[:5], ROWS[:2] * 1e6]))[0]
        )
    )
    logits = ROWS[:5] @ model.rule.weights.T + model.rule.intercepts
    probs = np.stack(predictions.probabilities)
    np.testing.assert_allclose(
        probs[:5], softmax(-np.log1p(np.exp(-logits)) if one_vs_rest else logits)
    )
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert predictions.predicted.tolist() == CLASSES[probs.argmax(axis=1)].tolist()


def test_elastic_net_matches_mllib(spark):
    df, roles = make_labelled_df(spark, ROWS, LABELS)
    assembled_df = VectorAssembler(
        inputCols=list(roles.features), outputCol="features"
    ).transform(df)
    estimator = LogisticRegression(
        regParam=1 / (0.1 * len(ROWS)),
        elasticNetParam=0.5,
        standardization=False,
        tol=1e-9,
    )
    expected = estimator.fit(
        assembled_df.selectExpr("features", "ascii(label) - ascii('A') AS label")
    ).coefficientMatrix
    np.testing.assert_allclose(
        fit_logistic(df, roles, Logistic(0.1, 0.5)).rule.weights,
        expected.toArray(),
        atol=1e-3,
    )


def test_training_handles_separable_data_and_missing_classes(spark):
    points = to_points(*make_labelled_df(spark, [0, 1, 5, 6, 9], "BBCCA")).selectExpr(
        "*", "int(label = 'A') AS fold_no"
    )
    with TrainingRows(points) as table:
        model_without_a, model_only_a = train_logistic(
            table, [FitSpec(Logistic(c=None), fold=1), FitSpec(Logistic(), fold=0)]
        )
    assert model_without_a.choose(np.array([[0.0], [9.0]])).tolist() == [1, 2]
    assert model_only_a.choose(np.array([[0.0]])).tolist() == [0]


def test_training_rejects_missing_values(spark):
    with pytest.raises(ValueError, match="all features"):
        fit_logistic(*make_labelled_df(spark, [0, np.nan], "AB"))


def fit_reference_softmax(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit softmax coefficients by gradient descent with an L2 penalty of 1. The last row is the intercept."""
    design = np.column_stack([rows, np.ones(len(rows))])
    weights = np.zeros((rows.shape[1] + 1, 3))
    for _ in range(2500):
        gradient = design.T @ (softmax(design @ weights) - (labels[:, None] == CLASSES))
        weights -= (gradient + np.vstack([weights[:-1], np.zeros(3)])) / len(rows) / 2
    return weights


def test_batched_logistic_loss_does_not_materialise_all_logits():
    rng = np.random.default_rng(21)
    rows = rng.normal(size=(8_000, 5))
    labels = rng.integers(0, 3, 8_000)
    weights = rng.normal(size=(64, 18))
    block = Block(vector=rows, label=labels, fold_no=np.arange(8_000) % 5)
    tracemalloc.start()
    losses, gradients, _ = Loss(
        np.arange(5), np.ones(3), 2, False, True, 6_400
    ).measure(weights, block)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    design = np.c_[rows, np.ones(8_000)][block.fold_no != 2]
    targets = np.c_[:3] == labels[block.fold_no != 2]
    probs = np.exp(weights.reshape(64, 3, 6) @ design.T)
    probs /= probs.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(losses, -np.log(probs[:, targets]).sum(axis=1))
    np.testing.assert_allclose(
        gradients, ((probs - targets) @ design).reshape(64, 18), atol=1e-8
    )
    assert peak_bytes < probs.nbytes / 4
