"""Softmax and one-vs-rest logistic regression with optional L2 or elastic-net regularization.

Models are trained with Newton's method. Each scan aggregates the loss, gradient and Hessian, and training
converges in about eight scans, where a first-order method needs hundreds. The Hessian has
(classes x features)^2 entries, so this suits tables of up to a few hundred features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ratemill.convergence import warn_if_not_converged
from ratemill.functions.sql import dot_product, double, with_expressions
from ratemill.models.classifier import Classifier, with_probabilities
from ratemill.models.training import FitSpec, Learner, TrainingRows, class_weights
from ratemill.operators.blocks import Block, add
from ratemill.operators.points import to_points
from ratemill.roles import Roles

MAX_SCANS = 60
# Training stops at the first step whose predicted decrease in mean loss is below this threshold.
TOLERANCE = 1e-7
# Maximum number of models with similar regularization strength that share a Hessian.
MAX_MODELS_PER_GROUP = 64
# ADMM stops when its squared residual is at most this fraction of the squared norm of the full step.
ADMM_TOLERANCE = 1e-4
MAX_ADMM_STEPS = 400
# Rows are processed in chunks of about this many feature and logit values so they fit in the CPU cache.
CACHED_VALUES = 1 << 16


@dataclass(frozen=True)
class Logistic:
    """Logistic regression hyperparameters.

    The objective is ``c * loss + l1_ratio * |w| + (1 - l1_ratio) / 2 * w^2``, or the loss alone if ``c`` is None.
    Intercepts are not regularized, and features are not standardized before the penalty is applied.
    """

    c: float | None = 1.0
    l1_ratio: float = 0.0
    one_vs_rest: bool = False
    intercept: bool = True
    balanced: bool = False


@dataclass(frozen=True)
class LogisticRule:
    """Decision rule with one ``weights`` row and intercept per class. Classes unseen in training get intercept -inf."""

    weights: np.ndarray
    intercepts: np.ndarray
    one_vs_rest: bool

    def choose(self, rows: np.ndarray) -> np.ndarray:
        return (rows @ self.weights.T + self.intercepts).argmax(axis=1)

    def annotate(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        logit_cols = [f"_logit{i}" for i in range(len(self.intercepts))]
        exprs = (
            f"{dot_product(features, row)} + {double(bias)}"
            for row, bias in zip(self.weights, self.intercepts)
        )
        logits_df = with_expressions(df, dict(zip(logit_cols, exprs)))
        log_sigmoids = [
            f"least({name}, 0D) - log1p(exp(-abs({name})))" for name in logit_cols
        ]
        return with_probabilities(
            logits_df, log_sigmoids if self.one_vs_rest else logit_cols
        ).drop(*logit_cols)


class Loss(NamedTuple):
    """Weighted log loss over the given feature ``columns``, excluding rows in the held-out ``fold``.

    The coefficient matrix has one row per class with a nonzero weight. Its last column is the intercept.
    """

    columns: np.ndarray
    class_weights: np.ndarray
    fold: int | None
    one_vs_rest: bool
    intercept: bool
    total_weight: float

    @classmethod
    def of(cls, rows: TrainingRows, spec: FitSpec[Logistic]) -> "Loss":
        class_counts = rows.class_sizes(spec.variant, spec.fold)
        settings = spec.settings
        if not class_counts.any():
            raise ValueError(f"no rows are left to train on outside fold {spec.fold}")
        weights = class_weights(class_counts, settings.balanced)
        columns = np.arange(rows.widths[spec.variant])
        return cls(
            columns,
            weights,
            spec.fold,
            settings.one_vs_rest,
            settings.intercept,
            float(class_counts.sum()),
        )

    @property
    def shape(self) -> tuple[int, int]:
        return np.count_nonzero(self.class_weights), len(self.columns) + 1

    def rule(self, coefficients: np.ndarray, width: int) -> LogisticRule:
        classes = np.flatnonzero(self.class_weights)
        weights = np.zeros((len(self.class_weights), width))
        intercepts = np.full(len(self.class_weights), -np.inf)
        weights[np.ix_(classes, self.columns)], intercepts[classes] = (
            coefficients[:, :-1],
            coefficients[:, -1],
        )
        return LogisticRule(weights, intercepts, self.one_vs_rest)

    def measure(self, coefs: np.ndarray, block: Block) -> tuple:
        """Compute each model's loss and gradient on a block, and the distinct submatrices of their mean Hessian."""
        train_idx = np.flatnonzero(block.fold_no != self.fold)
        n_values = len(train_idx) * (len(coefs) * self.shape[0] + self.shape[1])
        chunks = np.array_split(train_idx, n_values // CACHED_VALUES + 1)
        return reduce(
            add,
            (
                self._measure_rows(coefs, block.vector[idx], block.label[idx])
                for idx in chunks
            ),
        )

    def _measure_rows(
        self, coefs: np.ndarray, vectors: np.ndarray, labels: np.ndarray
    ) -> tuple:
        n_classes, width = self.shape
        design = np.full((width, len(vectors)), float(self.intercept))
        design[:-1] = vectors.T[self.columns]
        weights = self.class_weights[labels]
        targets = (labels == np.flatnonzero(self.class_weights)[:, None]).astype(float)
        logits = (coefs.reshape(-1, width) @ design).reshape(
            len(coefs), n_classes, design.shape[1]
        )
        if self.one_vs_rest:
            normalizers = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
            probs = np.exp(logits - normalizers)
            curvatures = (probs * (1 - probs)).mean(axis=0)
        else:
            logits -= logits.max(axis=1, keepdims=True)
            probs = np.exp(logits)
            sum_exp = probs.sum(axis=1, keepdims=True)
            probs /= sum_exp
            normalizers = np.log(sum_exp)
            mean_probs = probs.mean(axis=0)
            curvatures = [
                mean_probs[a] * mean_probs[b]
                for a, b in combinations(range(n_classes), 2)
            ]
        losses = (
            normalizers.sum(axis=1) @ weights
            - logits.reshape(len(coefs), -1) @ (targets * weights).ravel()
        )
        gradients = (probs - targets).reshape(len(coefs) * n_classes, -1) @ (
            design * weights
        ).T
        scaled_designs = (
            design * np.sqrt(curvature * weights) for curvature in curvatures
        )
        return (
            losses,
            gradients.reshape(coefs.shape),
            np.array([scaled @ scaled.T for scaled in scaled_designs]),
        )

    def hessian(self, submatrices: np.ndarray) -> np.ndarray:
        """Assemble the Hessian, adding a small ridge term for directions in which the loss is flat."""
        n_classes, width = self.shape
        matrix = np.zeros((n_classes, width, n_classes, width))
        if self.one_vs_rest:
            matrix[np.arange(n_classes), :, np.arange(n_classes)] = submatrices
        else:
            for (a, b), submatrix in zip(
                combinations(range(n_classes), 2), submatrices
            ):
                matrix[a, :, a] += submatrix
                matrix[b, :, b] += submatrix
                matrix[a, :, b] = matrix[b, :, a] = -submatrix
        matrix = matrix.reshape(n_classes * width, -1)
        return matrix + np.diag(1e-10 * np.diag(matrix) + 1e-14 * self.total_weight)


def _solve_elastic_net(
    hessian: np.ndarray,
    gradients: np.ndarray,
    coefs: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
):
    """Minimize each model's quadratic loss plus elastic-net penalty using ADMM with a shared matrix inverse."""
    rho = 0.05 * np.diag(hessian)
    inverse = np.linalg.inv(hessian + np.diag(rho))
    linear_term = coefs @ hessian - gradients
    z = coefs
    dual = -gradients / rho
    for _ in range(MAX_ADMM_STEPS):
        x = (linear_term + rho * (z - dual)) @ inverse
        prox_input, z_prev = 1.6 * x - 0.6 * z + dual, z
        z = (
            np.sign(prox_input)
            * np.maximum(np.abs(prox_input) * rho - l1, 0)
            / (rho + l2)
        )
        dual = prox_input - z
        squared_residual = (np.square(x - z) + np.square(z - z_prev)) @ rho
        if (squared_residual <= ADMM_TOLERANCE * (np.square(z - coefs) @ rho)).all():
            break
    return z


def compute_penalties(
    loss: Loss, family: Sequence[Logistic]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's per-coefficient L1 and L2 strengths, relative to the summed loss."""
    penalty_mask = np.ones(loss.shape)
    penalty_mask[:, -1] = 0
    strengths = np.array(
        [
            [cfg.l1_ratio / cfg.c, (1 - cfg.l1_ratio) / cfg.c] if cfg.c else [0, 0]
            for cfg in family
        ]
    )
    return np.outer(strengths[:, 0], penalty_mask), np.outer(
        strengths[:, 1], penalty_mask
    )


def newton(
    loss: Loss,
    family: Sequence[Logistic],
    start: np.ndarray | None = None,
    tolerance: float = TOLERANCE,
    max_scans: int = MAX_SCANS,
) -> Learner[tuple[np.ndarray, np.ndarray]]:
    """Fit models that share a loss using Newton's method. Return their coefficients and the loss's last Hessian."""
    l1, l2 = compute_penalties(loss, family)
    coefs = np.zeros_like(l1) if start is None else start.reshape(l1.shape).copy()
    steps = np.zeros_like(coefs)
    objectives = np.full(len(coefs), np.inf)
    active = np.arange(len(coefs))
    for _ in range(max_scans):
        candidates = coefs[active] + steps[active]
        losses, gradients, submatrices = yield partial(loss.measure, candidates)
        new_objectives = losses + (
            l1[active] * np.abs(candidates) + l2[active] * np.square(candidates) / 2
        ).sum(axis=1)
        improved = new_objectives <= objectives[active]
        steps[active[~improved]] /= 4
        accepted = active[improved]
        gradients = gradients[improved]
        coefs[accepted], objectives[accepted] = (
            candidates[improved],
            new_objectives[improved],
        )

        hessian = loss.hessian(submatrices)
        has_l1 = l1[accepted].any(axis=1)
        for idx, gradient in zip(accepted[~has_l1], gradients[~has_l1]):
            steps[idx] = -np.linalg.solve(
                hessian + np.diag(l2[idx]), gradient + l2[idx] * coefs[idx]
            )
        if has_l1.any():
            idx = accepted[has_l1]
            steps[idx] = (
                _solve_elastic_net(
                    hessian, gradients[has_l1], coefs[idx], l1[idx], l2[idx]
                )
                - coefs[idx]
            )

        l1_decrease = l1[accepted] * (
            np.abs(coefs[accepted]) - np.abs(coefs[accepted] + steps[accepted])
        )
        predicted_decrease = (
            l1_decrease - (gradients + l2[accepted] * coefs[accepted]) * steps[accepted]
        ).sum(axis=1)
        converged = accepted[predicted_decrease <= tolerance * loss.total_weight]
        coefs[converged] += steps[converged]
        active = np.setdiff1d(active, converged)
        if not len(active):
            break
    warn_if_not_converged(len(active), "logistic models", max_scans)
    return coefs.reshape(len(coefs), *loss.shape), hessian


def train_logistic(
    rows: TrainingRows,
    specs: Sequence[FitSpec[Logistic]],
    tolerance: float = TOLERANCE,
    max_scans: int = MAX_SCANS,
) -> list[LogisticRule]:
    """Train a model for each spec using shared scans. Duplicate specs are trained only once."""
    specs_by_key: dict[tuple, list] = {}
    for spec in dict.fromkeys(specs):
        settings = spec.settings
        c_bucket = settings.c and math.floor(math.log(settings.c, 4))
        group_key = (
            spec.variant,
            spec.fold,
            settings.one_vs_rest,
            settings.intercept,
            settings.balanced,
            c_bucket,
        )
        specs_by_key.setdefault(group_key, []).append(spec)
    batches = [
        (Loss.of(rows, batch[0]), batch)
        for group in specs_by_key.values()
        for batch in batched(group, MAX_MODELS_PER_GROUP)
    ]
    solver = partial(newton, tolerance=tolerance, max_scans=max_scans)
    results = rows.run(
        [
            (batch[0].variant, solver(loss, [spec.settings for spec in batch]))
            for loss, batch in batches
        ]
    )
    rules = {
        spec: loss.rule(coefficients, rows.widths[spec.variant])
        for (loss, batch), (batch_coefs, _) in zip(batches, results)
        for spec, coefficients in zip(batch, batch_coefs)
    }
    return [rules[spec] for spec in specs]


def fit_logistic(
    train: DataFrame,
    roles: Roles,
    settings: Logistic = Logistic(),
    max_scans: int = MAX_SCANS,
) -> Classifier:
    """Fit a logistic classifier that adds ``predicted`` and ``probabilities`` (in label order) columns."""
    with TrainingRows(to_points(train, roles)) as rows:
        (rule,) = train_logistic(rows, [FitSpec(settings)], TOLERANCE / 100, max_scans)
    return Classifier(roles.features, rows.labels, rule)
