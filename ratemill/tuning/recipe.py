"""Fit and validate recipes: ordered lists of stages applied to a DataFrame with named columns.

This is the general-purpose API: a stage may be any ``pyspark.ml`` stage or any function. Each fit runs as a
separate Spark job, so prefer ``variants`` for large searches over the built-in steps.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from ratemill.cluster import run_concurrently, materialize
from ratemill.functions.sql import quote
from ratemill.operators.fitted import FittedTransformer
from ratemill.operators.metrics import overall_scores
from ratemill.operators.relational import collect_summary, union_all, union_tagged
from ratemill.roles import Roles

# A callable stage returns either a transformer to apply to every dataset, or new training data for later stages.
type Stage = Estimator | Transformer | Callable[
    [DataFrame, Roles], Transformer | DataFrame
]


def feature_stage(
    fit: Callable[..., Transformer], *args: object, **kwargs: object
) -> Stage:
    """Return a stage that calls ``fit(train, current feature columns, ...)``."""
    return lambda train, roles: fit(train, roles.features, *args, **kwargs)


@dataclass(eq=False)
class FittedRecipe(FittedTransformer):
    """A pipeline of fitted stages, excluding those that only modified the training data."""

    stages: list[Transformer]
    features: Sequence[str]

    def features_after(self, features: Sequence[str]) -> Sequence[str]:
        return self.features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in self.stages:
            dataset = stage.transform(dataset)
        return dataset


def fit_recipe(train: DataFrame, roles: Roles, stages: Sequence[Stage]) -> FittedRecipe:
    """Fit each stage on the previous stage's output.

    If a stage returns training data with a ``kept`` column, only rows where it is true are retained.
    """
    fitted_stages = []
    for position, stage in enumerate(stages, start=1):
        if isinstance(stage, Estimator):
            stage = stage.fit(train)
        elif not isinstance(stage, Transformer):
            stage = stage(train, roles)
        if isinstance(stage, DataFrame):
            filtered_df = stage.filter("kept") if "kept" in stage.columns else stage
            train = materialize(filtered_df.selectExpr(*map(quote, train.columns)))
            continue
        fitted_stages.append(stage)
        if isinstance(stage, FittedTransformer):
            roles = roles.with_features(stage.features_after(roles.features))
        if position < len(stages):
            train = stage.transform(train)
            train = materialize(train) if getattr(stage, "shuffles", False) else train
    return FittedRecipe(fitted_stages, roles.features)


def cross_validate(
    folds_df: DataFrame, roles: Roles, stages: Sequence[Stage]
) -> DataFrame:
    """Return :func:`overall_scores` per ``fold_no`` (and ``repeat_no``, if present), training on the other folds."""
    fold_cols = [name for name in ("repeat_no", "fold_no") if name in folds_df.columns]

    def predict_fold(*fold: int) -> DataFrame:
        repeat_df = (
            folds_df.filter(f"repeat_no = {fold[0]}") if len(fold) > 1 else folds_df
        )
        recipe = fit_recipe(repeat_df.filter(f"fold_no != {fold[-1]}"), roles, stages)
        return recipe.transform(repeat_df.filter(f"fold_no = {fold[-1]}")).select(
            *fold_cols, quote(roles.label), "predicted"
        )

    folds = collect_summary(folds_df.select(*fold_cols).distinct())
    predictions = run_concurrently(
        folds_df.sparkSession, *(partial(predict_fold, *fold) for fold in folds)
    )
    return overall_scores(union_all(predictions), roles.label, by=fold_cols)


def grid(**param_values: Sequence) -> list[dict]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


def first_best(scores: Sequence[float]) -> int:
    """Return the index of the first highest score, rounding to nine decimals to ignore floating-point noise."""
    return max(range(len(scores)), key=lambda i: round(float(scores[i]), 9))


def grid_search(
    folds_df: DataFrame,
    roles: Roles,
    build_stages: Callable[..., Sequence[Stage]],
    settings: Sequence[dict],
    metric: str = "accuracy",
) -> tuple[FittedRecipe, list[float]]:
    """Cross-validate ``build_stages(**params)`` for each parameter set in ``settings``.

    Return the best recipe, refitted on all rows, and the mean score of every parameter set.
    """
    mean_scores = [
        cross_validate(folds_df, roles, build_stages(**params))
        .agg(avg(metric))
        .first()[0]
        for params in settings
    ]
    refit_df = (
        folds_df.filter("repeat_no = 0")
        if "repeat_no" in folds_df.columns
        else folds_df
    )
    return (
        fit_recipe(refit_df, roles, build_stages(**settings[first_best(mean_scores)])),
        mean_scores,
    )


def compare_models(
    models: Mapping[str, Transformer],
    train: DataFrame,
    validation: DataFrame,
    label: str,
) -> DataFrame:
    """Return validation macro F1, and training and validation accuracy in percent, for each ``model``."""
    combined_df = union_tagged({"train": train, "validation": validation}, "split")
    columns = ("split", quote(label), "predicted")
    predictions = {
        name: model.transform(combined_df).select(*columns)
        for name, model in models.items()
    }
    scores_df = overall_scores(
        union_tagged(predictions, "model"), label, by=["model", "split"]
    )
    return scores_df.groupBy("model").agg(
        expr("max(IF(split = 'validation', macro_f1, NULL)) AS macro_f1"),
        expr("max(IF(split = 'train', 100 * accuracy, NULL)) AS train_percent"),
        expr(
            "max(IF(split = 'validation', 100 * accuracy, NULL)) AS validation_percent"
        ),
    )
