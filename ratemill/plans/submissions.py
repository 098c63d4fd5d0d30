"""End-to-end pipelines that turn the input tables into a validated submission file.

The SVM pipelines train each model to convergence on all of its training rows. During hyperparameter search, kernels
are approximated using ``landmarks`` sampled rows; narrow kernels benefit from more. The best candidate is refitted at
full precision with at least 512 landmarks. The report counts the fits that did not converge within ``max_scans``.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from ratemill.cluster import run_concurrently, materialize
from ratemill.functions.arrays import expand_array_column
from ratemill.functions.draws import DEFAULT_SEED
from ratemill.models.classifier import Classifier
from ratemill.models.elimination import eliminate_features
from ratemill.models.knn import NeighborClassifier, vote_accuracies
from ratemill.models.logistic import Logistic, fit_logistic
from ratemill.models.naive_bayes import fit_categorical_nb
from ratemill.models.svm import RANKING, Effort, ranking_effort
from ratemill.operators import metrics
from ratemill.operators.bins import fit_uniform_bins
from ratemill.operators.impute import fit_neighbor_imputer, fit_simple_imputer
from ratemill.operators.points import filter_variants, to_points
from ratemill.operators.scale import fit_quantile_map, fit_scaler
from ratemill.operators.selection import anova_f, fit_k_best, in_top_k
from ratemill.operators.split import split_ordered, split_random, split_stratified
from ratemill.operators.statistics import collect_aggregates, class_sizes
from ratemill.operators.undersample import tomek_links
from ratemill.plans import records as tables
from ratemill.plans import spaces
from ratemill.plans.records import (
    FEATURES,
    ROLES,
    filter_training_rows,
    union_train_test,
)
from ratemill.sources.delimited import read_csv
from ratemill.sources.sinks import Outputs, as_submission
from ratemill.tuning import steps
from ratemill.tuning.folds import Folds
from ratemill.tuning.recipe import Stage, first_best, fit_recipe, feature_stage
from ratemill.tuning.study import propose
from ratemill.tuning.variants import prepare_folds

__all__ = [
    "naive_bayes_submission",
    "knn_submission",
    "svm_smote_pairwise_submission",
    "svm_smote_one_vs_rest_submission",
    "svm_grid_submission",
    "svm_search_submission",
    "svm_adasyn_submission",
    "logistic_submission",
    "logistic_smote_grid_submission",
    "logistic_smote_tomek_submission",
]

MEDIAN_IMPUTER = feature_stage(fit_simple_imputer, "median")


def _random_holdout(
    train: DataFrame, test: DataFrame, holdout_fraction: float, seed: int
) -> DataFrame:
    return union_train_test(split_random(train, ROLES, holdout_fraction, seed), test)


def _fit_transform_stages(df: DataFrame, *stages: Stage) -> DataFrame:
    return materialize(
        fit_recipe(filter_training_rows(df), ROLES, stages).transform(df)
    )


def _build_five_folds(
    df: DataFrame, seed: int, resampling: Sequence = (), recall: float | None = None
) -> Folds:
    return Folds(
        to_points(filter_training_rows(df), ROLES),
        5,
        resampling,
        seed=seed,
        recall=recall,
    )


def _write_submission(
    outputs: Outputs,
    model: Transformer,
    df: DataFrame,
    header: str,
    **report_fields: object
) -> DataFrame:
    """Predict all rows, write the test predictions, and report ``report_fields`` alongside the holdout metrics."""
    predictions = materialize(
        model.transform(df).select("dataset", "id", "rate", "held_out", "predicted")
    )
    holdout = predictions.filter("held_out")
    scores = {
        "scores": metrics.overall_scores(
            predictions.filter("dataset = 'train'"), "rate", by=["held_out"]
        ),
        "held_out_classes": metrics.class_scores(holdout, "rate"),
        "held_out_confusion": metrics.confusion_matrix(holdout, "rate"),
    }
    run_concurrently(
        df.sparkSession,
        partial(
            outputs.csv,
            "submission",
            as_submission(predictions.filter("dataset = 'test'"), header),
        ),
        partial(outputs.report, **report_fields, **scores),
    )
    return predictions


def naive_bayes_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a submission using categorical naive Bayes on the top 13 quantile-transformed features, in 16 bins each."""
    train, test = tables.read_prepared_tables(spark, data_dir)
    df = _fit_transform_stages(
        union_train_test(split_stratified(train, ROLES, 0.2, seed), test),
        feature_stage(fit_quantile_map),
    )
    stages = [
        partial(fit_k_best, k=13),
        feature_stage(fit_uniform_bins, 16),
        fit_categorical_nb,
    ]
    model = fit_recipe(filter_training_rows(df), ROLES, stages)
    outputs = Outputs(spark, "naive_bayes_submission", output_dir)
    return _write_submission(outputs, model, df, "RATE", features=model.features)


def knn_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Write a submission using k-NN tuned on ten partially rebalanced folds, with imputation fitted on inliers."""
    split_df = _random_holdout(*tables.read_encoded_tables(spark, data_dir), 0.3, seed)
    df = tables.fill_from_inliers(
        split_df, partial(fit_neighbor_imputer, k=5, recall=recall), seed
    )

    resampler = steps.OverUnder(
        tables.OVERSAMPLE_TARGET, tables.UNDERSAMPLE_TARGET, tables.OVERSAMPLE_NEIGHBORS
    )
    points = to_points(filter_training_rows(df), ROLES)
    folds = prepare_folds(points, 10, [resampler], whole=True, seed=seed, recall=recall)
    candidates = spaces.knn_grid()
    fold_accuracies = vote_accuracies(
        folds.for_validation.filter("fold_no > 0"),
        folds.fitting,
        candidates,
        recall=recall,
    )
    mean_accuracies = [
        mean
        for _, (mean,) in sorted(
            collect_aggregates(fold_accuracies, ["vote_no"], "avg(accuracy)").items()
        )
    ]
    best_index = first_best(mean_accuracies)

    train = expand_array_column(
        filter_variants(folds.fitting, [folds.variants[0, None]]), FEATURES
    )
    model = NeighborClassifier(
        train.withColumnRenamed("label", "rate"), ROLES, candidates[best_index], recall
    )
    outputs = Outputs(spark, "knn_submission", output_dir)
    return _write_submission(
        outputs,
        model,
        df,
        "TARGET",
        settings=asdict(candidates[best_index]),
        cv_accuracy=mean_accuracies[best_index],
    )


def _submit_tuned_svms(
    outputs: Outputs,
    train_test: tuple,
    one_vs_rest: bool,
    seed: int,
    recall: float | None,
    effort: Effort,
) -> DataFrame:
    split_df = union_train_test(split_ordered(train_test[0], "id", 0.3), train_test[1])
    df = _fit_transform_stages(
        split_df, feature_stage(fit_scaler, "minmax"), MEDIAN_IMPUTER
    )
    candidates = [
        replace(spaces.svm_model(params), one_vs_rest=one_vs_rest)
        for params in spaces.SMALL_SVM_GRID
    ]
    with _build_five_folds(df, seed, [steps.Smote()], recall) as folds:
        decision_rule, best_results = folds.best_svm_per_machine(candidates, effort)
    svm_summaries = [
        {
            "for": folds.labels[binary_svm.positive],
            "against": "rest" if one_vs_rest else folds.labels[binary_svm.negative],
            "settings": spaces.SMALL_SVM_GRID[best_index],
            "cv_accuracy": accuracy,
        }
        for binary_svm, (best_index, accuracy) in zip(
            decision_rule.machines, best_results
        )
    ]
    model = Classifier(FEATURES, folds.labels, decision_rule)
    return _write_submission(
        outputs,
        model,
        df,
        "TARGET",
        machines=svm_summaries,
        unconverged_fits=folds.unconverged_fits,
    )


def svm_smote_pairwise_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
    landmarks: int = RANKING.landmarks,
    max_scans: int = RANKING.max_scans,
) -> DataFrame:
    """Write a submission using one-vs-one SVMs with SMOTE, tuned separately for each pair of classes."""
    outputs = Outputs(spark, "svm_smote_pairwise_submission", output_dir)
    effort = ranking_effort(landmarks, max_scans)
    return _submit_tuned_svms(
        outputs,
        tables.read_encoded_tables(spark, data_dir),
        False,
        seed,
        recall,
        effort,
    )


def svm_smote_one_vs_rest_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
    landmarks: int = RANKING.landmarks,
    max_scans: int = RANKING.max_scans,
) -> DataFrame:
    """Write a submission using one-vs-rest SVMs with SMOTE, tuned separately for each class."""
    outputs = Outputs(spark, "svm_smote_one_vs_rest_submission", output_dir)
    effort = ranking_effort(landmarks, max_scans)
    return _submit_tuned_svms(
        outputs, tables.read_encoded_tables(spark, data_dir), True, seed, recall, effort
    )


def _split_and_impute(
    spark: SparkSession, data_dir: str, holdout_fraction: float, seed: int
) -> DataFrame:
    split_df = _random_holdout(
        *tables.read_encoded_tables(spark, data_dir), holdout_fraction, seed
    )
    return tables.fill_from_inliers(split_df, MEDIAN_IMPUTER, seed)


def _submit_best_svm(
    outputs: Outputs,
    df: DataFrame,
    folds: Folds,
    param_sets: Sequence[dict],
    candidates: Sequence,
    effort: Effort,
) -> DataFrame:
    with folds:
        best = folds.best_svm(candidates, effort)[0]
    report_fields = {
        "settings": param_sets[best.position],
        "cv_accuracy": best.accuracy,
    }
    model = best.classifier(FEATURES)
    return _write_submission(
        outputs,
        model,
        df,
        "TARGET",
        **report_fields,
        unconverged_fits=folds.unconverged_fits
    )


def svm_grid_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    landmarks: int = RANKING.landmarks,
    max_scans: int = RANKING.max_scans,
) -> DataFrame:
    """Write a submission using the best SVM from a grid search over 240 parameter combinations.

    Preprocessing applies a square-root transform, imputation fitted on inliers, and standardisation.
    """
    df = _split_and_impute(spark, data_dir, 0.1, seed)
    param_sets = spaces.LARGE_SVM_GRID
    outputs = Outputs(spark, "svm_grid_submission", output_dir)
    effort = ranking_effort(landmarks, max_scans)
    candidates = list(map(spaces.svm_model, param_sets))
    return _submit_best_svm(
        outputs, df, _build_five_folds(df, seed), param_sets, candidates, effort
    )


def svm_search_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 100,
    seed: int = DEFAULT_SEED,
    landmarks: int = RANKING.landmarks,
    max_scans: int = RANKING.max_scans,
) -> DataFrame:
    """Jointly tune the feature count and SVM hyperparameters, refit the best model, and write a submission."""
    df = _split_and_impute(spark, data_dir, 0.3, seed)
    f_scores = anova_f(filter_training_rows(df), ROLES)
    param_sets = [
        propose(spaces.svm_selection_space, seed, trial_number)
        for trial_number in range(trials)
    ]
    candidates = [
        spaces.svm_model(
            params, tuple(np.flatnonzero(in_top_k(f_scores, params["top_k"])))
        )
        for params in param_sets
    ]
    outputs = Outputs(spark, "svm_search_submission", output_dir)
    effort = ranking_effort(landmarks, max_scans)
    return _submit_best_svm(
        outputs, df, _build_five_folds(df, seed), param_sets, candidates, effort
    )


def svm_adasyn_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 100,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
    landmarks: int = RANKING.landmarks,
    max_scans: int = RANKING.max_scans,
) -> DataFrame:
    """Tune an SVM with ADASYN oversampling in every fit, refit the best model, and write a submission."""
    df = _split_and_impute(spark, data_dir, 0.3, seed)
    param_sets = [
        propose(spaces.svm_space, seed, trial_number) for trial_number in range(trials)
    ]
    folds = _build_five_folds(df, seed, [steps.Adasyn()], recall)
    outputs = Outputs(spark, "svm_adasyn_submission", output_dir)
    effort = ranking_effort(landmarks, max_scans)
    return _submit_best_svm(
        outputs, df, folds, param_sets, list(map(spaces.svm_model, param_sets)), effort
    )


def logistic_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Write a submission using unregularised softmax regression.

    Preprocessing applies scaling, mean imputation, feature elimination and Tomek link removal.
    """
    split_df = _random_holdout(*tables.read_encoded_tables(spark, data_dir), 0.25, seed)
    df = _fit_transform_stages(
        split_df,
        feature_stage(fit_scaler, "standard"),
        feature_stage(fit_simple_imputer, "mean"),
    )
    stages = [
        lambda train, roles: eliminate_features(train, roles).selection(roles),
        partial(tomek_links, recall=recall),
        partial(fit_logistic, settings=Logistic(c=None)),
    ]
    model = fit_recipe(filter_training_rows(df), ROLES, stages)
    return _write_submission(
        Outputs(spark, "logistic_submission", output_dir),
        model,
        df,
        "RATE",
        features=model.features,
    )


def logistic_smote_grid_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Write a submission using softmax regression with SMOTE and the best of six regularisation settings.

    Returns the predictions with their class probabilities. If ``output_dir`` contains a previous submission, the
    report includes the number of predictions that changed.
    """
    df = union_train_test(*tables.read_prepared_tables(spark, data_dir))
    candidates = [Logistic(c) for c in (None, 0.1, 0.5, 1.0, 1.5, 2.0)]
    with _build_five_folds(df, seed, [steps.Smote()], recall) as folds:
        best = folds.best_logistic(candidates)[0]
    predictions = best.classifier(FEATURES).transform(df)
    predictions = materialize(
        predictions.select("dataset", "id", "rate", "predicted", "probabilities")
    )

    outputs = Outputs(spark, "logistic_smote_grid_submission", output_dir)
    test_predictions = predictions.filter("dataset = 'test'")
    changed_count = None
    if outputs.has("submission"):
        previous_predictions = read_csv(
            spark, outputs.path("submission"), {"ID": "bigint"}, null_tokens=()
        ).toDF("id", "predicted")
        changed_count = metrics.prediction_diff(
            previous_predictions, test_predictions, ["id"]
        ).count()
    outputs.csv("submission", as_submission(test_predictions, "RATE"))
    best_params = asdict(candidates[best.position])
    outputs.report(
        settings=best_params,
        cv_accuracy=best.accuracy,
        changed_since_previous_run=changed_count,
    )
    return predictions


def logistic_smote_tomek_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 1000,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Tune logistic regression with SMOTE-Tomek in every fit, refit the best model, and write a submission."""
    df = materialize(
        _random_holdout(*tables.read_prepared_tables(spark, data_dir), 0.25, seed)
    )
    param_sets = [
        propose(spaces.logistic_space, seed, trial_number)
        for trial_number in range(trials)
    ]
    with _build_five_folds(
        df, seed, [steps.Smote(), steps.Tomek(spare_minority=False)], recall
    ) as folds:
        best = folds.best_logistic(list(map(spaces.logistic_model, param_sets)))[0]
    return _write_submission(
        Outputs(spark, "logistic_smote_tomek_submission", output_dir),
        best.classifier(FEATURES),
        df,
        "RATE",
        settings=param_sets[best.position],
        cv_accuracy=best.accuracy,
        class_counts_before=class_sizes(filter_training_rows(df), "rate"),
        class_counts_after=best.class_sizes,
    )
