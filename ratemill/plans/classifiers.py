"""Classification jobs that predict ratings using models with fixed hyperparameters."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratemill.cluster import run_concurrently, materialize
from ratemill.functions.arrays import create_local_df
from ratemill.functions.draws import DEFAULT_SEED
from ratemill.functions.sql import with_expressions
from ratemill.models.classifier import Classifier
from ratemill.models.ensembles import (
    Bagging,
    Boosting,
    SingleTree,
    TreeModel,
    fit_tree_models,
    fit_trees,
)
from ratemill.models.kernels import Kernel
from ratemill.models.knn import NeighborClassifier, winning_label
from ratemill.models.logistic import TOLERANCE, Logistic, fit_logistic, train_logistic
from ratemill.models.naive_bayes import fit_categorical_nb, fit_gaussian_nb
from ratemill.models.svm import Svm, fit_svm, fit_svms
from ratemill.models.training import FitSpec, TrainingRows
from ratemill.models.trees import Growth
from ratemill.operators.bins import fit_uniform_bins
from ratemill.operators.metrics import SCORES, class_scores
from ratemill.operators.points import to_points
from ratemill.operators.relational import union_tagged
from ratemill.operators.split import repeated_folds, split_stratified
from ratemill.plans.records import (
    FEATURES,
    ROLES,
    encode,
    filter_training_rows,
    read_prepared_tables,
    read_table,
    union_train_test,
)
from ratemill.sources.sinks import Outputs
from ratemill.tuning.baseline import baseline_predictions
from ratemill.tuning.folds import Folds
from ratemill.tuning.recipe import compare_models, fit_recipe, feature_stage

__all__ = [
    "baseline_class_report",
    "knn_classify",
    "gaussian_nb",
    "categorical_nb",
    "compare_naive_bayes_models",
    "logistic_multinomial",
    "logistic_elastic_net",
    "logistic_one_vs_rest",
    "cross_validate_logistic",
    "repeated_cross_validate_logistic",
    "svm_linear_one_vs_one",
    "svm_linear_one_vs_rest",
    "svm_kernel",
    "decision_tree",
    "bagging",
    "subspace_forest",
    "adaboost",
]


def baseline_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics for a Gaussian naive Bayes baseline using five-fold cross-validation.

    To avoid leakage, the imputation medians, scaler and model are all fitted without the validation fold.
    """
    predictions_df = baseline_predictions(
        to_points(encode(read_table(spark, data_dir, "train_raw")), ROLES)
    )
    return class_scores(predictions_df, "label").selectExpr(
        "label AS rate", "support", "predicted_count", *SCORES
    )


def knn_classify(
    spark: SparkSession, data_dir: str, recall: float | None = None
) -> DataFrame:
    """Classify test records with k-nearest neighbours (k=5), using both uniform and distance-weighted voting."""
    train_df, test_df = read_prepared_tables(spark, data_dir)
    neighbors_df = NeighborClassifier(train_df, ROLES, recall=recall).neighbors(test_df)
    return neighbors_df.selectExpr(
        "id",
        f"{winning_label('neighbors', 'false')} AS predicted_uniform",
        f"{winning_label('neighbors', 'true')} AS predicted_weighted",
    )


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set class probabilities with Gaussian naive Bayes. Values below 1e-12 are set to 0."""
    train_df, test_df = read_prepared_tables(spark, data_dir)
    posteriors_df = fit_gaussian_nb(train_df, ROLES).class_probabilities(
        test_df, ["id"]
    )
    return with_expressions(
        posteriors_df, {"probability": "IF(probability < 1e-12, 0D, probability)"}
    )


def categorical_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set class probabilities with categorical naive Bayes on 16 equal-width bins."""
    train_df, test_df = read_prepared_tables(spark, data_dir)
    bins = fit_uniform_bins(train_df, FEATURES, 16)
    return fit_categorical_nb(bins.transform(train_df), ROLES).class_probabilities(
        bins.transform(test_df), ["id"]
    )


def compare_naive_bayes_models(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare Gaussian and categorical naive Bayes by holdout macro F1, and by training and holdout accuracy."""
    split_df = split_stratified(
        read_table(spark, data_dir, "train_prepared"), ROLES, 0.2, seed
    )
    train_df = split_df.filter("NOT held_out")
    holdout_df = split_df.filter("held_out")
    recipes = {
        "gaussian": [fit_gaussian_nb],
        "categorical": [feature_stage(fit_uniform_bins, 16), fit_categorical_nb],
    }
    models = run_concurrently(
        spark,
        *(partial(fit_recipe, train_df, ROLES, stages) for stages in recipes.values()),
    )
    return compare_models(dict(zip(recipes, models)), train_df, holdout_df, "rate")


def _run_logistic_regression(
    spark: SparkSession, data_dir: str, settings: Logistic
) -> DataFrame:
    train_df, test_df = read_prepared_tables(spark, data_dir)
    return fit_logistic(train_df, ROLES, settings).class_probabilities(test_df, ["id"])


def logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set class probabilities with L2-regularised softmax regression."""
    return _run_logistic_regression(spark, data_dir, Logistic())


def logistic_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set class probabilities with elastic-net softmax regression and balanced class weights."""
    return _run_logistic_regression(
        spark, data_dir, Logistic(c=0.1, l1_ratio=0.5, balanced=True)
    )


def logistic_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set class probabilities with one-vs-rest logistic regression."""
    return _run_logistic_regression(spark, data_dir, Logistic(one_vs_rest=True))


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report softmax regression accuracy on five stratified folds, with its mean and standard deviation."""
    with Folds(
        to_points(read_table(spark, data_dir, "train_prepared"), ROLES), 5
    ) as folds:
        (scores,) = folds.logistic_accuracies([Logistic()], TOLERANCE)[0]
    rows = [
        (*fold, score, scores.mean(), scores.std())
        for fold, score in zip(folds.sizes().items(), scores)
    ]
    schema = "fold_no int, row_count bigint, accuracy double, mean_accuracy double, std_accuracy double"
    return create_local_df(spark, rows, schema)


def repeated_cross_validate_logistic(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cross-validate softmax regression on five shuffled folds, repeated ten times for a more stable estimate."""
    folds_df = repeated_folds(
        read_table(spark, data_dir, "train_prepared"), ROLES, 5, 10, seed
    )
    points_df = (
        to_points(folds_df, ROLES, "repeat_no", "fold_no")
        .drop("variant")
        .withColumnRenamed("repeat_no", "variant")
    )
    with TrainingRows(points_df) as rows:
        fit_specs = [
            FitSpec(Logistic(), repeat, fold)
            for repeat, folds in rows.fold_sizes.items()
            for fold in folds
        ]
        scores = rows.fold_accuracies(fit_specs, train_logistic(rows, fit_specs))
    results = [
        (spec.variant, spec.fold, score) for spec, score in zip(fit_specs, scores)
    ]
    return create_local_df(
        spark, results, "repeat_no int, fold_no int, accuracy double"
    )


def _run_linear_svm(spark: SparkSession, data_dir: str, settings: Svm) -> DataFrame:
    train_df, test_df = read_prepared_tables(spark, data_dir)
    return (
        fit_svm(train_df, ROLES, settings)
        .transform(test_df)
        .select("id", "predicted", "margins")
    )


def svm_linear_one_vs_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test records by a vote of one-vs-one linear SVMs."""
    return _run_linear_svm(spark, data_dir, Svm())


def svm_linear_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test records with one-vs-rest linear SVMs, selecting the class with the largest margin."""
    return _run_linear_svm(spark, data_dir, Svm(one_vs_rest=True))


def svm_kernel(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Classify all records with RBF, polynomial and sigmoid kernel SVMs, trained together in shared scans."""
    train_df, test_df = read_prepared_tables(spark, data_dir)
    kernels = [
        Kernel("rbf", 0.01),
        Kernel("poly", 0.01, degree=3, offset=1.0),
        Kernel("sigmoid", 0.01),
    ]
    models = fit_svms(
        train_df, ROLES, [Svm(kernel=kernel) for kernel in kernels], seed=seed
    )
    combined_df = union_train_test(train_df, test_df)
    prediction_dfs = (
        model.transform(combined_df).select("dataset", "id", "predicted")
        for model in models
    )
    return union_tagged(
        {kernel.name: df for kernel, df in zip(kernels, prediction_dfs)}, "kernel"
    )


def _with_tree_holdout(train_df: DataFrame, seed: int) -> DataFrame:
    return split_stratified(train_df, ROLES, 0.3, seed, math.floor)


def decision_tree(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Classify labelled records with three depth-4 trees: Gini, class-balanced entropy and random split thresholds."""
    split_df = _with_tree_holdout(read_table(spark, data_dir, "train_prepared"), seed)
    tree_configs = {
        "gini": Growth(),
        "entropy_balanced": Growth(criterion="entropy", balanced=True),
        "gini_random": Growth(splitter="random"),
    }
    models = fit_tree_models(
        split_df.filter("NOT held_out"),
        ROLES,
        list(map(SingleTree, tree_configs.values())),
        seed,
    )
    prediction_dfs = (
        model.transform(split_df).select(
            "id", "rate", "held_out", "leaf_no", "predicted"
        )
        for model in models
    )
    return union_tagged(dict(zip(tree_configs, prediction_dfs)), "variant")


def _run_tree_ensemble(
    spark: SparkSession, data_dir: str, settings: TreeModel, seed: int
) -> tuple[Classifier, DataFrame]:
    train_df, test_df = read_prepared_tables(spark, data_dir)
    combined_df = materialize(
        union_train_test(_with_tree_holdout(train_df, seed), test_df)
    )
    model = fit_trees(filter_training_rows(combined_df), ROLES, settings, seed)
    return model, model.transform(combined_df).select(
        "dataset", "id", "rate", "held_out", "predicted", "vote_weight"
    )


def _report_bagging_results(
    outputs: Outputs, model: Classifier, predictions_df: DataFrame
) -> DataFrame:
    trees = model.rule.members
    outputs.report(
        trees=[
            {
                "features": [FEATURES[i] for i in tree.columns],
                "accuracy": tree.holdout_accuracy,
            }
            for tree in trees
        ],
        mean_accuracy=model.rule.left_out_accuracy,
    )
    return predictions_df.selectExpr(
        "* EXCEPT (vote_weight)", "int(vote_weight) AS vote_count"
    )


def bagging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify all records by majority vote of 100 trees, each fitted on a two-thirds sample of the training set."""
    return _report_bagging_results(
        Outputs(spark, "bagging", output_dir),
        *_run_tree_ensemble(spark, data_dir, Bagging(trees=100), seed),
    )


def subspace_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify all records by majority vote of 100 bagged trees, each fitted on seven random features."""
    ensemble_result = _run_tree_ensemble(
        spark, data_dir, Bagging(trees=100, features=7), seed
    )
    return _report_bagging_results(
        Outputs(spark, "subspace_forest", output_dir), *ensemble_result
    )


def adaboost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify all records with 100 boosted trees, each upweighting the rows the previous tree misclassified."""
    model, predictions_df = _run_tree_ensemble(
        spark, data_dir, Boosting(trees=100), seed
    )
    history = [
        {"error": member.error, "alpha": member.weight} for member in model.rule.members
    ]
    Outputs(spark, "adaboost", output_dir).report(trees=history)
    return predictions_df
