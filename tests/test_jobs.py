"""End-to-end tests for jobs with no SQL reference, covering results, holdout accuracy and output files."""

import inspect
import json
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from ratemill.plans import (
    classifiers,
    exploration,
    features,
    sampling,
    submissions,
    transforms,
)
from ratemill.plans.records import FEATURES, SKEWED
from ratemill.plans.records_sql import ENCODED, PREPARED
from tests.comparison import assert_same_rows, run_sql
from tests.support import (
    Job,
    pairwise_distances,
    to_sorted_pandas,
    ordered_folds,
    read_csv_folder,
    read_report,
    parametrize_jobs,
)

X = list(FEATURES)


def accuracy_gain_over_majority(predictions: pd.DataFrame) -> float:
    return (
        predictions.predicted == predictions.rate
    ).mean() - predictions.rate.value_counts(normalize=True).max()


def records(run, sql: str = ENCODED) -> pd.DataFrame:
    return run_sql(run.tables, f"FROM {sql} ORDER BY dataset, id")


@parametrize_jobs(
    classifiers.adaboost, classifiers.bagging, classifiers.subspace_forest, medium=True
)
def test_ensemble_of_100_trees_beats_majority_baseline(run):
    assert run.rows.held_out.sum() == len(run.table("train_prepared")) * 3 // 10
    assert accuracy_gain_over_majority(run.rows[run.rows.held_out]) > 0.15
    assert len(read_report(run.output)["trees"]) == 100


@pytest.mark.parametrize(
    ("job", "share", "header", "lead"),
    [
        (Job(submissions.naive_bayes_submission, medium=True), 20, "RATE", 0.1),
        (Job(submissions.knn_submission, medium=True), 30, "TARGET", 0.15),
        (
            Job(submissions.svm_smote_pairwise_submission, medium=True, landmarks=96),
            30,
            "TARGET",
            0.15,
        ),
        (
            Job(
                submissions.svm_smote_one_vs_rest_submission, medium=True, landmarks=96
            ),
            30,
            "TARGET",
            0.15,
        ),
        (
            Job(submissions.svm_grid_submission, medium=True, landmarks=96),
            10,
            "TARGET",
            0.15,
        ),
        (
            Job(
                submissions.svm_search_submission, medium=True, trials=12, landmarks=96
            ),
            30,
            "TARGET",
            0.15,
        ),
        (
            Job(
                submissions.svm_adasyn_submission, medium=True, trials=12, landmarks=96
            ),
            30,
            "TARGET",
            0.1,
        ),
        (Job(submissions.logistic_submission, medium=True), 25, "RATE", 0.15),
        (
            Job(submissions.logistic_smote_tomek_submission, medium=True, trials=12),
            25,
            "RATE",
            0.15,
        ),
    ],
)
def test_submission_beats_majority_baseline(run, share, header, lead):
    held_out = run.rows[run.rows.held_out]
    test = run.rows[run.rows.dataset == "test"].sort_values("id")
    assert len(held_out) == math.ceil((len(run.rows) - len(test)) * share / 100)
    assert accuracy_gain_over_majority(held_out) > lead
    submission = read_csv_folder(run.output / "submission").sort_values("ID")
    assert submission.to_dict("list") == {
        "ID": test.id.tolist(),
        header: test.predicted.tolist(),
    }
    (reported_accuracy,) = (
        scores["accuracy"]
        for scores in read_report(run.output)["scores"]
        if scores["held_out"]
    )
    assert reported_accuracy == pytest.approx(
        (held_out.predicted == held_out.rate).mean()
    )
    assert not read_report(run.output).get("unconverged_fits")


@parametrize_jobs(submissions.naive_bayes_submission, medium=True)
def test_naive_bayes_submission_matches_reference_on_same_split(run):
    rows = records(run, PREPARED).merge(
        run.rows[["dataset", "id", "held_out", "predicted"]]
    )
    train_mask = (rows.dataset == "train") & ~rows.held_out
    levels = np.linspace(0, 1, 600)

    def quantile_transform(values: pd.Series) -> np.ndarray:
        quantiles = np.quantile(values[train_mask], levels)
        midranks = (
            np.interp(values, quantiles, levels)
            - np.interp(-values, -quantiles[::-1], -levels[::-1])
        ) / 2
        return np.where(
            values <= quantiles[0], 0, np.where(values >= quantiles[-1], 1, midranks)
        )

    transformed = rows[X].apply(quantile_transform)
    class_means = transformed[train_mask].groupby(rows.rate).transform("mean")
    binned = (
        (
            transformed[
                (class_means.var() / (transformed[train_mask] - class_means).var())
                .nlargest(13)
                .index
            ]
            * 16
        )
        .clip(upper=15)
        .astype(int)
    )
    scores = {
        rate: np.log(len(class_rows))
        + sum(
            np.log(
                (np.bincount(class_rows[name], minlength=16) + 1)
                / (len(class_rows) + 16)
            )[binned[name]]
            for name in binned
        )
        for rate, class_rows in binned[train_mask].groupby(rows.rate)
    }
    assert rows.predicted.tolist() == pd.DataFrame(scores).idxmax(axis=1).tolist()


def test_submission_reports_changes_since_previous_run(spark, odd_tables, tmp_path):
    (tmp_path / "submission").mkdir()
    (tmp_path / "submission" / "part-0.csv").write_text("ID,RATE\n424242,A\n")
    predictions = to_sorted_pandas(
        submissions.logistic_smote_grid_submission(spark, odd_tables, str(tmp_path))
    )
    assert (
        read_report(tmp_path)["changed_since_previous_run"]
        == (predictions.dataset == "test").sum() + 1
    )
    assert predictions.predicted.tolist() == [
        "ABCD"[probs.argmax()] for probs in predictions.probabilities
    ]
    assert (
        accuracy_gain_over_majority(predictions[predictions.dataset == "train"]) > 0.1
    )


@parametrize_jobs(features.drop_collinear)
def test_train_and_test_outputs_exclude_collinear_features(run):
    retained_features = [
        name for name in X if name in set(run.rows.feature[~run.rows.dropped])
    ]
    assert len(retained_features) < len(X)
    for name, columns in (
        ("train", ["id", *retained_features, "rate"]),
        ("test", ["id", *retained_features]),
    ):
        assert_same_rows(
            pd.read_parquet(run.output / name), run.table(f"{name}_prepared")[columns]
        )


@parametrize_jobs(classifiers.cross_validate_logistic, medium=True)
def test_fold_accuracies_match_newton_solver(run):
    train = run.table("train_prepared").sort_values("id")
    design = np.column_stack([train[X], np.ones(len(train))])
    targets = pd.get_dummies(train.rate).to_numpy()
    folds = ordered_folds(targets, 5)
    l2_penalty = np.tile(np.append(np.ones(len(X)), 1e-9), 4)
    for fold_result in run.rows.itertuples():
        rows, weights = design[folds != fold_result.fold_no], np.zeros(
            (4, design.shape[1])
        )
        for damping in [0.3] * 10 + [1] * 10:
            logits = rows @ weights.T
            probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            gradient = (
                (probs - targets[folds != fold_result.fold_no]).T @ rows
            ).ravel() + l2_penalty * weights.ravel()
            hessian_blocks = [
                [
                    rows.T * probs[:, a] * ((a == b) - probs[:, b]) @ rows
                    for b in range(4)
                ]
                for a in range(4)
            ]
            weights -= damping * np.linalg.solve(
                np.block(hessian_blocks) + np.diag(l2_penalty), gradient
            ).reshape(weights.shape)
        is_correct = (design @ weights.T).argmax(axis=1) == targets.argmax(axis=1)
        assert fold_result.accuracy == pytest.approx(
            is_correct[folds == fold_result.fold_no].mean()
        )


@parametrize_jobs(transforms.impute_from_inliers)
def test_imputation_uses_inlier_medians(run):
    result = run.rows.sort_values(["dataset", "id"], ignore_index=True)
    source = records(run)
    values = source[X].copy()
    train_mask = source.dataset == "train"
    values[list(SKEWED)] = values[list(SKEWED)].where(values >= 0) ** 0.5
    complete_mask = train_mask & values.notna().all(axis=1)
    assert (
        result.is_outlier.sum()
        == result.is_outlier[complete_mask].sum()
        == math.ceil((complete_mask.sum() - 1) / 10)
    )
    imputed = values.fillna(values[train_mask & ~result.is_outlier].median())
    expected = (imputed - imputed[train_mask].mean()) / imputed[train_mask].std(
        ddof=0
    ).replace(0, 1)
    np.testing.assert_allclose(result[X], expected, atol=1e-8)


@parametrize_jobs(transforms.approx_impute_knn)
def test_knn_imputation_donors_approximate_nearest_neighbors(run):
    values = records(run).set_index(["dataset", "id"])[X]
    train_min = values.loc["train"].min()
    train_max = values.loc["train"].max()
    scaled = (values - train_min) / (train_max - train_min).replace(0, 1)
    within_tolerance = []
    assert len(run.rows) == scaled.isna().to_numpy().sum()
    for imputation in run.rows.itertuples():
        donors = scaled.loc["train"].dropna(subset=imputation.feature)
        (distances,) = pairwise_distances(
            scaled.loc[[(imputation.dataset, imputation.id)]].to_numpy(),
            donors.to_numpy(),
            "shared_euclidean",
        )
        within_tolerance.append(
            distances[donors.index.isin(imputation.donor_ids)].sum()
            <= 1.1 * np.sort(distances)[:4].sum()
        )
        assert len(set(imputation.donor_ids)) == 4
        assert imputation.filled_value == pytest.approx(
            donors[imputation.feature][imputation.donor_ids].mean()
        )
    assert np.mean(within_tolerance) > 0.9
    assert pd.read_parquet(run.output / "test").notna().all(axis=None)


@parametrize_jobs(features.feature_elimination_curve)
def test_only_best_feature_count_lists_selected_features(run):
    curve = run.rows.set_index("feature_count").sort_index()
    assert curve.index.tolist() == list(range(1, 40)) and curve.is_best.equals(
        curve.selected.notna()
    )
    assert [len(selected) for selected in curve.selected.dropna()] == [
        curve.mean_accuracy.idxmax()
    ]


@parametrize_jobs(exploration.pca_project)
def test_pca_projection_is_centred_and_uncorrelated(run):
    complete_rows = records(run).query("dataset == 'train'")[X].dropna()
    variances = np.linalg.eigvalsh(
        (
            complete_rows / (complete_rows.max() - complete_rows.min()).replace(0, 1)
        ).cov()
    )[::-1]
    np.testing.assert_allclose(
        run.rows[["pc1", "pc2"]].cov(), np.diag(variances[:2]), atol=1e-9
    )
    np.testing.assert_allclose(run.rows[["pc1", "pc2"]].mean(), 0, atol=1e-9)
    np.testing.assert_allclose(run.rows.variance_share2, variances[1] / variances.sum())


@parametrize_jobs(features.pca_by_variance, medium=True)
def test_pca_keeps_fewest_components_reaching_variance_threshold(run):
    components = run.rows[run.rows.dataset == "train"].groupby("component_no")
    variance_ratios = components.variance_share.first()
    assert variance_ratios[:-1].sum() < 0.8 <= variance_ratios.sum()
    np.testing.assert_allclose(
        components.score.var() / run.table("train_prepared")[X].var().sum(),
        variance_ratios,
    )


@parametrize_jobs(
    sampling.smote, sampling.smote_mixed, sampling.smote_nominal, sampling.smote_tomek
)
def test_oversampling_balances_classes_and_preserves_original_rows(run):
    source = run.table("train_prepared").sort_values("id")
    rows = run.rows.sort_values("id")
    assert set(rows.rate.value_counts()) == {source.rate.value_counts().max()}
    np.testing.assert_array_equal(rows[~rows.is_synthetic][X], source[X])
    assert (rows[rows.is_synthetic].id - source.id.max()).tolist() == list(
        range(1, len(rows) - len(source) + 1)
    )


@parametrize_jobs(
    classifiers.logistic_multinomial,
    classifiers.logistic_elastic_net,
    classifiers.logistic_one_vs_rest,
)
def test_each_test_record_has_class_probability_distribution(run):
    probs = run.rows.pivot(index="id", columns="class_label", values="probability")
    assert probs.shape == (len(run.table("test_prepared")), 4)
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert (
        run.rows[run.rows.is_predicted].sort_values("id").class_label.tolist()
        == probs.idxmax(axis=1).tolist()
    )


@parametrize_jobs(
    classifiers.cross_validate_logistic,
    classifiers.repeated_cross_validate_logistic,
    medium=True,
)
def test_every_fold_beats_majority_baseline(run):
    assert set(run.rows.fold_no) == set(range(5))
    assert (
        run.rows.accuracy.min()
        > run.table("train_prepared").rate.value_counts(normalize=True).max() + 0.15
    )


@parametrize_jobs(classifiers.svm_kernel, medium=True)
def test_every_kernel_beats_majority_baseline(run):
    kernels = run.rows.merge(
        records(run, PREPARED).query("dataset == 'train'")
    ).groupby("kernel")
    assert [
        accuracy_gain_over_majority(predictions) > 0.15 for _, predictions in kernels
    ] == [True] * 3


@parametrize_jobs(classifiers.decision_tree, medium=True)
def test_every_tree_beats_majority_baseline(run):
    gains = {
        variant: accuracy_gain_over_majority(predictions)
        for variant, predictions in run.rows[run.rows.held_out].groupby("variant")
    }
    assert len(gains) == 3 and min(gains.values()) > 0 and gains["gini"] > 0.1
    assert run.rows.leaf_no.between(0, 15).all()


@parametrize_jobs(classifiers.svm_linear_one_vs_one, classifiers.svm_linear_one_vs_rest)
def test_svm_predictions_are_consistent_with_margins(run):
    class_scores = margins = np.stack(run.rows.margins)
    if margins.shape[1] > 4:
        pair_signs = np.array(
            [
                np.eye(4)[first] - np.eye(4)[second]
                for first, second in combinations(range(4), 2)
            ]
        )
        votes = np.where(margins >= 0, 1, -1) @ pair_signs
        class_scores = np.where(
            votes == votes.max(axis=1, keepdims=True), margins @ pair_signs, -np.inf
        )
    assert run.rows.predicted.tolist() == [
        "ABCD"[class_index] for class_index in class_scores.argmax(axis=1)
    ]
    assert sorted(run.rows.id) == sorted(run.table("test_prepared").id)


@parametrize_jobs(classifiers.compare_naive_bayes_models, medium=True)
def test_both_naive_bayes_models_beat_majority_baseline(run):
    baseline_percent = (
        100 * run.table("train_prepared").rate.value_counts(normalize=True).max()
    )
    assert sorted(run.rows.model) == ["categorical", "gaussian"]
    assert (
        run.rows[["train_percent", "validation_percent"]] > baseline_percent + 10
    ).all(axis=None)


@parametrize_jobs(sampling.split_random)
def test_random_split_holds_out_first_quarter_of_shuffled_rows(run):
    rows = run.rows.sort_values("shuffle_pos")
    assert rows.shuffle_pos.tolist() == list(range(len(run.table("train_raw"))))
    assert rows.held_out.equals(rows.shuffle_pos < math.ceil(len(rows) / 4))
    assert abs(rows.shuffle_pos.corr(rows.id.rank())) < 0.25


@parametrize_jobs(sampling.split_stratified)
def test_stratified_split_holds_out_each_class_quota(run):
    by_class = run.rows.groupby("rate")
    assert by_class.held_out.sum().tolist() == by_class.class_quota.first().tolist()
    assert run.rows.held_out.sum() == len(run.table("train_raw")) * 3 // 10


@parametrize_jobs(sampling.repeated_folds)
def test_repeated_folds_are_stratified_and_cover_all_records(run):
    sizes = (
        run.rows.groupby(["repeat_no", "rate", "fold_no"]).size().unstack(fill_value=0)
    )
    assert sizes.shape == (40, 5) and (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert set(run.rows.id.value_counts()) == {10}


@parametrize_jobs(
    sampling.undersample_majority, sampling.over_under_sample, medium=True
)
def test_partial_rebalancing_reaches_target_class_counts(run):
    original_rows = (
        run.rows[~run.rows.is_synthetic] if "is_synthetic" in run.rows else run.rows
    )
    expected = original_rows.rate.value_counts().to_dict() | {
        "B": 200 * len(original_rows) // 633
    }
    if "is_synthetic" in run.rows:
        expected["A"] = 110 * len(original_rows) // 633
    assert run.rows[run.rows.kept].rate.value_counts().to_dict() == expected


@parametrize_jobs(sampling.adasyn)
def test_adasyn_interpolates_between_parent_and_neighbor(run):
    rows = run.rows.set_index("id").sort_index()
    synthetic = rows[rows.is_synthetic]
    parents, neighbors = (
        rows.loc[synthetic[id_col].astype(int), X].to_numpy()
        for id_col in ("parent_id", "neighbor_id")
    )
    np.testing.assert_allclose(
        synthetic[X], parents + synthetic[["gap"]].to_numpy() * (neighbors - parents)
    )
    assert len(synthetic) and synthetic.equals(
        synthetic.sort_values(["rate", "parent_id"], kind="stable")
    )


@parametrize_jobs(transforms.power_transform, medium=True)
def test_power_transform_standardises_features_and_preserves_ranks(run):
    train = run.rows[run.rows.dataset == "train"].sort_values("id")[X]
    source = run.table("train_prepared").sort_values("id")[X]
    np.testing.assert_allclose(
        [train.mean(), train.std(ddof=0)],
        [[0] * len(X), source.nunique() > 1],
        atol=1e-9,
    )
    np.testing.assert_array_equal(train.rank(), source.rank())


@parametrize_jobs(features.pca_explained_variance)
def test_explained_variance_ratios_match_covariance_eigenvalues(run):
    variances = np.linalg.eigvalsh(run.table("train_prepared")[X].cov())[::-1]
    components = run.rows.sort_values("component_no")
    np.testing.assert_allclose(
        components.variance_share, variances / variances.sum(), atol=1e-12
    )
    assert components.cumulative_share.iloc[-1] == pytest.approx(1)


@parametrize_jobs(exploration.approx_feature_profile)
def test_approximate_profile_has_exact_counts_and_ranges(run):
    profile = run.rows.set_index("feature")
    source = run.table("train_raw")[profile.index]
    assert len(profile) == 36
    np.testing.assert_array_equal(
        profile.iloc[:, :3].T, source.agg(["count", "min", "max"])
    )
    np.testing.assert_allclose(profile.distinct_estimate, source.nunique(), atol=2)
