"""Tests for preprocessing recipes, batched data preparation and persisted tuning studies."""

import numpy as np
import pytest

from ratemill.cluster import spread
from ratemill.functions.arrays import create_local_df
from ratemill.operators import metrics
from ratemill.operators.neighbors.tiles import group_sizes
from ratemill.operators.points import to_points
from ratemill.operators.scale import fit_scaler
from ratemill.operators.split import stratified_folds
from ratemill.tuning import steps
from ratemill.tuning.variants import Preparer, prepare_folds
from tests.support import (
    make_blobs,
    pairwise_distances,
    to_sorted_pandas,
    make_labelled_df,
    nearest_neighbor_indices,
)

ROWS, LABELS = make_blobs((20, 70, 40), width=5, spread=0.8)
SPLIT = "IF(id % 4 = 0, 'validation', 'train') AS split"


def test_overall_scores_match_known_values(spark):
    predictions_df = create_local_df(
        spark, zip("AABBC", "ABBBB"), "truth string, predicted string"
    )
    assert tuple(
        metrics.overall_scores(predictions_df, "truth").first()
    ) == pytest.approx((5, 0.6, 4 / 9, 8 / 15, 47 / 90))


def test_preparer_reuses_common_step_prefix_across_calls(spark, monkeypatch):
    preparer = Preparer(
        to_points(*make_labelled_df(spark, [0, 0, 4, np.nan])).selectExpr(
            "*", "'train' AS split"
        )
    )
    first = preparer.prepare({0: [steps.Scale("minmax"), steps.Impute("mean")]})
    monkeypatch.delattr(steps.Scale, "apply")
    second = preparer.prepare({1: [steps.Scale("minmax"), steps.Impute("median")]})
    assert [
        to_sorted_pandas(prepared.real).vector[3][0] for prepared in (first, second)
    ] == [1 / 3, 0]


def test_prepare_folds_excludes_held_out_fold_from_fitting(spark):
    prepared = prepare_folds(
        to_points(*make_labelled_df(spark, [0, 2, 10, 50])),
        2,
        [steps.Scale("minmax")],
        whole=True,
    )
    scaled = (
        to_sorted_pandas(prepared.real.selectExpr("variant", "id", "vector[0] AS x"))
        .groupby("variant")
        .x.apply(list)
    )
    assert {
        fold: scaled[variant] for (_, fold), variant in prepared.variants.items()
    } == {
        0: [-0.25, -0.2, 0, 1],
        1: [0, 1, 5, 25],
        None: [0, 0.04, 0.2, 1],
    }


def test_large_table_is_repartitioned_once_for_non_replicating_steps(
    spark, monkeypatch
):
    spread_calls = []
    monkeypatch.setattr("ratemill.tuning.variants.SELF_SPLITTING_ROWS", 0)
    monkeypatch.setattr(
        "ratemill.tuning.variants.spread",
        lambda *args: spread_calls.append(args) or spread(*args),
    )
    points_df = to_points(*make_labelled_df(spark, ROWS, LABELS)).selectExpr(
        "*", "'train' AS split"
    )
    prepared = Preparer(points_df).prepare({"twice": [steps.Tomek(False)] * 2})
    kept_ids = np.arange(len(ROWS))
    for _ in range(2):
        nearest = np.ravel(
            nearest_neighbor_indices(
                pairwise_distances(ROWS[kept_ids], ROWS[kept_ids]), 1
            )
        )
        kept_ids = kept_ids[
            (nearest[nearest] != np.arange(len(kept_ids)))
            | (LABELS[kept_ids][nearest] == LABELS[kept_ids])
        ]
    assert (
        to_sorted_pandas(prepared.fitting).id.tolist() == kept_ids.tolist()
        and len(spread_calls) == 1
    )


def assert_folds_share_neighbor_searches(spark, monkeypatch, step: steps.Step) -> None:
    """Assert that a shared neighbor search yields the same rows as a separate search per fold copy.

    Also covers the case where duplicate rows from a single fold fill an entire neighbor list.
    """
    rows, labels = make_blobs((2, 60, 90), spread=0.5)
    rows[np.flatnonzero(labels == "B")[:25]] = rows[labels == "B"].mean(axis=0)
    points_df = to_points(*make_labelled_df(spark, rows, labels))
    searched_variants = set()

    def spy_group_sizes(*args):
        sizes = group_sizes(*args)
        searched_variants.update(variant for variant, *_ in sizes)
        return sizes

    def collect_resampled_rows() -> list:
        return sorted(prepare_folds(points_df, 3, [step], whole=True).table.collect())

    monkeypatch.setattr(
        "ratemill.operators.neighbors.join.group_sizes", spy_group_sizes
    )
    shared_search_rows = collect_resampled_rows()
    assert searched_variants == {0} and len(shared_search_rows) > 4 * len(rows)
    monkeypatch.setattr("ratemill.tuning.variants.FoldCopies", lambda *args: None)
    assert (
        shared_search_rows == collect_resampled_rows() and len(searched_variants) == 5
    )


def test_smote_shares_neighbor_search_across_folds(spark, monkeypatch):
    assert_folds_share_neighbor_searches(spark, monkeypatch, steps.Smote())


def test_adasyn_shares_neighbor_search_across_folds(spark, monkeypatch):
    assert_folds_share_neighbor_searches(spark, monkeypatch, steps.Adasyn())


def perfect_predictions(spark, params: dict):
    rows = [(trial_number, "validation", 0, "A", "A") for trial_number in params]
    return create_local_df(
        spark,
        rows,
        "trial_number bigint, split string, id bigint, label string, predicted string",
    )
