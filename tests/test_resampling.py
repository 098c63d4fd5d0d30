"""Check resampling against brute-force nearest neighbors."""

import numpy as np
import pandas as pd

from ratemill.operators import oversample
from tests.support import (
    make_blobs,
    pairwise_distances,
    to_sorted_pandas,
    make_labelled_df,
    nearest_neighbor_indices,
)

ROWS, LABELS = make_blobs((1, 3, 20, 45), spread=0.7)
SAME_CLASS = LABELS[:, None] == LABELS
BALANCED = {"A": 1, "B": 45, "C": 45, "D": 45}


def check_and_get_synthetic_rows(
    result: pd.DataFrame, rows: np.ndarray, features
) -> pd.DataFrame:
    """Return the synthetic rows, asserting that originals are unchanged and new ids are consecutive in label order."""
    synthetic = result[result.is_synthetic].astype({"parent_id": int})
    assert result.id.tolist() == list(range(len(result)))
    np.testing.assert_array_equal(result[~result.is_synthetic][list(features)], rows)
    assert (
        synthetic.label.tolist()
        == sorted(synthetic.label)
        == LABELS[synthetic.parent_id].tolist()
    )
    return synthetic


def assert_interpolated(
    synthetic: pd.DataFrame, rows: np.ndarray, features, neighbors: list[list[int]]
) -> None:
    assert all(
        row.neighbor_id in neighbors[row.parent_id] for row in synthetic.itertuples()
    )
    assert (
        synthetic.gap.between(0, 1, inclusive="left").all() and synthetic.gap.is_unique
    )
    start = rows[synthetic.parent_id]
    end = rows[synthetic.neighbor_id.astype(int)]
    np.testing.assert_allclose(
        synthetic[list(features)],
        start + synthetic.gap.to_numpy()[:, None] * (end - start),
    )


def test_smote_balances_classes_and_is_independent_of_partitioning(spark):
    df, roles = make_labelled_df(spark, ROWS, LABELS)
    result = to_sorted_pandas(oversample.smote(df, roles))
    neighbors = nearest_neighbor_indices(pairwise_distances(ROWS, ROWS), 5, SAME_CLASS)
    assert result.label.value_counts().to_dict() == BALANCED
    assert_interpolated(
        check_and_get_synthetic_rows(result, ROWS, roles.features),
        ROWS,
        roles.features,
        neighbors,
    )
    assert result.equals(to_sorted_pandas(oversample.smote(df.repartition(3), roles)))


def test_parent_sampling_does_not_sort_feature_columns(spark, monkeypatch):
    columns, number_rows = [], oversample.number_rows
    monkeypatch.setattr(
        oversample,
        "number_rows",
        lambda df, by: columns.extend(df.columns) or number_rows(df, by),
    )
    assert (
        to_sorted_pandas(oversample.smote(*make_labelled_df(spark, ROWS, LABELS)))
        .label.value_counts()
        .to_dict()
        == BALANCED
    )
    assert columns == ["variant", "label", "id"]


def test_balanced_classes_are_not_oversampled(spark):
    df, roles = make_labelled_df(spark, [0, 1, 5, 6], "AABB")
    assert (
        oversample.smote(df, roles).count() == oversample.adasyn(df, roles).count() == 4
    )


def test_adasyn_allocates_synthetic_rows_by_hardness(spark):
    df, roles = make_labelled_df(spark, ROWS, LABELS)
    distances = pairwise_distances(ROWS, ROWS)
    synthetic = check_and_get_synthetic_rows(
        to_sorted_pandas(oversample.adasyn(df, roles)), ROWS, roles.features
    )
    assert_interpolated(
        synthetic,
        ROWS,
        roles.features,
        nearest_neighbor_indices(distances, 5, SAME_CLASS),
    )
    hardness = (LABELS[nearest_neighbor_indices(distances, 5)] != LABELS[:, None]).sum(
        axis=1
    )
    expected_parents = []
    for row_ids in (np.flatnonzero(LABELS == label) for label in "BC"):
        sample_counts = np.rint(
            (45 - len(row_ids)) * hardness[row_ids] / hardness[row_ids].sum()
        ).astype(int)
        expected_parents += np.repeat(row_ids, sample_counts).tolist()
    assert synthetic.parent_id.tolist() == expected_parents


def test_mixed_smote_keeps_categories_valid(spark):
    codes = np.random.default_rng(8).integers(0, 3, (len(ROWS), 2))
    rows = np.column_stack([ROWS, codes])
    df, roles = make_labelled_df(spark, rows, LABELS)
    synthetic = check_and_get_synthetic_rows(
        to_sorted_pandas(oversample.smote_mixed(df, roles, ["f4", "f5"])),
        rows,
        roles.features,
    )
    penalty = np.array(
        [np.median(ROWS[LABELS == label].std(axis=0)) for label in LABELS]
    )[:, None]
    mismatches = (codes[:, None] != codes).sum(axis=2)
    neighbors = nearest_neighbor_indices(
        pairwise_distances(ROWS, ROWS) ** 2 + penalty**2 * mismatches, 5, SAME_CLASS
    )
    assert_interpolated(synthetic, ROWS, roles.features[:4], neighbors)
    modes = [
        [np.bincount(values).argmax() for values in codes[neighbors[parent]].T]
        for parent in synthetic.parent_id
    ]
    assert synthetic[["f4", "f5"]].values.tolist() == modes


def test_nominal_smote_uses_neighbor_modes_under_value_difference_metric(spark):
    codes = np.random.default_rng(9).integers(0, 4, (len(ROWS), 6))
    df, roles = make_labelled_df(spark, codes, LABELS)
    result = to_sorted_pandas(oversample.smote_nominal(df, roles))
    class_probs = [
        pd.crosstab(column, LABELS, normalize="index").loc[column].to_numpy()
        for column in codes.T
    ]
    neighbors = nearest_neighbor_indices(
        sum(
            pairwise_distances(probs, probs, "manhattan") ** 2 for probs in class_probs
        ),
        5,
        SAME_CLASS,
    )
    synthetic = check_and_get_synthetic_rows(result, codes, roles.features)
    assert result.label.value_counts().to_dict() == BALANCED
    modes = [
        [np.bincount(values).argmax() for values in codes[neighbors[parent]].T]
        for parent in synthetic.parent_id
    ]
    assert synthetic[list(roles.features)].values.tolist() == modes


def test_appended_rows_get_consecutive_ids(spark):
    df, _ = make_labelled_df(spark, [1, 2], ids=[7, 3])
    synthetic_df = make_labelled_df(spark, [9, 8])[0].drop("id")
    result = to_sorted_pandas(
        oversample.append_synthetic(df, synthetic_df, "id", ["f0"])
    )
    assert result[["id", "f0"]].values.tolist() == [[3, 2], [7, 1], [8, 8], [9, 9]]
    assert result.is_synthetic.tolist() == [False, False, True, True]
