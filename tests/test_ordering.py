"""Tests for ranks, quantiles, row numbering and the dataset splits built on them."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratemill.functions.arrays import create_local_df
from ratemill.operators import ordering, relational, split
from ratemill.operators.quantiles import (
    QUARTILES,
    RankedValues,
    top_n_condition,
    column_quantiles,
    evenly_spaced_probabilities,
)
from tests.support import make_blobs, to_sorted_pandas, make_labelled_df

RANDOM = np.random.default_rng(1)
DOUBLES = {
    "mostly one value": np.append(
        np.full(600, 2.5), 2.5 + RANDOM.normal(size=300) * 1e-9
    ),
    "all magnitudes": np.append(
        RANDOM.normal(size=500) * 10.0 ** RANDOM.integers(-300, 300, 500),
        [0.0, -0.0, 5e-324],
    ),
    "large offset": -50_000 + RANDOM.normal(size=700).round(2),
    "constant": np.ones(50),
    "single": np.array([7.0]),
}
INTEGERS = {
    "hashes": np.append(
        RANDOM.integers(-(2**63), 2**63 - 1, 600), [-(2**63), 2**63 - 1]
    ),
    "dense and huge": 2**62 + RANDOM.permutation(3000),
}


@pytest.mark.parametrize(
    ("groups", "kind"), [(DOUBLES, "double"), (INTEGERS, "bigint")]
)
def test_ranks_are_exact_when_groups_exceed_sort_limit(spark, groups, kind):
    rows = [(name, value) for name, values in groups.items() for value in values]
    ranked = RankedValues(
        create_local_df(spark, rows, f"name string, value {kind}"),
        ["name"],
        sort_limit=4,
    )
    target_ranks = {
        (name,): np.linspace(0, len(values) - 1, 9).astype(int).tolist()
        for name, values in groups.items()
    }
    expected = {
        group: {rank: np.sort(groups[group[0]])[rank] for rank in ranks}
        for group, ranks in target_ranks.items()
    }
    assert ranked.at(target_ranks) == expected


def test_quantiles_interpolate_and_ignore_missing_values(spark):
    rows = np.column_stack([RANDOM.exponential(size=101), np.full(101, np.nan)])
    rows[::7, 0] = np.nan
    df, roles = make_labelled_df(spark, rows)
    quantiles = column_quantiles(df, roles.features, evenly_spaced_probabilities(16))
    assert quantiles["f0"] == pytest.approx(
        np.nanquantile(rows[:, 0], np.linspace(0, 1, 17))
    )
    assert quantiles["f1"] is None
    approx_quartiles = column_quantiles(df, ["f0"], QUARTILES, relative_error=0.01)[
        "f0"
    ]
    non_missing = np.sort(rows[~np.isnan(rows)])
    ranks = np.searchsorted(non_missing, approx_quartiles, side="right")
    assert ranks == pytest.approx(
        [float(q * len(non_missing)) for q in QUARTILES],
        abs=0.01 * len(non_missing) + 1,
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (1, [4]), (3, [1, 3, 4]), (5, [0, 1, 3, 4, 5])]
)
def test_top_n_breaks_ties_by_id(spark, count, expected):
    df, _ = make_labelled_df(spark, [1, 2, np.nan, 2, 3, 2])
    assert (
        to_sorted_pandas(df.where(top_n_condition(df, "f0", "id", count))).id.tolist()
        == expected
    )


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "id * 7 AS id", "IF(id % 3 = 0, id % 5, 2) AS lead"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = ordering.number_rows(df, ["lead", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = to_sorted_pandas(
        numbered_df.selectExpr("*", "spark_partition_id() AS part"), "lead", "id"
    )
    assert rows.row_no.tolist() == list(range(3000))
    assert rows.part.value_counts().max() < 1500


def test_number_rows_handles_empty_input(spark):
    assert ordering.number_rows(spark.range(0), ["id"]).count() == 0


def test_rows_are_repeated_across_chunks(spark):
    repeat_counts = [0, 1, ordering.REPEAT_CHUNK + 2]
    repeated_df = ordering.repeat_rows(
        create_local_df(spark, enumerate(repeat_counts), "id int, times bigint"),
        "times",
        "copy",
    )
    assert to_sorted_pandas(repeated_df, "id", "copy")["copy"].tolist() == [
        0,
        *range(repeat_counts[2]),
    ]


def test_top_rows_per_group_keeps_ties_unless_given_a_tiebreaker(spark):
    rows = [(1, "s", 0.5), (2, "s", 0.7), (3, "s", 0.7), (4, "t", None)]
    df = create_local_df(spark, rows, "id int, series string, score double")
    assert to_sorted_pandas(
        ordering.top_rows_per_group(df, ["series"], "score")
    ).id.tolist() == [2, 3]
    assert to_sorted_pandas(
        ordering.top_rows_per_group(df, ["series"], "score", first_by="id")
    ).id.tolist() == [2]


@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.floats(0, 1))
def test_class_quotas_sum_to_total_and_are_proportional(sizes, fraction):
    sample_size = int(fraction * sum(sizes))
    quotas = split.allocate_class_quotas(dict(enumerate(sizes)), sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[i] - sample_size * size / sum(sizes)) < 1
        for i, size in enumerate(sizes)
    )


def test_holdout_fractions_use_decimal_arithmetic():
    assert split.holdout_row_count(0.1, 30) == 3
    assert split.holdout_row_count(0.3, 11, math.floor) == 3
    with pytest.raises(ValueError):
        split.holdout_row_count(12, 11)


def test_random_split_is_exact_and_independent_of_partitioning(spark):
    df, roles = make_labelled_df(spark, *make_blobs())
    held_out = to_sorted_pandas(split.split_random(df, roles, 0.25, seed=3)).held_out
    assert held_out.sum() == 28
    assert held_out.equals(
        to_sorted_pandas(
            split.split_random(df.repartition(3), roles, 0.25, seed=3)
        ).held_out
    )
    assert not held_out.equals(
        to_sorted_pandas(split.split_random(df, roles, 0.25, seed=4)).held_out
    )
    assert held_out.equals(
        to_sorted_pandas(ordering.shuffle_rows(df, "id", seed=3)).shuffle_pos < 28
    )


@pytest.mark.parametrize("count", [0, 4, 10])
def test_ordered_split_holds_out_the_last_rows(spark, count):
    held_out = to_sorted_pandas(
        split.split_ordered(spark.range(0, 30, 3), "id", count)
    ).held_out
    assert held_out.tolist() == [False] * (10 - count) + [True] * count


def test_stratified_split_meets_each_quota(spark):
    df, roles = make_labelled_df(spark, *make_blobs((1, 15, 60, 35)))
    holdout_counts = (
        to_sorted_pandas(split.split_stratified(df, roles, 0.3, rounding=math.floor))
        .groupby("label")
        .held_out.sum()
    )
    assert holdout_counts.to_dict() == {"A": 0, "B": 5, "C": 18, "D": 10}


def test_repeated_folds_are_balanced_and_independent(spark):
    df, roles = make_labelled_df(spark, *make_blobs((3, 400, 97)))
    rows = to_sorted_pandas(
        split.repeated_folds(df, roles, folds=5, repeats=3), "repeat_no", "id"
    )
    sizes = rows.groupby(["repeat_no", "label", "fold_no"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() == 1
    folds = rows.fold_no.to_numpy().reshape(3, -1)
    assert 0.12 < (folds[0] == folds[1]).mean() < 0.28


def test_salted_join_spreads_skewed_key_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_PART", 256)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    right_df = (
        session.range(0, 30_000, 2)
        .union(session.range(1))
        .selectExpr("id AS key", "-id AS value")
    )
    joined_df = relational.salted_join(left_df, right_df, ["key"], ["id"], "left")
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key", "left").collect()
    )
    partition_sizes = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .where("key = 0")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 8 and max(size for _, size in partition_sizes) < 7_000
    )
