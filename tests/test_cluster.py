"""Tests for checkpoint storage, partitioning and tree aggregation."""

from operator import attrgetter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from ratemill import cluster
from ratemill.models import training
from ratemill.operators import blocks
from ratemill.operators.moments import column_moments, correlation_matrix
from ratemill.operators.points import to_points
from tests.support import make_blobs, to_sorted_pandas, make_labelled_df


def make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    """Return a SparkSession stub with the given master URL and configuration."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        cluster.get_checkpoint_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(cluster.get_checkpoint_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_checkpoint_dir(make_fake_session("yarn", {}))


def test_spread_bounds_partition_size_after_explode(spark, monkeypatch):
    monkeypatch.setattr(cluster, "SELF_SPLITTING_ROWS", 200)
    num_rows = 50 * spark.sparkContext.defaultParallelism
    exploded_df = spark.range(0, num_rows, 1, 1).selectExpr(
        "explode(sequence(0, 9)) AS variant", "id"
    )
    result = to_sorted_pandas(
        cluster.spread(exploded_df, 10 * num_rows, 10, "variant", 10).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert (
        len(result.drop_duplicates(["variant", "id"])) == len(result) == 10 * num_rows
    )
    assert result.task.value_counts().max() < 300


def test_spread_distributes_large_groups_across_all_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    exploded_df = spark.range(5_000 * num_cores).selectExpr(
        "explode(sequence(0, 1)) AS variant", "id"
    )
    partitioned_df = cluster.spread(
        exploded_df, 10_000 * num_cores, 10, "variant", 2
    ).selectExpr("*", "spark_partition_id() AS task")
    sizes = to_sorted_pandas(
        partitioned_df.groupBy("variant", "task").count(), "variant", "task"
    )["count"]
    assert (
        len(sizes) == 2 * num_cores
        and sizes.sum() == 10_000 * num_cores
        and sizes.max() < 5_500
    )


def test_block_tree_aggregation_survives_clear_cache(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    rows = make_blobs()[0]
    with blocks.BlockTable(
        to_points(*make_labelled_df(spark, rows)).repartition(7)
    ) as table:
        for _ in range(2):
            totals = table.total(lambda block: [("sum", block.vector.sum(axis=0))])
            np.testing.assert_allclose(totals["sum"], rows.sum(axis=0))
            spark.catalog.clearCache()


def test_scan_loads_only_requested_variants(spark, monkeypatch):
    points = spark.range(62).selectExpr(
        "int(id % 3) AS variant", "id", "'A' AS label", "array(1D) AS vector"
    )
    original_unpack = blocks._unpacked
    loaded_variants = []

    def spy_on_unpack(packed):
        loaded_variants.append(
            set(original_unpack(packed).map(lambda block: block.variant).collect())
        )
        return original_unpack(packed)

    monkeypatch.setattr(blocks, "_unpacked", spy_on_unpack)
    with training.TrainingRows(points) as table:
        for variants in ([0, 1], [1], [2]):
            row_counts = table.run(
                [
                    (variant, training.single_scan_learner(attrgetter("id.size")))
                    for variant in variants
                ]
            )
            assert row_counts == [len(range(variant, 62, 3)) for variant in variants]
    assert loaded_variants == [{0, 1}, {1}, {2}]


def test_tree_aggregation_depth_scales_with_partition_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    points = spark.range(0, 54, 1, 54).selectExpr("0 AS variant", "id")

    def merge(left, right):
        return left[0] + right[0], max(left[1], right[1]) + 1

    total, merge_depth = blocks.aggregate_points(
        points, lambda block: [("ids", (block.id.sum(), 0))], merge
    )["ids"]
    assert total == sum(range(54)) and merge_depth <= 8
    assert (
        blocks.aggregate_points(
            points.limit(0), lambda block: [("rows", len(block.id))]
        )
        == {}
    )


def test_moments_are_independent_of_partitioning(spark):
    rows = make_blobs()[0] + 1e6
    df, roles = make_labelled_df(spark, rows)
    moments = column_moments(df.repartition(9), roles.features)
    np.testing.assert_allclose(moments.scatter, np.cov(rows.T) * (len(rows) - 1))
    rows[np.random.default_rng(0).random(rows.shape) < 0.5] = np.nan
    incomplete_df = make_labelled_df(spark, rows)[0].repartition(30)
    pairs = to_sorted_pandas(
        correlation_matrix(incomplete_df, roles.features), "feature_a", "feature_b"
    )
    np.testing.assert_allclose(
        pairs.correlation, pd.DataFrame(rows - 1e6).corr().to_numpy().ravel(), atol=1e-8
    )
