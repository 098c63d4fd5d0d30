"""Check neighbor searches against brute force on data with many ties and duplicates."""

import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.cluster import materialize, get_checkpoint_dir
from ratemill.functions.arrays import matrix_to_list_array
from ratemill.operators.impute import fit_neighbor_imputer, find_nearest_donors
from ratemill.operators.neighbors import (
    kernel,
    knn_join,
    nearest,
    packs,
    routing,
    shells,
    tiles,
)
from ratemill.operators.neighbors.cells import CellIndex, assign_cells
from ratemill.operators.neighbors.kernel import Probes, k_best
from ratemill.operators.neighbors.metrics import get_metric
from ratemill.operators.points import to_points
from ratemill.operators.relational import shuffle_join
from tests.support import (
    make_blobs,
    pairwise_distances,
    to_sorted_pandas,
    make_labelled_df,
    collect_matrix,
    nearest_neighbor_indices,
)

METRICS = ("euclidean", "manhattan", "chebyshev")


def crowded(num_rows: int, num_features: int = 3) -> np.ndarray:
    """Generate points on a coarse grid, a third of which are duplicates of one point."""
    points = (
        np.random.default_rng(2).normal(size=(num_rows, num_features)).round(1) * 10
    )
    points[::3] = points[0]
    return points.round()


def neighbor_ids(neighbors_df) -> list[list[int]]:
    return [
        list(ids)
        for ids in to_sorted_pandas(
            neighbors_df.selectExpr("id", "neighbors.id AS ids")
        ).ids
    ]


@pytest.fixture
def kept_checkpoints(spark, monkeypatch):
    """Keep a reference to each checkpointed DataFrame so Spark's cleaner can't delete files before they are counted."""
    df_class, checkpoints = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    return checkpoints


@settings(max_examples=60, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    k=st.integers(1, 70),
    metric=st.sampled_from([*METRICS, "shared_euclidean"]),
    offset=st.sampled_from([0.0, 2.0**30]),
    outlier=st.sampled_from([1.0, 2.0**100]),
    farthest=st.booleans(),
)
def test_approximate_screening_preserves_exact_neighbors(
    seed, k, metric, offset, outlier, farthest
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-6, 6, (rng.integers(21, 700), 4)) / 8 + offset
    points[[0, -1], 0] *= outlier
    if metric == "shared_euclidean":
        points[rng.random(points.shape) < 0.3], farthest = np.nan, False
    queries, candidates = points[:20], points[20:]
    indices, _ = k_best(
        queries, candidates, np.arange(len(candidates)), k, get_metric(metric), farthest
    )
    for actual, row in zip(indices, pairwise_distances(queries, candidates, metric)):
        expected = [
            i
            for i in np.argsort(-row if farthest else row, kind="stable")[:k]
            if row[i] < np.inf
        ]
        assert actual[actual >= 0].tolist() == expected


@pytest.mark.parametrize("name", ["manhattan", "chebyshev"])
def test_prefilter_skips_most_screening_and_preserves_neighbors(name):
    points = np.random.default_rng(7).standard_t(4, (20_060, 6)).round(1)
    points[[0, -1], 0] = 1e9
    queries = points[:60]
    candidates = points[60:]
    metric = get_metric(name)
    screened_counts = []

    def spy_screen(*args):
        screen = metric.screen(*args)
        return lambda rows, span, scores: (
            screened_counts.append(scores.size),
            screen(rows, span, scores),
        )

    indices, _ = k_best(
        queries,
        candidates,
        np.arange(len(candidates)),
        9,
        metric._replace(screen=spy_screen),
    )
    assert (
        indices.tolist()
        == np.argsort(pairwise_distances(queries, candidates, name), kind="stable")[
            :, :9
        ].tolist()
    )
    assert sum(screened_counts) < len(queries) * len(candidates) / 2


def test_cell_search_has_bounded_peak_memory():
    candidates = np.random.default_rng(10).normal(size=(40_000, 32))
    probes = Probes(np.arange(len(candidates)) // 1000, np.ones((20, 40), bool))
    tracemalloc.start()
    indices, _ = k_best(
        candidates[:20],
        candidates,
        np.arange(40_000),
        3,
        get_metric("euclidean"),
        probes=probes,
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert indices[:, 0].tolist() == list(range(20))
    assert peak_bytes < 2.5 * candidates.nbytes


@pytest.mark.parametrize("block_rows", [100, 10], ids=["all tiles", "pruned by cells"])
def test_self_join_over_many_blocks_is_exact(spark, block_rows):
    points = crowded(330)
    df, roles = make_labelled_df(spark, points)
    result = to_sorted_pandas(
        knn_join(df, df, roles, 4, METRICS, exclude_self=True, block_rows=block_rows),
        "id",
        "neighbor_rank",
    )
    for metric, group in result.groupby("metric"):
        distances = pairwise_distances(points, points, metric)
        assert group.neighbor_id.to_numpy().reshape(
            -1, 4
        ).tolist() == nearest_neighbor_indices(distances, 4)
        assert (
            group.distance.tolist() == distances[group.id, group.neighbor_id].tolist()
        )


def test_tree_merge_of_neighbor_lists_is_exact(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MERGE_FAN_IN", 2)
    points = crowded(70)
    points_df = to_points(*make_labelled_df(spark, points))
    result = nearest(
        points_df.where("id < 9"), points_df, 3, farthest=True, block_rows=10
    )
    assert (
        neighbor_ids(result)
        == np.argsort(-pairwise_distances(points[:9], points), kind="stable")[
            :, :3
        ].tolist()
    )


def test_pruning_inner_candidates_preserves_farthest_neighbors(spark, monkeypatch):
    monkeypatch.setattr(shells, "OUTERMOST", 6)
    points = crowded(400)
    points_df = to_points(*make_labelled_df(spark, points))
    result = nearest(points_df, points_df, 3, farthest=True, block_rows=100)
    assert (
        neighbor_ids(result)
        == np.argsort(-pairwise_distances(points, points), kind="stable")[
            :, :3
        ].tolist()
    )


@pytest.mark.parametrize("recall", [None, 1.0])
def test_groups_smaller_than_k_return_all_available_neighbors(spark, recall):
    points, labels = make_blobs((1, 3, 40))
    points_df = to_points(*make_labelled_df(spark, points, labels))
    result = nearest(
        points_df, points_df, 5, by=["label"], exclude_self=True, recall=recall
    )
    assert neighbor_ids(result) == nearest_neighbor_indices(
        pairwise_distances(points, points), 5, labels[:, None] == labels
    )


def test_duplicates_in_same_fold_do_not_mask_neighbors_in_other_folds(spark):
    points, folds = crowded(90), np.arange(90) // 30
    points_df = to_points(*make_labelled_df(spark, points)).selectExpr(
        "*", "int(id DIV 30) AS fold_no"
    )
    result = nearest(points_df, points_df, 3, outside="fold_no")
    assert neighbor_ids(result) == nearest_neighbor_indices(
        pairwise_distances(points, points), 3, folds[:, None] != folds
    )


def test_empty_queries_or_candidates(spark):
    points_df = to_points(*make_labelled_df(spark, [1, 2]))
    assert neighbor_ids(nearest(points_df, points_df.where("id < 0"), 3)) == [[], []]
    assert nearest(points_df.where("id < 0"), points_df, 3).count() == 0


def test_approximate_search_meets_target_recall_and_finds_duplicates(spark):
    points = np.random.default_rng(3).normal(size=(2400, 6))
    points[::3] = points[0]
    df, roles = make_labelled_df(spark, points)
    result = to_sorted_pandas(
        knn_join(df, df, roles, 5, recall=0.95, block_rows=700), "id", "neighbor_rank"
    )
    distances = pairwise_distances(points, points)
    neighbor_distances = result.distance.to_numpy().reshape(-1, 5)
    assert result.distance.to_numpy() == pytest.approx(
        distances[result.id, result.neighbor_id]
    )
    assert not result.duplicated(["id", "neighbor_id"]).any()
    assert (neighbor_distances[:, 0] == 0).all()
    assert 0.93 < (neighbor_distances <= np.sort(distances)[:, [4]] + 1e-12).mean() < 1


def test_checkpoint_size_does_not_scale_with_shards_per_query(spark):
    points = np.random.default_rng(6).normal(size=(1200, 32))
    points_df = to_points(*make_labelled_df(spark, points))
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    result = nearest(points_df, points_df, 3, recall=0.95, block_rows=40)
    assert (
        sum(
            part.stat().st_size
            for part in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        < 12 * points.nbytes
    )
    assert result.where("size(neighbors) = 3").count() == len(points)


def checkpoint_size_ratio(spark, points: np.ndarray, queries, candidates) -> float:
    """Run and verify an exact packed search, then return the ratio of checkpointed bytes to input bytes."""
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    result = nearest(queries, candidates, 2, exclude_self=True, block_rows=100)
    assert neighbor_ids(result) == nearest_neighbor_indices(
        pairwise_distances(points, points), 2
    )
    return (
        sum(
            part.stat().st_size
            for part in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        / points.nbytes
    )


def test_exact_search_does_not_recheckpoint_candidates_with_cell_assignments(
    spark, kept_checkpoints
):
    points = np.random.default_rng(16).normal(size=(450, 64))
    queries, candidates = (
        to_points(*make_labelled_df(spark, points)) for _ in range(2)
    )
    assert checkpoint_size_ratio(spark, points, queries, candidates) < 7


def test_exact_self_join_checkpoints_only_packed_queries(spark, kept_checkpoints):
    points = np.random.default_rng(17).normal(size=(450, 64))
    points_df = to_points(*make_labelled_df(spark, points))
    assert checkpoint_size_ratio(spark, points, points_df, points_df) < 6


def count_vector_tables(checkpoints: list) -> int:
    """Count the checkpoints that contain packed or unpacked vectors, excluding the clustering sample."""
    column_sets = [set(df.columns) for df in checkpoints if "draw" not in df.columns]
    return sum(
        bool(columns & {"vector", "queries", "candidates"}) for columns in column_sets
    )


def test_self_join_reuses_packed_rows_for_both_sides(spark, kept_checkpoints):
    points = np.random.default_rng(19).normal(size=(450, 8))
    points_df = to_points(*make_labelled_df(spark, points))
    result = nearest(points_df, points_df, 2, exclude_self=True, block_rows=100)
    assert neighbor_ids(result) == nearest_neighbor_indices(
        pairwise_distances(points, points), 2
    )
    assert count_vector_tables(kept_checkpoints) == 2


@pytest.mark.parametrize(("broadcast_points", "ranked_rows"), [(5, 110), (0, 330)])
def test_deduplication_shuffles_only_heavily_duplicated_points(
    spark, monkeypatch, broadcast_points, ranked_rows
):
    points = crowded(330)
    ranked_counts = []
    top_rows = routing.top_rows
    monkeypatch.setattr(routing, "MAX_CROWDED_POINTS", broadcast_points)
    monkeypatch.setattr(
        routing,
        "top_rows",
        lambda df, *args: ranked_counts.append(df.count()) or top_rows(df, *args),
    )
    queries, candidates = (
        to_points(*make_labelled_df(spark, points)) for _ in range(2)
    )
    result = nearest(queries, candidates, 4, exclude_self=True, block_rows=70)
    assert neighbor_ids(result) == nearest_neighbor_indices(
        pairwise_distances(points, points), 4
    )
    assert ranked_counts == [ranked_rows]


def test_approximate_self_join_assigns_cells_and_packs_rows_once(
    spark, kept_checkpoints
):
    points = np.random.default_rng(20).normal(size=(90, 4))
    points_df = to_points(*make_labelled_df(spark, points))
    result = nearest(points_df, points_df, 3, exclude_self=True, recall=1.0)
    assert neighbor_ids(result) == nearest_neighbor_indices(
        pairwise_distances(points, points), 3
    )
    assert count_vector_tables(kept_checkpoints) == 3


def test_filtered_self_join_does_not_checkpoint_queries_separately(
    spark, kept_checkpoints
):
    points = np.random.default_rng(21).normal(size=(450, 4))
    row_ids = np.arange(450)
    points[150:] += 50
    points_df = to_points(*make_labelled_df(spark, points))
    result = nearest(
        points_df,
        points_df,
        3,
        only="id < 150 AND id % 3 = 1",
        exclude_self=True,
        block_rows=12,
    )
    expected = nearest_neighbor_indices(pairwise_distances(points, points), 3)
    assert neighbor_ids(result) == [expected[row_id] for row_id in row_ids[1:150:3]]
    assert count_vector_tables(kept_checkpoints) == 2


def test_batched_search_of_large_groups_is_exact(spark, monkeypatch):
    monkeypatch.setattr(packs, "BATCH_ROWS", 200)
    points, row_ids = crowded(300), np.arange(300)
    points_df = to_points(*make_labelled_df(spark, points, row_ids % 2)).selectExpr(
        "*", "int(id DIV 100) AS fold_no"
    )
    result = nearest(
        points_df, points_df, 40, by=["label"], outside="fold_no", block_rows=15
    )
    allowed = (row_ids[:, None] % 2 == row_ids % 2) & (
        row_ids[:, None] // 100 != row_ids // 100
    )
    assert neighbor_ids(result) == nearest_neighbor_indices(
        pairwise_distances(points, points), 40, allowed
    )


@pytest.mark.parametrize("name", [*METRICS, "shared_euclidean", "profile/2"])
def test_prunes_only_cells_outside_search_radius(name):
    rng = np.random.default_rng(8)
    metric = get_metric(name)
    centroids = 6 * rng.normal(size=(12, 8))
    points = np.repeat(centroids, 40, axis=0) + rng.standard_t(5, (480, 8))
    if name == "shared_euclidean":
        points[rng.random(points.shape) < 0.05] = np.nan
    points = points[np.argsort(assign_cells(points, centroids))]
    cell_ids = assign_cells(points, centroids)
    distances = metric.score((points[:, None] - points).reshape(-1, 8)).reshape(
        480, 480
    ) ** (0.5 if metric.squared else 1)
    cells = CellIndex(centroids, np.bincount(cell_ids), np.zeros(12, int))
    probed_fractions = []
    for radii in np.sort(distances).T[[5, 100, 300]]:
        probe_mask = cells.within(metric, points, cell_ids, radii, points, cell_ids)
        assert probe_mask[:, cell_ids][distances <= radii[:, None]].all()
        probed_fractions.append(probe_mask.mean())
    assert probed_fractions[0] < 0.4


def test_donor_search_across_many_shards_is_exact(spark):
    rng = np.random.default_rng(9)
    points = (rng.integers(0, 99, (240, 1)) + rng.integers(0, 20, (240, 10))).astype(
        float
    )
    points[
        rng.random(points.shape) < [0, 0, 0.02, 0.02, 0.02, 0.02, 0.1, 0.1, 0.3, 0.9]
    ] = np.nan
    points_df = to_points(*make_labelled_df(spark, points))
    donors = nearest(
        points_df, points_df, 3, "shared_euclidean", having="feature", block_rows=30
    )
    donors = to_sorted_pandas(
        donors.selectExpr("id", "feature", "neighbors.id AS ids"), "id", "feature"
    )
    assert (
        donors[["id", "feature"]].to_numpy().tolist()
        == np.argwhere(np.isnan(points)).tolist()
    )
    order = np.argsort(
        pairwise_distances(points, points, "shared_euclidean").round(9), kind="stable"
    )
    for row_id, feature, ids in donors.itertuples(index=False):
        assert (
            list(ids)
            == [i for i in order[row_id] if not np.isnan(points[i, feature])][:3]
        )


def test_routing_rows_to_cells_uses_one_shuffle(spark, monkeypatch, capsys):
    points = np.random.default_rng(11).normal(size=(300, 4))
    points_df = to_points(*make_labelled_df(spark, points))
    monkeypatch.setattr(
        "ratemill.operators.neighbors.routing.materialize",
        lambda df: df.explain() or materialize(df),
    )
    result = nearest(points_df, points_df, 2, exclude_self=True, block_rows=50)
    assert capsys.readouterr().out.count(" Exchange ") == 1
    assert neighbor_ids(result) == nearest_neighbor_indices(
        pairwise_distances(points, points), 2
    )


@pytest.mark.parametrize("name", ["manhattan", "chebyshev"])
def test_prefilter_prunes_high_dimensional_rows_even_for_outlier_queries(name):
    points = np.random.default_rng(12).integers(-40, 40, (9_040, 24)) / 8
    points[:20, 0] += 100
    queries = points[:40]
    candidates = points[40:]
    metric = get_metric(name)
    distances = pairwise_distances(queries, candidates, name)
    upper_bounds = np.sort(distances)[:, 4].astype(np.float32)
    prefilter = metric.sieve(*map(np.float32, (queries, candidates)))
    keep_mask = prefilter(
        np.arange(len(queries)), slice(0, len(candidates)), upper_bounds
    )
    assert (
        keep_mask[distances <= upper_bounds[:, None]].all() and keep_mask.mean() < 0.05
    )
    indices, _ = k_best(queries, candidates, np.arange(len(candidates)), 5, metric)
    assert indices.tolist() == np.argsort(distances, kind="stable")[:, :5].tolist()


@pytest.mark.parametrize("classes", [2, 3, 4])
def test_prefilter_prunes_class_profiles_and_preserves_neighbors(classes):
    rng = np.random.default_rng(13)
    metric = get_metric(f"profile/{classes}")
    screened_counts = []
    points = (
        rng.multinomial(8, np.ones(classes) / classes, (20_060, 6)).reshape(20_060, -1)
        / 8
    )
    queries, candidates = points[:60], points[60:]

    def spy_screen(*args):
        screen = metric.screen(*args)
        return lambda rows, span, scores: (
            screened_counts.append(scores.size),
            screen(rows, span, scores),
        )

    indices, _ = k_best(
        queries,
        candidates,
        np.arange(len(candidates)),
        5,
        metric._replace(screen=spy_screen),
    )
    distances = np.array([metric.score(query - candidates) for query in queries])
    assert indices.tolist() == np.argsort(distances, kind="stable")[:, :5].tolist()
    assert sum(screened_counts) < distances.size / 2


@pytest.mark.parametrize("name", METRICS)
def test_large_tile_prunes_distant_candidates_and_stays_exact(monkeypatch, name):
    points = np.random.default_rng(14).integers(0, 30, (16_500, 3)).astype(float)
    points[::50], points[[1, -1], 0] = points[0], 2.0**40
    queries = points[:2_500]
    candidates = points[2_500:]
    folds = np.arange(14_000) % 3
    rule = kernel.Eligibility(folds[:2_500], np.c_[:3] != folds)
    comparison_counts = []
    visit = kernel._CandidateSelector._visit

    def spy_visit(selector, rows, span):
        comparison_counts.append(len(rows) * (span.stop - span.start))
        return visit(selector, rows, span)

    monkeypatch.setattr(kernel._CandidateSelector, "_visit", spy_visit)
    indices, neighbor_distances = k_best(
        queries, candidates, np.arange(len(candidates)), 7, get_metric(name), rule=rule
    )
    distances = np.where(
        rule.allowed[folds[:300]],
        pairwise_distances(queries[:300], candidates, name),
        np.inf,
    )
    assert (
        indices[:300].tolist() == np.argsort(distances, kind="stable")[:, :7].tolist()
    )
    assert neighbor_distances[:300].tolist() == np.sort(distances)[:, :7].tolist()
    assert sum(comparison_counts) < len(queries) * len(candidates) / 3


def test_sparse_donors_are_probed_without_scanning_their_entire_cell():
    rng = np.random.default_rng(15)
    centroids = np.outer(np.arange(20), [100.0, 0, 0, 0])
    cell_ids = np.repeat(np.arange(20), 30)
    zeros = np.zeros(600, np.int32)
    points = centroids[cell_ids] + rng.normal(size=(600, 4))
    points[::30, 0] = np.nan
    cells = {0: CellIndex(centroids, np.bincount(cell_ids), np.zeros(20, int))}
    columns = {
        "id": np.arange(600),
        "vector": matrix_to_list_array(points),
        "_cell": cell_ids,
    }
    columns |= dict.fromkeys(["variant", "_shard", "_part", "_task"], zeros)
    packed_candidates = packs._pack_candidates(cells, pa.table(columns))
    queries = pa.table(
        columns | {"_k": zeros + 3, "_metric": ["shared_euclidean"] * 600}
    ).slice(1, 29)
    request = tiles.SearchRequest(("variant",), (), False, False, None, None, 600)
    queries = packs._unpacked(
        packs._pack_queries(request, cells, {0: 15}, queries, packed_candidates)[
            "queries"
        ][0]
    )
    donors = packs._unpacked(packed_candidates["candidates"][0])
    probe_mask = packs._select_probe_cells(cells[0], queries, donors)[
        :, np.unique(donors["_cell"], return_inverse=True)[1]
    ]
    assert set(donors["id"].to_numpy()[probe_mask.any(axis=0)]) == {
        *range(30),
        *range(30, 15 * 30, 30),
    }


def test_query_packing_scores_cells_in_slices_to_bound_memory(monkeypatch):
    monkeypatch.setattr(packs, "SLICE_ROWS", 1_000)
    points = np.random.default_rng(22).normal(size=(12_000, 3))
    zeros = np.zeros(12_000, np.int32)
    cell_ids = assign_cells(points, points[:200])
    cells = {0: CellIndex(points[:200], np.bincount(cell_ids), np.zeros(200, int))}
    columns = {
        "id": np.arange(12_000),
        "vector": matrix_to_list_array(points),
        "_cell": cell_ids,
    }
    columns |= dict.fromkeys(["variant", "_shard", "_part", "_task"], zeros)
    packed_candidates = packs._pack_candidates(cells, pa.table(columns))
    queries = pa.table(columns | {"_k": zeros + 1, "_metric": ["euclidean"] * 12_000})
    request = tiles.SearchRequest(("variant",), (), False, False, None, None, 12_000)
    tracemalloc.start()
    packed_queries = packs._pack_queries(
        request, cells, {0: 5}, queries, packed_candidates
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        packs._unpacked(packed_queries["queries"][0])["_reach"].to_pylist()
        == [0] * 12_000
    )
    assert peak_bytes < 12_000 * 200 * 8


def test_imputer_join_shuffles_only_incomplete_rows(spark, monkeypatch):
    (df, roles), shuffled_counts = (
        make_labelled_df(spark, [(1, 10), (2, np.nan), (3, 30), (9, 90)]),
        [],
    )

    def spy_shuffle_join(left, *args):
        shuffled_counts.append(left.count())
        return shuffle_join(left, *args)

    monkeypatch.setattr("ratemill.operators.impute.shuffle_join", spy_shuffle_join)
    imputed = collect_matrix(
        fit_neighbor_imputer(df, roles, k=2).transform(df), roles.features
    )
    assert imputed.tolist() == [
        [1, 10],
        [2, 20],
        [3, 30],
        [9, 90],
    ] and shuffled_counts == [1]


def test_single_missing_value_needs_one_search_when_nearest_rows_lack_the_feature(
    monkeypatch,
):
    rng, query_counts = np.random.default_rng(18), []
    queries = rng.normal(size=(30, 6))
    donors = rng.normal(size=(5_000, 6))
    donors[rng.random(donors.shape) < 0.1] = np.nan
    queries[:, 0], queries[:, 5], donors[:40] = 1, np.nan, [1, *[np.nan] * 5]
    monkeypatch.setattr(
        tiles,
        "k_best",
        lambda batch, *args: query_counts.append(len(batch)) or k_best(batch, *args),
    )
    query_table = pa.table(
        {
            "vector": matrix_to_list_array(queries),
            "_k": [3] * 30,
            "_metric": ["shared_euclidean"] * 30,
        }
    )
    request = tiles.SearchRequest(
        ("variant",), (), False, False, None, "feature", 5_000
    )
    result = tiles.search_tile(
        request,
        query_table,
        pa.table({"id": np.arange(5_000), "vector": matrix_to_list_array(donors)}),
    )
    distances = np.where(
        np.isnan(donors[:, 5]),
        np.inf,
        pairwise_distances(queries, donors, "shared_euclidean"),
    )
    assert [
        [neighbor["id"] for neighbor in row] for row in result["neighbors"].to_pylist()
    ] == np.argsort(distances)[:, :3].tolist()
    assert sum(query_counts) == len(queries)


def test_donors_are_selected_per_missing_value(spark):
    nan = np.nan
    df, roles = make_labelled_df(
        spark,
        [
            (1, 1, nan),
            (1, 2, nan),
            (2, nan, 10),
            (3, 3, 20),
            (9, 9, 90),
            (nan, nan, nan),
        ],
    )
    imputed = collect_matrix(
        fit_neighbor_imputer(df, roles, k=2).transform(df), roles.features
    )
    assert imputed.tolist() == [
        [1, 1, 15],
        [1, 2, 15],
        [2, 1.5, 10],
        [3, 3, 20],
        [9, 9, 90],
        [3.2, 3.75, 40],
    ]


@pytest.mark.parametrize("recall", [None, 1.0])
def test_one_query_per_incomplete_row_finds_nearest_donors_even_for_sparse_features(
    spark, monkeypatch, recall
):
    points = np.random.default_rng(4).integers(0, 50, (300, 5)).astype(float)
    points[np.random.default_rng(5).random(points.shape) < [0, 0.1, 0.3, 0.9, 0.99]] = (
        np.nan
    )
    points_df = to_points(*make_labelled_df(spark, points))
    recorded_sizes = []

    def spy_group_sizes(*args):
        recorded_sizes.append(tiles.group_sizes(*args))
        return recorded_sizes[-1]

    monkeypatch.setattr(
        "ratemill.operators.neighbors.join.group_sizes", spy_group_sizes
    )
    donors = find_nearest_donors(points_df, points_df, 3, recall).selectExpr(
        "id", "feature", "neighbors.id AS ids"
    )
    donors = to_sorted_pandas(donors, "id", "feature")
    assert recorded_sizes[0][0,].queries == np.isnan(points).any(axis=1).sum()
    assert (
        donors[["id", "feature"]].to_numpy().tolist()
        == np.argwhere(np.isnan(points)).tolist()
    )
    order = np.argsort(
        pairwise_distances(points, points, "shared_euclidean").round(9), kind="stable"
    )
    for row_id, feature, ids in donors.itertuples(index=False):
        assert (
            list(ids)
            == [i for i in order[row_id] if not np.isnan(points[i, feature])][:3]
        )


@pytest.mark.parametrize(
    "options",
    [{"k": 0}, {"k": 1, "metric": "cosine"}, {"k": 1, "recall": 0.9, "farthest": True}],
)
def test_rejects_invalid_search_options(spark, options):
    points_df = to_points(*make_labelled_df(spark, [1, 2]))
    with pytest.raises(ValueError):
        nearest(points_df, points_df, **options)
