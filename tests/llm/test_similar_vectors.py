import math

import numpy as np
import pytest

from ratemill.llm.cross_polytope import CrossPolytopes, hadamard_transform
from ratemill.llm.similar_vectors import nearest_by_cosine
from tests.llm.corpus import table

SCHEMA = "vec_id bigint, embedding array<double>"


def test_recall_holds_beyond_calibration_sample_with_skewed_buckets(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 48))
    vectors[1::3] = vectors[0] + 0.05 * vectors[1::3]
    vectors[2::30] = vectors[2]
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbors = nearest_by_cosine(
        df.where("vec_id % 10 = 2"), df, calibration_queries=100, cell_values=48 * 128
    )
    neighbors = neighbors.toArrow().to_pandas().sort_values(["query_id", "rank"])

    query_ids = np.arange(2, 6000, 10)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[query_ids] @ unit_vectors.T
    similarities[np.arange(len(query_ids)), query_ids] = -2
    ids, scores, ranks = (
        neighbors[name].to_numpy().reshape(len(query_ids), 5)
        for name in ("vec_id", "score", "rank")
    )
    np.testing.assert_allclose(
        scores, np.take_along_axis(similarities, ids, axis=1), atol=1e-14
    )
    assert (ranks == [1, 2, 3, 4, 5]).all() and (np.diff(scores) <= 0).all()
    assert np.mean(scores >= np.sort(similarities)[:, [-5]] - 1e-14) >= 0.9
    assert ids[query_ids == 32].tolist() == [[2, 62, 92, 122, 152]]
    assert ids[query_ids == 5972].tolist() == [[2, 32, 62, 92, 122]]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [math.inf, 1.0]]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (4, [0.0, 1e-300]),
        (3, [0.0, 0.0, 2.0]),
        (5, [3.0, 4.0]),
    ]
    df = table(
        spark,
        [
            *enumerate(invalid_vectors, 10),
            *valid_rows,
            *valid_rows[-1:],
            (None, [1.0, 0.0]),
            (20, [7.0]),
        ],
        SCHEMA,
    )
    df = df.selectExpr(
        "vec_id",
        "IF(vec_id = 20, array(double('nan'), 1), embedding) AS embedding",
        "0 AS score",
    )
    neighbors = nearest_by_cosine(df, df).orderBy("query_id", "rank").collect()
    assert [row.query_id for row in neighbors] == sorted([1, 2, 3, 4, 5] * 4)
    assert [(row.vec_id, row.score) for row in neighbors[:4]] == [
        (5, 0.6),
        (3, 0),
        (4, 0),
        (2, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    rows = table(spark, rows, SCHEMA)
    assert nearest_by_cosine(rows, rows).count() == 0


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & col).bit_count() for col in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), matrix)


def test_probes_start_at_query_bucket_are_prefix_stable_and_cover_all_buckets():
    hash_family = CrossPolytopes.draw(6, 10, 2, seed=1)
    vectors = np.random.default_rng(1).normal(size=(20, 6))
    all_probes = hash_family.probes(vectors, 1, 1024)
    assert (np.sort(all_probes) == np.arange(1024, 2048)).all()
    assert (all_probes[:, 0] == hash_family.buckets(vectors)[:, 1]).all()
    assert (all_probes[:, :30] == hash_family.probes(vectors, 1, 30)).all()
