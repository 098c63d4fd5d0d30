import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.functions.arrays import create_local_df
from ratemill.llm.components import connected_components
from ratemill.llm.jaccard import JaccardJoin
from ratemill.llm.prefixes import choose_prefix_extension, shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_rows,
    table,
    words,
)


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_links(rows, width=5, threshold=Fraction(4, 5)):
    doc_shingles = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(doc_shingles, 2)
        if x and len(x & y) >= threshold * len(x | y)
    )
    return {(max(pair), min(pair)) for pair in edges if pair[0] != pair[1]}


def least_reachable(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = rng.choice(["", *words(rng, 2)])
    return edited


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b b c", "A\tB\n\nC ", "É", "é"]
    for length in (6, 12, 30, 60, 100, 150, 400):
        original = words(rng, length)
        texts += [
            " ".join(
                apply_random_edits(rng, original, rng.randint(0, 1 + length // 40))
            )
            for _ in range(14)
        ]
    window_source = words(rng, 400)
    shared_suffix = words(rng, 120)
    long_doc = words(rng, 60_000)
    texts += [
        " ".join(window_source[start : start + 100]) for start in range(0, 300, 9)
    ]
    texts += [
        " ".join(words(rng, rng.randint(5, 60)) + shared_suffix) for _ in range(40)
    ]
    # Sets of 100, 80 and 63 shingles: the first two match exactly at the threshold, and the third falls just below it.
    texts += [" ".join(long_doc[: size + 4]) for size in (100, 80, 63)]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:55_000]),
        " ".join(long_doc[:40_000]),
    ]
    docs = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [*docs, docs[60], docs[-1], (None, texts[60]), (docs[100][0], texts[80])]


@pytest.fixture(scope="module")
def join(spark, rows):
    return JaccardJoin(table(spark, rows), sketch_bits=18)


def test_groups_match_brute_force(join, rows):
    roots = least_reachable(brute_force_links(rows))
    actual = Counter(tuple(row.values()) for row in collect_rows(join.groups()))
    assert actual == Counter(
        (doc_id, len(shingles(text)), roots.get(doc_id, doc_id))
        for doc_id, text in rows
    )


def test_deduplication_keeps_one_row_per_group(join, rows):
    roots = least_reachable(brute_force_links(rows))
    deduped_rows = collect_rows(join.survivors())
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(
        {roots.get(doc_id, doc_id) for doc_id, _ in rows}
    )
    assert_extra_columns_preserved(deduped_rows)


def test_finds_all_similar_and_duplicate_pairs_with_custom_width_and_threshold(
    spark, rows
):
    rows, canonical = rows[:-7], {}
    for doc_id, text in sorted(rows):
        canonical.setdefault(shingles(text, 2), (doc_id, text))
    join = JaccardJoin(table(spark, rows), width=2, threshold=0.65, sketch_bits=6)
    assert set(map(tuple, join.links().collect())) == brute_force_links(
        canonical.values(), 2, Fraction(13, 20)
    )
    duplicates = {
        (doc_id, canonical[bigrams][0])
        for doc_id, text in rows
        if (bigrams := shingles(text, 2)) and canonical[bigrams][0] != doc_id
    }
    assert set(map(tuple, join.copies().collect())) == duplicates


def test_transitively_connected_group_avoids_all_pairs_verification(spark, monkeypatch):
    # Each near-duplicate has one word changed and only matches those whose change is at most four words away.
    rng = random.Random(5)
    pair_dfs = []
    verify = JaccardJoin._verified
    original = words(rng, 87)
    rows = [
        (n, " ".join([*original[: 5 + n % 77], f"changed{n}", *original[6 + n % 77 :]]))
        for n in range(1500)
    ]
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda self, df: pair_dfs.append(df) or verify(self, df),
    )
    groups = collect_rows(JaccardJoin(table(spark, rows), sketch_bits=18).groups())
    assert len(groups) == len(rows) and {row["component_id"] for row in groups} == {0}
    assert sum(df.count() for df in pair_dfs) < 10 * len(rows)


@pytest.mark.parametrize("links_per_block", [100, 1000])
def test_connected_components_on_long_shuffled_path_and_star_graphs(
    spark, links_per_block
):
    path = random.Random(1).sample(range(200), 200)
    edges = {(max(pair), min(pair)) for pair in zip(path, path[1:])} | {
        (999, leaf) for leaf in range(500, 600)
    }
    actual = connected_components(
        create_local_df(spark, edges, "high bigint, low bigint"), links_per_block
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in least_reachable(edges).items() if node != root
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\x0b\x1c\xa0", max_size=30), min_size=2, max_size=2),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashed = list(shingle_sets(pa.array(texts), width))
    raw = [shingles(text, width) for text in texts]
    assert [*map(len, hashed), len(np.intersect1d(*hashed))] == [
        *map(len, raw),
        len(raw[0] & raw[1]),
    ]


def test_prefix_extension_includes_rare_shingles_and_excludes_frequent_ones():
    rare = np.zeros(132, np.uint8)
    assert (
        choose_prefix_extension(rare, 100, 500)
        > choose_prefix_extension(rare[:52], 20, 100)
        > choose_prefix_extension(rare[:5], 1, 5)
    )
    assert choose_prefix_extension(np.uint8([0] * 103 + [12] * 29), 100, 500) == 3
