import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm.knapsack import select_within_budget
from ratemill.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_rows,
    random_text,
    table,
)

SCHEMA = "doc_id bigint, text string, source string"
MIX = MixConfig((5, 2, 1), budget_share=1.5, max_repeats=2)


def size(text):
    return len((text or "").encode().split())


def reference_source_targets(sizes, weights, budget, max_repeats):
    targets, uncapped = {}, set(sizes)
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if weights[source] * budget_per_weight > max_repeats * sizes[source]
        }
        if not capped:
            return targets | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        targets |= {source: max_repeats * sizes[source] for source in capped}
        uncapped -= capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["B", "a", "a", "a", "é", "￿", "😀", "", None]
    docs = [(text, "B") for text in EDGE_CASE_TEXTS]
    docs += [
        (random_text(rng, rng.randint(1, 60)), rng.choice(sources)) for _ in range(700)
    ]
    docs += [
        (random_text(rng, 30_000), "a"),
        (None, "blank"),
        *[("same three words", "é")] * 200,
    ]
    return [
        *((doc_id, *doc) for doc_id, doc in enumerate(docs)),
        (20, *docs[20]),
        (None, *docs[21]),
        (22, *docs[23]),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return collect_rows(
        plan_mix(
            table(spark, rows, SCHEMA).selectExpr("*", "0 AS size", "0 AS copies"), MIX
        )
    )


def test_plan_meets_capped_word_target_per_source(rows, plan):
    sizes, selected_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    targets = reference_source_targets(
        sizes, dict(zip(sorted_sources, (5, 2, 1) * 3)), 1.5 * sizes.total(), 2
    )
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in plan) == Counter(
        (k, s, size(t)) for k, t, s in rows
    )
    for row in plan:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert (
            row["copies"] - row["target"] // max(row["source_size"], 1) in (0, 1)
            and row["copies"] <= 2
        )
        selected_words[row["source"]] += row["size"] * row["copies"]
    assert all(
        abs(selected_words[source] - targets[source]) <= 0.5
        for source in sizes
        if source != "a"
    )
    # One document in source "a" is larger than all its others combined, so the exact target may be unreachable.
    assert abs(selected_words["a"] - targets["a"]) <= (60_000 - sizes["a"]) / 2


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, rows, plan):
    mixed = collect_rows(
        mix_sources(table(spark, rows[::-1], SCHEMA).repartition(5), MIX)
    )
    expected = Counter(
        (row["doc_id"], row["size"]) for row in plan for _ in range(row["copies"])
    )
    assert Counter((row["doc_id"], size(row["text"])) for row in mixed) == expected
    assert_extra_columns_preserved(mixed)


def test_named_weights_exclude_unlisted_sources_and_respect_repeat_limit(spark, rows):
    plan = collect_rows(
        plan_mix(table(spark, rows, SCHEMA), MixConfig({"B": 1, None: 3, "absent": 9}))
    )
    assert all(row["copies"] == (row["source"] in ("B", None)) for row in plan)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_finds_total_closest_to_budget(histogram, budget_share):
    lengths, counts = map(np.array, zip(*sorted(histogram.items())))
    budget = int(budget_share * (lengths @ counts))
    selected = select_within_budget(lengths, counts, budget, seed=1)
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert ((0 <= selected) & (selected <= counts)).all() and abs(
        selected @ lengths - budget
    ) == min_error


def test_knapsack_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected = select_within_budget(lengths, counts, budget, seed=1)
    assert selected @ lengths == budget
    np.testing.assert_allclose(selected / counts, 1 / 3, atol=1e-4)
