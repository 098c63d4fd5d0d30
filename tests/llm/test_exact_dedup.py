import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from ratemill.llm.bloom import MAX_WORDS, BloomFilter
from ratemill.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_rows,
    get_executed_plan,
    random_text,
    table,
)


def digest(text):
    return hashlib.sha256((text or "").encode().lower()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    long_text = random_text(rng, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "École",
        "ÉCOLE",
        "école",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    texts += [random_text(rng, 5) for _ in range(300)]
    texts += [
        f"copied {num_copies} times"
        for num_copies in (2, 15, 16, 17, 256)
        for _ in range(num_copies)
    ]
    docs = list(zip(rng.sample(range(-100, 5000), len(texts)), texts))
    return [
        *docs,
        (7000, "twice"),
        (7000, "twice"),
        (None, "TWICE"),
        (None, "no id"),
        (7000, "same id"),
    ]


@pytest.fixture(scope="module")
def groups(rows):
    ids_by_hash = defaultdict(list)
    for doc_id, text in rows:
        ids_by_hash[digest(text)].append(doc_id)
    return {
        text_hash: (max(set(ids) - {None}, default=None), len(ids))
        for text_hash, ids in ids_by_hash.items()
    }


@pytest.mark.parametrize("max_words", [MAX_WORDS, 1])
def test_groups_match_brute_force_even_with_saturated_bloom_filter(
    spark, rows, groups, max_words
):
    result_df = find_duplicate_groups(
        table(spark, rows).selectExpr("*", "0 AS kept"), max_filter_words=max_words
    )
    actual = collect_rows(result_df)
    assert Counter((row["doc_id"], row["text_sha256"]) for row in actual) == Counter(
        (k, digest(t)) for k, t in rows
    )
    assert all(
        (row["keep_id"], row["group_size"]) == groups[row["text_sha256"]]
        for row in actual
    )
    retained_counts = Counter(
        (row["text_sha256"], row["doc_id"]) for row in actual if row["kept"]
    )
    assert retained_counts == Counter(
        (text_hash, keep_id) for text_hash, (keep_id, _) in groups.items()
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_deduplication_keeps_one_complete_row_per_group(spark, rows, groups):
    deduped_rows = collect_rows(drop_exact_duplicates(table(spark, rows)))
    expected = sorted(
        (text_hash, keep_id) for text_hash, (keep_id, _) in groups.items()
    )
    assert (
        sorted((digest(row["text"]), row["doc_id"]) for row in deduped_rows) == expected
    )
    assert_extra_columns_preserved(deduped_rows)


def test_empty_table(spark):
    assert (
        find_duplicate_groups(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    keys_df = spark.range(50_000).union(spark.range(0, 50_000, 50))
    matched_df = BloomFilter.of_repeats(keys_df, "id").passed(keys_df, "id")
    true_positives, false_positives = matched_df.agg(
        expr("count_if(id % 50 = 0)"), expr("count_if(id % 50 > 0)")
    ).first()
    assert true_positives == 2000 and false_positives < 500
