import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratemill.llm.kneser_ney import (
    continuation_counts,
    count_ngrams,
    fit_kneser_ney,
    iter_ngram_blocks,
)
from ratemill.llm.language import fit_language_identifier
from ratemill.llm.symbols import letters
from ratemill.llm.toxicity import fit_toxicity_scorer
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_rows,
    random_text,
    read_parquet_table,
    table,
    words,
)

# Synthetic test data: three training languages, one excluded from training, and stems for invented insults.
SYLLABLES = {
    "aa": "ka lo mi ne tu".split(),
    "bb": "ak ol im ne ütz".split(),
    "cc": "да не ко ли".split(),
}
UNSEEN_SYLLABLES = ["wry", "zzq", "ph", "ka"]
INSULTS = ["grobz", "snarf"]
NO_LETTERS = [None, "", " \n", "12 + 3 = 15 😀", "́"]


def reference_kneser_ney_probability(stats_by_order, ngram, alphabet_size):
    """Return the interpolated Kneser-Ney probability for one label, given each order's counts and discount."""
    if not ngram:
        return 1 / alphabet_size
    ngram_counts, discount = stats_by_order[len(ngram)]
    backoff_prob = reference_kneser_ney_probability(
        stats_by_order, ngram[1:], alphabet_size
    )
    context_counts = [
        n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
    ]
    return (
        (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def trigrams(text):
    symbols = [0, 0, *letters(text).tolist()]
    return list(zip(symbols, symbols[1:], symbols[2:]))


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(1)
    return [random_text(rng, 12, SYLLABLES["bb"]) for _ in range(4)]


@pytest.fixture(scope="module")
def counts(spark, training_texts):
    trigram_df = count_ngrams(
        table(spark, [(0, text) for text in training_texts], "label int, text string"),
        letters,
        3,
    )
    return trigram_df.union(continuation_counts(trigram_df)).union(
        continuation_counts(continuation_counts(trigram_df))
    )


def test_log_likelihoods_match_reference_formula(training_texts, counts):
    ngram_counts, stats_by_order = (
        Counter(ngram for text in training_texts for ngram in trigrams(text)),
        {},
    )
    for order in (3, 2, 1):
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        stats_by_order[order], ngram_counts = (
            ngram_counts,
            n1 / (n1 + 2 * n2),
        ), Counter(ngram[1:] for ngram in ngram_counts)
    texts = [training_texts[0], "Neim, akütz: unseen!", ""]
    alphabet_size = len(stats_by_order[1][0]) + 1
    expected = [
        sum(
            math.log(reference_kneser_ney_probability(stats_by_order, g, alphabet_size))
            for g in trigrams(text)
        )
        for text in texts
    ]
    likelihoods, _ = fit_kneser_ney(counts, letters, 3, 1).log_likelihoods(
        pa.array(texts)
    )
    np.testing.assert_allclose(likelihoods[:, 0], expected, rtol=1e-6)


def test_pruned_model_respects_ngram_limit_and_probabilities_sum_to_one(counts):
    model = fit_kneser_ney(
        counts.selectExpr("label", "gram", "IF(size(gram) = 1, 99 + n, n) AS n"),
        letters,
        3,
        1,
        30,
    )
    assert 12 < len(model.shares.values) <= 30
    for context in ("ne", "tz", "??"):
        ngrams = np.int32(
            [
                [*map(ord, context + char)]
                for char in {*"".join(SYLLABLES["bb"]), " ", "?"}
            ]
        )
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_pruning_preserves_minority_language_in_skewed_data(spark):
    rng = random.Random(3)
    sizes = {"aa": (300, 300), "bb": (3, 12)}
    rows = [
        (random_text(rng, length, SYLLABLES[lang]), lang)
        for lang, (n, length) in sizes.items()
        for _ in range(n)
    ]
    docs = table(spark, rows, "text string, lang string")
    unpruned, pruned, minimal = (
        fit_language_identifier(docs, max_ngrams=limit).models
        for limit in (10**6, 250, 1)
    )
    assert len(pruned.shares.values) <= 250 < len(unpruned.shares.values)
    assert (
        unpruned.alphabet
        == pruned.alphabet
        == minimal.alphabet
        == len({*"".join(text for text, _ in rows)}) + 1
    )
    test_texts = pa.array(
        [random_text(rng, 30, SYLLABLES[lang]) for lang in sizes for _ in range(50)]
    )
    assert (
        pruned.log_likelihoods(test_texts)[0].argmax(axis=1).tolist()
        == [0] * 50 + [1] * 50
    )


def test_keeps_all_ngrams_without_limit(spark):
    size = 1_000_001
    model = fit_kneser_ney(
        spark.range(size).selectExpr(
            "0 AS label", "array(int(id + 1)) AS gram", "1 AS n"
        ),
        letters,
        1,
        1,
    )
    assert (len(model.shares.values), model.alphabet) == (size, size + 1)


def test_ngrams_are_preserved_across_block_boundaries(training_texts):
    blocks = list(iter_ngram_blocks(pa.array(training_texts), letters, 3, limit=17))
    actual = [
        tuple(ngram) for block in blocks for ngram in block.grams[block.picks].tolist()
    ]
    assert actual == [ngram for text in training_texts for ngram in trigrams(text)]


def test_identifies_known_languages_and_rejects_unknown(spark):
    rng = random.Random(8)
    schema = "text string, lang string"

    def make_examples(count):
        return [
            (random_text(rng, rng.randint(3, 120), SYLLABLES[lang]), lang)
            for lang in SYLLABLES
            for _ in range(count)
        ]

    edge_cases = [
        (None, "aa"),
        ("123", "digits only"),
        ("kalo", None),
        ("ἄλφα βῆτα", "rare"),
        ("ἄλφα βῆτα", "rare"),
    ]
    identifier = fit_language_identifier(
        table(spark, make_examples(250) + edge_cases, schema)
    )
    assert identifier.languages == ("aa", "bb", "cc", "rare")

    mostly_bb_text = (
        random_text(rng, 100, SYLLABLES["aa"])
        + " "
        + random_text(rng, 200_000, SYLLABLES["bb"])
    )
    known_rows = [
        *make_examples(60),
        ("KALO!!! 12 MINETU", "aa"),
        (mostly_bb_text, "bb"),
        ("βῆτα", "rare"),
    ]
    unknown_rows = [
        (random_text(rng, 30, UNSEEN_SYLLABLES), "untaught") for _ in range(20)
    ]
    docs = table(
        spark,
        known_rows + unknown_rows + [(text, "und") for text in NO_LETTERS],
        schema,
    )
    rows = collect_rows(identifier.transform(docs.selectExpr("*", "'old' AS score")))
    assert len(rows) == len(known_rows) + len(unknown_rows) + len(NO_LETTERS)
    for row in rows:
        assert row["rejected"] == (row["lang"] in ("untaught", "und"))
        assert row["lang_pred"] in (
            identifier.languages if row["lang"] == "untaught" else [row["lang"]]
        )
        assert row["score"] == 0 if row["lang"] == "und" else 0.25 <= row["score"] <= 1
    assert_extra_columns_preserved(rows)
    assert identifier.accepted(docs).count() == len(known_rows)


def test_rejects_unknown_language_despite_noisy_calibration_data(spark, medium_tables):
    rng = random.Random(5)
    schema = "text string, lang string"
    rows = (
        read_parquet_table(medium_tables, "documents")[["text", "lang"]]
        .to_numpy()
        .tolist()
    )
    train_rows = [(text, lang) for text, lang in rows if lang != "en"]
    # Synthetic noise: a sample of the training texts with random text appended.
    noisy_rows = [
        (f"{text[:600]} {random_text(rng, 40)}", lang)
        for text, lang in train_rows[::12]
    ]
    identifier = fit_language_identifier(table(spark, train_rows + noisy_rows, schema))
    accepted = Counter(
        row["lang"] == "en"
        for row in collect_rows(identifier.accepted(table(spark, rows, schema)))
    )
    assert accepted[True] <= 0.05 * (len(rows) - len(train_rows)) and accepted[
        False
    ] >= 0.99 * len(train_rows)


def insert_insults(rng, text):
    tokens = text.split()
    for _ in range(2 + len(tokens) // 50):
        tokens.insert(
            rng.randint(0, len(tokens)), rng.choice(INSULTS) + words(rng, 1)[0]
        )
    return " ".join(tokens)


def test_toxicity_generalizes_to_unseen_word_forms_and_ignores_duplicate_passages(
    spark,
):
    rng = random.Random(7)
    clean = [
        random_text(rng, rng.randint(10, 200), SYLLABLES["aa"]) for _ in range(700)
    ]
    passage = random_text(rng, 60, SYLLABLES["bb"])
    train_rows = [(text, 0) for text in clean[:400]] + [
        (insert_insults(rng, text), 1) for text in clean[400:500]
    ]
    train_rows += [(f"{passage} grobz snarf", 1)] * 100 + [(None, 0), ("grobz", None)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(train_rows)] + [
        (0, 0),
        (None, 1),
        (5000, 1),
    ]
    docs = table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(train_rows)])
    scorer = fit_toxicity_scorer(
        docs, table(spark, labels, "doc_id bigint, toxic int"), rows_per_class=300
    )

    test_rows = [(0, text) for text in [*clean[500:], passage, *NO_LETTERS]]
    test_rows += [
        (1, insert_insults(rng, text))
        for text in [*clean[:50], *clean[500:], " ".join(clean * 2)]
    ]
    rows = collect_rows(
        scorer.transform(
            table(spark, test_rows, "toxic int, text string").selectExpr(
                "*", "'old' AS score"
            )
        )
    )
    assert len(rows) == len(test_rows) and all(0 <= row["score"] <= 1 for row in rows)
    assert not [row for row in rows if row["score"] >= 0.7 and not row["toxic"]]
    assert np.mean([row["score"] >= 0.7 for row in rows if row["toxic"]]) > 0.97
    assert_extra_columns_preserved(rows)


def test_empty_training_set_yields_default_predictions(spark):
    empty_df = table(spark, [], "doc_id bigint, text string, lang string, toxic int")
    docs = table(spark, [(1, "kalo")])
    assert fit_toxicity_scorer(empty_df, empty_df).transform(docs).first().score == 0.5
    row = fit_language_identifier(empty_df).transform(docs).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
