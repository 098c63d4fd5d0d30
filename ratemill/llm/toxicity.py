"""Toxicity scores from two class-conditional Kneser-Ney models.

One bigram model over word stems and suffixes is fitted to toxic texts and another to non-toxic texts. A text's margin
is its log-likelihood ratio per token, which Platt scaling converts to a probability.

Independently fitted models would differ mostly through sampling noise in rare words. An n-gram therefore keeps its
per-class counts only if they differ significantly; all other n-grams back off to pooled counts and cancel out. Both
n-gram orders use continuation counts, so a heavily duplicated passage counts only once.

A text that is NULL or has no letters has a margin of 0. If a class is missing from the labels, every text is scored
with the smoothed fraction of toxic labels. Rows are scored independently. Input columns are preserved unless they
share a name with an output column.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, log, posexplode, when

from ratemill.cluster import materialize
from ratemill.functions.draws import DEFAULT_SEED, random_sort_key
from ratemill.llm.batches import apply_arrow_udf, to_struct_array
from ratemill.llm.columns import column, text_or_empty, unique_column_name
from ratemill.llm.kneser_ney import (
    KneserNey,
    continuation_counts,
    count_ngrams,
    fit_kneser_ney,
)
from ratemill.llm.symbols import word_parts
from ratemill.operators.relational import skew_join, union_all

ORDINARY, TOXIC = 0, 1
ORDER = 2
# An n-gram is discriminative if one class uses it over RATE_RATIO times as often, with a G-test statistic >= EVIDENCE.
RATE_RATIO, EVIDENCE = 3.0, 10.0
# Pseudocount added to the token count when normalizing margins, so a single word can't dominate a short text.
LENGTH_PRIOR = 100
RIDGE, NEWTON_STEPS = 0.01, 100
RESULT_SCHEMA = "score double, margin double"


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityScorer:
    """The two language models and the linear calibration that maps their margin to log-odds."""

    models: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Score each full text, adding ``score`` (between 0 and 1) and ``margin`` (in nats per token)."""
        broadcast_scorer = docs.sparkSession.sparkContext.broadcast(self)
        result_col = unique_column_name(docs, "toxicity")
        scores = apply_arrow_udf(
            docs,
            lambda texts: broadcast_scorer.value._score(texts),
            RESULT_SCHEMA,
            text_or_empty(text_col),
        )
        scored = docs.withColumn(result_col, scores)
        return scored.withColumns(
            {name: col(result_col)[name] for name in ("score", "margin")}
        ).drop(result_col)

    def _score(self, texts: pa.Array) -> pa.StructArray:
        log_likelihoods, token_counts = self.models.log_likelihoods(texts)
        margin = (log_likelihoods[:, TOXIC] - log_likelihoods[:, ORDINARY]) / (
            token_counts + LENGTH_PRIOR
        )
        return to_struct_array(
            score=_sigmoid(self.slope * margin + self.intercept), margin=margin
        )


def fit_toxicity_scorer(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_class: int = 4000,
    stem_length: int = 5,
    max_ngrams: int = 500_000,
    seed: int = DEFAULT_SEED,
) -> ToxicityScorer:
    """Fit a scorer on the full text of a seeded sample of at most ``rows_per_class`` labelled documents per class.

    ``labels`` holds the id and a label: 1 for toxic, 0 for non-toxic. Rows with a NULL id or any other label are
    ignored. A document with both labels is treated as toxic, and duplicate ids resolve to the text that sorts last.
    ``max_ngrams`` limits how much data is collected and broadcast.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    valid_labels, sort_key = valid_labels.join(
        texts, "id", "left_semi"
    ), random_sort_key(seed, "toxicity", "id")
    class_dfs = (
        valid_labels.filter(valid_labels.label == label) for label in (ORDINARY, TOXIC)
    )
    sampled_labels = union_all(
        df.orderBy(sort_key).limit(rows_per_class) for df in class_dfs
    )
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = materialize(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism, "id")
    )

    tokenize = partial(word_parts, stem_length=stem_length)
    bigrams = materialize(
        continuation_counts(count_ngrams(sample, tokenize, ORDER + 1))
    )
    scorer = ToxicityScorer(
        fit_kneser_ney(
            _pool_counts(bigrams), tokenize, ORDER, 2, max_ngrams, common_cutoff=True
        )
    )
    scored = (
        scorer.transform(sample)
        .select("margin", "label")
        .toArrow()
        .sort_by([("margin", "ascending")])
    )
    slope, intercept = _fit_platt_scaling(
        scored["margin"].to_numpy(), scored["label"].to_numpy()
    )
    return replace(scorer, slope=slope, intercept=intercept)


def _pivot_by_class(counts: DataFrame) -> DataFrame:
    class_counts = (
        expr(f"sum(IF(label = {label}, n, 0)) AS n{label}")
        for label in (ORDINARY, TOXIC)
    )
    return counts.groupBy("gram").agg(*class_counts)


def _is_overrepresented(count: Column, other_count: Column, prior: float) -> Column:
    """Test whether a class with fraction ``prior`` of all counts has a rate ratio significantly above RATE_RATIO."""
    threshold = RATE_RATIO * prior / (RATE_RATIO * prior + 1 - prior)
    g_terms = (
        when(n > 0, n * log(n / ((count + other_count) * p))).otherwise(0)
        for n, p in ((count, threshold), (other_count, 1 - threshold))
    )
    return (count > (count + other_count) * threshold) & (2 * sum(g_terms) >= EVIDENCE)


def _pool_counts(bigrams: DataFrame) -> DataFrame:
    """Return per-class unigram and bigram counts: divided by the class prior if discriminative, otherwise pooled."""
    class_sizes = dict(bigrams.groupBy("label").count().collect())
    priors = [
        (class_sizes.get(label, 0) + 1) / (sum(class_sizes.values()) + 2)
        for label in (ORDINARY, TOXIC)
    ]
    class_counts = [col(f"n{label}") for label in (ORDINARY, TOXIC)]
    is_discriminative = _is_overrepresented(
        *class_counts, priors[ORDINARY]
    ) | _is_overrepresented(*reversed(class_counts), priors[TOXIC])
    unigram_counts = _pivot_by_class(continuation_counts(bigrams)).withColumn(
        "differs", is_discriminative
    )
    discriminative_tokens = unigram_counts.filter("differs").selectExpr(
        "gram[0] AS symbol", "true AS ends_telling"
    )
    bigram_counts = skew_join(
        _pivot_by_class(bigrams).selectExpr("*", "gram[1] AS symbol"),
        discriminative_tokens,
        ["symbol"],
        "left",
    )
    ngrams = union_all(
        [
            unigram_counts,
            bigram_counts.withColumn(
                "differs", is_discriminative | col("ends_telling").isNotNull()
            ),
        ]
    )
    counts = (
        when(col("differs"), n / prior).otherwise(sum(class_counts))
        for n, prior in zip(class_counts, priors)
    )
    return ngrams.select("gram", posexplode(array(*counts)).alias("label", "n"))


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with a small L2 penalty by Newton's method and return its slope and intercept."""
    prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2 or np.ptp(margins) < 1e-9:
        return 0.0, float(prior_log_odds)
    features = np.column_stack([margins / margins.std(), np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + RIDGE * weights @ weights / 2
        )

    weights = np.array([0, prior_log_odds])
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + RIDGE * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            return float(weights[0] / margins.std()), float(weights[1])
    raise ArithmeticError("the calibration of toxicity scores did not converge")
