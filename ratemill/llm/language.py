"""Language identification using interpolated Kneser-Ney character models, with calibrated rejection.

Each text is assigned the language whose model gives the lowest per-character cross-entropy. The text is rejected
if that value exceeds the language's threshold, which is calibrated on held-out labelled texts.

Texts that are NULL or contain no letters are labelled ``und``, scored 0 and rejected, as are all texts if there
was no training data. Ties resolve to the first language in code point order. Training does not deduplicate rows.
Rows are scored independently, and input columns are preserved unless an output column has the same name.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ratemill.cluster import materialize
from ratemill.functions.draws import DEFAULT_SEED, uniform
from ratemill.functions.sql import array_literal
from ratemill.llm.batches import apply_arrow_udf, to_struct_array
from ratemill.llm.columns import column, text_or_empty, unique_column_name
from ratemill.llm.kneser_ney import (
    KneserNey,
    continuation_counts,
    count_ngrams,
    fit_kneser_ney,
)
from ratemill.llm.symbols import letters
from ratemill.operators.quantiles import quantiles
from ratemill.operators.relational import collect_summary, union_all

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
CALIBRATION_SHARE = 0.125
# A language with fewer calibration texts trains on them instead, and only rejects texts that score worse than chance.
MIN_CALIBRATION_TEXTS = 8
# The mean cross-entropy of n characters has variance proportional to 1/n (sampling) plus about 1/TOPIC_LENGTH (topic).
TOPIC_LENGTH = 200
# Quantile of the absolute deviations from the median used to estimate a language's spread. It excludes outliers and,
# unlike the median absolute deviation, does not collapse to zero when half of the texts are near-duplicates.
SPREAD_QUANTILE = Fraction(4, 5)
RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols bigint, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models, with each language's baseline cross-entropy on held-out texts and its rejection tolerance."""

    languages: tuple[str, ...]
    models: KneserNey
    usual: np.ndarray
    tolerance: np.ndarray

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, its posterior ``score``, ``cross_entropy`` in nats, ``n_symbols`` and ``rejected``."""
        result_col = unique_column_name(docs, "language")
        scored = docs.withColumn(result_col, self._result(docs, text_col))
        field_names = scored.schema[result_col].dataType.names
        return scored.withColumns(
            {name: col(result_col)[name] for name in field_names}
        ).drop(result_col)

    def accepted(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out rejected rows without adding any columns."""
        return docs.filter(~self._result(docs, text_col)["rejected"])

    def _result(self, docs: DataFrame, text_col: str) -> Column:
        broadcast = docs.sparkSession.sparkContext.broadcast(self)
        return apply_arrow_udf(
            docs,
            lambda texts: broadcast.value._identify(texts),
            RESULT_SCHEMA,
            text_or_empty(text_col),
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        log_probs, n_symbols = self.models.log_likelihoods(texts)
        best_label = log_probs.argmax(axis=1)
        max_log_prob = log_probs.max(axis=1)
        length = np.maximum(n_symbols, 1)
        is_scorable = (n_symbols > 0) & bool(self.languages)
        threshold = self.usual[best_label] + self.tolerance[best_label] * np.sqrt(
            1 / length + 1 / TOPIC_LENGTH
        )
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                np.where(is_scorable, best_label + 1, 0)
            ),
            score=is_scorable / np.exp(log_probs - max_log_prob[:, None]).sum(axis=1),
            cross_entropy=pa.array(-max_log_prob / length, mask=~is_scorable),
            n_symbols=n_symbols,
            rejected=~is_scorable | (-max_log_prob / length > threshold),
        )


def fit_language_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    false_rejections: float = 0.005,
    max_ngrams: int | None = None,
    seed: int = DEFAULT_SEED,
) -> LanguageIdentifier:
    """Fit an identifier on the full text of every row that has at least one letter and a non-NULL language.

    One eighth of the texts is held out to calibrate rejection, and the rest is used for training. The split hashes
    the text, so duplicates land in the same set. Cantelli's inequality sets the threshold, in standard deviations
    above the median, for a rejection rate of at most ``false_rejections``. The deviation excludes outliers, so the
    rate is a target for typical texts, and noisy texts labelled with the language may be rejected in addition.

    By default the models retain every n-gram. They are collected and broadcast, and ``max_ngrams`` trades accuracy
    for size: each language and order is pruned to its own budget, and every language retains all its letters.
    """
    is_holdout = uniform(seed, "language", column(text_col)) < CALIBRATION_SHARE
    rows = docs.select(
        column(lang_col).cast("string"), text_or_empty(text_col), is_holdout
    ).toDF("lang", "text", "held")
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    has_enough_texts = (
        f"least(count_if(held), count_if(NOT held)) >= {MIN_CALIBRATION_TEXTS}"
    )
    can_calibrate = dict(
        sorted(
            collect_summary(
                rows.groupBy("lang").agg(expr(has_enough_texts)), MAX_LANGUAGES
            )
        )
    )
    languages = tuple(can_calibrate)
    n_labels = max(len(can_calibrate), 1)
    rows = rows.selectExpr(
        "*",
        f"int(array_position({array_literal(languages, 'string')}, lang)) - 1 AS label",
    )
    is_calibration_row = expr(
        f"held AND get({array_literal(can_calibrate.values(), 'boolean')}, label)"
    )

    counts = [
        materialize(count_ngrams(rows.filter(~is_calibration_row), letters, order))
    ]
    for _ in range(order - 1):
        counts.append(continuation_counts(counts[-1]))
    models = fit_kneser_ney(union_all(counts), letters, order, n_labels, max_ngrams)
    uncalibrated = LanguageIdentifier(
        languages,
        models,
        np.full(n_labels, np.log(models.alphabet)),
        np.zeros(n_labels),
    )
    return _calibrate(
        uncalibrated,
        rows.filter(is_calibration_row),
        deviations=np.sqrt(1 / false_rejections - 1),
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, deviations: float
) -> LanguageIdentifier:
    """Calibrate each language on its correctly classified held-out texts, using quantiles for robustness to outliers."""
    correct_predictions = identifier.transform(holdout).filter("lang_pred = lang")
    # Deduplicate, since repeated texts add no information about the spread.
    scores = materialize(
        correct_predictions.selectExpr(
            "label", "cross_entropy AS value", "n_symbols"
        ).distinct()
    )
    counts = dict(collect_summary(scores.groupBy("label").count(), MAX_LANGUAGES))
    scores = scores.filter(
        col("label").isin(
            [label for label, n in counts.items() if n >= MIN_CALIBRATION_TEXTS]
        )
    )
    baseline = identifier.usual.copy()
    tolerance = identifier.tolerance.copy()
    for (label,), (median,) in quantiles(scores, ["label"], [Fraction(1, 2)]).items():
        baseline[label] = median
    residual_sql = f"abs(value - {array_literal(baseline)}[label]) / sqrt(1 / n_symbols + 1 / {TOPIC_LENGTH}) AS value"
    z_score = NormalDist().inv_cdf((1 + SPREAD_QUANTILE) / 2)
    relative_error = np.sqrt(float(SPREAD_QUANTILE * (1 - SPREAD_QUANTILE))) / (
        2 * NormalDist().pdf(z_score) * z_score
    )
    for (label,), (spread,) in quantiles(
        scores.selectExpr("label", residual_sql), ["label"], [SPREAD_QUANTILE]
    ).items():
        # A small sample may underestimate the spread, so add one standard error.
        tolerance[label] = (
            deviations
            * spread
            / z_score
            * (1 + relative_error / np.sqrt(counts[label]))
        )
    return replace(identifier, usual=baseline, tolerance=tolerance)
