"""Interpolated Kneser-Ney language models, one per label, with counting and estimation done in Spark.

    P(w | h) = max(count(h w) - D, 0) / count(h .) + backoff(h) * P(w | h without its first token)

Lower orders use continuation counts (distinct preceding tokens), and unigrams back off to the uniform distribution.
Count DataFrames have columns ``label`` (a zero-based index), ``gram`` (an array of positive ints) and ``n``. The
fitted models share two lookup tables sorted by hash, so a single binary search covers all labels.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ratemill.cluster import run_concurrently, materialize
from ratemill.functions.arrays import (
    group_indices_by_key,
    matrix_to_list_array,
    to_matrix,
)
from ratemill.functions.sql import array_literal
from ratemill.llm.batches import prepare_workers, concat_ranges, find_run_starts
from ratemill.llm.hashing import extend, rolling_hashes
from ratemill.operators.relational import collect_summary

type Tokenizer = Callable[[str], np.ndarray]

# Texts are processed in blocks of BLOCK_SYMBOLS tokens, or fewer if tokens * labels would exceed BLOCK_CELLS.
BLOCK_SYMBOLS, BLOCK_CELLS = 1 << 20, 1 << 23
# Log-scale count buckets, each about 2% wide, used to prune the model to its size limit.
COUNT_BUCKET_EXPR = "int(32 * log2(n))"


class NgramBlock(NamedTuple):
    """Dictionary-encoded n-grams for a block of text chunks.

    ``rows`` and ``lengths`` hold each chunk's source row and n-gram count. ``grams`` holds the distinct n-grams,
    and ``picks`` holds the index into ``grams`` of each occurrence.
    """

    rows: np.ndarray
    lengths: np.ndarray
    grams: np.ndarray
    picks: np.ndarray


def iter_ngram_blocks(
    texts: pa.Array, tokenize: Tokenizer, order: int, limit: int = BLOCK_SYMBOLS
) -> Iterator[NgramBlock]:
    """Yield blocks with one n-gram per token, left-padding each text with zeros. Long texts span several blocks."""
    rows, chunks, block_size = [], [], 0
    for row, text in enumerate(texts):
        tokens = np.concatenate(
            [np.zeros(order - 1, np.int32), tokenize(text.as_py() or "")]
        )
        for start in range(0, len(tokens) - order + 1, limit):
            chunk = tokens[start : start + limit + order - 1]
            if rows and block_size + len(chunk) > limit:
                yield _build_block(rows, chunks, order)
                rows, chunks, block_size = [], [], 0
            rows.append(row)
            chunks.append(chunk)
            block_size += len(chunk)
    if rows:
        yield _build_block(rows, chunks, order)


def _build_block(rows: list[int], chunks: list[np.ndarray], order: int) -> NgramBlock:
    tokens = np.concatenate(chunks)
    sizes = np.array([len(chunk) for chunk in chunks])
    starts = concat_ranges(np.cumsum(sizes) - sizes, sizes - order + 1)
    encoded = pc.dictionary_encode(rolling_hashes(tokens, order)[starts])
    gram_indices = encoded.indices.to_numpy().astype(np.intp)
    gram_starts = np.empty(len(encoded.dictionary), np.intp)
    gram_starts[gram_indices] = starts
    return NgramBlock(
        np.array(rows),
        sizes - order + 1,
        tokens[gram_starts[:, None] + np.arange(order)],
        gram_indices,
    )


def count_ngrams(labelled_df: DataFrame, tokenize: Tokenizer, order: int) -> DataFrame:
    """Count the occurrences of each n-gram in the ``text`` column, grouped by ``label``."""
    prepare_workers(labelled_df.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, rows in group_indices_by_key(batch["label"].to_numpy()):
                for block in iter_ngram_blocks(
                    batch["text"].take(rows), tokenize, order
                ):
                    labels = np.full(len(block.grams), label, np.int32)
                    counts = np.bincount(block.picks)
                    yield pa.record_batch(
                        {
                            "label": labels,
                            "gram": matrix_to_list_array(block.grams),
                            "n": counts,
                        }
                    )

    counts_df = labelled_df.select("label", "text").mapInArrow(
        count_partition, "label int, gram array<int>, n bigint"
    )
    return counts_df.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def continuation_counts(counts_df: DataFrame) -> DataFrame:
    """Return counts for the next lower order: the number of distinct tokens preceding each n-gram suffix."""
    return counts_df.groupBy("label", expr("slice(gram, 2, size(gram)) AS gram")).agg(
        count("*").alias("n")
    )


def _keys(grams: np.ndarray) -> np.ndarray:
    return reduce(extend, grams.T, np.zeros(len(grams), np.uint64))


@dataclass(frozen=True)
class SortedHashes:
    """Lookup table keyed by n-gram hash and label. Entries for ``keys[i]`` span ``offsets[i]:offsets[i + 1]``."""

    keys: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "SortedHashes":
        keys = np.empty(len(entries), np.uint64)
        for _, rows in group_indices_by_key(
            pc.list_value_length(entries["gram"]).to_numpy()
        ):
            keys[rows] = _keys(to_matrix(entries["gram"].take(rows)))
        sort_indices = np.argsort(keys)
        starts = find_run_starts(keys[sort_indices])
        labels, values = (
            entries[name].to_numpy()[sort_indices] for name in ("label", "value")
        )
        return cls(
            keys[sort_indices][starts],
            np.append(starts, len(keys)),
            labels,
            values.astype(np.float32),
        )

    def look_up(self, grams: np.ndarray, num_labels: int, default: float) -> np.ndarray:
        """Return a matrix with one row per label and one column per n-gram, using ``default`` for missing entries."""
        result = np.full((num_labels, len(grams)), default, np.float32)
        query_keys = _keys(grams)
        if len(self.keys):
            positions = np.minimum(
                np.searchsorted(self.keys, query_keys), len(self.keys) - 1
            )
            matched = np.flatnonzero(self.keys[positions] == query_keys)
            starts = self.offsets[positions[matched]]
            sizes = self.offsets[positions[matched] + 1] - starts
            entry_indices = concat_ranges(starts, sizes)
            result[self.labels[entry_indices], np.repeat(matched, sizes)] = self.values[
                entry_indices
            ]
        return result


@dataclass(frozen=True)
class KneserNey:
    """Fitted models for all labels, stored as discounted n-gram probabilities and per-context backoff weights."""

    tokenize: Tokenizer
    order: int
    labels: int
    alphabet: int
    shares: SortedHashes
    backoffs: SortedHashes

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return, for each label, the probability of each n-gram's last token given its context."""
        result = np.full((self.labels, len(grams)), 1 / self.alphabet)
        for start in reversed(range(self.order)):
            result *= self.backoffs.look_up(grams[:, start:-1], self.labels, 1)
            result += self.shares.look_up(grams[:, start:], self.labels, 0)
        return result

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total log-likelihood (natural log) under each label, and its token count."""
        totals = np.zeros((len(texts), self.labels))
        token_counts = np.zeros(len(texts), np.int64)
        limit = min(BLOCK_SYMBOLS, BLOCK_CELLS // max(self.labels, 1))
        for block in iter_ngram_blocks(texts, self.tokenize, self.order, limit):
            starts = np.cumsum(block.lengths) - block.lengths
            np.add.at(token_counts, block.rows, block.lengths)
            for label, log_probs in enumerate(np.log(self.probabilities(block.grams))):
                np.add.at(
                    totals[:, label],
                    block.rows,
                    np.add.reduceat(log_probs[block.picks], starts),
                )
        return totals, token_counts


def fit_kneser_ney(
    counts_df: DataFrame,
    tokenize: Tokenizer,
    order: int,
    num_labels: int,
    max_ngrams: int | None = None,
    common_cutoff: bool = False,
) -> KneserNey:
    """Fit one model per label from counts of all orders up to ``order``, pruning only if ``max_ngrams`` is set.

    If there are more than ``max_ngrams`` entries, the rarest n-grams are pruned and their probability mass goes to
    their context's backoff weight. Totals still include all counts, and every distribution still sums to one.
    Each label and order is pruned to its own share of the budget, and unigrams are kept even if they exceed it.
    Set ``common_cutoff`` to use one cutoff for all labels and orders when equal counts must cancel across models.
    """
    counts_df = materialize(counts_df.filter("n > 0"))
    histogram = collect_summary(
        counts_df.groupBy(F.size("gram"), expr(COUNT_BUCKET_EXPR)).count()
    )
    discounts = array_literal(
        _estimate_discount(
            Counter({bucket: n for size, bucket, n in histogram if size == i + 1})
        )
        for i in range(order)
    )
    if max_ngrams is None:
        keep_condition = "true"
    elif common_cutoff:
        keep_condition = f"{COUNT_BUCKET_EXPR} > {_find_pruning_cutoff([(bucket, n) for _, bucket, n in histogram], max_ngrams)}"
    else:
        cutoffs = array_literal(
            _per_label_cutoffs(counts_df, order, num_labels, max_ngrams), "int"
        )
        keep_condition = (
            f"{COUNT_BUCKET_EXPR} > {cutoffs}[label * {order} + size(gram) - 1]"
        )
    discounted_df = counts_df.selectExpr(
        "*",
        "slice(gram, 1, size(gram) - 1) AS context",
        f"IF({keep_condition}, greatest(n - {discounts}[size(gram) - 1], 0), 0) AS mass",
    )
    totals_df = discounted_df.groupBy("label", "context").agg(
        F.sum("n").alias("total"), F.sum("mass").alias("spent")
    )
    contexts_df = materialize(totals_df.filter("spent > 0"))
    retained_df = discounted_df.filter("mass > 0").join(
        contexts_df, ["label", "context"]
    )
    tables = run_concurrently(
        counts_df.sparkSession,
        retained_df.selectExpr("label", "gram", "mass / total AS value").toArrow,
        contexts_df.selectExpr(
            "label", "context AS gram", "1 - spent / total AS value"
        ).toArrow,
    )
    unigrams = tables[0]["gram"].filter(
        pc.equal(pc.list_value_length(tables[0]["gram"]), 1)
    )
    # Add one out-of-vocabulary token to represent all tokens that no model retains.
    vocab_size = len(pc.list_flatten(unigrams).unique()) + 1
    return KneserNey(
        tokenize, order, num_labels, vocab_size, *map(SortedHashes.of, tables)
    )


def _estimate_discount(histogram: Counter) -> float:
    """Estimate Ney's discount from the singleton and doubleton counts, smoothed to stay strictly between 0 and 1."""
    singletons = histogram[0] + 1
    doubletons = histogram[32] + 1
    return singletons / (singletons + 2 * doubletons)


def _per_label_cutoffs(
    counts_df: DataFrame, order: int, num_labels: int, budget: int
) -> list[int]:
    """Return the highest count bucket to prune for each label and order, flattened in label-major order.

    Unigrams are never pruned, because they define the vocabulary. The remaining budget is split equally among
    the other (label, order) groups, and any budget a small group leaves unused goes to the larger ones.
    """
    cutoffs = [-1] * (num_labels * order)
    histograms = defaultdict(Counter)
    for label, size, bucket, num_ngrams in collect_summary(
        counts_df.groupBy("label", F.size("gram"), expr(COUNT_BUCKET_EXPR)).count()
    ):
        if size == 1:
            budget -= num_ngrams
        else:
            histograms[label * order + size - 1][bucket] = num_ngrams
    for num_allocated, group in enumerate(
        sorted(histograms, key=lambda group: (histograms[group].total(), group))
    ):
        cutoffs[group] = _find_pruning_cutoff(
            histograms[group].items(), budget // (len(histograms) - num_allocated)
        )
        budget -= sum(
            num_ngrams
            for bucket, num_ngrams in histograms[group].items()
            if bucket > cutoffs[group]
        )
    return cutoffs


def _find_pruning_cutoff(histogram: Iterable[tuple[int, int]], budget: int) -> int:
    for bucket, num_ngrams in sorted(histogram, reverse=True):
        budget -= num_ngrams
        if budget < 0:
            return bucket
    return -1
