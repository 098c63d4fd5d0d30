"""Weighted source mixing, using subset-sum to fit each source's word budget.

Each source's target is met by full passes over its documents, plus a sample for the remainder. Documents are
counted by exact length, a bounded knapsack sets a quota per length, and a seeded ordering fills the quotas. Only a
source's length histogram must fit in one task: a source of ``n`` words has under sqrt(2n) + 1 distinct lengths.

A document's size is its word count, which is 0 for NULL or blank text; such documents appear only in full passes.
NULL is treated as a regular source or id value. Duplicate rows are counted separately. Empty input produces empty
output. The mix is deterministic for the same rows and seed, regardless of partitioning or row order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    least,
    struct,
    when,
    xxhash64,
)

from ratemill.cluster import materialize
from ratemill.functions.arrays import create_local_df
from ratemill.functions.draws import DEFAULT_SEED, random_sort_key
from ratemill.functions.sql import array_literal
from ratemill.llm.batches import prepare_workers
from ratemill.llm.columns import column, text_or_empty, word_count
from ratemill.llm.knapsack import select_within_budget
from ratemill.operators.ordering import number_rows
from ratemill.operators.relational import salted_join, shuffle_join


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    ``weights`` maps sources to weights, and unlisted sources are excluded. A sequence is instead assigned
    round-robin to the sources in code point order, with NULL last. The total budget is ``budget_share`` times the
    corpus size. Each source is capped at ``max_repeats`` times its own size, and any excess is redistributed by
    weight among the sources that still have capacity.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_repeats: int = 1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_repeats < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget that aren't negative, and at least one repeat"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each input row's id, source, ``size``, ``source_size``, source ``target`` and number of ``copies``.

    The texts are read once and never shuffled. Other columns are ignored.
    """
    plan = _build_plan(
        docs, config, _document_key(id_col, text_col, source_col), text_col
    )
    key_cols = col("document.id").alias(id_col), col("source.name").alias(source_col)
    return plan.select(*key_cols, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus, with the planned number of copies of each row and all columns preserved."""
    doc_key = _document_key(id_col, text_col, source_col)
    selected = (
        _build_plan(docs, config, doc_key, text_col)
        .filter("copies > 0")
        .select("document", "copies")
    )
    unique_docs = docs.select(doc_key, struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return shuffle_join(selected, unique_docs, ["document"]).selectExpr(
        "inline(array_repeat(row, int(copies)))"
    )


def _document_key(id_col: str, text_col: str, source_col: str) -> Column:
    """Build a document's composite key. NULL struct fields compare equal, so joins on the key are null-safe."""
    source = struct(column(source_col).cast("string").alias("name")).alias("source")
    return struct(
        column(id_col).alias("id"), source, xxhash64(column(text_col)).alias("text")
    ).alias("document")


def _build_plan(
    docs: DataFrame, config: MixConfig, doc_key: Column, text_col: str
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    doc_sizes = materialize(
        docs.select(doc_key, word_count(text_or_empty(text_col)).alias("size"))
    )
    sort_keys = [
        "source",
        "size",
        random_sort_key(config.seed, "mix", "document"),
        "document",
    ]
    ranked = number_rows(doc_sizes.select("*", "document.source"), sort_keys)
    lengths = materialize(
        ranked.groupBy("source", "size").agg(
            count("*").alias("n"), F.min("row_no").alias("first")
        )
    )
    sources = materialize(
        lengths.groupBy("source").agg(expr("sum(size * n) AS source_size"))
    )
    targets = _capped_targets(_assign_weights(sources, config.weights), config)
    histograms = shuffle_join(lengths, targets, ["source"])

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source_size = histogram["source_size"][0].as_py()
        target = histogram["target"][0].as_py()
        passes, remainder = divmod(
            min(round(target), config.max_repeats * source_size), max(source_size, 1)
        )
        quotas = select_within_budget(
            histogram["size"].to_numpy(),
            histogram["n"].to_numpy(),
            remainder,
            config.seed,
        )
        return histogram.append_column(
            "passes", [[passes] * len(quotas)]
        ).append_column("quota", [quotas])

    schema = histograms.selectExpr(
        "*", "0L AS passes", "0L AS quota"
    ).schema.toNullable()
    quotas = histograms.groupBy("source").applyInArrow(compute_quotas, schema)
    with_quotas = salted_join(ranked, quotas, ["source", "size"], ["row_no"])
    return with_quotas.selectExpr("*", "passes + int(row_no - first < quota) AS copies")


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = create_local_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            lookup.selectExpr("struct(name) AS source", "weight"), "source", "left"
        ).fillna(0, "weight")
    numbered = number_rows(sources, [asc_nulls_last("source.name")])
    return numbered.selectExpr(
        "source",
        "source_size",
        f"{array_literal(weights)}[int(row_no % {len(weights)})] AS weight",
    )


def _capped_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    capacity = col("source_size") * float(config.max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        allocated, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (allocated or 0)) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return sources.select(
                "source", "source_size", least(weight * scale, capacity).alias("target")
            )
        scale = next_scale
