"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (based on Wang, Li and Feng, 2012).

Two sufficiently similar sets must overlap in their prefixes, which hold their rarest shingles. Each document's
prefix is extended while its estimated cost decreases. A pair is verified only if its prefix overlap reaches the
smaller of the two documents' required match counts.

Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle width produces one
shingle. NULL or blank texts have no shingles and never match; rows with a NULL id never match either. Rows that
share an id form a single node with the edges of all their texts. Empty input produces empty results.
Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, max_by, struct

from ratemill.cluster import materialize
from ratemill.llm.batches import apply_arrow_udf, to_list_array
from ratemill.llm.bloom import BloomFilter, look_up, prefilter_duplicate_keys
from ratemill.llm.checkpoints import checkpoint_and_coalesce
from ratemill.llm.columns import column, text_or_empty, unique_column_name
from ratemill.llm.components import connected_components
from ratemill.llm.prefixes import (
    SIGNATURE_SCHEMA,
    PrefixScheme,
    build_frequency_sketch,
    shingle_sets,
)
from ratemill.operators.relational import (
    salted_join,
    shuffle_join,
    skew_join,
    with_aggregates,
)


class JaccardJoin:
    """A prefix index over a corpus. Two documents match if their Jaccard similarity is at least ``threshold``.

    Documents with identical shingle sets are represented by their minimum id. The frequency sketch that orders the
    shingles takes ``2 ** sketch_bits`` bytes on every executor; a larger sketch reduces work on a larger corpus.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        width: int = 5,
        threshold: float = 0.8,
        sketch_bits: int = 22,
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the width at least 1"
            )
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator()
        self._texts = docs.select(
            column(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        scheme = PrefixScheme(
            build_frequency_sketch(self._texts, width, sketch_bits),
            width,
            self._threshold,
        )
        broadcast_scheme = docs.sparkSession.sparkContext.broadcast(scheme)
        signature = apply_arrow_udf(
            docs,
            lambda texts: broadcast_scheme.value.signatures(texts),
            SIGNATURE_SCHEMA,
            "text",
        )
        self._signed = materialize(
            self._texts.select("id", signature.alias("signature")).select(
                "id", "signature.*"
            )
        )

        eligible = self._signed.filter("size > 0 AND id IS NOT NULL")
        with_min_id = with_aggregates(
            eligible.select("id", "digest"), ["digest"], ["id"], "min(id) AS value"
        )
        duplicates = checkpoint_and_coalesce(
            with_min_id.filter("id > value")
            .selectExpr("struct(id, digest) AS key", "value")
            .distinct()
        )
        self._copy_links = duplicates.selectExpr("key.id AS high", "value AS low")
        representatives = look_up(
            eligible, struct("id", "digest"), duplicates, "original"
        ).filter("original IS NULL")
        postings = representatives.withColumn("length", F.size("prefix")).selectExpr(
            "* EXCEPT (prefix, kin)", "posexplode(concat(prefix, kin)) AS (at, shingle)"
        )
        # ``rest`` counts the shingles from this position to the end of the set, which bounds the remaining overlap.
        # ``kin`` keys are indexed like shingles but require no matches: they only generate first-pass candidates.
        filter_fields = "IF(at < length, matches, 0) AS matches, size - IF(at < length, at, 0) AS rest"
        posting = f"struct(rarity, id, size, {filter_fields}, even, odd) AS one"
        self._hub_postings = checkpoint_and_coalesce(
            prefilter_duplicate_keys(postings.selectExpr("shingle", posting), "shingle")
        )
        self._postings = self._hub_postings.filter("one.matches > 0")

    def copies(self) -> DataFrame:
        """Return an edge from each duplicate (``high``) to the representative with the same shingle set (``low``)."""
        return self._copy_links

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives as ``high`` and ``low``. A group of n near-duplicates has about n^2 / 2."""
        return self._verified(
            self._pairs_between(self._postings.selectExpr("*", "one.id AS part"))
        )

    def groups(self) -> DataFrame:
        """Return the id, ``n_shingles`` and ``component_id`` (the component's minimum id) for each input row.

        The first pass compares each document with the hub (most central document) of each of its prefix shingles and
        ``kin`` keys, which connects near-duplicates in linear time. The full join then skips only connected pairs.
        """
        initial_components = connected_components(
            self._verified(self._pairs_with_hubs()).union(self._copy_links)
        )
        postings = skew_join(
            self._postings.selectExpr("*", "one.id AS high"),
            initial_components,
            ["high"],
            "left",
        )
        postings = checkpoint_and_coalesce(
            postings.selectExpr("shingle", "one", "nvl(low, high) AS part")
        )
        components = connected_components(
            initial_components.union(self._verified(self._pairs_between(postings)))
        )
        return shuffle_join(
            self._signed.selectExpr("id AS high", "size"), components, ["high"], "left"
        ).select(
            col("high").alias(self._id_col),
            col("size").alias("n_shingles"),
            coalesce("low", "high").alias("component_id"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, preserving all columns. Keep the minimum id per group, breaking ties by maximum text."""
        groups = self.groups().toDF("key", "size", "root").filter("key IS NOT NULL")
        root_flags = groups.groupBy("key").agg(
            expr("min(root) = key AS value"), count("*").alias("rows")
        )
        is_root_col = unique_column_name(self._docs, "leads")
        doc_id = column(self._id_col)
        flagged = look_up(
            self._docs,
            doc_id,
            checkpoint_and_coalesce(root_flags.filter("NOT value OR rows > 1")),
            is_root_col,
        )
        max_text_row = max_by(
            struct(*map(column, self._docs.columns)), text_or_empty(self._text_col)
        )
        deduplicated = (
            flagged.filter(is_root_col)
            .groupBy(doc_id.alias("id"))
            .agg(max_text_row.alias("row"))
            .select("row.*")
        )
        return (
            flagged.filter(f"{is_root_col} IS NULL")
            .drop(is_root_col)
            .union(deduplicated)
        )

    def _overlap(self, size: str, other_size: str) -> str:
        """Return a SQL expression for the minimum overlap that sets of the given sizes need to reach the threshold."""
        numerator = self._threshold.numerator
        divisor = self._threshold.numerator + self._threshold.denominator
        return f"(({size} + {other_size}) * {numerator}L + {divisor - 1}) div {divisor}"

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the id pairs (``one``, ``other``) that pass the overlap bounds and have enough prefix matches."""
        min_matches = "least(one.matches, other.matches)"
        parity_bound = "(one.size + other.size - bit_count(one.even ^ other.even) - bit_count(one.odd ^ other.odd)) div 2"
        max_overlap = f"least(least(one.rest, other.rest) + {min_matches} - 1, one.size, other.size, {parity_bound})"
        filtered = posting_pairs.filter(
            f"one.id != other.id AND {max_overlap} >= {self._overlap('one.size', 'other.size')}"
        )
        pairs = filtered.groupBy(
            col("one.id").alias("one"), col("other.id").alias("other")
        )
        return (
            pairs.agg(expr(f"count(*) >= min({min_matches}) AS enough"))
            .filter("enough")
            .drop("enough")
        )

    def _pairs_with_hubs(self) -> DataFrame:
        return self._candidates(
            with_aggregates(
                self._hub_postings, ["shingle"], ["one"], "min(one) AS other"
            )
        )

    def _pairs_between(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose documents are in different components (``part``).

        The smaller set of a pair must match early in its prefix, so only those postings are indexed. Each posting
        is joined to one summary per component, then only to members of the components that pass the overlap bound.
        """
        overlap_bound = "least({0}.rest + {0}.matches - 1, {0}.size)".format
        index = postings.filter(
            f"{overlap_bound('one')} >= {self._overlap('one.size', 'one.size')}"
        )
        index = index.selectExpr("shingle", "part AS other_part", "one AS other")
        bounds = expr("min(other.size) AS least_size"), expr(
            f"max({overlap_bound('other')}) AS most_room"
        )
        summaries = index.groupBy("shingle", "other_part").agg(*bounds)
        can_match = f"least({overlap_bound('one')}, most_room) >= {self._overlap('one.size', 'least_size')}"
        probes = salted_join(postings, summaries, ["shingle"], ["one"])
        probes = probes.filter(
            f"part != other_part AND least_size <= one.size AND {can_match}"
        )
        posting_pairs = salted_join(index, probes, ["shingle", "other_part"], ["other"])
        return self._candidates(
            posting_pairs.filter("(other.size, other.id) < (one.size, one.id)")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose full shingle sets reach the threshold. Only candidate texts are re-shingled."""
        candidates = checkpoint_and_coalesce(candidates)
        edge_exprs = "greatest(one, other) AS high", "least(one, other) AS low"
        if not candidates.count():
            return candidates.selectExpr(*edge_exprs)
        width = self._width

        def shingle_texts(texts: pa.Array) -> pa.ListArray:
            return to_list_array(list(shingle_sets(texts, width)), np.int64)

        def get_shingle_sets(side: str) -> DataFrame:
            texts = BloomFilter.of(candidates, side).passed(self._texts, "id")
            return texts.select(
                "id", apply_arrow_udf(texts, shingle_texts, "array<bigint>", "text")
            ).toDF(side, f"{side}_set")

        pairs = skew_join(
            salted_join(candidates, get_shingle_sets("other"), ["other"], ["one"]),
            get_shingle_sets("one"),
            ["one"],
        )
        min_overlap = self._overlap("size(one_set)", "size(other_set)")
        return pairs.filter(
            f"size(array_intersect(one_set, other_set)) >= {min_overlap}"
        ).selectExpr(*edge_exprs)
