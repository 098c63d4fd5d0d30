"""Exact and near-duplicate line removal across a corpus, using a deletion-neighbourhood join.

A line is removed if it equals an earlier line, ordered by document id and line number. It is also removed if it is
within ``max_edits`` character edits of an earlier line and both have at least ``min_length`` characters; shorter
lines that differ by a character are distinct words, not near-duplicates. The earlier line may itself be removed.

Texts are split on line feeds. Blank lines and all lines of rows with a NULL id are kept. A NULL text stays NULL.
Rows with the same id and text are treated as one document and get the same result; other rows that share an id are
ordered by a hash of their text. Empty input produces empty output.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from ratemill.cluster import materialize
from ratemill.llm.batches import apply_arrow_udf, prepare_workers
from ratemill.llm.bloom import BloomFilter, look_up, prefilter_duplicate_keys
from ratemill.llm.checkpoints import checkpoint_and_coalesce
from ratemill.llm.columns import WORD_PATTERN, column, unique_column_name
from ratemill.llm.edits import hash_deletion_variants, is_within_edit_distance
from ratemill.operators.ordering import number_rows
from ratemill.operators.relational import (
    semi_join,
    salted_join,
    skew_join,
    with_aggregates,
)

VARIANTS_PER_BATCH = 1 << 18


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int = 1,
    min_length: int = 20,
    count_col: str = "lines_removed",
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, and record the number removed per document in ``count_col``.

    All other columns are preserved. A line of n characters has about ``n ** max_edits`` deletion variants.
    """
    doc_key = struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("text")
    )
    split_lines = split(column(text_col), "\n")
    lines = docs.select(doc_key.alias("document"), split_lines.alias("lines"))
    lines = lines.selectExpr("document", "posexplode_outer(lines) AS (no, line)")
    lines = lines.filter(
        col("document.id").isNotNull() & col("line").rlike(WORD_PATTERN)
    )
    lines = lines.selectExpr(
        "struct(document.id, document.text, no) AS place",
        "line",
        "char_length(line) AS length",
    )
    segments_sql = (
        f"IF(length >= {min_length}, {_segment_keys(max_edits)}, NULL) AS segments"
    )
    line_index = materialize(
        lines.selectExpr("place", "unhex(md5(line)) AS digest", segments_sql)
    )

    candidates = prefilter_duplicate_keys(
        line_index.select("place", "digest"), "digest"
    )
    exact_duplicates = with_aggregates(
        candidates, ["digest"], ["place"], "min(place) AS first"
    ).filter("place > first")
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(lines, line_index), max_edits
    )
    removed = exact_duplicates.select("place.*").union(
        near_duplicates.select("place.*")
    )
    removed_by_doc = removed.groupBy(struct("id", "text").alias("key")).agg(
        collect_set("no").alias("value")
    )

    removed_col = unique_column_name(docs, "gone")
    lines_col = unique_column_name(docs, "lines")
    joined = look_up(
        docs, doc_key, checkpoint_and_coalesce(removed_by_doc), removed_col
    )
    joined = joined.withColumn(
        lines_col, when(col(removed_col).isNotNull(), split_lines)
    )
    remaining_lines = expr(
        f"transform(array_except(sequence(0, size({lines_col}) - 1), {removed_col}), {removed_col}_ -> {lines_col}[{removed_col}_])"
    )
    updates = {
        text_col: when(col(removed_col).isNull(), column(text_col)).otherwise(
            array_join(remaining_lines, "\n")
        ),
        count_col: coalesce(array_size(removed_col), lit(0)).cast("bigint"),
    }
    return joined.withColumns(updates).drop(removed_col, lines_col)


def _segment_keys(max_edits: int) -> str:
    """Build SQL for a line's blocking keys. Any two lines within ``max_edits`` edits share at least one key.

    If the shorter line is split into ``max_edits + 1`` segments, at least one is unedited. That segment also occurs
    in the other line, at an offset bounded by the number of edits before and after it.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            start, stop = (
                f"(length - {length_diff}L) * {i} div {max_edits + 1}"
                for i in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                substring_sql = f"substring(line, int({start}) + {shift + 1}, int({stop} - {start}))"
                keys.append(
                    f"xxhash64(length - {length_diff}, {segment}, {substring_sql})"
                )
    return f"array({', '.join(keys)})"


def _find_candidate_lines(lines: DataFrame, line_index: DataFrame) -> DataFrame:
    """Return the first occurrence of each line that shares a segment with a different line, ranked by position.

    Only these lines can have a near-duplicate, so deletion variants are not needed for the rest.
    """
    segments = line_index.selectExpr("place", "digest", "explode(segments) AS segment")
    digests_differ = expr("min(xxhash64(digest)) != max(xxhash64(digest)) AS differ")
    shared_keys = checkpoint_and_coalesce(
        segments.groupBy("segment")
        .agg(digests_differ)
        .filter("differ")
        .select("segment")
    )
    matches = semi_join(
        BloomFilter.of(shared_keys, "segment").passed(segments, "segment"),
        shared_keys,
        ["segment"],
    )
    positions = checkpoint_and_coalesce(
        matches.groupBy("digest").agg(F.min("place").alias("place")).select("place")
    )
    candidates = semi_join(
        BloomFilter.of(positions, "place").passed(lines, "place"), positions, ["place"]
    )
    return number_rows(candidates.select("place", "line").distinct(), ["place"], "rank")


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of candidates within ``max_edits`` edits of an earlier candidate.

    Lines with the same deletion variant and gap positions are interchangeable in any alignment. Each line is
    therefore joined only to the earliest of them, so the join fan-out does not grow with the corpus.
    """
    prepare_workers(candidates.sparkSession)

    def generate_variants(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for rank, line in zip(batch["rank"].to_pylist(), batch["line"]):
                for hashes, gaps in hash_deletion_variants(line.as_py(), max_edits):
                    buffer.append(np.stack([np.full_like(hashes, rank), hashes, gaps]))
                    n_buffered += len(hashes)
                    if n_buffered >= VARIANTS_PER_BATCH:
                        yield _variant_batch(buffer)
                        buffer, n_buffered = [], 0
        if buffer:
            yield _variant_batch(buffer)

    def verify_pairs(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        line_pairs = zip(lines.to_pylist(), other_lines.to_pylist())
        return pa.array(
            [
                is_within_edit_distance(left, right, max_edits)
                for left, right in line_pairs
            ],
            pa.bool_(),
        )

    variants = candidates.select("rank", "line").mapInArrow(
        generate_variants, "rank bigint, variant bigint, gaps bigint"
    )
    shared_variants = checkpoint_and_coalesce(
        prefilter_duplicate_keys(variants, "variant")
    )
    earliest = (
        shared_variants.groupBy("variant", "gaps")
        .agg(F.min("rank").alias("earlier"))
        .drop("gaps")
    )
    matches = salted_join(shared_variants, earliest, ["variant"], ["rank"]).filter(
        "earlier < rank"
    )
    pairs = checkpoint_and_coalesce(matches.select("rank", "earlier").distinct())
    pairs = salted_join(
        pairs,
        candidates.selectExpr("rank AS earlier", "line AS other"),
        ["earlier"],
        ["rank"],
    )
    pairs = skew_join(pairs, candidates, ["rank"])
    return pairs.filter(
        apply_arrow_udf(pairs, verify_pairs, "boolean", "line", "other")
    ).select("place")


def _variant_batch(chunks: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.concatenate(chunks, axis=1).view(np.int64)), ["rank", "variant", "gaps"]
    )
