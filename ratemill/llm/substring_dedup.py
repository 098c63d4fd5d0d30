"""Suffix-array deduplication: remove every byte covered by a long substring that also occurs at another position.

The corpus is too large to index on one machine, so suffixes are partitioned such that any two with a common prefix
of the minimum length are colocated. Texts are split into anchored segments, and those whose anchor occurs only once
are skipped. The remaining segments are deduplicated and shuffled by anchor. Tasks then build the Burrows-Wheeler
transforms of bounded blocks of complete anchor groups, and expand intervals on them up to the minimum length.

Texts are treated as UTF-8 bytes, and NULL as empty. Matches never cross documents, may overlap, and are computed on
the original input. All occurrences are removed, including the first. Ids are ignored, so a duplicate row counts as
a repeat of its text. Empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    md5,
    struct,
    unhex,
    when,
)

from ratemill.cluster import materialize
from ratemill.llm.anchors import SEGMENT_DTYPE, SEGMENTS_SCHEMA, split_by_anchor
from ratemill.llm.batches import (
    apply_arrow_udf,
    to_list_array,
    find_run_starts,
    to_struct_array,
)
from ratemill.llm.bloom import BloomFilter, look_up
from ratemill.llm.burrows_wheeler import find_repeated_spans
from ratemill.llm.columns import text_or_empty, unique_column_name
from ratemill.operators.relational import salted_join, shuffle_join, with_aggregates

ANCHOR_LENGTH = 32
# Target block size. Blocks are filled with complete anchor groups and sized so their arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 17
MAX_ANCHOR_BYTES = 1 << 20
SPAN_DTYPE = np.dtype([("start", "i4"), ("stop", "i4")])
RESULT_SCHEMA = "kept_bytes binary, removed_spans array<struct<start int, stop int>>"


def remove_repeated_substrings(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = 200,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Add ``removed_spans`` (merged half-open byte ranges of repeated text) and ``kept_bytes`` (the remaining bytes).

    A span boundary may split a multibyte character. Existing columns with these names are overwritten; all others are
    preserved. Anchors with over ``max_anchor_bytes`` of distinct segments are split further, with identical results.
    """
    if min_length < 1:
        raise ValueError("the minimum length must be positive")
    content = text_or_empty(text_col).cast("binary")
    content_hash = unhex(md5(content))
    texts = docs.select(
        content_hash.alias("key"),
        content.alias("content"),
        lit(1).cast("bigint").alias("copies"),
    )
    spans = _find_repeated_ranges(
        texts, min_length, min(ANCHOR_LENGTH, (min_length + 1) // 2), max_anchor_bytes
    )
    spans_by_text = materialize(
        spans.groupBy("key").agg(collect_set(struct("start", "stop")).alias("value"))
    )

    spans_col = unique_column_name(docs, "spans")
    result_col = unique_column_name(docs, "cut")
    annotated = look_up(docs, content_hash, spans_by_text, spans_col)
    annotated = annotated.withColumn(
        result_col,
        apply_arrow_udf(
            docs,
            _remove_spans,
            RESULT_SCHEMA,
            when(col(spans_col).isNotNull(), content),
            spans_col,
        ),
    )
    output_cols = {
        "kept_bytes": coalesce(f"{result_col}.kept_bytes", content),
        "removed_spans": col(f"{result_col}.removed_spans"),
    }
    return annotated.withColumns(output_cols).drop(spans_col, result_col)


def _find_repeated_ranges(
    texts: DataFrame, window_size: int, anchor_length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return byte ranges covering all repeated windows. ``texts`` has ``key``, ``content`` and a ``copies`` count."""

    def segment_texts(contents: pa.Array) -> pa.ListArray:
        return to_list_array(
            [
                split_by_anchor(content.as_py(), window_size, anchor_length)
                for content in contents
            ],
            SEGMENT_DTYPE,
        )

    segmented = materialize(
        texts.select(
            "key",
            "copies",
            apply_arrow_udf(texts, segment_texts, SEGMENTS_SCHEMA, "content").alias(
                "segments"
            ),
        )
    )
    segments = segmented.selectExpr("key", "copies", "inline(segments)")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(expr("sum(copies * places) AS n"))
        .filter("n > 1")
        .select("anchor")
    )
    candidates = materialize(
        BloomFilter.of(materialize(repeated_anchors), "anchor").passed(
            segments, "anchor"
        )
    )

    representative = F.min(struct("key", "start", "length", "places")).alias("example")
    unique_segments = candidates.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), representative
    )
    unique_segments = materialize(
        unique_segments.select("anchor", "digest", "copies", "example.*")
    )
    anchor_totals = (
        "sum(copies * places) AS anchor_places",
        "sum(length) AS anchor_bytes",
    )
    unique_segments = with_aggregates(
        unique_segments, ["anchor"], ["digest"], *anchor_totals
    ).filter("anchor_places > 1")
    is_skewed = (col("anchor_bytes") > max_anchor_bytes) & lit(
        anchor_length < window_size
    )
    requested_segments = collect_list(
        struct("anchor", "digest", "copies", "start", "length")
    ).alias("wanted")
    requests = materialize(
        unique_segments.groupBy("key", is_skewed.alias("crowded")).agg(
            requested_segments
        )
    )

    spans = _search_blocks(
        _fetch_segments(texts, requests.filter("NOT crowded")), window_size
    )
    if requests.filter("crowded").count():
        # Split skewed anchors by using full windows as anchors, so segments share an anchor only if they share a window.
        skewed_segments = materialize(
            _fetch_segments(texts, requests.filter("crowded"))
        )
        skewed_segments = skewed_segments.selectExpr(
            "struct(anchor, digest) AS key", "content", "copies"
        )
        spans = spans.union(
            _find_repeated_ranges(
                skewed_segments, window_size, window_size, max_anchor_bytes
            ).select("key.*", "start", "stop")
        )
    occurrences = candidates.selectExpr(
        "anchor", "digest", "key", "start AS base"
    ).distinct()
    occurrence_spans = salted_join(
        occurrences, spans, ["anchor", "digest"], ["key", "base"]
    )
    return occurrence_spans.selectExpr(
        "key", "int(base + start) AS start", "int(base + stop) AS stop"
    )


def _fetch_segments(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract from each text the bytes of the segments listed in the ``wanted`` column of ``requests``."""

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, requested = batch[
                "content"
            ].to_pylist(), pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            locations = (
                pc.list_parent_indices(batch["wanted"]),
                requested["start"],
                pc.add(requested["start"], requested["length"]),
            )
            segments = [
                contents[row][start:stop]
                for row, start, stop in zip(*(array.to_pylist() for array in locations))
            ]
            yield requested.select(["anchor", "digest", "copies"]).append_column(
                "content", pa.array(segments, pa.binary())
            )

    source_texts = (
        BloomFilter.of(requests, "key")
        .passed(texts, "key")
        .select("key", "content")
        .dropDuplicates(["key"])
    )
    joined = shuffle_join(source_texts, requests, ["key"]).select("content", "wanted")
    return joined.mapInArrow(
        extract_segments, "anchor bigint, digest bigint, copies bigint, content binary"
    )


def _search_blocks(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the repeated spans in each segment, as offsets from the start of the segment."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_anchor(batches):
            content = np.frombuffer(b"".join(block["content"].to_pylist()), np.uint8)
            lengths = pc.binary_length(block["content"]).to_numpy()
            copy_counts = block["copies"].to_numpy()
            rows, starts, stops = find_repeated_spans(
                content, lengths, copy_counts, window_size
            )
            segment_keys = {
                name: block[name].take(rows) for name in ("anchor", "digest")
            }
            yield pa.record_batch(segment_keys | {"start": starts, "stop": stops})

    sorted_segments = segments.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_segments.mapInArrow(
        search_partition, "anchor bigint, digest bigint, start bigint, stop bigint"
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that all rows with the same anchor are in the same block."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        lengths, starts = pc.binary_length(
            batch["content"]
        ).to_numpy(), find_run_starts(batch["anchor"].to_numpy())
        starts = starts[
            find_run_starts((np.cumsum(lengths) - lengths)[starts] // BLOCK_BYTES)
        ]
        blocks = [
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _remove_spans(contents: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans and concatenate the bytes outside them."""
    kept_bytes = [None] * len(contents)
    removed_spans = [np.empty(0, SPAN_DTYPE)] * len(contents)
    for row in pc.indices_nonzero(spans.is_valid()).to_pylist():
        content = contents[row].as_py()
        starts, stops = (
            np.sort(offsets.to_numpy()) for offsets in spans[row].values.flatten()
        )
        has_gap = starts[1:] > stops[:-1]
        removed_spans[row] = merged = np.empty(
            np.count_nonzero(has_gap) + 1, SPAN_DTYPE
        )
        merged["start"], merged["stop"] = (
            starts[np.append(True, has_gap)],
            stops[np.append(has_gap, True)],
        )
        gaps = zip(
            [0, *merged["stop"].tolist()], [*merged["start"].tolist(), len(content)]
        )
        kept_bytes[row] = b"".join(content[start:stop] for start, stop in gaps)
    return to_struct_array(
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        removed_spans=to_list_array(removed_spans, SPAN_DTYPE),
    )
