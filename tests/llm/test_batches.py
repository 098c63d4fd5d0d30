"""Tests for Python worker memory usage when processing batches of documents."""

import resource
from pathlib import Path

import numpy as np
import pyarrow as pa

from ratemill.llm.batches import apply_arrow_udf


def test_batch_size_is_bounded_for_long_texts(spark):
    df = spark.range(0, 100, 1, 1).selectExpr("repeat(string(id % 10), 100000) AS text")
    sizes_df = df.select(
        apply_arrow_udf(
            df, lambda texts: pa.repeat(texts.nbytes, len(texts)), "bigint", "text"
        )
    )
    batch_bytes = [size for (size,) in sizes_df.collect()]
    assert len(batch_bytes) == 100 and max(batch_bytes) < 3 << 20


def test_worker_releases_memory_between_batches(spark):
    df = spark.range(0, 100, 1, 1).selectExpr("repeat(string(id % 10), 100000) AS text")
    retained_arrays = []

    def measure_rss_then_allocate(texts: pa.Array) -> pa.Array:
        rss_pages = int(Path("/proc/self/statm").read_text().split()[1])
        # Retain the last array so that the freed ones sit below a live allocation in the heap.
        retained_arrays.append([np.ones(8_192) for _ in range(3_200)][-1])
        return pa.repeat(rss_pages * resource.getpagesize(), len(texts))

    rss = [
        size
        for (size,) in df.select(
            apply_arrow_udf(df, measure_rss_then_allocate, "bigint", "text")
        ).collect()
    ]
    assert rss[-1] - rss[0] < 100 << 20
