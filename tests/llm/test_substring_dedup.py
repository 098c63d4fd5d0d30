import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm.anchors import split_by_anchor
from ratemill.llm.burrows_wheeler import build_bounded_lcp_array, build_suffix_array
from ratemill.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_rows,
    random_text,
    table,
)


def brute_force_substring_dedup(texts, window):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + window]
        for content in contents
        for i in range(len(content) - window + 1)
    )
    for text, content in zip(texts, contents):
        duplicate_mask = np.zeros(len(content), bool)
        for i in range(len(content) - window + 1):
            if counts[content[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        spans = tuple(
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        )
        yield text, np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes(), spans


@pytest.mark.parametrize("window, max_anchor_bytes", [(200, 1 << 20), (24, 150)])
def test_matches_brute_force(spark, window, max_anchor_bytes):
    rng = random.Random(window)
    passage = random_text(rng, 300, "aäb😀cde")
    long_text = random_text(rng, 50_000)
    duplicate = random_text(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[30_000:150_000] + "!",
        duplicate,
        duplicate,
        "q" * window,
        "z" * (window + 1),
        "xy" * 3000,
    ]
    texts += [
        f"<{long_text[1000 : 1000 + window]}>",
        f"<{long_text[2000 : 1999 + window]}>",
        random_text(rng, 90) * 2,
    ]
    # These two texts would duplicate a full window of the long text only if they were concatenated.
    texts += [
        long_text[5000 : 4999 + window],
        long_text[4999 + window : 4998 + 2 * window],
    ]
    for _ in range(60):
        start = rng.randrange(900)
        texts.append(
            random_text(rng, rng.randrange(80))
            + passage[start : start + rng.randrange(400)]
            + random_text(rng, 30)
        )
    docs = table(
        spark, [(i % 7 or None, text) for i, text in enumerate(texts)]
    ).selectExpr("*", "0 AS kept_bytes")
    rows = collect_rows(
        remove_repeated_substrings(
            docs, min_length=window, max_anchor_bytes=max_anchor_bytes
        )
    )
    actual = (
        (
            row["text"],
            row["kept_bytes"],
            tuple(tuple(s.values()) for s in row["removed_spans"]),
        )
        for row in rows
    )
    assert Counter(actual) == Counter(brute_force_substring_dedup(texts, window))
    assert_extra_columns_preserved(rows)


def test_empty_table(spark):
    assert remove_repeated_substrings(table(spark, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 257]), max_size=25),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_suffix_array_and_bounded_lcp_array_match_brute_force(
    pattern, repeats, max_lcp
):
    text = [*pattern * repeats, 0]
    symbols = np.uint16(text)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    expected = [
        min(max_lcp, len(commonprefix([tuple(text[a:]), tuple(text[b:])])))
        for a, b in pairwise(suffix_array)
    ]
    assert build_bounded_lcp_array(symbols[suffix_array - 1], max_lcp).tolist() == [
        0,
        *expected,
    ]


def test_periodic_text_has_bounded_segment_count_and_length():
    segments = split_by_anchor(b"a" * 300_000, 200, 32)
    assert len(segments) < 2000 and segments["length"].max() < 600
    assert (segments["length"] - 199).sum() == 300_000 - 199
