import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm import bpe, rank_queue
from ratemill.llm.bpe import Vocabulary, decode, encode
from ratemill.llm.jobs import load_vocabulary
from ratemill.llm.rank_queue import RankQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_rows,
    random_text,
    table,
)


def library_encoder(vocabulary):
    ranks = dict(vocabulary.ranks)
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return library_encoder(vocabulary)


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, expected_ids):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  <|endoftext|> 12345 \r\n\r\n",
        "twice",
        "twice",
        random_text(rng, 50_000),
    ]
    texts += [
        "a" * 100_001,
        "".join(rng.choices("etaoinshr", k=100_000)),
        " " * 5000 + "x",
    ]
    docs_df = table(spark, [(None, text) for text in texts]).selectExpr(
        "*", "0 AS token_ids"
    )
    rows = collect_rows(decode(encode(docs_df, vocabulary), vocabulary))
    assert Counter(row["text"] for row in rows) == Counter(texts)
    for row in rows:
        assert (
            row["token_ids"] == expected_ids(row["text"] or "")
            and row["decoded"] == (row["text"] or "").encode()
        )
    assert_extra_columns_preserved(rows)


@settings(deadline=None)
@given(
    st.text(
        st.characters(max_codepoint=0x500) | st.sampled_from(" '\nstrevmld 　﻿漢😀"),
        max_size=40,
    )
)
def test_encoding_matches_tiktoken_for_short_texts(vocabulary, expected_ids, text):
    assert vocabulary.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, text):
    ranks = {bytes([value]): value for value in range(256)} | {
        t.encode(): 300 + 997 * n for n, t in enumerate(tokens)
    }
    vocabulary = Vocabulary(ranks)
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        library_encoder(vocabulary)(text)
    ]


@pytest.mark.parametrize("step", [1, 3, rank_queue.STEP])
def test_token_ids_are_independent_of_chunk_size(monkeypatch, step):
    monkeypatch.setattr(rank_queue, "STEP", step)
    monkeypatch.setattr(bpe, "GROUP_BYTES", 300)
    monkeypatch.setattr(bpe, "QUEUE_BYTES", 100)
    rng = random.Random(step)
    for _ in range(40):
        tokens = dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(30)
        )
        tokens_by_rank = [*(bytes([value]) for value in range(256)), *tokens]
        vocabulary = Vocabulary(
            {token: rank for rank, token in enumerate(tokens_by_rank)}
        )
        texts = [
            "",
            *(
                "".join(rng.choices("ab ", [20, 10, 1], k=rng.randint(0, 150)))
                for _ in range(8)
            ),
            "",
        ]
        assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
            map(library_encoder(vocabulary), texts)
        )
    assert vocabulary.encode(pa.array([], pa.string())).to_pylist() == []


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 9))))
def test_queue_drains_by_rank_and_then_position(entries):
    queue = RankQueue(300_000)
    for batch in (entries[::2], entries[1::2]):
        queue.push(*np.array(batch, int).reshape(-1, 2).T)
    for low, high in ((0, 1000), (1000, 300_000)):
        drained = [
            (rank, pos)
            for rank, bucket in iter(partial(queue.take_below, high), None)
            for pos in bucket
        ]
        assert drained == sorted(entry for entry in entries if low <= entry[0] < high)


def test_decoding_accepts_null_and_rejects_unknown_ids(vocabulary):
    assert vocabulary.decode(pa.array([None, [], [0]])).to_pylist() == [b"", b"", b"!"]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))
