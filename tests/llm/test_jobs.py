"""Tests for the corpus jobs and pipeline on Parquet tables."""

import hashlib
import random
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from ratemill.cluster import run_concurrently
from ratemill.llm import jobs, jobs_sql
from ratemill.llm.__main__ import main
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    random_text,
    run_sql,
    read_parquet_table,
    table,
)
from tests.llm.test_bpe import library_encoder
from tests.llm.test_substring_dedup import brute_force_substring_dedup


@pytest.fixture(scope="module")
def folder(medium_tables, tmp_path_factory):
    """Copy the medium corpus tables to a temporary directory, adding edge-case documents and duplicate pages."""
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        name: read_parquet_table(medium_tables, name)
        for name in ("documents", "labels", "pages", "embeddings")
    }
    edge_cases = (
        tables["documents"]
        .head(len(EDGE_CASE_TEXTS))
        .assign(text=EDGE_CASE_TEXTS, lang=None, source=None)
    )
    tables["documents"] = pd.concat(
        [tables["documents"], edge_cases.assign(doc_id=-1 - edge_cases.doc_id)]
    )
    duplicate_pages = tables["pages"][::3]
    tables["pages"] = pd.concat(
        [tables["pages"], duplicate_pages.assign(page_id=-1 - duplicate_pages.page_id)]
    )
    for name, pdf in tables.items():
        pdf.to_parquet(folder / f"{name}.parquet", index=False)
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_job(name):
        return getattr(jobs, name)(spark, folder).toArrow().to_pandas()

    return dict(
        zip(
            jobs.__all__,
            run_concurrently(spark, *(partial(run_job, name) for name in jobs.__all__)),
        )
    )


@pytest.fixture(scope="module")
def with_documents(results, folder):
    def join_documents(name):
        documents = read_parquet_table(folder, "documents")
        assert sorted(results[name].doc_id) == sorted(documents.doc_id)
        return documents.merge(results[name], on="doc_id", suffixes=("", "_out"))

    return join_documents


@pytest.mark.parametrize("name", ["exact_dedup", "warc_revisits", "near_duplicates"])
def test_job_matches_reference_sql(results, folder, name):
    assert_same_rows(results[name], run_sql(folder, getattr(jobs_sql, name.upper())))


def test_source_mix(with_documents):
    pdf = with_documents("source_mix")
    sources = pdf.groupby("source", dropna=False).agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert sources.target.sum() == pytest.approx(1.5 * pdf["size"].sum())
    assert (abs(sources.taken - sources.target) <= 10).all() and (
        pdf.taken <= 2 * pdf["size"]
    ).all()


def test_bpe_round_trip(with_documents):
    reference_encode = library_encoder(jobs.load_vocabulary())
    for row in with_documents("bpe_round_trip").fillna({"text": ""}).itertuples():
        ids = np.array(reference_encode(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_substring_dedup(with_documents):
    pdf = with_documents("substring_dedup").fillna({"text": ""})
    for row, (text, deduped, spans) in zip(
        pdf.itertuples(), brute_force_substring_dedup(pdf.text, 200)
    ):
        assert (row.n_bytes, row.n_removed, row.n_spans) == (
            len(text.encode()),
            row.n_bytes - len(deduped),
            len(spans),
        )
        assert row.kept_sha256 == hashlib.sha256(deduped).hexdigest()


def test_toxicity(with_documents, folder):
    pdf = with_documents("toxicity")
    assert (
        pdf.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in pdf.doc_id]
    ).all()
    assert pdf.score.between(0, 1).all() and (pdf.predicted == (pdf.score >= 0.7)).all()
    positive_rates = (
        pdf[pdf.held_out]
        .merge(read_parquet_table(folder, "labels"))
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.8


def test_language_id(with_documents):
    pdf = with_documents("language_id")
    assert (
        pdf.held_out
        == [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in pdf.doc_id]
    ).all()
    holdout = pdf[pdf.held_out & pdf.lang.notna()]
    assert (
        holdout.lang_pred == holdout.lang
    ).mean() >= 0.98 and holdout.rejected.mean() <= 0.01


def test_nearest_embeddings(results, folder):
    embeddings = read_parquet_table(folder, "embeddings").sort_values("vec_id")
    actual = results["nearest_embeddings"]
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = zip(ids[ids % 50 == 0], unit_vectors[ids % 50 == 0])
    exact = {
        (query_id, vec_id)
        for query_id, query in queries
        for vec_id in ids[np.argsort(-unit_vectors @ query)[1:6]]
    }
    assert len(actual) == len(exact) and len(
        exact & set(zip(actual.query_id, actual.vec_id))
    ) >= 0.9 * len(exact)


def test_line_dedup(with_documents):
    pdf = with_documents("line_dedup").dropna(subset="text")
    before, after = (
        Counter(filter(str.strip, "\n".join(texts).split("\n")))
        for texts in (pdf.text, pdf.text_out)
    )
    assert (
        set(after.values()) == {1}
        and after.keys() <= before.keys()
        and len(after) > 0.98 * len(before)
    )
    assert pdf.lines_removed.sum() == before.total() - after.total()


def test_pipeline_applies_every_stage(spark, small_tables, tmp_path):
    documents = read_parquet_table(small_tables, "documents")
    longest = documents.text[documents.n_chars.idxmax()]
    # Synthetic documents: an unknown language, an exact duplicate, and a near duplicate with different line breaks.
    unknown_lang_text = random_text(random.Random(1), 200, "дежзик")
    original = " ".join(reversed(longest.split()))
    near_duplicate = original.replace(" ", "\n", 1) + " or so"
    injected = {
        -1: None,
        -2: unknown_lang_text,
        10_001: original,
        10_002: original,
        10_003: near_duplicate,
    }
    injected_docs = pd.DataFrame(injected.items(), columns=["doc_id", "text"]).assign(
        lang=None, source=None, n_chars=0
    )
    pd.concat([documents, injected_docs]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )

    final = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .toArrow()
        .to_pandas()
    )
    lang_filtered, line_deduped, doc_deduped, mixed = (
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        list(stage.columns) == list(documents.columns)
        for stage in (lang_filtered, line_deduped, doc_deduped, mixed)
    )
    assert set(lang_filtered.doc_id) & set(injected) == {
        10_001,
        10_002,
        10_003,
    } and len(lang_filtered) >= 0.98 * len(documents)
    assert set(line_deduped.doc_id) & set(injected) == {10_001, 10_003} and set(
        line_deduped.doc_id
    ) <= set(lang_filtered.doc_id)
    assert set(doc_deduped.doc_id) & set(injected) == {10_001} and set(
        doc_deduped.text
    ) <= set(line_deduped.text)
    word_counts = [
        sum(len(text.encode().split()) for text in stage.text)
        for stage in (doc_deduped, mixed)
    ]
    assert (
        word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
        and mixed.doc_id.value_counts().max() == 2
    )
    assert sorted(final.doc_id) == sorted(mixed.doc_id) and final.round_trip.all()
    assert (final.n_tokens == final.token_ids.map(len)).all()


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (doc_id, text, "en", None, None)
            for doc_id in (None, 1)
            for text in EDGE_CASE_TEXTS * 2
        ],
    ],
)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_tables(spark, rows):
    docs = table(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs = docs.selectExpr("*", "0 AS score", "0 AS lines_removed")

    def run_stage(stage):
        return stage(spark, docs, "").toArrow()

    *filtered, tokenized = run_concurrently(
        spark, *(partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES)
    )
    assert all(
        result.column_names == docs.columns and bool(len(result)) == bool(rows)
        for result in filtered
    )
    assert len(tokenized) == len(rows) and set(EDGE_CASE_COLUMN_NAMES) < set(
        tokenized.column_names
    )


def test_cli_writes_result(spark, small_tables, tmp_path):
    main(["exact_dedup", small_tables, "--result", str(tmp_path / "result")])
    assert len(pd.read_parquet(tmp_path / "result")) == len(
        read_parquet_table(small_tables, "documents")
    )
