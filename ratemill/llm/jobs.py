"""Jobs that run the corpus operators on stored tables with production settings.

Each job reads its input tables in full. The required columns are:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
- ``labels``: ``doc_id`` and ``toxic``, for a subset of the documents;
- ``pages``: ``page_id``, ``url`` and ``html``;
- ``embeddings``: ``vec_id`` and ``embedding``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ratemill.cluster import make_unique_path
from ratemill.llm import bpe
from ratemill.llm.exact_dedup import find_duplicate_groups
from ratemill.llm.jaccard import JaccardJoin
from ratemill.llm.language import fit_language_identifier
from ratemill.llm.line_dedup import dedup_lines
from ratemill.llm.mixing import MixConfig, plan_mix
from ratemill.llm.revisits import (
    DIGEST_LABEL,
    deduplicate_records,
    build_response_records,
    resolve_revisits,
)
from ratemill.llm.similar_vectors import nearest_by_cosine
from ratemill.llm.substring_dedup import remove_repeated_substrings
from ratemill.llm.toxicity import fit_toxicity_scorer
from ratemill.llm.warc_format import read_archives, write_archives
from ratemill.session import apply_query_settings

__all__ = [
    "bpe_round_trip",
    "exact_dedup",
    "language_id",
    "line_dedup",
    "near_duplicates",
    "nearest_embeddings",
    "source_mix",
    "substring_dedup",
    "toxicity",
    "warc_revisits",
]

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget_share=1.5, max_repeats=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    apply_query_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix.

    Source weights cycle through 5, 2, 1, and the total budget is 150% of the corpus. Documents are sampled at most twice.
    """
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def warc_revisits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to a new WARC directory, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = output_dir or make_unique_path(spark, "archives")
    write_archives(
        deduplicate_records(
            build_response_records(read_table(spark, data_dir, "pages"))
        ),
        archive_dir,
    )
    digest_expr = f"substring(digest, {len(DIGEST_LABEL) + 1}) AS payload_digest"
    resolved = resolve_revisits(read_archives(spark, archive_dir))
    return resolved.selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded bytes."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        load_vocabulary(tokenizer_dir),
        packed=True,
    )
    return tokenized.selectExpr(
        "doc_id",
        "octet_length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus, and report per-document statistics."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(nvl(text, ''))) AS n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document for toxicity, holding a third of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    scored = fit_toxicity_scorer(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).transform(docs)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "margin"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    scored = fit_language_identifier(docs.filter(~held_out)).transform(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that duplicate an earlier line, exactly or within edit distance 1."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines_removed"
    )
