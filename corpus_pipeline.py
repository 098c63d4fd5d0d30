"""A five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the output of the previous stage, and the data directory. All stages except the last
preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ratemill.cluster import make_unique_path
from ratemill.llm import bpe
from ratemill.llm.columns import WORD_PATTERN, unique_column_name
from ratemill.llm.jaccard import JaccardJoin
from ratemill.llm.jobs import TRAINING_MIX, load_vocabulary, read_table
from ratemill.llm.language import fit_language_identifier
from ratemill.llm.line_dedup import dedup_lines
from ratemill.llm.mixing import mix_sources


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the ``lang`` column."""
    return fit_language_identifier(docs).accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents that become blank as a result."""
    count_col = unique_column_name(docs, "removed")
    deduped = dedup_lines(docs, count_col=count_col).filter(
        (col(count_col) == 0) | col("text").rlike(WORD_PATTERN)
    )
    return deduped.withColumn(
        "n_chars", expr(f"IF({count_col} > 0, char_length(text), n_chars)")
    ).drop(count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words are always kept."""
    return JaccardJoin(docs).survivors()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix. Each document appears zero, one or two times."""
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. ``round_trip`` is true if the ids decode to the text."""
    encoded_col = unique_column_name(docs, "coded")
    output_cols = {
        "token_ids": col(f"{encoded_col}.ids"),
        "n_tokens": expr(f"bigint(size({encoded_col}.ids))"),
        "round_trip": expr(f"{encoded_col}.decoded = binary(nvl(text, ''))"),
    }
    return (
        bpe.round_trip(docs, load_vocabulary(), output=encoded_col)
        .withColumns(output_cols)
        .drop("text", encoded_col)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage writes Parquet to a new subdirectory for the next to read."""
    base_dir = output_dir or make_unique_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
