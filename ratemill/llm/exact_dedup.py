"""Exact deduplication by two passes of Bloom filtering, in SQL functions alone.

The first pass counts the texts' hashes in a Bloom filter, to find those that may be repeated. In the second, only
rows with such a hash are shuffled and compared by SHA-256. All others pass straight through.

Texts are equal if they are identical once A-Z is in lower case, and NULL is the empty text. Of equal texts the
row with the largest id stays. A NULL id ranks lowest, and of rows that tie, such as repeated rows, exactly one
stays. An empty table gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lower,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from ratemill.cluster import materialize
from ratemill.llm.bloom import MAX_WORDS, BloomFilter
from ratemill.llm.columns import column, lower_ascii, text_or_empty, unique_column_name
from ratemill.operators.relational import with_aggregates


def text_digest(text_col: str) -> Column:
    """The SHA-256 of the normalised text, as 32 bytes."""
    return unhex(sha2(lower_ascii(text_or_empty(text_col)), 256))


def find_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` in hex.

    The texts are read once and never shuffled. Other columns are ignored.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    hashed = materialize(
        docs.select(
            column(id_col).alias("id"), row_no, text_digest(text_col).alias("digest")
        )
    )
    suspects, unique = BloomFilter.of_repeats(hashed, "digest", max_filter_words).split(
        hashed, "digest"
    )
    keeper = "struct(id, row_no)"
    grouped = with_aggregates(
        suspects,
        ["digest"],
        ["row_no"],
        f"max({keeper}) AS keeper",
        "count(*) AS group_size",
    )
    alone = unique.selectExpr("*", f"{keeper} AS keeper", "1L AS group_size")
    return grouped.unionByName(alone).select(
        col("id").alias(id_col),
        col("keeper.id").alias("keep_id"),
        "group_size",
        (col("keeper.row_no") == col("row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """The rows that stay, with all their columns. Each task sends at most one row of a group to the shuffle."""
    digest = unique_column_name(docs, "digest")
    hashed = docs.withColumn(digest, text_digest(text_col))
    suspects, unique = BloomFilter.of_repeats(hashed, digest, max_filter_words).split(
        hashed, digest
    )
    keeper = max_by(struct(*map(column, docs.columns)), struct(column(id_col)))
    return (
        suspects.groupBy(digest)
        .agg(keeper.alias("row"))
        .select("row.*")
        .union(unique.drop(digest))
    )
