"""Blocked Bloom filters built from SQL functions, and joins that use them to prefilter rows.

Each key sets four bits in one 64-bit word. The word is divided into 15 four-bit slots, and lane ``j`` of the key
sets bit ``j`` of the slot it hashes to. A filter is a small table of words that is probed with a broadcast hash
join. Its size is capped at ``max_words`` words regardless of the input. Above about four keys per word, the false
positive rate rises, which increases shuffle volume but never affects results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr, least, xxhash64

from ratemill.cluster import materialize
from ratemill.llm.checkpoints import checkpoint_and_coalesce
from ratemill.llm.columns import column, unique_column_name
from ratemill.operators.relational import shuffle_join

# A 64 MB filter keeps the false positive rate under 1% for up to 33 million keys.
MAX_WORDS = 1 << 23
KEYS_PER_WORD = 4
WORDS_PER_ROW = 8
LANES, SLOTS = 4, 15
COUNTER_LIMIT = (1 << LANES) - 1
LOW_BITS_MASK = sum(1 << LANES * slot for slot in range(SLOTS))


def _num_filter_words(n_keys: int) -> int:
    return 1 << (n_keys // KEYS_PER_WORD).bit_length()


def _slot_bit(hash_col: str, lane: int) -> str:
    """Build a SQL expression for the lowest bit of the slot that a hash maps to in the given lane."""
    return f"shiftleft(1L, {LANES} * int(pmod(xxhash64({hash_col}, {lane}), {SLOTS})))"


def _interleave_lanes(lanes: list[str]) -> str:
    return (
        "("
        + " | ".join(f"shiftleft({bits}, {lane})" for lane, bits in enumerate(lanes))
        + ")"
    )


def _hash_mask(hash_col: str) -> str:
    return _interleave_lanes([_slot_bit(hash_col, lane) for lane in range(LANES)])


@dataclass(frozen=True)
class BloomFilter:
    """A key set with false positives but no false negatives. Probe keys must have the same type as the build keys."""

    rows: DataFrame
    words: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column | str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter from the keys in ``df``. Scans ``df`` more than once."""
        bits_df = df.select(xxhash64(key).alias("word")).selectExpr(
            "word", f"{_hash_mask('word')} AS bits"
        )
        return cls._folded(bits_df, _num_filter_words(df.count()), max_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column | str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter from the duplicate keys in ``df``.

        Keys are first inserted into a distributed counting Bloom filter that scales with the table. Its four-bit
        counters are packed into sums, which allows partial aggregation in each task. A word with more keys than a
        counter can hold may have overflowed and is treated as saturated. Counters above one become the filter's bits.
        """
        n_words = _num_filter_words(df.count())
        sums = (
            expr(f"try_sum({_slot_bit('hashed', lane)}) AS lane{lane}")
            for lane in range(LANES)
        )
        hashes = df.select(xxhash64(key).alias("hashed"))
        counters = hashes.groupBy(expr(f"hashed & {n_words - 1}L AS word")).agg(
            count("*").alias("keys"), *sums
        )
        lane_cols = [f"lane{lane}" for lane in range(LANES)]
        masks = {
            col: f"IF(keys > {COUNTER_LIMIT}, -1L, {col} >> 1 | {col} >> 2 | {col} >> 3)"
            for col in lane_cols
        }
        duplicates = counters.selectExpr(
            "word",
            *(f"{mask} & {LOW_BITS_MASK}L AS {col}" for col, mask in masks.items()),
        )
        bits_df = duplicates.filter(least(*lane_cols) > 0).selectExpr(
            "word", f"{_interleave_lanes(lane_cols)} AS bits"
        )
        return cls._folded(bits_df, n_words, max_words)

    @classmethod
    def _folded(cls, bits_df: DataFrame, n_words: int, max_words: int) -> "BloomFilter":
        n_words = min(n_words, 1 << max_words.bit_length() - 1)
        indexed_df = bits_df.selectExpr(f"word & {n_words - 1}L AS word", "bits")
        or_exprs = ", ".join(
            f"bit_or(IF(word % {WORDS_PER_ROW} = {i}, bits, 0L))"
            for i in range(WORDS_PER_ROW)
        )
        rows = indexed_df.groupBy(expr(f"word div {WORDS_PER_ROW} AS row")).agg(
            expr(f"array({or_exprs}) AS words")
        )
        return cls(
            materialize(
                rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
            ),
            n_words,
        )

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        hash_col, row_col, words_col = (
            unique_column_name(df, name) for name in ("hashed", "row", "words")
        )
        word_idx = f"({hash_col} & {self.words - 1}L)"
        probe_df = df.withColumn(hash_col, xxhash64(key))
        filter_df = broadcast(self.rows.toDF(row_col, words_col))
        joined = probe_df.join(
            filter_df, expr(f"{word_idx} div {WORDS_PER_ROW} = {row_col}"), "left"
        )
        unset_bits = expr(
            f"{_hash_mask(hash_col)} & ~coalesce({words_col}[int({word_idx} % {WORDS_PER_ROW})], 0L)"
        )
        return tuple(
            joined.filter(cond).drop(hash_col, row_col, words_col)
            for cond in (unset_bits == 0, unset_bits != 0)
        )

    def passed(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df, key)[0]


def prefilter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key, plus a few false positives. Only the keys are shuffled."""
    dup_keys = checkpoint_and_coalesce(
        df.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
    return BloomFilter.of(dup_keys, key).passed(df, key)


def look_up(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add its ``value`` as ``output_col``. Unmatched rows get NULL.

    ``lookup_df`` must have unique keys and is scanned more than once. Nearly all unmatched rows bypass the shuffle.
    """
    join_key = unique_column_name(df, f"{output_col}_key")
    candidates_df, unmatched_df = BloomFilter.of(lookup_df, "key").split(
        df.withColumn(join_key, key), join_key
    )
    joined = shuffle_join(
        candidates_df,
        lookup_df.select("key", "value").toDF(join_key, output_col),
        [join_key],
        "left",
    )
    return joined.unionByName(unmatched_df, allowMissingColumns=True).select(
        *map(column, df.columns), output_col
    )
