"""Byte-level BPE encoding and decoding. Token ids match ``tiktoken`` for the same ranks and pattern.

Both operations are projections and need no shuffle. The vocabulary is broadcast, and its size is that of its file.
Encoding an n-byte pre-token takes O(n log n) time, so even a megabyte without spaces is handled efficiently. Letter
and digit classes follow the Unicode version of the installed ``regex`` package.

NULL text is encoded as an empty string, and NULL ids decode to empty bytes. Rows are processed independently, so
duplicate rows and empty tables need no special handling. All input columns are preserved, except that an existing
column with the output name is overwritten.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ratemill.llm.batches import (
    apply_arrow_udf,
    concat_ranges,
    find_run_starts,
    to_struct_array,
)
from ratemill.llm.columns import column, text_or_empty
from ratemill.llm.rank_queue import BORDER, PairRanks, merge_tokens

# The GPT-2 pre-tokenizer: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-tokens are deduplicated per roughly GROUP_BYTES of text, then merged in queues of roughly QUEUE_BYTES positions.
GROUP_BYTES, QUEUE_BYTES = 3 << 20, 2 << 20
_NO_ROWS = pa.array([], pa.list_(pa.int32()))


def _slice_by_bytes(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split an array into consecutive slices of about ``size`` bytes. Individual values are never split."""
    starts = find_run_starts(np.cumsum(pc.binary_length(values).to_numpy()) // size)
    return (values[start:stop] for start, stop in pairwise([*starts, len(values)]))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token merge ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must have no capturing groups")

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _pair_ranks(self) -> PairRanks:
        return PairRanks(self.ranks)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([value])] for value in range(256)], np.int32)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [_NO_ROWS, *map(self._encode_group, _slice_by_bytes(texts, GROUP_BYTES))]
        )

    def _encode_group(self, texts: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(self.pattern).findall
        pretokens = [
            pa.array(pretokenize(text.as_py(), concurrent=False), pa.binary())
            for text in texts
        ]
        deduped = pa.concat_arrays(pretokens).dictionary_encode()
        encoded = pa.concat_arrays(
            [
                _NO_ROWS,
                *map(
                    self._encode_pieces,
                    _slice_by_bytes(deduped.dictionary, QUEUE_BYTES),
                ),
            ]
        )
        ids = encoded.take(deduped.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, pretokens)])), ids.values
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token. Pre-tokens already in the vocabulary skip byte-level merging."""
        vocab_ids = pc.index_in(pretokens, self._tokens)
        needs_merge = vocab_ids.is_null().to_numpy(zero_copy_only=False)
        lengths = np.where(needs_merge, pc.binary_length(pretokens), 1)
        starts = np.cumsum(lengths + 1) - lengths
        tokens = np.full(starts[-1] + lengths[-1] + 1, BORDER, np.int32)
        tokens[starts[~needs_merge]] = vocab_ids.drop_null()
        raw_bytes = np.frombuffer(
            b"".join(pretokens.filter(needs_merge).to_numpy(zero_copy_only=False)),
            np.uint8,
        )
        tokens[concat_ranges(starts[needs_merge], lengths[needs_merge])] = (
            self._byte_ids[raw_bytes]
        )
        tokens = merge_tokens(tokens, self._pair_ranks)
        boundaries = np.flatnonzero(tokens == BORDER)
        return pa.ListArray.from_arrays(
            boundaries - np.arange(len(boundaries)), tokens[tokens != BORDER]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each full text as an array of ints. No special tokens are added or recognized."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ids = apply_arrow_udf(
        docs,
        lambda texts: vocab_bc.value.encode(texts),
        "array<int>",
        text_or_empty(text_col),
    )
    return docs.withColumn(output, ids)


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes, which may contain partial characters. An unknown token id fails the job."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.withColumn(
        output,
        apply_arrow_udf(
            docs, lambda ids: vocab_bc.value.decode(ids), "binary", column(ids_col)
        ),
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output: str = "coded",
    packed: bool = False,
) -> DataFrame:
    """Encode and decode in a single Python worker, which uses less memory than chaining workers.

    Adds a struct column with the ``ids`` and the ``decoded`` bytes. With ``packed``, the ids are serialized as
    little-endian unsigned 32-bit integers.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = vocab_bc.value.encode(texts)
        decoded = vocab_bc.value.decode(ids)
        if packed:
            ids = pa.array(
                (row.values.to_numpy().astype("<u4").tobytes() for row in ids),
                pa.binary(),
            )
        return to_struct_array(ids=ids, decoded=decoded)

    return_type = f"ids {'binary' if packed else 'array<int>'}, decoded binary"
    return docs.withColumn(
        output,
        apply_arrow_udf(docs, encode_and_decode, return_type, text_or_empty(text_col)),
    )
