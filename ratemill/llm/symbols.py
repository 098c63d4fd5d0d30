"""Tokenizers that encode text as arrays of positive integers for language models."""

import sys
import unicodedata
from functools import cache

import numpy as np
import regex

from ratemill.functions.draws import mix64
from ratemill.llm.hashing import extend

SPACE = ord(" ")
_LETTER = regex.compile(r"\p{L}")
_WORD_CHARACTERS = regex.compile(r"[\p{L}\p{M}]+")


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points without normalization."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to lowercase and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.int32)
    all_characters = (
        np.arange(len(table), dtype="<i4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in _WORD_CHARACTERS.finditer(all_characters):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table


def letters(text: str) -> np.ndarray:
    """Return the NFC-normalized, lowercased code points of the text's words, with one space after each word.

    Digits, punctuation and whitespace act only as word separators. Text with no letters produces an empty array.
    """
    if not _LETTER.search(text):
        return np.empty(0, np.int32)
    normalized = _case_fold_table().take(
        code_points(f" {unicodedata.normalize('NFC', text)} ")
    )
    in_word = normalized != SPACE
    return normalized[1:][in_word[1:] | in_word[:-1]]


def word_parts(text: str, stem_length: int) -> np.ndarray:
    """Hash each word's stem (its first ``stem_length`` letters) and any remaining suffix as separate tokens.

    This lets rare forms of a word share the counts of their stem.
    """
    symbols = letters(text)
    word_ends = np.flatnonzero(symbols == SPACE) + 1
    lengths = np.diff(word_ends, prepend=0)
    in_word = symbols != SPACE
    offsets = (np.arange(len(symbols)) - np.repeat(word_ends - lengths, lengths))[
        in_word
    ]
    token_starts = np.flatnonzero((offsets == 0) | (offsets == stem_length))
    packed_symbols = offsets.view(np.uint64) << 32 | symbols[in_word].astype(np.uint64)
    hashes = mix64(
        np.add.reduceat(extend(packed_symbols, packed_symbols), token_starts)
    )
    return (hashes >> 33 | 1).astype(np.int32)
