"""Vectorised character classification, tokenisation and word shingling for batches of texts.

A word is a run of letters, combining marks and digits, compared case-insensitively. Words and
shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split

SHINGLE_WORDS = 5

# Unicode has no letters or digits beyond this code point.
_CODE_POINT_LIMIT = 0x33480
_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWER_COUNT = 2**18


class CharClass(IntEnum):
    """Character classes; the first three are word characters."""

    LETTER = 0
    CAPITAL = 1
    DIGIT = 2
    SPACE = 3
    STOP = 4
    PAUSE = 5
    EXCLAMATION = 6
    SYMBOL = 7


class WordSpans(NamedTuple):
    """Each word's start offset and length in code points, and its hash."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def word_list(lower_text: Column) -> Column:
    """Return a Spark expression that splits lowercased text into words."""
    return array_remove(split(lower_text, r"[^\p{L}\p{M}\p{N}]+"), "")


def odd_constants(seed: str, count: int, dtype: str = "<u8") -> np.ndarray:
    """Generate pseudorandom odd integers that are stable across processes and NumPy versions."""
    digest = hashlib.shake_128(seed.encode()).digest(count * np.dtype(dtype).itemsize)
    return np.frombuffer(digest, dtype) | 1


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each newline-terminated, and return the code points and offsets."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Return the :class:`CharClass` of each code point."""
    return _character_tables()[0].take(code_points, mode="clip")


def fold_word_chars(code_points: np.ndarray) -> np.ndarray:
    """Lowercase word characters and map all other characters to zero."""
    return _character_tables()[1].take(code_points, mode="clip")


def find_words(code_points: np.ndarray) -> WordSpans:
    """Tokenise code points into words, in order.

    Each word's polynomial hash is computed from prefix sums over all code points.
    """
    word_chars = fold_word_chars(code_points)
    boundaries = np.flatnonzero(np.diff(word_chars != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    powers, inverses = (
        _cached_hash_powers()
        if len(code_points) <= _CACHED_POWER_COUNT
        else _hash_powers(len(code_points))
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(word_chars * powers[: len(code_points)], out=prefix_sums[1:])
    hashes = (prefix_sums.take(ends) - prefix_sums.take(starts)) * inverses.take(starts)
    return WordSpans(starts, ends - starts, mix64(hashes))


def shingles(texts: list[str], shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``shingle_words`` consecutive words in order; return hashes and per-text offsets.

    A text with fewer words yields a single shingle, and a text without words yields none.
    """
    code_points, text_offsets = to_code_points(texts)
    words = find_words(code_points)
    word_counts = np.diff(np.searchsorted(words.starts, text_offsets))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = lengths_to_offsets(word_counts + shingle_words - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_words - 1, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    sums = np.zeros(padded_offsets[-1], np.uint64)
    for position, factor in enumerate(odd_constants("place in shingle", shingle_words)):
        sums += padded_hashes[position : position + len(sums)] * factor
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return mix64(
        sums[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def shingle_sets(texts: list[str], shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes."""
    hashes, offsets = shingles(texts, shingle_words)
    return [distinct(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct values. For hashes this is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` that occur in ``sorted_values``, which must be sorted."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def count_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> int:
    """Count the ``values`` that occur in ``sorted_values``, which must be sorted."""
    return np.count_nonzero(isin_sorted(values, sorted_values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at zero."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_powers(count: int) -> list[np.ndarray]:
    """Compute powers of the hash base and of its inverse, modulo 2 ** 64."""
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return [np.cumprod(np.full(count, base, np.uint64)) for base in bases]


@cache
def _cached_hash_powers() -> list[np.ndarray]:
    return _hash_powers(_CACHED_POWER_COUNT)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = list(map(chr, range(_CODE_POINT_LIMIT + 1)))
    category = np.array(list(map(unicodedata.category, characters)), "U2")
    major_category = category.astype("U1")
    char_classes = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    char_classes[(major_category == "L") | (major_category == "M")] = CharClass.LETTER
    char_classes[(category == "Lu") | (category == "Lt")] = CharClass.CAPITAL
    char_classes[major_category == "N"] = CharClass.DIGIT
    char_classes[major_category == "Z"] = CharClass.SPACE
    for class_chars, char_class in (
        ("\t\n\v\f\r\x85", CharClass.SPACE),
        (".…。", CharClass.STOP),
        (",;:，、", CharClass.PAUSE),
        ("!?！？", CharClass.EXCLAMATION),
    ):
        char_classes[list(map(ord, class_chars))] = char_class
    lowercase_table = np.where(
        char_classes <= CharClass.DIGIT, np.arange(len(characters)), 0
    ).astype(np.uint32)
    uppercase_codes = np.flatnonzero(char_classes == CharClass.CAPITAL)
    lowercase_table[uppercase_codes] = [
        ord(characters[code].lower()[0]) for code in uppercase_codes
    ]
    return char_classes, lowercase_table
