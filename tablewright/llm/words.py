"""Words and word shingles as column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# everything of ASCII but digits and lower-case letters parts words
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: str = "text") -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters,
    with A to Z in lower case. A missing text has none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def shingle_hashes(words: Column, sizes: list[int]) -> Column:
    """Hashes of the shingles that start at each word, for each of ``sizes``
    in turn. A shingle that would pass the last word is cut short."""

    def at(word: Column, i: Column) -> Column:
        return F.array(*(F.xxhash64(word, *(F.get(words, i + j) for j in range(1, n))) for n in sizes))

    return F.flatten(F.transform(words, at))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often and
    in whatever inner function ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)
