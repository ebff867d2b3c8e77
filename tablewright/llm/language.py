"""Language of a text from bit-sliced n-gram filters.

Every language has a Bloom filter of the letter n-grams that are typical of
it. The filters are stored side by side: slot *p* holds one bit per language,
so three lookups return all of 64 languages that contain an n-gram at once. The
votes of a text's n-grams are counted per language, the votes expected from
false positives are taken off, and the language with most votes wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.quality import held_out
from tablewright.llm.sampling import sample_per_class, text_blocks
from tablewright.session import configure, load

#: Texts per language that the filters are built from.
SAMPLE_PER_LANGUAGE = 1500
#: Letters per n-gram; a word's edge counts as one.
N = 4
#: An n-gram is typical of a language if it occurs in this many of its texts
#: and at least half as often as in the language that uses it most.
MIN_TEXTS = 3
MIN_SHARE_OF_TOP = 0.5
#: Slots of the filters (a power of two) and lookups per n-gram.
SLOTS = 1 << 21
LOOKUPS = 3
UNDETERMINED = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter n-grams of some texts, and the index of the text
    that each belongs to. An n-gram may start or end with a word's edge but
    holds no other break."""
    joined = (" " + " ".join(t.lower() for t in texts) + " ").encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(joined, np.uint32)
    if len(codes) < N:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    windows = len(codes) - N + 1
    inner = np.ones(windows, bool)
    for i in range(1, N - 1):
        inner &= letter[i:i + windows]
    h = np.zeros(windows, np.uint64)
    for i in range(N):
        h = (h * np.uint64(0x100000001B3)) ^ codes[i:i + windows]
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    at = np.flatnonzero(inner)
    h = h[at] * _MIX
    return h ^ (h >> np.uint64(29)), np.searchsorted(ends, at, side="right")


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    step = (hashes >> np.uint64(40)) | np.uint64(1)
    for i in range(LOOKUPS):
        yield ((hashes + np.uint64(i) * step) & np.uint64(SLOTS - 1)).astype(np.int64)


class LanguageFilters:
    """Bit-sliced filters, in one array of slots for each 64 languages."""

    def __init__(self, languages: list[str], hashes: np.ndarray, language: np.ndarray):
        """``hashes`` are n-grams, ``language`` the index of the language
        that each is typical of."""
        self.languages = languages
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64)
                     if min(64, len(languages)) <= np.dtype(t).itemsize * 8)
        self.masks = [np.zeros(SLOTS, width) for _ in range(0, len(languages), 64)]
        for i in range(len(languages)):
            for slot in _slots(hashes[language == i]):
                self.masks[i // 64][slot] |= width(1 << i % 64)
        fill = [float(np.mean((self.masks[i // 64] >> width(i % 64)) & width(1))) for i in range(len(languages))]
        self.false_rate = np.asarray(fill) ** LOOKUPS

    def lookup(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """For each 64 languages in turn: per n-gram, a bit for every language
        whose filter contains it."""
        for masks in self.masks:
            found = np.full(len(hashes), np.iinfo(masks.dtype).max, masks.dtype)
            for slot in _slots(hashes):
                found &= masks[slot]
            yield found

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and known share of each text. The known share is
        that of the n-grams that any language knows, without those expected
        from false positives; the score is the winner's share of all votes,
        times the known share."""
        hashes, text = letter_ngrams(texts)
        n, any_language = len(texts), np.zeros(len(hashes), bool)
        total = np.bincount(text, minlength=n).astype(float)
        votes = np.zeros((n, len(self.languages)))
        for first, found in zip(range(0, len(self.languages), 64), self.lookup(hashes)):
            any_language |= found != 0
            for i, rate in enumerate(self.false_rate[first:first + 64]):
                bit = (found >> found.dtype.type(i)) & found.dtype.type(1)
                counted = np.bincount(text, weights=bit, minlength=n)
                votes[:, first + i] = np.maximum(0, (counted - rate * total) / (1 - min(rate, 0.99)))
        if not self.languages:
            return [UNDETERMINED] * n, np.zeros(n), np.zeros(n)
        chance = min(1 - np.prod(1 - self.false_rate), 0.99)
        known = np.bincount(text, weights=any_language, minlength=n) / np.maximum(1, total)
        known = np.maximum(0, (known - chance) / (1 - chance))
        best = votes.argmax(axis=1)
        score = votes.max(axis=1) / np.maximum(1e-9, votes.sum(axis=1)) * known
        written = [any(map(str.isalpha, t)) for t in texts]
        names = [self.languages[b] if w else UNDETERMINED for b, w in zip(best, written)]
        return names, np.where(written, np.clip(score, 0, 1), 0.0), np.where(written, known, 0.0)


def fit_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Builds the filters from at most about ``per_language`` documents of
    each language (columns ``doc_id``, ``text``, ``lang``; rows without a
    text or a language are left out)."""
    sample = (sample_per_class(documents.select("doc_id", "text", "lang").where("text IS NOT NULL"),
                               "doc_id", "lang", per_language).select("text", "lang"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Texts per n-gram, as a share of the language's texts."""
        found = [np.unique(letter_ngrams([t])[0]) for t in rows["text"]]
        grams, texts = np.unique(np.concatenate(found), return_counts=True)
        often = texts >= min(MIN_TEXTS, len(rows))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "gram": grams[often].view(np.int64),
                             "share": texts[often] / len(rows)})

    shares = sample.groupBy("lang").applyInPandas(count, "lang string, gram long, share double")
    # a row per n-gram of the bounded sample and language: a few MB
    rows = shares.toPandas().sort_values(["lang", "gram"])
    top = rows.groupby("gram")["share"].transform("max")
    rows = rows[rows["share"] >= MIN_SHARE_OF_TOP * top]
    languages = sorted(rows["lang"].unique())
    return LanguageFilters(languages, rows["gram"].to_numpy(np.int64).view(np.uint64),
                           np.searchsorted(languages, rows["lang"]) if len(rows) else np.zeros(0, int))


def predict_language(documents: DataFrame, filters: LanguageFilters, text: str = "text") -> Column:
    """A struct with the ``language`` of a text, its ``score`` and the share
    of its n-grams that any language knows (``known``), both 0 to 1. A text
    that is missing or has no letter is ``und`` with 0 for both."""
    model = documents.sparkSession.sparkContext.broadcast(filters)  # SLOTS times 1 to 8 bytes for each 64 languages

    @F.pandas_udf("language string, score double, known double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            names, scores, shares = [], [np.zeros(0)], [np.zeros(0)]
            for texts in text_blocks(column):
                n, s, k = model.value.predict(texts)
                names += n
                scores.append(s)
                shares.append(k)
            yield pd.DataFrame({"language": pd.Series(names, dtype=object),
                                "score": np.concatenate(scores), "known": np.concatenate(shares)})

    return predict(F.coalesce(F.col(text), F.lit("")))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    Returns ``doc_id``, ``held_out`` (the document was not learned from),
    ``lang_pred`` (``und`` for a text that is missing or has no letter) and
    ``score`` (0 to 1).
    """
    configure(spark)
    documents = load(spark, data_dir, "documents")
    filters = fit_languages(documents.where(~held_out("doc_id", 3, 1)))
    found = documents.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"),
                             predict_language(documents, filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                        F.col("found.score").alias("score"))
