"""Words that belong together: phrases of two or three words that occur more
often than their parts explain.

The frequent words of all languages are numbered by frequency. Pairs of
neighbouring words then fall into square tiles of a table addressed by both
numbers. The tiles of the most frequent words are full: they are counted
directly, a cell per pair. All others are sparse: their pairs are sorted and
equal ones counted. Frequent pairs are numbered by frequency in turn and paired
with the word that follows, which gives the phrases of three words.

Tasks hand on counts, not words, so a very common phrase is a few rows. What
they look up has a fixed size: the numbers of the most frequent words, and bits
that tell which other words and pairs can be frequent at all. Phrases with words
beyond the numbered ones are counted by the hashes of their words.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import broadcast_if_small
from tablewright.session import configure, load, materialize

MIN_COUNT = 10
#: A phrase goes if a longer one has at least this percentage of its count.
ABSORBED_PERCENT = 50
TOP_PHRASES = 2000
UNDETERMINED = "und"

#: Bits of a word's number: three numbers fit in 63 bits.
NUMBER_BITS = 21
NUMBERED_WORDS = 1 << NUMBER_BITS
#: Cells along a tile's side, and tiles along the side of the table's dense
#: corner. A corner tile with fewer pairs than a tenth of its cells is sparse.
TILE = 1 << 10
CORNER_TILES = 8
#: Bits of a filter of frequent words or pairs (16 MB).
FILTER_BITS = 1 << 27
#: Bytes up to which tables of counts are broadcast.
LOOKUP_BYTES = 4 << 20
#: Bytes of text whose phrases are counted together.
BLOCK_BYTES = 8 << 20

_SECTION = 1 << 15  # bits of one value of Spark's bitmap functions
_STOPS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes.maketrans(string.ascii_uppercase.encode() + _STOPS + b"\t",
                           string.ascii_lowercase.encode() + b"." * len(_STOPS) + b" ")


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, A to Z in lower case, with ``.`` where a piece
    ends: at punctuation, line breaks and the text's end."""
    return text.translate(_LETTERS).replace(b".", b" . ").split() + [b"."]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The languages of the next few megabytes of text, each with its texts."""
    texts, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts[lang].append(text.as_py())
            size += len(texts[lang][-1])
            if size >= BLOCK_BYTES:
                yield from texts.items()
                texts, size = defaultdict(list), 0
    yield from texts.items()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in _blocks(batches):
        words = Counter()
        for text in texts:
            words.update(split_words(text))
        del words[b"."]
        yield pa.RecordBatch.from_arrays([  # the row without a word counts them all
            pa.array([lang] * (len(words) + 1), pa.string()), pa.array([*words, None], pa.binary()),
            pa.array([*words.values(), words.total()], pa.int64())], ["lang", "word", "n"])


def _pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ b.view(np.uint64)
    return ((x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


class BitFilter:
    """Tells which hashes cannot be in a table. It has a fixed size: the fuller
    it is, the more hashes it lets pass by mistake."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has the column ``hash``."""
        place = F.shiftrightunsigned("hash", 64 - (FILTER_BITS - 1).bit_length())
        rows = hashes.select(place.alias("place")).groupBy(F.floor(F.col("place") / _SECTION).alias("section")).agg(
            F.bitmap_construct_agg(F.col("place") % _SECTION).alias("bits"))
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for row in rows.toLocalIterator():  # at most FILTER_BITS in all
            self.bits[row.section * _SECTION // 8:][:_SECTION // 8] = np.frombuffer(bytes(row.bits), np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.view(np.uint64) >> np.uint64(64 - (FILTER_BITS - 1).bit_length())
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


class Numbering(NamedTuple):
    """Hashes in order of frequency; ``order`` sorts them."""

    hashes: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Numbering:
        return cls(hashes, np.argsort(hashes))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.searchsorted(self.hashes, hashes, sorter=self.order)
        number = self.order[np.minimum(at, len(self.order) - 1)]
        return np.where(self.hashes[number] == hashes, number, -1)


def count_pairs(left: np.ndarray, right: np.ndarray, codes: np.ndarray,
                code_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs. ``left`` and ``right`` are
    numbers by frequency (-1: none), ``codes`` name the pairs; ``code_of``
    makes a pair's code from its numbers."""
    side = CORNER_TILES * TILE
    corner = (left >= 0) & (left < side) & (right >= 0) & (right < side)
    tile = np.where(corner, left // TILE * CORNER_TILES + right // TILE, -1)
    sizes = np.bincount(tile[corner], minlength=CORNER_TILES ** 2)
    parts = []
    for t in np.flatnonzero(sizes >= TILE * TILE // 10).tolist():
        inside = tile == t
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        parts.append((code_of(t // CORNER_TILES * TILE + used // TILE, t % CORNER_TILES * TILE + used % TILE), cells[used]))
        tile[inside] = -2
    parts.append(np.unique(codes[tile != -2], return_counts=True))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


class PhraseCounter(NamedTuple):
    """Counts phrases of two words, or of three if ``pairs`` are given."""

    words: Numbering
    others: BitFilter | None = None  # frequent words without a number
    pairs: Numbering | None = None  # codes of the most frequent pairs
    frequent: BitFilter | None = None  # all frequent pairs

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for lang, texts in _blocks(batches):
            ids: defaultdict[bytes, int] = defaultdict(count().__next__)
            tokens = np.concatenate([np.fromiter(map(ids.__getitem__, words), np.int32, len(words))
                                     for words in map(split_words, texts)])
            # the same hashes as Spark's xxhash64(lang, word)
            seed = xxhash.xxh64_intdigest(lang, 42)
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in ids), np.uint64, len(ids)).view(np.int64)
            numbers = self.words.find(hashes)
            usable = numbers >= 0
            if self.others:
                usable |= self.others.may_hold(hashes)
            usable[ids[b"."]] = False
            yield from self._count(tokens, hashes, numbers, usable)

    def _count(self, tokens, hashes, numbers, usable) -> Iterator[pa.RecordBatch]:
        size = 3 if self.pairs else 2
        n = max(0, len(tokens) - size + 1)
        starts = np.flatnonzero(np.logical_and.reduce([usable[tokens[i:i + n]] for i in range(size)]))
        if self.frequent:
            for i in range(2):
                a, b = hashes[tokens[starts + i]], hashes[tokens[starts + i + 1]]
                starts = starts[self.frequent.may_hold(_pair_hash(a, b))]
        found = [numbers[tokens[starts + i]] for i in range(size)]
        numbered = np.logical_and.reduce([f >= 0 for f in found])
        own = [f[numbered] for f in found]
        left = own[0] if size == 2 else self.pairs.find(own[0] << NUMBER_BITS | own[1])
        names = np.arange(len(self.words.hashes)) if size == 2 else self.pairs.hashes
        codes = own[0]
        for f in own[1:]:
            codes = codes << NUMBER_BITS | f
        codes, times = count_pairs(left, own[-1], codes, lambda a, b: names[a] << NUMBER_BITS | b)
        none = pa.nulls(len(codes), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(codes), none, none, pa.array(times)], ["a", "b", "c", "n"])
        if not numbered.all():
            rest = np.stack([hashes[tokens[starts[~numbered] + i]] for i in range(size)]
                            + [np.zeros((~numbered).sum(), np.int64)] * (3 - size), 1)
            rest, times = np.unique(rest, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, rest.T.copy()), pa.array(times)], ["a", "b", "c", "n"])


def _frequent_phrases(texts: DataFrame, counter: PhraseCounter, min_count: int) -> DataFrame:
    """Phrases with at least ``min_count`` occurrences: the ``hashes`` of their
    words, ``n``, and ``code`` where all words are numbered."""
    shared = texts.sparkSession.sparkContext.broadcast(counter)
    counted = (texts.mapInArrow(lambda batches: shared.value(batches), "a long, b long, c long, n long")
               .groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    size = 3 if counter.pairs else 2

    @F.arrow_udf("array<long>")
    def hashes(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        rows = np.stack([x.fill_null(0).to_numpy() for x in (a, b, c)], 1)[:, :size]
        coded, known = b.is_null().to_numpy(zero_copy_only=False), shared.value.words.hashes
        codes = rows[coded, 0]
        for i in range(size):
            rows[coded, i] = known[codes >> NUMBER_BITS * (size - 1 - i) & (1 << NUMBER_BITS) - 1]
        return pa.ListArray.from_arrays(np.arange(0, size * len(rows) + 1, size, dtype=np.int32), rows.ravel())

    return materialize(counted.select(hashes("a", "b", "c").alias("hashes"), "n", F.when(F.col("b").isNull(), F.col("a")).alias("code"))
                       .select(*(F.get("hashes", F.lit(i)).alias("abc"[i]) for i in range(size)), "n", "code"))


def _top_hashes(rows: DataFrame, column: str, most: int) -> np.ndarray:
    """``column`` of the ``most`` rows with the largest ``n``, or a few more,
    largest first."""
    if rows.count() > most:
        least = rows.stat.approxQuantile("n", [1 - most / rows.count()], 0.001)[0]
        rows = rows.where(F.col("n") > least)
    best = rows.select("n", column).limit(most).toArrow()
    n, values = (best.column(c).to_numpy() for c in ("n", column))
    return values[np.lexsort([values, -n])]


def mine_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` collocations of each language.

    Words are parted by spaces and tabs, with A to Z in lower case; phrases do
    not cross punctuation (``.,;:!?``) or line breaks. A phrase needs
    ``min_count`` occurrences and goes if a longer phrase holds it at least
    ``absorbed_percent`` percent of the time. Cut in two, its score is its
    squared count over the product of the parts' counts, in millionths; the
    cut with the lowest score counts.

    Returns ``lang`` (``und`` if missing), ``rank`` from 1, ``phrase``, ``a``
    (its count), ``l`` and ``r`` (the parts' counts), ``n`` (all words of the
    language) and ``score``. Equal scores are ordered by count, then phrase.
    Missing texts have no words; repeated rows count each time.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit(UNDETERMINED)).alias("lang"),
                             F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts = materialize(texts.mapInArrow(_count_words, "lang string, word binary, n long")
                         .groupBy("lang", "word").agg(F.sum("n").alias("n"))
                         .where((F.col("n") >= min_count) | F.col("word").isNull()))
    words = materialize(counts.where("word IS NOT NULL").withColumn("hash", F.xxhash64("lang", "word")))
    numbering = Numbering.of(_top_hashes(words, "hash", NUMBERED_WORDS))
    others = BitFilter(words.select("hash")) if words.count() > len(numbering.hashes) else None
    pairs = _frequent_phrases(texts, PhraseCounter(numbering, others), min_count)

    @F.arrow_udf("long")
    def pair_hash(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(_pair_hash(a.to_numpy(), b.to_numpy()))

    top_pairs = Numbering.of(_top_hashes(pairs.where("code IS NOT NULL"), "code", CORNER_TILES * TILE))
    triples = _frequent_phrases(texts, PhraseCounter(
        numbering, others, top_pairs, BitFilter(pairs.select(pair_hash("a", "b").alias("hash")))), min_count)

    # every count that a cut can need, by the hashes of the part's words
    single = broadcast_if_small(words.select("hash", "lang", F.col("n").alias("n_word")), max_bytes=LOOKUP_BYTES)
    double = broadcast_if_small(pairs.select("a", "b", "n"), max_bytes=LOOKUP_BYTES)

    def word_count(rows: DataFrame, column: str, name: str, *more: str) -> DataFrame:
        return rows.join(single.select(F.col("hash").alias(column), F.col("n_word").alias(name), *more), column)

    def pair_count(rows: DataFrame, first: str, second: str, name: str) -> DataFrame:
        # the pairs keep their column names, so that all joins share one shuffle of them
        found = (F.col(f"phrase.{first}") == F.col("pair.a")) & (F.col(f"phrase.{second}") == F.col("pair.b"))
        return rows.alias("phrase").join(double.alias("pair"), found).select("phrase.*", F.col("pair.n").alias(name))

    def cut(left: str, right: str) -> Column:
        n, l, r = (F.col(c).cast("decimal(19,0)") for c in ("n", left, right))
        product = (1_000_000 * n * n).cast("decimal(38,0)")
        # whole numbers throughout: products pass 64 bits
        score = F.call_function("div", product, (l * r).cast("decimal(38,0)"))
        return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    longer = (triples.select("a", "b", "n").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
              .groupBy("a", "b").agg(F.max("n").alias("n_longer")))
    kept = pairs.join(longer, ["a", "b"], "left").where(
        F.col("n_longer").isNull() | (100 * F.col("n_longer") < absorbed_percent * F.col("n")))
    two = word_count(word_count(kept, "a", "l1", "lang"), "b", "r1").select(
        "lang", F.array("a", "b").alias("hashes"), "n", cut("l1", "r1").alias("cut"))
    three = pair_count(pair_count(word_count(word_count(triples, "a", "l1", "lang"), "c", "r2"), "b", "c", "r1"), "a", "b", "l2")
    first, second = cut("l1", "r1"), cut("l2", "r2")
    three = three.select("lang", F.array("a", "b", "c").alias("hashes"), "n",
                         F.when(first["score"] <= second["score"], first).otherwise(second).alias("cut"))

    named = broadcast_if_small(words.select("hash", F.col("word").cast("string").alias("word")), max_bytes=LOOKUP_BYTES)
    by_score = [F.col("cut.score").desc(), F.col("n").desc()]
    # with all that tie for the last place: their words decide
    best = two.unionByName(three).withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).where(F.col("place") <= top)
    for i in range(3):
        best = best.join(named.select(F.col("hash").alias(f"h{i}"), F.col("word").alias(f"w{i}")),
                         F.get("hashes", F.lit(i)) == F.col(f"h{i}"), "left")
    phrase = F.concat_ws(" ", "w0", "w1", "w2")
    order = Window.partitionBy("lang").orderBy(*by_score, "phrase")
    totals = counts.where("word IS NULL").select("lang", F.col("n").alias("total"))
    return (best.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top).join(broadcast_if_small(totals), "lang")
            .select("lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents; see
    ``mine_phrases`` for the columns."""
    configure(spark)
    return mine_phrases(load(spark, data_dir, "documents"))
