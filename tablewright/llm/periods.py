"""Passages that repeat themselves: stretches of words with a short period.

A run is a stretch of words in which words one period apart are equal and
which no neighbouring word extends. Two places one period apart then share all
words up to the end of the run and have different words on their left: they
are a maximal pair. All maximal pairs come from the tree of shared prefixes.
Its intervals are merged from the longest prefix up; each keeps its places in
text order with the word on their left, so that only places next to each other
are compared. A pair that is close enough for its shared prefix is a run as it
stands.

Texts without a passage that occurs twice have no run and skip all of that.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run, and fewest periods that it must last.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Bytes of text that are searched together.
BLOCK_BYTES = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def repeated_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Where a window of ``size`` words starts that occurs more than once.
    Windows are told apart by a hash: a collision only adds places."""
    if len(words) <= size:
        return np.zeros(0, np.int64)
    factors = np.full(len(words), _FACTOR)
    factors[0] = 1
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ (mixed >> np.uint64(32))) * np.cumprod(factors))])
    back = np.full(len(words) - size + 1, _INVERSE)
    back[0] = 1
    windows = (sums[size:] - sums[:-size]) * np.cumprod(back)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    return order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]


def shared_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the order of the words that follow them, and the number
    of words that each shares with the next one. No two places may share all
    words up to the end."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    order = np.argsort(ranks[0], kind="stable")
    step = 1
    while ranks[-1].max(initial=-1) < n - 1:
        rank = ranks[-1].astype(np.int64)
        following = np.zeros(n, np.int64)
        following[:max(0, n - step)] = rank[step:] + 1
        pairs = rank * (n + 1) + following
        order = np.argsort(pairs, kind="stable")
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(np.concatenate([[0], pairs[order[1:]] != pairs[order[:-1]]]))
        ranks.append(rank)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(max(0, n - 1), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        equal = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        for x in (a, b, shared):
            x[equal] += 1 << level
    return order, shared


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of at least ``min_words`` words and ``min_periods`` (2 or more)
    periods, as sorted triples of start, length and smallest period.

    ``words`` are numbers. Several texts can be searched at once if none of
    their numbers is in two of them.
    """
    shortest = min_words - min_words // min_periods  # words that a run's two places share, at least
    order, shared = shared_prefixes(words)
    left = [-1, *words[:-1].tolist()]
    places = order.tolist()
    edges = np.flatnonzero(shared >= shortest)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    periods: dict[tuple[int, int], int] = {}
    # an interval by its first and its last position in ``order``
    opens: dict[int, tuple[int, int, list[int]]] = {}
    ends: dict[int, tuple[int, int, list[int]]] = {}
    for edge, common in zip(edges.tolist(), shared[edges].tolist()):
        first, _, few = ends.pop(edge, None) or (edge, edge, [places[edge]])
        _, last, many = opens.pop(edge + 1, None) or (edge + 1, edge + 1, [places[edge + 1]])
        if len(few) > len(many):
            few, many = many, few
        for place in few:
            at = bisect_left(many, place)
            for other in many[max(0, at - 1):at + 1]:
                start, period = min(place, other), abs(place - other)
                length = common + period
                if length >= min_words and length >= min_periods * period and left[place] != left[other]:
                    # multiples of the smallest period find the same stretch again
                    periods[start, length] = min(period, periods.get((start, length), period))
        for place in few:
            insort(many, place)
        opens[first] = ends[last] = (first, last, many)
    return sorted((start, length, period) for (start, length), period in periods.items())


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def texts_runs(texts: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS,
               ) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text its runs, and its words without the repetitions, joined by
    spaces. Words are parted by ASCII white space."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    words, codes = [text.split() for text in texts], []
    for own in words:
        numbers.clear()  # the count goes on: texts share no number
        codes.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
    offsets = np.cumsum([0, *map(len, codes)])
    repeated = repeated_windows(np.concatenate(codes), min_words - min_words // min_periods)
    searched = np.unique(np.searchsorted(offsets, repeated, side="right") - 1).tolist()
    found: dict[int, list[tuple[int, int, int]]] = {i: [] for i in searched}
    if searched:
        starts = np.cumsum([0, *(len(codes[i]) for i in searched)])
        for start, length, period in find_runs(np.concatenate([codes[i] for i in searched]), min_words, min_periods):
            which = int(np.searchsorted(starts, start, side="right")) - 1
            found[searched[which]].append((start - int(starts[which]), length, period))
    for i, own in enumerate(words):
        runs = found.get(i, [])
        if runs:
            kept = np.ones(len(own), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            own = compress(own, kept.tolist())
        yield runs, b" ".join(own)


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """The repetitions of a text, as a struct of

    * ``runs``: ``start`` (word number from 0), ``length`` and smallest
      ``period``, in words, by start and period
    * ``collapsed``: the text's words, joined by spaces, without what any run
      holds after its first period

    Words are parted by ASCII white space and compared byte by byte. A missing
    text has no words.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: binary>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for block in _blocks(texts):
            for found, rest in texts_runs(block, min_words, min_periods):
                runs.append([dict(zip(("start", "length", "period"), r)) for r in sorted(found, key=lambda r: (r[0], r[2]))])
                collapsed.append(rest)
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary())],
                                          ["runs", "collapsed"])

    found = search(text.cast("binary"))
    return F.struct(found["runs"].alias("runs"), found["collapsed"].cast("string").alias("collapsed"))


def summarize_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The repetitions of every document in one row.

    Returns ``key``, ``n_runs``, the run that lasts most periods (``start``,
    ``length``, ``period`` and ``exponent_milli``, its length in thousandths of
    a period; of equal ones the first, then that of the smaller period; null
    without a run), ``runs_sha256`` (of a line ``start,length,period`` for every
    run) and ``collapsed_sha256`` (of the text without repetitions).
    """
    found = documents.select(F.col(key), periodic_runs(F.col(text)).alias("found"))

    def longer(a: Column, b: Column) -> Column:  # the runs come by start, then period
        return F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)

    runs = F.col("found.runs")
    best = F.aggregate(runs, F.get(runs, F.lit(0)), longer)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best)
            .select(key, F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256")))
