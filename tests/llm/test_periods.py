"""Periodic runs against a plain search, on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.periods import periodic_runs, summarize_runs, texts_runs


def plain_runs(words, min_words, min_periods):
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, min_periods * q):
                found.setdefault((i, j + q - i), q)
            i = max(i + 1, j)
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("min_words, min_periods", [(24, 3), (6, 3), (4, 2), (9, 4)])
def test_runs_match_a_plain_search(min_words, min_periods):
    random.seed(min_words)
    texts = []
    for _ in range(800):
        words = []
        for _ in range(random.randint(1, 4)):
            words += [random.randrange(random.choice([1, 2, 5])) for _ in range(random.randint(1, 9))] * random.randint(1, 7)
        texts.append(words)
    found = texts_runs([" ".join(map(str, t)).encode() for t in texts], min_words, min_periods)
    total = 0
    for words, (runs, rest) in zip(texts, found, strict=True):
        assert runs == plain_runs(words, min_words, min_periods)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rest.decode() == " ".join(str(w) for i, w in enumerate(words) if i not in repeated)
        total += len(runs)
    assert total > 100


def test_odd_texts(spark):
    line = "one two three four five six seven eight "
    rows = [(1, None), (1, ""), (None, " \t\n"), (2, line * 3 + "é end"), (3, "a " * 200_000), (4, line * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(0))
    found = [r.found for r in docs.select(periodic_runs(F.col("text")).alias("found")).collect()]
    assert [[tuple(r) for r in f.runs] for f in found] == [[], [], [], [(0, 24, 8)], [(0, 200_000, 1)], []]
    assert [f.collapsed for f in found] == ["", "", "", line + "é end", "a", (line * 2).strip()]
    best = {r.doc_id: r for r in summarize_runs(docs).collect()}
    assert (best[3].start, best[3].length, best[3].exponent_milli) == (0, 200_000, 200_000_000)
    assert best[4].n_runs == 0 and best[4].period is None
    assert summarize_runs(docs.limit(0)).collect() == []
