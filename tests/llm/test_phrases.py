"""Collocations against plain counts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import phrases
from tablewright.session import load


def plain_phrases(docs, min_count=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        longer, rows = Counter(), []
        for words, a in f.items():
            if len(words) == 3 and a >= min_count:
                for part in (words[:2], words[1:]):
                    longer[part] = max(longer[part], a)
        for words, a in f.items():
            if len(words) > 1 and a >= min_count and not (len(words) == 2 and longer[words] * 100 >= 50 * a):
                score, k = min((1_000_000 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words)))
                rows.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        out += [(lang, i, phrase.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


# with few numbered words most phrases are counted by the hashes of their words
@pytest.mark.parametrize("folder, numbered", [("sf0.01", 1 << 21), ("odd", 1 << 21), ("odd", 200)])
def test_phrases_match_plain_counts(spark, sf_dir, monkeypatch, folder, numbered):
    monkeypatch.setattr(phrases, "NUMBERED_WORDS", numbered)
    path = sf_dir.replace("sf0.01", folder)
    docs = [tuple(r) for r in load(spark, path, "documents").select("text", "lang").collect()]
    assert sorted(tuple(r) for r in phrases.document_phrases(spark, path).collect()) == plain_phrases(docs)


def test_full_and_sparse_tiles_agree():
    rng = np.random.default_rng(5)
    left, right = (np.minimum(rng.geometric(0.003, 400_000) - 1, 20_000) for _ in range(2))
    codes = left << phrases.NUMBER_BITS | right
    found = phrases.count_pairs(left, right, codes, lambda a, b: a << phrases.NUMBER_BITS | b)
    assert dict(zip(*(f.tolist() for f in found))) == Counter(codes.tolist())
    assert len(found[0]) == len(set(found[0].tolist()))


def test_odd_rows(spark):
    docs = [("New York! new york", None), (None, "en"), ("", None), ("x" * 100_000 + " y", "en")] * 10
    rows = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 AS n", "2 AS hash")
    assert [tuple(r) for r in phrases.mine_phrases(rows).orderBy("lang").collect()] == plain_phrases(docs)
    assert phrases.mine_phrases(rows.limit(0)).collect() == []
    # a limit holds for each language
    assert phrases.mine_phrases(rows, top=1).count() == 2


def test_scoring_shuffles_large_tables_once(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(phrases, "LOOKUP_BYTES", 0)  # every table counts as too large for a broadcast
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        found = phrases.document_phrases(spark, sf_dir)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    scans = re.findall(r"Scan ExistingRDD\[(\w+)#\d+L?,(\w+)#\d+L?,(\w+)", plan.partition("Initial Plan")[0])
    assert scans.count(("a", "b", "n")) == 1  # frequent pairs
    # words: with their language, alone, by name, and the languages' totals
    assert scans.count(("lang", "word", "n")) == 4
    # tasks send on only what can be among a language's best
    assert re.search(r"WindowGroupLimit .*rank.*, 2000, Partial", plan)
