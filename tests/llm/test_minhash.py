"""Groups by shingle similarity against a comparison of all pairs."""

import pytest

from tablewright.llm.minhash import minhash_groups, similar_documents
from tablewright.session import load


def plain_groups(docs, size, min_percent):
    """``docs`` are pairs of key and text; compares every text with all others."""
    sets = []
    for _, text in docs:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= min_percent * max(len(a), len(b)) \
                    and 100 * len(a & b) >= min_percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group] if old != new else group
    names = {g: min((k for (k, _), h in zip(docs, group) if h == g and k is not None), default=None) for g in set(group)}
    return sorted(repr((key, len(s), names[g], key == names[g])) for (key, _), s, g in zip(docs, sets, group))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_all_pairs(spark, sf_dir, folder):
    path = sf_dir.replace("sf0.01", folder)
    docs = [tuple(r) for r in load(spark, path, "documents").select("doc_id", "text").collect()]
    found = [tuple(r) for r in similar_documents(spark, path).collect()]
    assert sorted(map(repr, found)) == plain_groups(docs, 4, 80)
    assert sum(not r[3] for r in found) > 10


def test_a_large_group_whose_ends_differ(spark):
    # made up for the test: each text shares 85 percent with the next, and little with far ones
    docs = [(i, " ".join(f"w{j}" for j in range(4 * i, 4 * i + 60))) for i in range(120)]
    docs += [(1000 + i, f"{'common words here ' * 9} {i} {i} {i} {i}") for i in range(30)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = minhash_groups(rows, words_per_shingle=1).collect()
    assert sorted(repr(tuple(r)) for r in found) == plain_groups(docs, 1, 80)
    assert {r.component_id for r in found if r.doc_id < 1000} == {0}


def test_odd_rows(spark):
    text = "a B c d e f g h"
    docs = [(3, text), (2, text.upper()), (2, None), (None, text), (5, ""), (None, "x"), (None, "x"), (7, "x " * 100_000)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS n")
    found = minhash_groups(rows).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        (3, 4, 2, False), (2, 4, 2, True), (2, 0, 2, True), (None, 4, 2, False), (5, 0, 5, True),
        (None, 1, None, True), (None, 1, None, True), (7, 1, 7, True)]))
    assert minhash_groups(rows.limit(0)).collect() == []
