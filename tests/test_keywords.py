"""Keyword search: scores and ranks against SQL that scores every document."""

import os

import numpy as np
import pandas as pd
import pytest

from oracle import assert_same_rows
from tablewright.plans import retrieval
from tablewright.retrieval import keywords
from tablewright.retrieval.keywords import keyword_search


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_matches_scoring_everything(spark, sf_dir, folder):
    path = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same_rows(retrieval.document_keyword_search(spark, path), retrieval.DOCUMENT_KEYWORD_SEARCH_SQL, path)


def test_words_of_any_script_and_ties(spark):
    docs = spark.createDataFrame([(3, "Straße, STRASSE 12"), (1, "straße 日本語"), (2, "straße x"), (4, None), (5, "")],
                                 "doc_id long, text string")
    asked = spark.createDataFrame([(1, "Straße straße?"), (2, "日本語!"), (3, "nothing"), (4, None)],
                                  "question_id long, question string")
    rows = {(r.question_id, r["rank"]): r.doc_id for r in keyword_search(asked, docs, k=2).collect()}
    assert rows == {(1, 1): 1, (1, 2): 2, (2, 1): 1}
    assert keyword_search(asked, docs.limit(0)).collect() == []


@pytest.mark.parametrize("at_once", [1, 500, 10**6])
def test_only_the_best_leave_a_block(monkeypatch, at_once):
    """Frequent words pair every question with every document, but a block returns
    k documents a question, however few sums are made at once."""
    monkeypatch.setattr(keywords, "SUMS_AT_ONCE", at_once)
    asked = pd.DataFrame([(q, t) for q in range(30) for t in (0, 1, 2 + q % 5)], columns=["question_id", "number"])
    weights = np.random.default_rng(1).random((200, 7)).round(2)
    entries = pd.DataFrame([(d, t, weights[d, t]) for d in range(200) for t in range(7)], columns=["doc_id", "number", "weight"])
    out = keywords._score_block(asked, entries, 4)
    for q in range(30):
        scores = weights[:, [0, 1, 2 + q % 5]].sum(axis=1).round(6)
        best = np.lexsort((np.arange(200), -scores))[:4]
        rows = out[out.question_id == q].sort_values(["score", "doc_id"], ascending=[False, True])
        assert rows.doc_id.tolist() == best.tolist() and np.allclose(rows.score, scores[best])


def test_entries_are_sent_once_however_many_questions(spark, monkeypatch):
    """More questions must not multiply the index entries that are shuffled."""
    def sizes(asked, entries, k):  # a row for each block, with the number of its entries
        return pd.DataFrame({"question_id": entries.doc_id[:1], "doc_id": entries.doc_id[:1], "score": [float(len(entries))] * min(1, len(entries))})

    monkeypatch.setattr(keywords, "_score_block", sizes)
    asked = spark.range(4500).selectExpr("id AS question_id", "'red blue' AS question")
    docs = spark.range(30).selectExpr("id AS doc_id", "'red blue green' AS text")
    assert sum(r.score for r in keyword_search(asked, docs, k=100).collect()) == 60


def test_questions_are_scored_in_parts(monkeypatch):
    """A block's answers are the same however few questions are scored together."""
    asked = pd.DataFrame([(q, t) for q in range(30) for t in (0, 1, 2 + q % 5)], columns=["question_id", "number"])
    entries = pd.DataFrame([(d, t, (d * 7 + t * 3) % 11 / 10) for d in range(50) for t in range(7)], columns=["doc_id", "number", "weight"])
    order = ["question_id", "score", "doc_id"]
    whole = keywords._score_block(asked, entries, 4).sort_values(order).reset_index(drop=True)
    monkeypatch.setattr(keywords, "QUESTIONS_AT_ONCE", 7)
    parts = keywords._score_block(asked, entries, 4).sort_values(order).reset_index(drop=True)
    assert len(whole) == 120
    pd.testing.assert_frame_equal(whole, parts)
