"""Keyword search over an inverted index, ranked by BM25.

The index holds the words of the questions only. Its entries are dealt into blocks
of documents, and each block is scored against the questions at once with NumPy:
only the words that a document shares with a question are added up, and only the
best documents of each block leave it. So neither pairs of questions and documents
nor whole texts are ever stored or shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import broadcast_if_small
from tablewright.retrieval.search import _best, blocks_for
from tablewright.session import materialize, ship_package

#: How soon repeating a word stops to matter, and how much long texts lose.
SATURATION = 1.2
LENGTH_SHARE = 0.75
DIGITS = 6
#: Documents and questions that meet in one task. An entry is sent once for each block
#: of questions, and questions are far smaller than the index, so their blocks are large.
BLOCK_DOCUMENTS = 10_000
BLOCK_QUESTIONS = 50_000
#: Questions of a block that are scored together, and sums that are made at once.
QUESTIONS_AT_ONCE = 2_000
SUMS_AT_ONCE = 2_000_000


def text_terms(text: Column) -> Column:
    """The words of a text in lower case: longest runs of letters and digits of
    any script."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def index_terms(documents: DataFrame, terms: DataFrame) -> tuple[DataFrame, int]:
    """The index entries of ``terms`` (columns ``term``, without repeats, and
    ``number``): a row for each document that holds one, with the term's share of a
    score (``weight``). Also returns the number of documents.

    ``documents`` has a unique ``doc_id`` and ``text``; those without a text are
    left out.
    """
    split = documents.where("text IS NOT NULL").select("doc_id", text_terms(F.col("text")).alias("terms"))
    size = split.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("terms")).alias("length")).first()
    entries = materialize(split.select("doc_id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
                          .join(broadcast_if_small(terms), "term")
                          .groupBy("doc_id", "length", "number").agg(F.count(F.lit(1)).alias("times")))
    held = entries.groupBy("number").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (size.n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    relative = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (size.length or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * relative)
    return entries.join(broadcast_if_small(held), "number").select("doc_id", "number", weight.alias("weight")), size.n


def _score_block(asked: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best documents of a block for each question of a block.

    ``asked`` has a row for each term of a question, ``entries`` one for each term
    of a document. A document's terms are added in the order of their numbers, so
    equal texts get equal scores.
    """
    asked, entries = asked.sort_values("number"), entries.sort_values(["doc_id", "number"])
    part = pd.factorize(asked["question_id"], use_na_sentinel=False)[0] // QUESTIONS_AT_ONCE
    return pd.concat([_score_part(asked[part == i], entries, k) for i in range(part.max(initial=0) + 1)])


def _score_part(asked: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best documents for each question; ``asked`` is sorted by ``number``,
    ``entries`` by ``doc_id`` and ``number``."""
    questions, question = np.unique(asked["question_id"].to_numpy(), return_inverse=True)
    documents, document = np.unique(entries["doc_id"].to_numpy(), return_inverse=True)
    numbers, weights = asked["number"].to_numpy(), entries["weight"].to_numpy()
    # the questions that hold an entry's term stand together in ``asked``
    first = np.searchsorted(numbers, entries["number"].to_numpy(), "left")
    times = np.searchsorted(numbers, entries["number"].to_numpy(), "right") - first
    starts = np.searchsorted(document, np.arange(len(documents) + 1))
    step = max(1, SUMS_AT_ONCE // max(1, len(questions)))
    found = [(questions[:0], documents[:0], np.zeros(0))]
    for low in range(0, len(documents), step):
        high = min(low + step, len(documents))
        scores = np.zeros(len(questions) * (high - low))
        begin, end = starts[low], starts[high]
        sums = np.concatenate([[0], np.cumsum(times[begin:end])])
        while begin < end:  # as many entries as SUMS_AT_ONCE allows, one at least
            done = begin - starts[low]
            upto = starts[low] + max(done + 1, np.searchsorted(sums, sums[done] + SUMS_AT_ONCE, "right") - 1)
            n = times[begin:upto]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[begin:upto], n)
            np.add.at(scores, question[place] * (high - low) + np.repeat(document[begin:upto] - low, n), np.repeat(weights[begin:upto], n))
            begin = upto
        scores = scores.reshape(len(questions), high - low)
        row, col = _best(np.where(scores > 0, scores.round(DIGITS), -1.0), documents[low:high], k)
        shared = scores[row, col] > 0
        row, col = row[shared], col[shared]
        found.append((questions[row], documents[low + col], scores[row, col].round(DIGITS)))
    best = pd.DataFrame(dict(zip(("question_id", "doc_id", "score"), map(np.concatenate, zip(*found)))))
    return best.sort_values(["score", "doc_id"], ascending=[False, True]).groupby("question_id").head(k)


def keyword_search(questions: DataFrame, documents: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` best documents for each question by the words they share.

    ``questions`` has a unique ``question_id`` and ``question``. Returns
    ``question_id``, ``rank`` from 1, ``doc_id`` and ``score`` (six digits), ties
    by smaller ``doc_id``. A question that shares no word gives no row.
    """
    spark = questions.sparkSession
    ship_package(spark)
    words = materialize(questions.select("question_id", F.explode(F.array_distinct(text_terms(F.col("question")))).alias("term")))
    # numbers that follow the order of the terms
    terms = materialize(words.select("term").distinct().repartitionByRange("term").sortWithinPartitions("term")
                        .withColumn("number", F.monotonically_increasing_id()))
    asked = words.join(broadcast_if_small(terms), "term").select("question_id", "number")
    entries, n = index_terms(documents, terms)

    question_blocks = blocks_for(questions.count(), BLOCK_QUESTIONS)
    blocks = max(blocks_for(n, BLOCK_DOCUMENTS), math.ceil(2 * spark.sparkContext.defaultParallelism / question_blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = asked.withColumn("_q", F.pmod(F.xxhash64("question_id"), F.lit(question_blocks)).cast("int")).withColumn("_d", every(blocks))
    right = entries.withColumn("_d", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).withColumn("_q", every(question_blocks))
    kinds = f"question_id {questions.schema['question_id'].dataType.simpleString()}, doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    scored = left.groupBy("_q", "_d").cogroup(right.groupBy("_q", "_d")).applyInPandas(
        lambda a, b: _score_block(a, b, k), f"{kinds}, score double")
    rank = F.row_number().over(Window.partitionBy("question_id").orderBy(F.desc("score"), "doc_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("question_id", "rank", "doc_id", "score")
