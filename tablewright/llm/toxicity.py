"""Toxicity of a text from a sparse online logistic regression.

Features are hashed words, pairs of neighbouring words and pairs with one
word between them. The weights are learned by the FTRL-proximal method: every
feature has its own learning rate, and its L1 term keeps weights at exactly
zero until a feature has gathered enough evidence, so the model that is sent
to the executors is a short list of features.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.quality import held_out
from tablewright.llm.sampling import fit_in_task, labelled_sample, one_label_each, text_blocks
from tablewright.session import configure, load

#: Labelled texts per class that the model is fitted on.
SAMPLE_PER_CLASS = 6000
#: Features are hashed to this many positions (a power of two).
FEATURES = 1 << 22
EPOCHS = 2
#: Learning rate, its smoothing, and the L1 and L2 terms.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 1.0
TOXIC_FROM = 0.3

_PRIME = np.uint64(0x100000001B3)
_INVERSE = np.uint64(pow(0x100000001B3, -1, 1 << 64))
_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's prime and of its inverse."""
    with np.errstate(over="ignore"):
        return tuple(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, p)]).cumprod(dtype=np.uint64)
                     for p in (_PRIME, _INVERSE))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts in order, and the index of the text
    of each. A word is a run of letters and digits; case is ignored."""
    parts = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    inside = ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122)) | (data >= 128)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, len(data).bit_length())
    up, down = _powers(size)
    # a word's hash is a difference of running sums, moved back to position 0
    sums = np.concatenate([np.zeros(1, np.uint64), (data * up[:len(data)]).cumsum(dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    bounds = np.cumsum([len(p) + 1 for p in parts])
    return hashes * _MIX, np.searchsorted(bounds, starts, side="right")


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature positions of some texts and the index of the text of each."""
    words, text = word_hashes(texts)
    kinds = [(words, text)]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap] if len(text) > gap else np.zeros(0, bool)
        pair = (words[:-gap] * np.uint64(2 * gap + 1)) ^ (words[gap:] >> np.uint64(gap))
        kinds.append(((pair[same] if len(same) else np.zeros(0, np.uint64)) * _MIX,
                      text[:-gap][same] if len(same) else np.zeros(0, np.int64)))
    position = np.concatenate([k[0] for k in kinds]) >> np.uint64(64 - FEATURES.bit_length() + 1)
    return position.astype(np.int64), np.concatenate([k[1] for k in kinds])


def once_per_text(features: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted by text and feature, with a repeated feature given once."""
    keys = np.unique(text * FEATURES + features)
    return keys % FEATURES, keys // FEATURES


class SparseWeights:
    """The non-zero weights of a fitted model, by sorted feature position."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, intercept: float):
        self.features, self.weights, self.intercept = features, weights, intercept

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        known = np.zeros(FEATURES, bool)
        known[self.features] = True
        features, text = text_features(texts)
        used = known[features]
        features, text = once_per_text(features[used], text[used])
        weights = self.weights[np.searchsorted(self.features, features)]
        margin = self.intercept + np.bincount(text, weights=weights, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_weights(rows: pd.DataFrame, epochs: int = EPOCHS,
                toxic_share: float | None = None) -> SparseWeights:
    """FTRL-proximal logistic regression over rows with ``text`` and
    ``label``, for texts of which ``toxic_share`` are toxic (by default as
    many as in ``rows``). Without labels of both classes every score is the
    share of toxic rows."""
    labels = rows["label"].to_numpy(dtype=float) if len(rows) else np.zeros(0)
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.001, 0.999))
    if len(set(labels)) < 2:
        return SparseWeights(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    # a class that the sample holds too much of counts less, so scores fit the share
    mix = labels.mean()
    toxic_share = mix if toxic_share is None else toxic_share
    weight = np.where(labels == 1, toxic_share / mix, (1 - toxic_share) / (1 - mix))
    examples = []
    for texts in text_blocks(rows["text"]):
        features, text = once_per_text(*text_features(texts))
        examples += np.split(features, np.searchsorted(text, np.arange(1, len(texts))))
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)  # the last one is the intercept

    def weights(at):
        small = np.abs(z[at]) <= L1 * (at != FEATURES)
        w = (np.sign(z[at]) * L1 * (at != FEATURES) - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(small, 0.0, w)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], FEATURES)
            w = weights(at)
            g = weight[i] * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i])
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    used = np.flatnonzero(np.abs(z[:FEATURES]) > L1)
    return SparseWeights(used, weights(used), float(weights(np.asarray([FEATURES]))[0]))


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 per_class: int = SAMPLE_PER_CLASS) -> SparseWeights:
    """Fits the model on at most about ``per_class`` labelled documents of
    each class, for the share of toxic ones among all labels. ``labels`` holds
    ``doc_id`` and ``toxic`` (1 or 0)."""
    rows = labelled_sample(documents, labels, "toxic", per_class)
    share = one_label_each(labels, "toxic").agg(F.avg("label")).first()[0]
    return pickle.loads(fit_in_task(rows, lambda sample: pickle.dumps(fit_weights(sample, toxic_share=share))))


def score_toxicity(documents: DataFrame, weights: SparseWeights, text: str = "text") -> Column:
    """Probability (0 to 1) that a text is toxic; a missing text counts as
    empty."""
    model = documents.sparkSession.sparkContext.broadcast(weights)  # at most FEATURES * 16 bytes

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            parts = [model.value.score(texts) for texts in text_blocks(column)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.coalesce(F.col(text), F.lit("")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on three quarters of
    the labels.

    Returns ``doc_id``, ``held_out`` (the document's label was not used for
    fitting), ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1
    from a score of 0.3).
    """
    configure(spark)
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    weights = fit_toxicity(documents, labels.where(~held_out("doc_id", 4, 2)))
    scored = documents.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"),
                              score_toxicity(documents, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
