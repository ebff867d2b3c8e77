"""Text quality from compression against dictionaries of good and bad text.

Two zstandard dictionaries are built from labelled examples, one from good
texts and one from bad ones. A text that resembles the good examples
compresses better with the first. The difference of the two compressed sizes,
divided by the text's own size, is mapped to a probability by a calibration
curve fitted on labelled texts that are not part of the dictionaries.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.sampling import fit_in_task, labelled_sample
from tablewright.session import configure, load

#: Labelled texts per class that the model is fitted on.
SAMPLE_PER_CLASS = 3000
#: Bytes of each trained dictionary.
DICTIONARY_BYTES = 1 << 16
#: Example texts are cut into pieces of this many bytes to train on.
PIECE_BYTES = 1024
#: Texts are compressed in blocks of this many bytes, so that the dictionary
#: matters as much at the end of a long text as at its start.
BLOCK_BYTES = 128
LEVEL = 3
#: A text's own difference is averaged with that of typical good text, which
#: weighs as much as this many bytes: a few words are little evidence.
PRIOR_BYTES = 150
#: Score from which a text counts as good.
KEEP_FROM = 0.3


def build_dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary of the passages that ``texts`` have in common,
    learned from all of each text; with too few examples to train on, the
    examples themselves."""
    pieces = [text[i:i + PIECE_BYTES] for text in texts for i in range(0, len(text), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-size:]


class CompressionScorer:
    """Two dictionary compressors and a calibration curve."""

    def __init__(self, good: bytes, bad: bytes, knots=(0.0,), values=(0.5,), typical: float = 0.0):
        self.good, self.bad = good, bad
        self.knots, self.values = np.asarray(knots), np.asarray(values)
        self.typical = typical
        self._open()

    def _open(self):
        def compressor(content: bytes):
            if len(content) < 8:  # no examples of this class
                return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
            d = zstandard.ZstdCompressionDict(content)
            d.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(dict_data=d, write_content_size=False)

        self._with_good, self._with_bad = compressor(self.good), compressor(self.bad)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_with")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def difference(self, text: bytes) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte."""
        saved = 0
        for at in range(0, len(text), BLOCK_BYTES):
            block = text[at:at + BLOCK_BYTES]
            saved += len(self._with_bad.compress(block)) - len(self._with_good.compress(block))
        return (saved + self.typical * PRIOR_BYTES) / (len(text) + PRIOR_BYTES)

    def score(self, text: str) -> float:
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data.strip():
            return 0.0
        return float(np.interp(self.difference(data), self.knots, self.values))


def _monotone(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted isotonic regression (pool adjacent violators), as knots: both
    ends of every level stretch. Its middle alone would let the curve rise
    within the stretch, so that well separated classes blur."""
    blocks: list[tuple[float, float, float, float]] = []  # first x, last x, weighted sum of y, weight
    for xi, yi, wi in zip(x, y, w):
        blocks.append((xi, xi, yi * wi, wi))
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][3] >= blocks[-1][2] / blocks[-1][3]:
            _, end, total, weight = blocks.pop()
            start, _, total_before, weight_before = blocks.pop()
            blocks.append((start, end, total_before + total, weight_before + weight))
    return (np.asarray([end for b in blocks for end in b[:2]]),
            np.repeat([b[2] / b[3] for b in blocks], 2))


def fit_scorer(rows: pd.DataFrame, good_share: float = 0.5) -> CompressionScorer:
    """Fits dictionaries on one half of the rows (``text``, ``label``) and
    the calibration on the other, for texts of which ``good_share`` are good.
    Without labels of both classes every score is 0.5."""
    texts = [t.encode("utf-8", "surrogatepass") for t in rows["text"]]
    labels = rows["label"].to_numpy(dtype=int) if len(rows) else np.zeros(0, int)
    part = np.arange(len(rows)) % 2
    examples = {k: [t for t, y, p in zip(texts, labels, part) if y == k and p == 0 and t.strip()]
                for k in (0, 1)}
    scorer = CompressionScorer(build_dictionary(examples[1]), build_dictionary(examples[0]))
    held = [i for i in range(len(rows)) if part[i] == 1 and texts[i].strip()]
    if len(held) < 2 or len(set(labels[held])) < 2:
        return scorer
    y = labels[held].astype(float)
    scorer.typical = float(np.median([scorer.difference(texts[i])
                                      for i in held if labels[i] == 1 and len(texts[i]) > 500] or [0.0]))
    x = np.asarray([scorer.difference(texts[i]) for i in held])
    w = np.where(y == 1, good_share / (y == 1).sum(), (1 - good_share) / (y == 0).sum())
    order = np.argsort(x, kind="stable")
    bins = np.array_split(order, min(100, len(order)))
    knots, values = _monotone(*(np.asarray(v) for v in zip(*(
        (np.average(x[b], weights=w[b]), np.average(y[b], weights=w[b]), w[b].sum()) for b in bins))))
    return CompressionScorer(scorer.good, scorer.bad, knots, np.clip(values, 0.001, 0.999),
                             scorer.typical)


def score_quality(documents: DataFrame, scorer: CompressionScorer, text: str = "text") -> Column:
    """Probability (0 to 1) that a text is good. A missing or blank text
    scores 0."""
    model = documents.sparkSession.sparkContext.broadcast(scorer)  # two dictionaries of 64 KB

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.value.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(F.col(text), F.lit("")))


def fit_quality(documents: DataFrame, labels: DataFrame,
                per_class: int = SAMPLE_PER_CLASS) -> CompressionScorer:
    """Fits a scorer on at most about ``per_class`` labelled documents of
    each class. ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad)."""
    rows = labelled_sample(documents, labels, "quality", per_class)
    good_share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good_share = min(0.99, max(0.01, 0.5 if good_share is None else good_share))
    return pickle.loads(fit_in_task(rows, lambda sample: pickle.dumps(fit_scorer(sample, good_share))))


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the fixed test fold: the CRC-32 of its key
    as text leaves the remainder ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model fitted on four fifths of the
    labels.

    Returns ``doc_id``, ``held_out`` (the document's label was not used for
    fitting), ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a
    score of 0.3). Empty and missing texts score 0.
    """
    configure(spark)
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    scorer = fit_quality(documents, labels.where(~held_out("doc_id", 5, 0)))
    scored = documents.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                              score_quality(documents, scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
