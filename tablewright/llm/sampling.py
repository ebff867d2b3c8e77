"""Bounded training samples and small models fitted inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, never more than
    twice that in total per class on average keys.

    Rows are chosen by a hash of ``key``, so the same rows are chosen on
    every run and whatever the partitioning. ``label`` must have few distinct
    values; rows without a label are left out. The overall limit of twice the
    expected size holds even when one key repeats very often.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull())
              .groupBy(label).agg(F.count(F.lit(1))).collect()}
    if not counts:
        return rows.limit(0)
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_BUCKETS))
    chosen = F.lit(False)
    for value, n in counts.items():
        share = min(1.0, per_class / n)
        chosen = chosen | ((F.col(label) == F.lit(value)) & (bucket < F.lit(int(share * _BUCKETS))))
    return rows.where(chosen).limit(2 * per_class * len(counts))


def one_label_each(labels: DataFrame, label: str) -> DataFrame:
    """A row (``doc_id``, ``label``) per labelled document. Repeated label
    rows of a document count once (the largest)."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    per_class: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of a bounded sample of labelled
    documents. Of documents that share a ``doc_id`` the smallest text is taken,
    so a repeated one adds no rows."""
    chosen = sample_per_class(one_label_each(labels, label), "doc_id", "label", per_class)
    # at most 2 * per_class rows per class: a proven size for the broadcast
    return (documents.select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes:
    """Runs ``fit`` over a bounded sample inside one task and returns the
    model it produces, so the texts never pass through the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        rows = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=columns)
        order = rows.apply(lambda r: hash_text(r["text"]), axis=1) if len(rows) else []
        rows = rows.assign(_order=order).sort_values(["_order", "label"]).drop(columns="_order")
        yield pd.DataFrame({"model": [fit(rows.reset_index(drop=True))]})

    columns = sample.columns
    row = sample.repartition(1).mapInPandas(run, "model binary").first()
    return bytes(row["model"]) if row else fit(pd.DataFrame(columns=columns))  # no sample, no task


def hash_text(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), 7)


def text_blocks(texts, budget: int = 1 << 18) -> Iterator[list[str]]:
    """Runs of whole texts of about ``budget`` characters together (one
    longer text is a run of its own), so array work stays small. A missing
    text counts as empty."""
    block, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if block and size + len(text) > budget:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block
