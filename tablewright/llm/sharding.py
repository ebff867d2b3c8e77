"""Contiguous shards of nearly equal size.

Rows are put in one global order. Each partition's total size gives the bytes
before it, a running sum inside the partition gives the bytes before each row,
and the global sum is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import configure, load, materialize

SHARDS = 40
#: Bytes that a row takes beside its text.
ROW_OVERHEAD = 16


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text (none if it is missing) plus the row's overhead."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + ROW_OVERHEAD


def assign_shards(rows: DataFrame, size: str, order_by: list[str], shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from
    0 without gaps) to ``rows``.

    Shards are runs of the order given by ``order_by``, ascending with nulls
    first; equal rows follow each other in any order. A shard's size differs
    from an equal share by less than the largest row. ``size`` must not be
    negative. Pass only the columns that the assignment needs: they are stored
    once, so that every later step sees the same order.
    """
    columns = rows.columns
    keyed = rows.select(F.struct(*columns).alias("row"), F.col(size).cast("long").alias("size"),
                        *(F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)),
                        F.monotonically_increasing_id().alias("tie"))
    order = [f"o{i}" for i in range(len(order_by))] + ["tie"]  # the tie splits a repeated key
    placed = materialize(keyed.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("row", "size", F.spark_partition_id().alias("part"),
                                 F.monotonically_increasing_id().alias("at")))
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    before = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"))
    total = totals.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]

    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(inside)) - F.col("size")  # twice the row's middle
    # decimals: the product may pass 2^63 on very large tables
    shard = F.floor(middle.cast("decimal(38,0)") * shards / F.lit(max(1, 2 * total)).cast("decimal(38,0)"))
    numbered = (placed.join(F.broadcast(before), "part")
                .select("row", F.least(shard.cast("int"), F.lit(shards - 1)).alias("shard"),
                        (F.col("rows_before") + F.count(F.lit(1)).over(inside) - 1).alias("at")))
    counts = numbered.groupBy("shard").agg(F.min("at").alias("first"))  # a row per shard
    return (numbered.join(F.broadcast(counts), "shard")
            .select("row.*", "shard", (F.col("at") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40, cut so that the shards' bytes are nearly
    equal, in ``doc_id`` order.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``law`` (always ``bytes``: sizes are nearly equal),
    ``shard``, ``slot`` and ``grown_shard`` (always null: shards cut by size
    have no fixed place when their number grows). A missing text has no bytes.
    """
    configure(spark)
    rows = load(spark, data_dir, "documents").select(
        "doc_id", row_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return (assign_shards(rows, "size", ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
