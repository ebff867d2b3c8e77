"""Summaries that stay right while their rows are added, changed and deleted.

A refresh reads only new change records. It finds the entities whose newest
record changed and turns each change into signed counts: one less for what the
entity was, one more for what it is. Smallest and largest values survive
deletions because the summary keeps how often each value occurs, not just the
extremes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.relational import broadcast_if_small
from tablewright.session import materialize, write_table


def newest(records: DataFrame, key: str, record: Column | str = "record") -> DataFrame:
    """The largest ``record`` (a struct that starts with what decides, nulls
    smallest) of each ``key``."""
    return records.groupBy(key).agg(F.max(record).alias("record"))


def refresh_counts(previous: str | None, target: str, records: DataFrame, key: str,
                   counted: Callable[[Column], Column], columns: Sequence[str]) -> DataFrame:
    """Applies new ``records`` (``key`` and ``record``) to the state stored at
    ``previous`` (None at first), stores the new state at ``target`` and returns
    the counts: ``columns`` and ``n``.

    ``counted`` turns a record into a struct of ``columns``, or into null if its
    entity doesn't count, such as a deleted one. Records may arrive in any order
    and more than once.
    """
    spark = records.sparkSession
    changed = materialize(newest(records, key))
    if previous is None:
        now = changed.withColumn("old", F.lit(None).cast(changed.schema["record"].dataType))
    else:
        before = spark.read.parquet(f"{previous}/newest")
        old = before.join(broadcast_if_small(changed.select(key)), key, "left_semi").withColumnRenamed("record", "old")
        now = changed.join(old, key, "left").where(F.col("old").isNull() | (F.col("record") > F.col("old")))
    now = materialize(now)
    signed = F.explode(F.array(*(F.struct(counted(F.col(c)).alias("value"), F.lit(n).cast("long").alias("n"))
                                 for c, n in (("record", 1), ("old", -1)))))
    deltas = now.select(signed.alias("d")).where("d.value IS NOT NULL").select("d.value.*", "d.n")
    kept = now.select(key, "record")
    if previous is not None:
        deltas = spark.read.parquet(f"{previous}/counts").unionByName(deltas)
        kept = before.join(broadcast_if_small(now.select(key)), key, "left_anti").unionByName(kept)
    write_table(kept, f"{target}/newest", mode="errorifexists")
    return write_table(deltas.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0"), f"{target}/counts",
                       mode="errorifexists")
