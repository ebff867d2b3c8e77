"""Joins of two streams in which one side waits for the other, but not for ever.

A row is reported as soon as its partner arrives, or as expired when its longest
wait is over. Only then does it leave the join's state, joined or not; partners
stay there, as later rows may need them. How far time has
come is told by the rows themselves: it is the earlier of the newest times in
both inputs. When an input falls silent, ``pass_time`` moves time on.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tablewright.session import checkpoint_root
from tablewright.streaming.ingest import FILE_AGE

JOINED, EXPIRED = "joined", "expired"
#: Rows of a day may arrive in several runs: time stays this far behind.
SLACK = "1 day"

_TIME = StructType([StructField("at", TimestampType())])


def pass_time(spark: SparkSession, base: str, at: dt.datetime) -> None:
    """Says that both inputs of the join below ``base`` are complete up to
    ``at``, so that the next run can end waits which are over by then."""
    spark.createDataFrame([(at,)], _TIME).coalesce(1).write.parquet(f"{base}/time/{uuid.uuid4().hex}")


def join_waiting(waiting: DataFrame, partners: DataFrame, on: str, waiting_at: str, partner_at: str,
                 longest_wait: str, base: str) -> int:
    """Runs the join over all rows that are new in both streams; returns the
    number of rows still kept for either side.

    A row of ``waiting`` joins the ``partners`` row with the same ``on`` that
    arrived before it or at most ``longest_wait`` (such as ``30 days``) later.
    ``waiting_at`` and ``partner_at`` are the timestamps of arrival; each stream
    must deliver them in order, but for a day's slack. Partners are unique in
    ``on``. Results are appended below ``base`` (see ``read_waited``) and never
    change; a run that was stopped is resumed by the next one.
    """
    spark = waiting.sparkSession
    base = base.rstrip("/")
    checkpoint_root(spark)
    spark.createDataFrame([], _TIME).write.mode("ignore").parquet(f"{base}/time/start")
    clock = (spark.readStream.schema(_TIME).option("maxFileAge", FILE_AGE).option("recursiveFileLookup", "true")
             .parquet(f"{base}/time"))

    def timed(rows: DataFrame, at: str) -> DataFrame:
        # ticks have a key and join only ticks: rows without one may be dropped
        # before they tell the time
        key = F.lit(0).cast(rows.schema[on].dataType)
        ticks = clock.select(F.col("at").alias(at), key.alias(on), F.lit(True).alias("_tick"))
        return (rows.withColumn("_tick", F.lit(False)).unionByName(ticks, allowMissingColumns=True)
                .withWatermark(at, SLACK))

    left = timed(waiting, waiting_at)
    right = timed(partners, partner_at).withColumnsRenamed({on: "_on", "_tick": "_also"})
    in_time = F.col(partner_at) <= F.col(waiting_at) + F.expr(f"INTERVAL {longest_wait}")
    status = F.when(F.col(partner_at).isNull(), EXPIRED).otherwise(JOINED)
    joined = left.join(right, (F.col(on) == F.col("_on")) & (F.col("_tick") == F.col("_also")) & in_time, "left")
    # ticks are left out on reading: a filter here would keep them from telling the time
    query = (joined.drop("_on", "_also").withColumn("status", status).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/rows"))
    query.awaitTermination()
    return sum(s.numRowsTotal for s in query.lastProgress.stateOperators) if query.lastProgress else 0


def read_waited(spark: SparkSession, base: str) -> DataFrame:
    """All rows whose wait is over, with ``status`` ``joined`` or ``expired``."""
    return spark.read.parquet(f"{base.rstrip('/')}/rows").where("NOT _tick").drop("_tick")
