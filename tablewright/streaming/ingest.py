"""Incremental refresh jobs on Structured Streaming.

Each refresh is a bounded ``availableNow`` run over the rows that arrived
since the last one; the checkpoint records progress, so a refresh that is
stopped part way resumes without losing or repeating rows, and a refresh
with no new input adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# A run's rows are summed from its progress reports, one per micro-batch. They
# are read this often, and far more are kept than a run can file in between.
SECONDS_BETWEEN_COUNTS = 10
PROGRESS_KEPT = 10_000


# A file source forgets, and skips, files this much older than the newest one
# it has seen. Late and long-kept files must count, so the age is 100 years.
FILE_AGE = "36500d"


def table_source(data_dir: str, name: str) -> str:
    """Path of a stored table for a file stream, whether the table is one
    file or a folder of them. A stream takes a plain path for a folder, but
    lists whatever a pattern matches; this one matches the table alone."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def keep_progress(spark: SparkSession) -> None:
    key = "spark.sql.streaming.numRecentProgressUpdates"
    if int(spark.conf.get(key, "100")) < PROGRESS_KEPT:
        spark.conf.set(key, str(PROGRESS_KEPT))


def _stream(spark: SparkSession, source_path: str, fmt: str, schema: StructType | str,
            glob: str | None, options: dict | None) -> DataFrame:
    keep_progress(spark)
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source_path)


def _run(query) -> int:
    """Waits for the end of a run and returns the number of rows it read."""
    rows, counted, ended = 0, -1, False
    while not ended:
        ended = query.awaitTermination(SECONDS_BETWEEN_COUNTS)
        for report in query.recentProgress:
            if report["batchId"] > counted and report["numInputRows"] > 0:
                rows += report["numInputRows"]
                counted = report["batchId"]
    return rows


def refresh_streaming_table(spark: SparkSession, source_path: str, fmt: str,
                            schema: StructType | str, target_path: str, checkpoint_path: str,
                            glob: str | None = None, options: dict | None = None,
                            stamp: str = "loaded_at") -> int:
    """Appends the rows that arrived since the last refresh to the target,
    stamped with the time this refresh started (one value per refresh).
    Returns the number of rows appended."""
    started = dt.datetime.now(dt.timezone.utc)
    stream = _stream(spark, source_path, fmt, schema, glob, options).withColumn(
        stamp, F.lit(started))
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(target_path))
    return _run(query)


def refresh_with_batches(spark: SparkSession, source_path: str, fmt: str,
                         schema: StructType | str, checkpoint_path: str,
                         handle: Callable[[DataFrame, int], None], glob: str | None = None,
                         options: dict | None = None) -> int:
    """Runs ``handle(batch, batch_id)`` on each micro-batch of new rows.

    ``handle`` must be idempotent per ``batch_id`` (a batch is re-run after a
    failure), for example by overwriting an output named after the id.
    """
    stream = _stream(spark, source_path, fmt, schema, glob, options)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    return _run(query)


def numbered_batches(target_path: str, refresh: int) -> Callable[[DataFrame, int], None]:
    """A handler for ``refresh_with_batches`` that stores each batch with the
    number of the refresh that completed it, in column ``refresh``.

    A batch has a folder of its own, so one that was stopped part way is
    replaced as a whole when the next refresh resumes it.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("refresh", F.lit(refresh)).write.mode("overwrite").parquet(
            f"{target_path}/batch_id={batch_id}")
    return store
