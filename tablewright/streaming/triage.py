"""Review triage as an incremental streaming job.

Three steps, each restartable from its checkpoint:

1. New review rows stream in; each micro-batch removes exact repeats, checks
   the named constraints (violations are counted per batch; violating rows
   make no model call), annotates the rows once and stores them under
   ``annotated/batch_id=<id>`` (a retried batch rewrites its own folder).
2. The stored annotations and the reviewers are joined as two streams with
   no time bound, so a review whose reviewer arrives in a later run still
   joins then; each joined micro-batch gets its reply drafts and is stored
   under ``joined/batch_id=<id>``.
3. All joined batches together are the answers table: a refresh writes only
   the new answers.

The join keeps every annotation in join state until its reviewer arrives
(the state grows with unmatched reviews); a deployment that knows reviewers
arrive within a time window can bound it with watermarks on both sides.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import is_blank
from tablewright.operators import quality
from tablewright.plans import reviews as review_jobs
from tablewright.streaming.ingest import FILE_AGE, _run


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The join keeps four tables. By default each has a RocksDB database of its own in
# every partition, to open and store for each batch; in this format they share one.
JOIN_FORMAT_KEY = "spark.sql.streaming.join.stateFormatVersion"
ONE_STORE_PER_PARTITION = "3"


def triage_constraints() -> dict:
    """Named constraints checked before any model call."""
    return {"customer_known": F.col("customer_id").isNotNull(),
            "review_present": ~is_blank("review")}


def refresh_review_triage(spark: SparkSession, reviews_path: str, reviews_schema,
                          reviewers_path: str, reviewers_schema, base: str, backend_factory,
                          reviews_glob: str | None = None, reviewers_glob: str | None = None,
                          run: int | None = None) -> DataFrame:
    """One refresh of the streaming triage; returns the answers table.

    With ``run``, the number of this refresh, every answer keeps the number of
    the one that joined it in column ``joined_run``; give it always or never.
    """
    columns = review_jobs.TRIAGE_COLUMNS + ([] if run is None else ["joined_run"])
    annotated_path = f"{base}/annotated"
    counts_path = f"{base}/constraint_counts"

    def annotate(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct()
        rules = triage_constraints()
        _, counts = quality.expect(rows, rules)
        counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{counts_path}/batch_id={batch_id}")
        # Rows without a customer can never join a reviewer and are dropped;
        # blank reviews stay (as in the batch job) but their prompt is NULL,
        # so they make no model call.
        ok = rows.filter(F.coalesce(rules["customer_known"], F.lit(False)))
        out = review_jobs.annotate_reviews(ok, backend_factory,
                                           f"{base}/calls/annotate/batch_id={batch_id}")
        out.write.mode("overwrite").parquet(f"{annotated_path}/batch_id={batch_id}")

    reader = spark.readStream.schema(reviews_schema).option("maxFileAge", FILE_AGE)
    if reviews_glob:
        reader = reader.option("pathGlobFilter", reviews_glob)
    q1 = (reader.parquet(reviews_path).writeStream.foreachBatch(annotate)
          .option("checkpointLocation", f"{base}/_checkpoints/annotate")
          .trigger(availableNow=True).start())
    _run(q1)

    # Join state can grow large; keep it in RocksDB (off-heap, spills to
    # local disk, snapshotted to the checkpoint) unless the session chose a
    # provider already. The provider and the format are recorded in the
    # query's checkpoint, so the session settings are restored once the query
    # has run, and a checkpoint in the earlier format keeps that.
    chose_provider = not spark.conf.get(STATE_PROVIDER_KEY, None)
    if chose_provider:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        join_format = spark.conf.get(JOIN_FORMAT_KEY)
        spark.conf.set(JOIN_FORMAT_KEY, ONE_STORE_PER_PARTITION)
    annotated_schema = spark.read.parquet(annotated_path).schema
    annotated = spark.readStream.schema(annotated_schema).option("maxFileAge", FILE_AGE).parquet(annotated_path).drop("batch_id")
    people_reader = spark.readStream.schema(reviewers_schema).option("maxFileAge", FILE_AGE)
    if reviewers_glob:
        people_reader = people_reader.option("pathGlobFilter", reviewers_glob)
    people = people_reader.parquet(reviewers_path).select(
        "customer_id", "firstname", "lastname", "order_count")
    joined = annotated.join(people, "customer_id", "inner")

    def draft(batch: DataFrame, batch_id: int) -> None:
        # The drafts read the batch several times; each time it would load the
        # join's state, join and store the state again.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            out = review_jobs.draft_replies(batch, backend_factory,
                                            f"{base}/calls/draft/batch_id={batch_id}")
            out.withColumn("joined_run", F.lit(run)).select(*columns).write.mode("overwrite").parquet(
                f"{base}/joined/batch_id={batch_id}")
        finally:
            batch.unpersist()

    try:
        q2 = (joined.writeStream.foreachBatch(draft)
              .option("checkpointLocation", f"{base}/_checkpoints/join")
              .trigger(availableNow=True).start())
        _run(q2)
    finally:
        if chose_provider:
            spark.conf.unset(STATE_PROVIDER_KEY)
            spark.conf.set(JOIN_FORMAT_KEY, join_format)
    return spark.read.parquet(f"{base}/joined").select(*columns)


def constraint_counts(spark: SparkSession, base: str) -> DataFrame:
    """Violations per rule and batch, as published by the refreshes."""
    return spark.read.parquet(f"{base}/constraint_counts")
