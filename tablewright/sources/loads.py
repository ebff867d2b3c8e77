"""Incremental, idempotent file loads.

``load_new_files`` is the copy-into pattern on Structured Streaming: a file
source with a checkpoint remembers every file it has read (by path, so a
modified file is not read again), and ``availableNow`` turns each call into a
bounded batch run over the files that are new since the last one.

``load_merge_schema`` loads files whose later batches add columns or change
their types: the new files of a run are read together with an inferred schema
and appended; reading brings the runs to common types instead of failing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DateType, DoubleType, IntegralType, LongType, MapType,
                               NumericType, StringType, StructType, TimestampType)

from tablewright.streaming.ingest import FILE_AGE, keep_progress


def load_new_files(spark: SparkSession, source_path: str, fmt: str, schema: StructType | str,
                   target_path: str, checkpoint_path: str, options: dict | None = None,
                   glob: str | None = None,
                   transform: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Appends rows of files not loaded before to the Parquet table at
    ``target_path``; returns the number of rows inserted by this run.

    A rerun over the same folder inserts 0 rows. A run that fails part way is
    resumed from the checkpoint without duplicating committed batches.
    """
    keep_progress(spark)
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", FILE_AGE)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.load(source_path)
    if transform is not None:
        stream = transform(stream)
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_path)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(target_path))
    query.awaitTermination()
    return int(sum(p.get("numInputRows", 0) for p in query.recentProgress))


def read_loaded(spark: SparkSession, target_path: str, schema: StructType | str | None = None
                ) -> DataFrame:
    """The table written by ``load_new_files`` (empty if nothing loaded)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target_path)


_MANIFEST = "path string, run string, schema string"


def _manifest(spark: SparkSession, target_path: str) -> DataFrame:
    """Files loaded so far (``path``), the folder of each one's run and the
    columns that had values in that run."""
    path = f"{target_path.rstrip('/')}/_manifest"
    try:
        return spark.read.schema(_MANIFEST).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _MANIFEST)  # nothing loaded yet


def load_merge_schema(spark: SparkSession, files: Sequence[str], fmt: str, target_path: str,
                      options: dict | None = None) -> int:
    """Loads the files of ``files`` that were not loaded before into the
    Parquet table at ``target_path``, adding columns that new files bring.

    All new files are read in one pass (their schemas inferred together), so
    rows of a file lacking a field get NULL there. Earlier runs with fewer
    columns or narrower types are widened on read. Each run writes a
    folder of its own, and a manifest beside the data lists the loaded files
    with their run. Only runs that it lists are read, so a run that was stopped
    before it got there leaves no rows behind and is simply repeated. Returns
    the number of rows inserted, observed while writing (no second pass).
    """
    target = target_path.rstrip("/")
    given = spark.createDataFrame([(p,) for p in files], "path string").distinct()
    new = [r.path for r in given.join(_manifest(spark, target), "path", "left_anti").collect()]
    if not new:
        return 0
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    observation, run = Observation("load_merge_schema"), f"run-{uuid.uuid4().hex[:12]}"
    rows = reader.load(new)
    filled = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(rows.columns)]
    rows.observe(observation, F.count(F.lit(1)).alias("rows"), *filled).write.parquet(f"{target}/data/{run}")
    # the type inferred for a column without any value says nothing
    schema = StructType([f for i, f in enumerate(rows.schema) if observation.get[f"c{i}"]]).json()
    spark.createDataFrame([(p, run, schema) for p in new], _MANIFEST).write.mode("append").parquet(f"{target}/_manifest")
    return int(observation.get["rows"])


def common_type(a: DataType, b: DataType) -> DataType:
    """The narrowest type that holds values of both: a number type for numbers,
    text for anything else that differs."""
    if a == b:
        return a
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        if isinstance(a, IntegralType) and isinstance(b, IntegralType):
            return LongType()
        return DoubleType()
    if {type(a), type(b)} == {DateType, TimestampType}:
        return TimestampType()
    return StringType()


def read_merged(spark: SparkSession, target_path: str) -> DataFrame:
    """The widened table: all listed runs with every column that had a value in
    any of them, in a type that suits all. Nested columns must keep the types of
    their fields but may gain fields."""
    target = target_path.rstrip("/")
    # runs with the same columns are read together: there are few kinds
    kinds = _manifest(spark, target).groupBy("schema").agg(F.collect_set("run").alias("runs")).orderBy("schema").collect()
    tables, types = [], {}
    for kind in kinds:
        paths = [f"{target}/data/{r}" for r in sorted(kind.runs)]
        if kind.schema is None:  # loaded before columns were listed
            tables.append(spark.read.option("mergeSchema", "true").parquet(*paths))
        else:
            tables.append(spark.read.schema(StructType.fromJson(json.loads(kind.schema))).parquet(*paths))
        for field in tables[-1].schema:
            types[field.name] = common_type(types.get(field.name, field.dataType), field.dataType) if not isinstance(
                field.dataType, (StructType, ArrayType, MapType)) else field.dataType
    merged = None
    for table in tables:
        table = table.select(*(F.col(f"`{f.name}`") if isinstance(f.dataType, (StructType, ArrayType, MapType))
                               else F.col(f"`{f.name}`").cast(types[f.name]).alias(f.name) for f in table.schema))
        merged = table if merged is None else merged.unionByName(table, allowMissingColumns=True)
    return merged if merged is not None else spark.createDataFrame([], StructType([]))
