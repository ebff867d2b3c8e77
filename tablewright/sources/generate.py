"""Seeded synthetic tables generated on the cluster.

Every value is a function of (seed, column name, row id) through a 64-bit
hash, so the table is the same for the same seed under any partitioning and
is generated in parallel by ``spark.range`` without any driver-side data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform(seed: int, name: str, row: Column) -> Column:
    """A [0, 1) value from a hash of seed, column name and row id."""
    h = F.xxhash64(F.lit(seed), F.lit(name), row).bitwiseAND(F.lit((1 << 53) - 1))
    return h / F.lit(float(1 << 53))


def generate_table(spark: SparkSession, n: int, columns: Mapping[str, tuple],
                   seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` rows with an ``id`` column plus the specified columns, in order.

    Column specs: ``("choice", [values])``, ``("int", lo, hi)``,
    ``("double", lo, hi, digits)``, ``("date", start_date, days)``,
    ``("code", prefix, width)`` (prefix plus the zero-padded id),
    ``("null_share", share, spec)`` (NULL for a share of rows, else spec) and
    ``("expr", sql)`` for a column computed from earlier ones.
    """
    df = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    for name, spec in columns.items():
        df = df.withColumn(name, _column(seed, name, spec))
    return df


def _column(seed: int, name: str, spec: tuple) -> Column:
    kind = spec[0]
    u = uniform(seed, name, F.col("id"))
    if kind == "choice":
        values = list(spec[1])
        return F.element_at(F.array(*[F.lit(v) for v in values]),
                            (F.floor(u * len(values)) + 1).cast("int"))
    if kind == "int":
        lo, hi = spec[1], spec[2]
        return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("int")
    if kind == "double":
        lo, hi, digits = spec[1], spec[2], spec[3]
        return F.round(F.lit(float(lo)) + u * (hi - lo), digits)
    if kind == "date":
        start, days = spec[1], spec[2]
        return F.date_add(F.lit(start if isinstance(start, dt.date) else dt.date.fromisoformat(
            start)), F.floor(u * days).cast("int"))
    if kind == "code":
        prefix, width = spec[1], spec[2]
        return F.concat(F.lit(prefix), F.lpad(F.col("id").cast("string"), width, "0"))
    if kind == "null_share":
        share, inner = spec[1], spec[2]
        return F.when(uniform(seed, name + "#null", F.col("id")) >= share,
                      _column(seed, name, inner))
    if kind == "expr":
        return F.expr(spec[1])
    raise ValueError(f"unknown column kind {kind!r}")
