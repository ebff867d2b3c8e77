"""Feature tables, encodings and key-based splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.aggregates import rank_quantiles
from tablewright.operators.relational import scalar


def encode_ordinal(column: str | Column, mapping: Mapping[str, int]) -> Column:
    """Category to number by an explicit map (exact match); any other value
    or NULL gives NULL."""
    c = F.col(column) if isinstance(column, str) else column
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(m, c)


def validate_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raises when a key column is NULL or a key occurs twice. Both checks
    stop at the first offending row."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls = df.filter(any_null).limit(1).count()
    if nulls:
        raise ValueError(f"NULL primary key in {list(keys)}")
    dups = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dups:
        raise ValueError(f"repeated primary key in {list(keys)}")


def create_feature_table(spark: SparkSession, df: DataFrame, table: str, location: str,
                         keys: Sequence[str], description: str, tags: Mapping[str, str]
                         ) -> DataFrame:
    """Stores features under a validated primary key as a catalog table at
    ``location``, with the description as its comment and tags and key as
    table properties. Returns the stored table."""
    validate_keys(df, keys)
    df.write.mode("error").format("parquet").option("path", location).saveAsTable(table)
    spark.sql(f"COMMENT ON TABLE {table} IS '{_escape(description)}'")
    props = {"primary_key": ",".join(keys), **{f"tag.{k}": v for k, v in tags.items()}}
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ("
              + ", ".join(f"'{_escape(k)}' = '{_escape(v)}'" for k, v in props.items()) + ")")
    return spark.table(table)


def _escape(s: str) -> str:
    return str(s).replace("\\", "\\\\").replace("'", "\\'")


def add_features(features: DataFrame, source: DataFrame, keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Backfills ``columns`` from ``source`` by a left join on the keys, so
    every feature row keeps its place even without a source match."""
    return features.join(source.select(*keys, *columns), list(keys), "left")


def split_by_key(df: DataFrame, key: str, fractions: Mapping[str, float], seed: int,
                 name: str = "split") -> DataFrame:
    """Assigns each row a split from a hash of (seed, key) only, so the same
    seed gives the same split under any partitioning or row order. Shares
    approach the fractions as the table grows."""
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    total = float(sum(fractions.values()))
    expr = None
    upper = 0.0
    items = list(fractions.items())
    for i, (label, frac) in enumerate(items):
        upper += frac / total
        if i == len(items) - 1:
            expr = F.lit(label) if expr is None else expr.otherwise(F.lit(label))
        else:
            cond = u < F.lit(upper)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr)


def split_by_time(df: DataFrame, time: str, until: Mapping[str, float], name: str = "split") -> DataFrame:
    """Assigns each row a split by its place in time: the first label whose
    share in ``until`` (ascending, the last one 1) is above the share of rows
    that are earlier. Rows of equal time stay together, so every row of a
    split is earlier than every row of the next; rows without a time get NULL.
    """
    *cuts, last = until.items()
    kind = df.schema[time].dataType.simpleString()
    split = F.when(F.col(time).isNull(), F.lit(None).cast("string"))
    latest = rank_quantiles(df, time, [share for _, share in cuts])
    for label, share in cuts:
        # as text, which keeps a time without a zone as it is
        value = scalar(latest.where(F.col("probability") == share).select(F.col("value").cast("string")))
        split = split.when(F.col(time) <= value.cast(kind), label)
    return df.withColumn(name, split.otherwise(last[0]))
