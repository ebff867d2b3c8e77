"""Aggregates: order statistics, profiles, histograms, pivots and maps.

Exact order statistics (quartiles, medians, rank quantiles) are computed
without gathering a group's values into one task: rows are counted per group
and value, the counts are range-partitioned, so a hot group is spread over
many partitions, and a value's position inside its group is derived from
running and per-partition sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import broadcast_if_small
from tablewright.session import materialize


def positions_within(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The distinct values of each group with ``_copies`` (the rows that hold
    the value), ``_pos`` (0-based position of the first of them in the group
    ordered by ``value``) and ``_n`` (group size). NULL values must be removed
    first.

    Rows are counted per value before anything is ordered, so a value that
    fills most of a table is one row from then on, and range partitioning on
    (keys, value) splits a group with many values across tasks. The totals per
    partition have at most one row per group plus one per partition.
    """
    keys = list(keys)
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_copies"))
    placed = materialize(counts.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    wgroup = Window.partitionBy(*[F.col(k) for k in keys]) if keys else Window.partitionBy(F.lit(1))
    before = (Window.unboundedPreceding, -1)
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    pieces = placed.groupBy("_pid", *keys).agg(F.sum("_copies").alias("_c")).select(
        F.col("_pid").alias("_ppid"), *[F.col(k).alias(renamed[k]) for k in keys],
        F.coalesce(F.sum("_c").over(wgroup.orderBy("_pid").rowsBetween(*before)), F.lit(0)).alias("_offset"),
        F.sum("_c").over(wgroup).alias("_n"),
    )
    cond = [F.col("_pid") == F.col("_ppid")] + [F.col(k).eqNullSafe(F.col(renamed[k]))
                                                for k in keys]
    inside = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(*before)
    local = placed.withColumn("_local", F.coalesce(F.sum("_copies").over(inside), F.lit(0)))
    return local.join(broadcast_if_small(pieces), cond, "inner").select(
        *keys, value, "_copies", (F.col("_local") + F.col("_offset")).alias("_pos"), "_n")


def _holds(position: Column) -> Column:
    """Whether a row of ``positions_within`` holds a 0-based position."""
    return position.between(F.col("_pos"), F.col("_pos") + F.col("_copies") - 1)


def interpolated_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           probs: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated quantiles per group.

    With sorted values x0..x(n-1), probability p sits at position p*(n-1)
    and interpolates between its neighbours. Only the rows at the needed
    positions survive the filter, so the final aggregate is tiny.
    """
    keys = list(keys)
    pos = positions_within(df.select(*keys, value).filter(F.col(value).isNotNull()), keys, value)
    needed = None
    for p in probs.values():
        at = F.lit(p) * (F.col("_n") - 1)
        cond = _holds(F.floor(at)) | _holds(F.ceil(at))
        needed = cond if needed is None else needed | cond
    picked = pos.filter(needed)
    aggs = []
    for name, p in probs.items():
        at = F.lit(p) * (F.col("_n") - 1)
        aggs.append(F.max(F.when(_holds(F.floor(at)), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(_holds(F.ceil(at)), F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.max(at - F.floor(at)).alias(f"_{name}_frac"))
    grouped = picked.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return grouped.select(*cols)


def rank_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                   keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles that are data values: the value at 1-based rank
    ``max(1, ceil(p*n))`` among non-NULL values. One row per (keys, p)."""
    keys = list(keys)
    pos = positions_within(df.select(*keys, value).filter(F.col(value).isNotNull()), keys, value)
    # Each value keeps the probabilities whose target rank it holds (usually none).
    hits = F.filter(F.array(*[F.lit(float(p)) for p in probs]),
                    lambda p: _holds(F.greatest(F.ceil(p * F.col("_n")), F.lit(1)) - 1))
    targets = pos.filter(F.size(hits) > 0).select(*keys, value, F.explode(hits).alias(
        "probability"))
    return targets.select(*keys, "probability", F.col(value).alias("value"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     relative_error: float) -> DataFrame:
    """Quantiles within ``relative_error * n`` ranks, from mergeable sketches
    (``percentile_approx``); each result is a data value."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    arr = F.percentile_approx(F.col(value), list(probs), accuracy)
    one = df.filter(F.col(value).isNotNull()).agg(arr.alias("_q"))
    return one.select(F.posexplode("_q").alias("_i", "value")).join(
        df.sparkSession.createDataFrame([(i, float(p)) for i, p in enumerate(probs)],
                                        "_i int, probability double"), "_i"
    ).select("probability", "value")


def quantiles(df: DataFrame, value: str, probs: Sequence[float], relative_error: float = 0.01
              ) -> DataFrame:
    """Quantiles that are actual data values; ``relative_error == 0`` is exact."""
    if relative_error == 0:
        return rank_quantiles(df, value, probs)
    return approx_quantiles(df, value, probs, relative_error)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max per column.

    The columns are unpivoted into (column_name, value) rows; the partial
    aggregate runs before the shuffle, so only a few rows per task move.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def profile_columns(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
                    ) -> DataFrame:
    """A data profile: per column kind, NULL and distinct counts, numeric
    statistics with interpolated quartiles, and the most frequent category."""
    spark = df.sparkSession
    parts = []
    if numeric:
        long = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
            [], list(numeric), "column_name", "value")
        stats = long.groupBy("column_name").agg(
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        quarts = interpolated_quantiles(long, ["column_name"], "value",
                                        {"q1": 0.25, "median": 0.5, "q3": 0.75})
        parts.append(stats.join(quarts, "column_name", "left").select(
            "column_name", F.lit("numeric").alias("kind"), "null_count", "distinct_count",
            "mean", "min_value", "q1", "median", "q3", "max_value",
            F.lit(None).cast("string").alias("top_value")))
    if categorical:
        long = df.select(*[F.col(c).cast("string").alias(c) for c in categorical]).unpivot(
            [], list(categorical), "column_name", "value")
        stats = long.groupBy("column_name").agg(
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"))
        counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("_c"))
        top = counts.groupBy("column_name").agg(
            F.min_by("value", F.struct(-F.col("_c"), F.col("value"))).alias("top_value"))
        nulls = [F.lit(None).cast("double").alias(c) for c in
                 ("mean", "min_value", "q1", "median", "q3", "max_value")]
        parts.append(stats.join(top, "column_name", "left").select(
            "column_name", F.lit("categorical").alias("kind"), "null_count", "distinct_count",
            *nulls, "top_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    del spark
    return out


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bins between the min and max of non-NULL values.

    Every bin 1..bins is returned, empty ones with count 0; the maximum falls
    in the last bin; a constant column puts everything in bin 1.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo = F.lit(bounds.lo).cast("double")
    hi = F.lit(bounds.hi).cast("double")
    w = (hi - lo) / bins
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((F.col("v") - lo) / w) + 1,
                                                   F.lit(bins)))
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + (F.col("bin") - 1) * w + w).alias("bin_end"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def pivot_counts(df: DataFrame, rows: Sequence[str], column: str) -> DataFrame:
    """Cross-tab of row counts over the values found in ``column``.

    Finding the values is one small distinct job; empty cells are NULL.
    """
    return df.groupBy(*rows).pivot(column).count()


def pivot_values(df: DataFrame, rows: Sequence[str], column: Column | str, values: Sequence,
                 measure: str, names: Sequence[str], digits: int = 2) -> DataFrame:
    """Pivot over listed values with a rounded sum per cell."""
    piv = df.withColumn("_pivot", column if isinstance(column, Column) else F.col(column)) \
        .groupBy(*rows).pivot("_pivot", list(values)).agg(F.sum(measure))
    return piv.select(*rows, *[F.round(F.col(str(v)), digits).alias(n)
                               for v, n in zip(values, names)])


def collect_map(df: DataFrame, key: str, value: str) -> DataFrame:
    """One-row map from key to value, entries collected as pairs so a NULL
    value stays aligned with its key. Meant for bounded lookup tables."""
    return df.agg(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value))))
                  .alias("_m")).select(F.col("_m").alias(f"{key}_map"),
                                       F.size("_m").cast("int").alias("entries"))


def value_dictionary(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The k most frequent non-NULL values of each column (ties by value)."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    w = Window.partitionBy("column_name").orderBy(F.col("value_count").desc(),
                                                  F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k)


def collect_values(df: DataFrame, keys: Sequence[str], column: str, distinct: bool = False
                   ) -> DataFrame:
    """Per group, the column's values as a sorted array, with or without
    duplicates (NULLs skipped). The arrays live in single rows, so this is
    for groups of bounded size, such as the items of one order."""
    agg = F.collect_set(column) if distinct else F.collect_list(column)
    return df.groupBy(*keys).agg(F.sort_array(agg).alias(f"{column}_values"))
