"""Data profiles that are kept up to date load by load.

Every load is summed up in one small row per column: exact counts and extremes,
a HyperLogLog sketch of the distinct values and a KLL sketch of their order. A
table's profile merges these rows, so loaded rows are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the sketches: distinct counts are within about 1 percent, quantiles
#: within half a percent of the rows.
DISTINCT_BITS = 14
ORDER_VALUES = 800


def summarize_load(rows: DataFrame, numeric: Sequence[str], text: Sequence[str] = ()) -> DataFrame:
    """The mergeable profile of one load: a row per column, made in one pass."""
    names = [*numeric, *text]
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                       F.col(c).cast("double").alias("number") if c in numeric else F.lit(None).cast("double").alias("number"))
              for c in names]
    number = F.col("v.number")
    return rows.select(F.explode(F.array(*values)).alias("v")).groupBy("v.column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("v.value").isNull()).alias("null_count"),
        F.hll_sketch_agg("v.value", DISTINCT_BITS).alias("distinct"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        F.kll_sketch_agg_double(number, ORDER_VALUES).alias("order"))


def merge_profiles(summaries: DataFrame) -> DataFrame:
    """The profile of all loads together.

    Returns ``column_name``, ``row_count``, ``null_count``, ``distinct_count``,
    ``min_value``, the quartiles ``q1``, ``median`` and ``q3`` (values of the
    column) and ``max_value``; the last five are null for text columns.
    """
    merged = summaries.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_count"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("order").alias("order"))
    some = F.col("min_value").isNotNull()  # an empty sketch has no quantiles
    quartiles = [F.when(some, F.kll_sketch_get_quantile_double("order", F.lit(p))).alias(name)
                 for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select("column_name", "row_count", "null_count", "distinct_count", "min_value", *quartiles, "max_value")
