"""Joins, ranking, top-k and set operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import materialize

# Largest lookup side that is ever broadcast, in rows and in bytes. Above
# either bound the join stays a shuffled join; adaptive execution may still
# broadcast at run time when the shuffled side turns out small.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row: actual lengths of text and binary values, 8 per
    other scalar, and the JSON length of nested values."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = f.dataType.typeName()
        if kind in ("string", "binary", "varchar", "char"):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif kind in ("array", "map", "struct"):
            parts.append(F.coalesce(F.length(F.to_json(c)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows
    and ``max_bytes`` bytes.

    One job counts the rows and sums the sizes of their values. Every task
    returns a single row, so a large table costs one parallel pass over it.
    Select only the join's columns before calling it.
    """
    m = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    small = m.n <= max_rows and (m.b or 0) <= max_bytes
    return F.broadcast(df) if small else df


def join_lookup(fact: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup only
    when its measured size allows."""
    return fact.join(broadcast_if_small(lookup, max_rows), on, how)


def find_orphans(left: DataFrame, right: DataFrame, key: str, left_label: str,
                 right_label: str, left_count: str) -> DataFrame:
    """Key values present on exactly one side.

    The left side is counted per key before the join, so a hot key is
    collapsed by the partial aggregate and the join sees one row per key.
    The key is coalesced from both sides, so right-only rows keep it.
    """
    lcounts = left.groupBy(key).agg(F.count(F.lit(1)).alias(left_count))
    rkeys = right.select(key).distinct().withColumn("_in_right", F.lit(True))
    joined = lcounts.join(rkeys, key, "full_outer")
    return (
        joined.filter(F.col(left_count).isNull() | F.col("_in_right").isNull())
        .filter(F.col(key).isNotNull())
        .select(
            F.col(key),
            F.when(F.col("_in_right").isNull(), F.lit(left_label)).otherwise(F.lit(right_label))
            .alias("side"),
            F.coalesce(F.col(left_count), F.lit(0)).cast("bigint").alias(left_count),
        )
    )


def scalar(df: DataFrame, dtype: str | None = None) -> Column:
    """The single value of a one-row, one-column aggregate as a literal.

    This is how Spark runs an uncorrelated scalar subquery: a small job
    computes the value, which then enters the main plan as a constant (so
    no join is needed to attach it to every row).
    """
    row = df.first()
    value = None if row is None else row[0]
    lit = F.lit(value)
    if dtype is not None:
        lit = lit.cast(dtype)
    elif value is None:
        lit = lit.cast(df.schema.fields[0].dataType)
    return lit


def with_total_share(df: DataFrame, value: str, share: str, round_to: int | None = None,
                     total: Column | None = None) -> DataFrame:
    """Adds ``value / grand total``; the total is a scalar aggregate."""
    grand = scalar(df.agg((total if total is not None else F.sum(value)).alias("_t")))
    ratio = F.try_divide(F.col(value), grand)
    if round_to is not None:
        ratio = F.round(ratio, round_to)
    return df.withColumn(share, ratio)


def rank_desc_nulls_last(order: str, partition: Sequence[str] = ()) -> Column:
    """Rank with gaps by ``order`` descending, NULL values last."""
    w = Window.orderBy(F.col(order).desc_nulls_last())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col(order).desc_nulls_last())
    return F.rank().over(w)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: str, n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked ``<= n`` within each group; ties can give more than n.

    Spark plans the rank filter as a window group limit, so each partition
    keeps only its top candidates before the window is evaluated.
    """
    return df.withColumn(rank_name, rank_desc_nulls_last(order, keys)).filter(
        F.col(rank_name) <= n
    )


def global_rank_desc(df: DataFrame, order: str, rank_name: str) -> DataFrame:
    """Rank over the whole (already aggregated) table by ``order``
    descending, with gaps; NULL values rank after all others.

    A row's rank is one plus the number of rows with a strictly greater
    value. Rows are counted per distinct value, the counts are
    range-partitioned by value (descending) and materialised with their
    position, and the number of greater rows is a running sum inside each
    range partition plus the totals of the partitions before it (a table
    with one row per partition). No step puts all values in one task.
    """
    # stored first: a sum of doubles computed again may differ in its last digit
    df = materialize(df)
    counts = df.groupBy(order).agg(F.count(F.lit(1)).alias("_n"))
    ordered = (counts.filter(F.col(order).isNotNull())
               .repartitionByRange(F.col(order).desc())
               .sortWithinPartitions(F.col(order).desc()))
    ids = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()).select(
        order, "_n", F.shiftright("_id", 33).alias("_pid"),
        F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local")))
    totals = ids.groupBy("_pid").agg(F.sum("_n").alias("_part_n"))
    offsets = totals.select(
        "_pid", F.coalesce(F.sum("_part_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy("_local").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ids.join(F.broadcast(offsets), "_pid").select(
        order, (F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0)) + 1)
        .cast("int").alias(rank_name))
    non_null_rows = scalar(counts.filter(F.col(order).isNotNull()).agg(F.sum("_n")), "bigint")
    null_rank = counts.filter(F.col(order).isNull()).select(
        order, (F.coalesce(non_null_rows, F.lit(0)) + 1).cast("int").alias(rank_name))
    ranks = ranked.unionByName(null_rank)
    return df.join(ranks.withColumnRenamed(order, "_rank_key"),
                   F.col(order).eqNullSafe(F.col("_rank_key")), "inner").drop("_rank_key")


def ntile_summary(df: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """Equal-count tiles by ``value`` (ties by ``key``) and a summary per tile.

    Tile sizes differ by at most one, larger tiles first, as ``ntile`` does.
    Positions are found without a single-partition window: rows are
    range-partitioned and sorted by (value, key), each row's index within its
    partition comes from ``monotonically_increasing_id``, and partition
    offsets come from a count per partition (one row per partition). The
    numbered rows are materialised once so both readers see the same ids.
    """
    ordered = (df.select(key, value)
               .repartitionByRange(F.col(value).asc(), F.col(key).asc())
               .sortWithinPartitions(F.col(value).asc(), F.col(key).asc()))
    ids = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()).select(
        key, value,
        F.shiftright("_id", 33).alias("_pid"),
        F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"),
    ))
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    pos = ids.join(F.broadcast(offsets), "_pid").withColumn(
        "_pos", F.col("_local") + F.col("_offset"))  # zero-based
    # ntile: the first (total % n) tiles hold q + 1 rows, the rest q rows.
    q = F.floor(F.col("_total") / n)
    r = F.col("_total") % n
    big = r * (q + 1)
    tile = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1)) + 1).otherwise(
        F.floor((F.col("_pos") - big) / q) + r + 1)
    return pos.withColumn("tile", tile.cast("int")).groupBy("tile").agg(
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        F.count(F.lit(1)).alias("count"),
    )


def relation_by_sets(a: DataFrame, b: DataFrame, both_label: str, only_a_label: str) -> DataFrame:
    """Distinct rows of ``a`` labelled by membership in ``b``:
    ``intersect`` for rows in both, ``subtract`` for rows only in ``a``.

    Both sides are made distinct first, so repeated rows collapse in the
    map-side aggregate before the semi and anti joins shuffle anything.
    """
    a, b = a.distinct(), b.distinct()
    both = a.intersect(b).withColumn("relation", F.lit(both_label))
    only_a = a.subtract(b).withColumn("relation", F.lit(only_a_label))
    return both.unionByName(only_a)


def position_by(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position in ``order``; meant for already limited results."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def join_star(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, Sequence[str] | str, str]],
              max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A fact table enriched from several dimensions: ``(dimension, keys,
    how)`` joined in order, each dimension broadcast when its checked row
    count allows, so the fact table is never shuffled for small dimensions."""
    out = fact
    for dim, keys, how in dimensions:
        out = join_lookup(out, dim, keys if isinstance(keys, str) else list(keys), how, max_rows)
    return out


def find_orphans_both(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of either side without a partner, with presence flags and the
    key coalesced from both sides (so right-only rows keep their key)."""
    lk = left.select(key).distinct().withColumn("_in_left", F.lit(True))
    rk = right.select(key).distinct().withColumn("_in_right", F.lit(True))
    j = lk.join(rk, key, "full_outer")
    return j.filter(F.col("_in_left").isNull() | F.col("_in_right").isNull()).select(
        key, F.coalesce("_in_left", F.lit(False)).alias("in_left"),
        F.coalesce("_in_right", F.lit(False)).alias("in_right"))
