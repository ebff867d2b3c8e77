"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels the nodes of an undirected graph (columns ``a`` and ``b``).

    Returns ``node`` and ``root``, the smallest node that can be reached, for
    every node but the roots themselves. Each round links every node's larger
    neighbours to its smallest one, then every node and its smaller neighbours
    to the smallest of them, until only stars are left; the number of rounds
    grows with the logarithm of the longest path. A round's edges are stored
    before the next one reads them.
    """
    # as larger node (a) and smaller one (b)
    stars = materialize(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        stars = materialize(small.select("a", F.col("low").alias("b"))
                            .unionByName(small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                            .distinct())
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
