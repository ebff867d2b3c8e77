"""Stored profiles against exact ones."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators.profiles import merge_profiles, summarize_load


@pytest.mark.parametrize("loads", [1, 7])
def test_profile_does_not_depend_on_the_loads(spark, loads):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 > 0, F.col("id") * F.col("id") % 9973).alias("v"), F.concat(F.lit("Ä"), F.col("id") % 3000).alias("t"),
        F.lit(None).cast("double").alias("none"), F.col("id"))
    parts = [summarize_load(rows.where(F.col("id") % loads == i), ["v", "none"], ["t"]) for i in range(loads)]
    summaries = parts[0]
    for part in parts[1:]:
        summaries = summaries.unionByName(part)
    found = {r.column_name: r for r in merge_profiles(summaries).collect()}
    values = sorted(r.v for r in rows.where("v IS NOT NULL").collect())
    v, t, none = (found[c] for c in ("v", "t", "none"))
    assert (v.row_count, v.null_count, v.min_value, v.max_value) == (20_000, 2_000, values[0], values[-1])
    assert abs(v.distinct_count / len(set(values)) - 1) < 0.05 and abs(t.distinct_count / 3000 - 1) < 0.05
    for p, value in ((0.25, v.q1), (0.5, v.median), (0.75, v.q3)):
        assert value in values
        assert sum(x < value for x in values) <= (p + 0.01) * len(values)
        assert sum(x <= value for x in values) >= (p - 0.01) * len(values)
    assert t.median is None and none.median is None and none.distinct_count == 0 and none.null_count == 20_000
