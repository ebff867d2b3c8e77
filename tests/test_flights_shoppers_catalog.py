import pytest
from pyspark.sql import functions as F
from tablewright.operators import aggregates as agg
from tablewright.plans import flights, shoppers


def test_surrogate_keys_are_stable(spark, sf_dir):
    keyed = flights.flight_surrogate_keys(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/flight_records.parquet")
    assert keyed.count() == raw.count()
    assert keyed.select("row_id").distinct().count() == raw.count()
    assert keyed.filter(F.col("row_id").isNull()).count() == 0
    a = keyed.select("row_id", "flight_num", "dep_time")
    b = keyed.select("row_id", F.col("flight_num").alias("f2"), F.col("dep_time").alias("d2"))
    pairs = a.join(b, "row_id")
    assert pairs.count() == raw.count()
    assert pairs.filter(~F.col("flight_num").eqNullSafe(F.col("f2"))
                        | ~F.col("dep_time").eqNullSafe(F.col("d2"))).count() == 0


def test_shopper_schema_types(spark, sf_dir):
    out = shoppers.shopper_json_schema(spark, sf_dir)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["tags"] == "array<string>"
    assert types["browsing_history"] == "array<string>"
    assert types["recent_orders"] == (
        "array<struct<date:string,items:array<struct<name:string,price:double,"
        "product_id:string,quantity:bigint>>,order_id:string,total:double>>")
    assert out.count() == spark.read.parquet(f"{sf_dir}/shopper_profiles.parquet").count()


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    cat = spark.read.parquet(f"{sf_dir}/product_catalog.parquet")
    vals = sorted(r.listprice for r in cat.collect() if r.listprice is not None)
    n = len(vals)
    got = agg.quantiles(cat, "listprice", [0.25, 0.5, 0.75], 0.05).collect()
    for r in got:
        target = max(1, -(-int(r.probability * n * 1000) // 1000))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.05 * n + 1


def test_rank_quantiles_brute_force(spark):
    import math
    rows = [(None if v is None else float(v),) for v in [5, 1, 3, 3, 9, 7, None, 2]]
    df = spark.createDataFrame(rows, "x double")
    vals = sorted(v for (v,) in rows if v is not None)
    for p in (0.1, 0.25, 0.5, 0.75, 1.0):
        got = agg.rank_quantiles(df, "x", [p]).first().value
        assert got == vals[max(1, math.ceil(p * len(vals))) - 1]
