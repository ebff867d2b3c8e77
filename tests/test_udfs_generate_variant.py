import datetime as dt
import decimal

from pyspark.sql import functions as F

from tablewright.functions import udfs
from tablewright.functions.columns import discounted_price, first_integer
from tablewright.operators import nested
from tablewright.sources.generate import generate_table


def test_sql_functions_match_column_functions(spark, sf_dir):
    udfs.register_sql_functions(spark)
    cat = spark.read.parquet(f"{sf_dir}/product_catalog.parquet")
    cat.createOrReplaceTempView("catalog_for_udf")
    via_sql = spark.sql("SELECT productid, discounted_price(listprice, discount_label) AS p, "
                        "discount_percent(discount_label) AS pct, discounted_price(listprice) AS "
                        "p0, amount_band(listprice * 10000) AS band, "
                        "review_annotation(' positive ') AS a FROM catalog_for_udf")
    via_cols = cat.select("productid", discounted_price("listprice", first_integer(
        "discount_label")).alias("p2"), first_integer("discount_label").alias("pct2"),
        discounted_price("listprice", F.lit(0)).alias("p02"))
    j = via_sql.join(via_cols, "productid")
    assert j.filter(~F.col("p").eqNullSafe(F.col("p2")) | (F.col("pct") != F.col("pct2"))
                    | ~F.col("p0").eqNullSafe(F.col("p02"))).count() == 0
    row = via_sql.first()
    assert row.a.sentiment == "POSITIVE" and row.a.followup == "N"
    assert {r.band for r in via_sql.collect()} <= {"Low", "Middle", "High"}


def test_python_udfs(spark):
    # Made-up prices and names for the test.
    df = spark.createDataFrame([(19.99, 15, "  hello   wORLD "), (None, 10, None), (1.2, 95, "x")],
                               "price double, pct int, name string")
    out = df.select(udfs.discounted_price_decimal("price", "pct").alias("d"),
                    udfs.title_words("name").alias("t")).collect()
    assert out[0].d == decimal.Decimal("16.99") and out[0].t == "Hello World"
    assert out[1].d is None and out[1].t is None
    assert out[2].d == decimal.Decimal("1.00")


def test_generate_table_is_seeded(spark):
    spec = {"sku": ("code", "PRD-", 6), "category": ("choice", ["A", "B", "C"]),
            "qty": ("int", 1, 5), "price": ("double", 1.0, 100.0, 2),
            "listed": ("date", "2024-01-01", 365), "rating": ("null_share", 0.2, ("int", 1, 5)),
            "total": ("expr", "round(qty * price, 2)")}
    a = generate_table(spark, 5000, spec, seed=7, partitions=3)
    b = generate_table(spark, 5000, spec, seed=7, partitions=11)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    c = generate_table(spark, 5000, spec, seed=8)
    assert rows_a != sorted(tuple(r) for r in c.collect())
    s = a.agg(F.min("qty"), F.max("qty"), F.min("listed"), F.max("listed"),
              F.avg(F.col("rating").isNull().cast("double"))).first()
    assert s[0] == 1 and s[1] == 5 and s[2] >= dt.date(2024, 1, 1) and s[3] <= dt.date(2024, 12, 31)
    assert 0.15 < s[4] < 0.25
    assert a.filter(~F.col("sku").rlike(r"^PRD-[0-9]{6}$")).count() == 0


def test_explode_variant_and_fields(spark):
    # Made-up JSON values for the test.
    df = spark.createDataFrame([(1, '{"a": 1, "b": [1, 2]}'), (2, "[3, 4]"), (3, "bad"),
                                (4, None)], "id int, j string").withColumn(
        "v", F.try_parse_json("j"))
    out = sorted((r.id, r.pos, r.key) for r in nested.explode_variant(df, "v").collect())
    assert out == [(1, 0, "a"), (1, 1, "b"), (2, 0, None), (2, 1, None)]
    got = df.select("id", *nested.variant_fields("v", {"a": ("$.a", "int"),
                                                      "b1": ("$.b[1]", "string")})).collect()
    assert (got[0].a, got[0].b1) == (1, "2") and got[1].a is None and got[2].a is None
