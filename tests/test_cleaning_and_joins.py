import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators import aggregates as agg
from tablewright.operators import cleaning
from tablewright.operators import relational as rel
from tablewright.sources.files import scan_table


@pytest.fixture
def raw(spark):
    # Made-up raw rows for the test, with gaps and malformed values.
    return spark.createDataFrame(
        [("1", "2.5", "2024-01-01"), ("x", "3.0", "2024-01-02"), (None, "1", "2024-12-31"),
         ("4", None, None), ("5", "7", "2025-01-01")], "a string, b string, d string")


def test_drop_uncastable_and_nulls(raw):
    kept = cleaning.drop_uncastable(raw, {"a": "int", "b": "double"}).collect()
    assert [(r.a, r.b) for r in kept] == [(1, 2.5), (5, 7.0)]
    assert cleaning.drop_nulls(raw).count() == 3
    assert cleaning.drop_nulls(raw, ["b"], "all").count() == 4
    typed = cleaning.cast_columns(raw.filter("a = '1'"), {"a": "int", "d": "date"}).first()
    assert typed.a == 1 and typed.d == dt.date(2024, 1, 1)


def test_date_range_is_inclusive_and_pushed(spark, sf_dir):
    orders = spark.read.parquet(f"{sf_dir}/order_records.parquet")
    got = cleaning.filter_date_range(orders, "orderdate", dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    brute = orders.filter(F.date_format("orderdate", "yyyy-MM") == "2025-03")
    assert got.count() == brute.count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(orderdate" in plan and "LessThan(orderdate" in plan
    assert cleaning.calendar_year(orders, "orderdate", 2024).count() == orders.filter(
        F.year("orderdate") == 2024).count()


def test_expand_struct(spark):
    df = spark.createDataFrame([(1, (2, "x"))], "id int, s struct<a:int,b:string>")
    out = cleaning.expand_struct(df, "s")
    assert out.columns == ["id", "a", "b"] and tuple(out.first()) == (1, 2, "x")


def test_star_join_and_orphans(spark, sf_dir):
    li = spark.read.parquet(f"{sf_dir}/lineitem.parquet")
    part = spark.read.parquet(f"{sf_dir}/part.parquet").withColumnRenamed("p_partkey", "l_partkey")
    sup = spark.read.parquet(f"{sf_dir}/supplier.parquet").withColumnRenamed("s_suppkey", "l_suppkey")
    star = rel.join_star(li, [(part.select("l_partkey", "p_brand"), "l_partkey", "left"),
                              (sup.select("l_suppkey", "s_name"), "l_suppkey", "left")])
    assert star.count() == li.count()
    a = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(2,), (3,)], "k int")
    rows = sorted((r.k if r.k is not None else -1, r.in_left, r.in_right)
                  for r in rel.find_orphans_both(a, b, "k").collect())
    assert rows == [(-1, True, False), (1, True, False), (3, False, True)]


def test_collect_values_and_scan(spark, sf_dir):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, None)], "k int, v string")
    out = {r.k: r.v_values for r in agg.collect_values(df, ["k"], "v").collect()}
    assert out == {1: ["a", "b", "b"], 2: []}
    out = {r.k: r.v_values for r in agg.collect_values(df, ["k"], "v", distinct=True).collect()}
    assert out[1] == ["a", "b"]
    assert scan_table(spark, f"{sf_dir}/region.parquet").count() == 5


def test_global_rank_brute_force(spark):
    import random
    rnd = random.Random(5)
    vals = [rnd.choice([None, 1.0, 2.0, 2.0, 3.5, 7.0, 7.0, 7.0, 10.0]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double") \
        .repartition(7)
    got = {r.id: r.rk for r in rel.global_rank_desc(df, "v", "rk").collect()}
    non_null = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        expected = len(non_null) + 1 if v is None else 1 + sum(1 for x in non_null if x > v)
        assert got[i] == expected


def test_broadcast_check_bounds_rows_and_bytes(spark):
    small = spark.createDataFrame([(i, "x" * 10) for i in range(10)], "k int, v string")
    plan = lambda df: df._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan(rel.broadcast_if_small(small)).lower()
    assert "broadcast" not in plan(rel.broadcast_if_small(small, max_rows=5)).lower()
    assert "broadcast" not in plan(rel.broadcast_if_small(small, max_bytes=50)).lower()


def test_read_binary_first_paths(spark, tmp_path):
    from tablewright.sources.files import file_inventory, read_binary
    # Made-up small files for the test.
    for name, data in [("b.txt", b"beta"), ("a.txt", b"alpha"), ("c.bin", b"\x00\x01")]:
        (tmp_path / name).write_bytes(data)
    first = read_binary(spark, str(tmp_path), limit=2)
    got = sorted((r.path.rsplit("/", 1)[-1], bytes(r.content)) for r in first.collect())
    assert got == [("a.txt", b"alpha"), ("b.txt", b"beta")]
    everything = read_binary(spark, str(tmp_path))
    inv = {r.name: (r.extension, r.size) for r in file_inventory(
        everything, length="length", modified="modificationTime").collect()}
    assert inv == {"a.txt": ("txt", 5), "b.txt": ("txt", 4), "c.bin": ("bin", 2)}


def test_read_files_by_extension(spark, tmp_path):
    from tablewright.sources.files import read_files
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    df.write.json(str(tmp_path / "t.json"))
    df.write.option("header", "true").csv(str(tmp_path / "t.csv"))
    df.write.orc(str(tmp_path / "t.orc"))
    df.write.parquet(str(tmp_path / "t.parquet"))
    df.write.option("rowTag", "row").format("xml").save(str(tmp_path / "t.xml"))
    for ext in ("json", "orc", "parquet"):
        got = read_files(spark, str(tmp_path / f"t.{ext}"), schema="id int, name string")
        assert sorted(map(tuple, got.collect()), key=repr) == [(1, "a"), (2, None)], ext
    got = read_files(spark, str(tmp_path / "t.csv"), schema="id int, name string", header="true")
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, "a"), (2, None)]
    got = read_files(spark, str(tmp_path / "t.xml"), schema="id int, name string", rowTag="row")
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, "a"), (2, None)]
    lines = read_files(spark, str(tmp_path / "t.csv"), fmt="text")
    assert any(r.value == "1,a" for r in lines.collect())
