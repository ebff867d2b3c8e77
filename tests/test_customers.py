import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, spark_rows
from tablewright.plans import customers

CASES = [
    (customers.customer_feed_silver, customers.CUSTOMER_FEED_SILVER_SQL),
    (customers.customers_per_state_gold, customers.CUSTOMERS_PER_STATE_GOLD_SQL),
    (customers.customer_feed_upsert, customers.CUSTOMER_FEED_UPSERT_SQL),
    (customers.customer_snapshot_restore, customers.CUSTOMER_SNAPSHOT_RESTORE_SQL),
    (customers.column_value_dictionary, customers.COLUMN_VALUE_DICTIONARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, d), sql, d)


def test_bronze_reload_adds_nothing(spark, sf_dir, tmp_path):
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    first = customers.load_feed_bronze(spark, sf_dir, bronze, ckpt)
    second = customers.load_feed_bronze(spark, sf_dir, bronze, ckpt)
    assert first == spark.read.parquet(f"{sf_dir}/customer_feed.parquet").count()
    assert second == 0
    assert spark.read.parquet(bronze).count() == first


def test_upsert_rerun_is_stable(spark, sf_dir):
    feed = spark.read.parquet(f"{sf_dir}/customer_feed.parquet")
    once = customers.current_customers(feed).cache()
    twice = customers.current_customers(feed, once)
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))


def test_state_code_map(spark, sf_dir):
    row = customers.state_code_map(spark, sf_dir).first()
    lookup = spark.read.parquet(f"{sf_dir}/state_lookup.parquet")
    assert row.entries == lookup.count()
    assert row.state_map == {r.state_abbreviation: r.state_name for r in lookup.collect()}


def test_masked_view(spark, sf_dir):
    silver = customers.build_customer_silver(spark, sf_dir)
    # Made-up group membership for the test.
    members = spark.createDataFrame([("admins", "ana"), ("staff", "bo")], "group string, user string")
    state = customers.most_frequent_state(silver)
    outsider = customers.masked_customers(silver, members, "bo", "admins", state)
    assert outsider.filter(F.col("state") != state).count() == 0
    assert outsider.filter((F.col("email") != "REDACTED") | (F.col("name") != "REDACTED")).count() == 0
    assert outsider.count() == silver.filter(F.col("state") == state).count()
    insider = customers.masked_customers(silver, members, "ana", "admins", state)
    assert insider.count() == silver.count()
