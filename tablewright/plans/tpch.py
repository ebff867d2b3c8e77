"""Jobs over the customer and orders star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.udfs import register_sql_functions
from tablewright.operators.relational import join_lookup
from tablewright.session import configure, load


def orders_by_segment_status_frames(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count per market segment and order status.

    Orders are first counted per (customer, status); the partial aggregate
    runs before any shuffle, so the join moves at most a few rows per
    customer and a customer owning a third of all orders costs nothing
    extra. The join keeps only customers that exist (inner join), and the
    final aggregate has one row per (segment, status).
    """
    per_customer = orders.groupBy("o_custkey", "o_orderstatus").agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_customer.join(
        customer.select("c_custkey", "c_mktsegment"),
        per_customer["o_custkey"] == F.col("c_custkey"), "inner")
    counts = joined.groupBy("c_mktsegment", "o_orderstatus").agg(
        F.sum("n").cast("bigint").alias("total_count"))
    # The result has one row per (segment, status) pair, a small cross-tab,
    # so it is sorted in one partition instead of range-partitioned (which
    # would add a sampling job).
    return counts.repartition(1).sortWithinPartitions("c_mktsegment", "o_orderstatus")


def orders_by_segment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts per market segment and order status."""
    configure(spark)
    return orders_by_segment_status_frames(load(spark, data_dir, "customer"),
                                           load(spark, data_dir, "orders"))


ORDERS_BY_SEGMENT_STATUS_SQL = """
SELECT c.c_mktsegment, o.o_orderstatus, count(*) AS total_count
FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment, o.o_orderstatus
ORDER BY c.c_mktsegment, o.o_orderstatus
"""


def order_history_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales dashboard's main dataset: every order line with its order,
    customer, the customer's nation and its product.

    Lines without an order, customer or product are left out; a customer
    without a known nation stays. The small sides are broadcast if their size
    allows, so that mostly only lines and orders are shuffled.
    """
    configure(spark)
    nations = load(spark, data_dir, "nation").select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("customer_nation"))
    customers = join_lookup(load(spark, data_dir, "customer").select("c_custkey", "c_name", "c_nationkey"),
                            nations, "c_nationkey", "left")
    orders = join_lookup(
        load(spark, data_dir, "orders").select("o_orderkey", "o_orderdate", "o_orderstatus",
                                               F.col("o_custkey").alias("c_custkey")),
        customers.select("c_custkey", F.col("c_name").alias("customer_name"), "customer_nation"), "c_custkey")
    lines = join_lookup(
        load(spark, data_dir, "lineitem").select("l_orderkey", F.col("l_partkey").alias("p_partkey"),
                                                 "l_quantity", "l_extendedprice"),
        load(spark, data_dir, "part").select("p_partkey", F.col("p_name").alias("product_name")), "p_partkey")
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
        F.col("o_orderkey").alias("order_key"), F.col("o_orderdate").alias("order_date"),
        F.col("o_orderstatus").alias("order_status"), "customer_name", "customer_nation", "product_name",
        F.col("l_quantity").cast("double").alias("quantity"), F.col("l_extendedprice").cast("double").alias("amount"))


ORDER_HISTORY_DATASET_SQL = """
SELECT o_orderkey AS order_key, o_orderdate AS order_date, o_orderstatus AS order_status,
       c_name AS customer_name, n_name AS customer_nation, p_name AS product_name,
       CAST(l_quantity AS DOUBLE) AS quantity, CAST(l_extendedprice AS DOUBLE) AS amount
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN part ON l_partkey = p_partkey LEFT JOIN nation ON c_nationkey = n_nationkey
"""


def business_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and suppliers in one list for account reviews: ``kind``,
    ``partner_key``, ``name``, ``nation`` (null if unknown) and ``balance``."""
    configure(spark)
    customers = load(spark, data_dir, "customer").select(
        F.lit("customer").alias("kind"), F.col("c_custkey").alias("partner_key"), F.col("c_name").alias("name"),
        F.col("c_nationkey").alias("n_nationkey"), F.col("c_acctbal").alias("balance"))
    suppliers = load(spark, data_dir, "supplier").select(
        F.lit("supplier"), "s_suppkey", "s_name", "s_nationkey", "s_acctbal")
    nations = load(spark, data_dir, "nation").select("n_nationkey", F.col("n_name").alias("nation"))
    # the two tables name their columns differently, so they are matched by position
    return join_lookup(customers.union(suppliers), nations, "n_nationkey", "left").select(
        "kind", "partner_key", "name", "nation", "balance")


BUSINESS_PARTNERS_SQL = """
SELECT kind, partner_key, name, n_name AS nation, balance
FROM (SELECT 'customer' AS kind, c_custkey AS partner_key, c_name AS name, c_nationkey AS nation_key,
             c_acctbal AS balance FROM customer
      UNION ALL SELECT 'supplier', s_suppkey, s_name, s_nationkey, s_acctbal FROM supplier)
LEFT JOIN nation ON nation_key = n_nationkey
"""


def orders_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders and their rounded total per amount band, with the
    shared SQL function ``amount_band`` and a lower top band of its own."""
    configure(spark)
    register_sql_functions(spark)
    return (load(spark, data_dir, "orders")
            .groupBy(F.expr("amount_band(CAST(o_totalprice AS DOUBLE), high => 400000)").alias("band"))
            .agg(F.count(F.lit(1)).alias("orders"), F.round(F.sum("o_totalprice"), 2).cast("double").alias("total")))


ORDERS_BY_AMOUNT_BAND_SQL = """
SELECT CASE WHEN o_totalprice <= 250000 THEN 'Low' WHEN o_totalprice < 400000 THEN 'Middle' ELSE 'High' END AS band,
       count(*) AS orders, CAST(round(sum(o_totalprice), 2) AS DOUBLE) AS total
FROM orders GROUP BY band
"""
