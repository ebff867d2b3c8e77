"""Shopper jobs: nested order JSON to typed columns, flat items and summaries.

Shopper rows that share a ``customer_id`` are copies, so after removing exact
repeats each shopper is one row and per-shopper results are computed with
higher-order array functions inside that row: no shuffle beyond the
de-duplication, and no explode before the order totals are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import nested
from tablewright.operators.relational import join_lookup
from tablewright.session import configure, load, materialize

# Schema of the recent_orders payload.
ORDERS_SCHEMA = ("array<struct<order_id:string,date:string,total:double,"
                 "items:array<struct<product_id:string,name:string,price:double,"
                 "quantity:bigint>>>>")

JSON_COLUMNS = ["tags", "recent_orders", "browsing_history"]


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "shopper_profiles")


def shopper_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the JSON columns with schemas inferred over all rows."""
    shoppers = _shoppers(spark, data_dir)
    schemas = nested.infer_json_schemas(shoppers, JSON_COLUMNS)
    return shoppers.select("customer_id", *[
        nested.parse_json_column(c, schemas[c]).alias(c) for c in JSON_COLUMNS])


def _parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shoppers(spark, data_dir).distinct().select(
        "customer_id", "name",
        nested.parse_json_column("recent_orders", ORDERS_SCHEMA).alias("orders"))


def shopper_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue (order totals as given), order count and purchased product
    names per shopper with at least one order."""
    o = F.col("orders")
    names = F.array_sort(nested.nested_field_values(o, "items", "name"))
    return _parsed_orders(spark, data_dir).filter(F.size(o) > 0).select(
        "customer_id", "name",
        nested.sum_field(o, "total").alias("total_revenue"),
        F.size(F.filter(o, lambda x: x["order_id"].isNotNull())).cast("bigint").alias(
            "order_count"),
        names.alias("all_products_purchased"),
        F.array_distinct(names).alias("unique_products_purchased"),
    )


SHOPPER_PURCHASE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM shopper_profiles),
p AS (SELECT customer_id, name,
        CASE WHEN json_valid(recent_orders) THEN from_json(recent_orders,
          '[{"order_id":"VARCHAR","date":"VARCHAR","total":"DOUBLE","items":[{"product_id":"VARCHAR","name":"VARCHAR","price":"DOUBLE","quantity":"BIGINT"}]}]')
        END AS orders FROM s)
SELECT customer_id, name,
       list_sum(list_filter([o.total FOR o IN orders], lambda x: x IS NOT NULL)) AS total_revenue,
       CAST(len(list_filter(orders, lambda o: o.order_id IS NOT NULL)) AS BIGINT) AS order_count,
       list_sort(list_filter(flatten([[i.name FOR i IN coalesce(o.items, [])] FOR o IN orders]),
                 lambda x: x IS NOT NULL)) AS all_products_purchased,
       list_sort(list_distinct(list_filter(flatten([[i.name FOR i IN coalesce(o.items, [])] FOR o IN orders]),
                 lambda x: x IS NOT NULL))) AS unique_products_purchased
FROM p WHERE len(orders) > 0
"""


def shopper_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per purchased item, with its order and shopper."""
    orders = _parsed_orders(spark, data_dir).select(
        "customer_id", F.explode("orders").alias("o"))
    items = orders.select("customer_id", F.col("o.order_id").alias("order_id"),
                          F.col("o.date").alias("order_date"),
                          F.posexplode("o.items").alias("item_position", "i"))
    return items.select(
        "customer_id", "order_id", "order_date",
        F.col("item_position").cast("int").alias("item_position"),
        F.col("i.product_id").alias("product_id"), F.col("i.name").alias("product_name"),
        F.col("i.price").alias("price"), F.col("i.quantity").alias("quantity"))


SHOPPER_ORDER_ITEMS_SQL = """
WITH s AS (SELECT DISTINCT * FROM shopper_profiles),
p AS (SELECT customer_id,
        CASE WHEN json_valid(recent_orders) THEN from_json(recent_orders,
          '[{"order_id":"VARCHAR","date":"VARCHAR","total":"DOUBLE","items":[{"product_id":"VARCHAR","name":"VARCHAR","price":"DOUBLE","quantity":"BIGINT"}]}]')
        END AS orders FROM s),
o AS (SELECT customer_id, unnest(orders) AS o FROM p),
i AS (SELECT customer_id, o.order_id AS order_id, o.date AS order_date,
             unnest(range(len(o.items))) AS pos, o.items AS items FROM o)
SELECT customer_id, order_id, order_date, CAST(pos AS INT) AS item_position,
       items[pos + 1].product_id AS product_id, items[pos + 1].name AS product_name,
       items[pos + 1].price AS price, items[pos + 1].quantity AS quantity
FROM i
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that shoppers buy in the same order.

    Returns ``product_a`` and ``product_b`` (the larger id), ``orders_together``,
    and the share of each product's orders that hold the other one too.
    """
    order = ["customer_id", "order_id"]
    items = shopper_order_items(spark, data_dir).where("product_id IS NOT NULL")
    baskets = materialize(items.groupBy(order).agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    # a basket is one order: its pairs are few
    pairs = (baskets.select("products", F.posexplode("products").alias("i", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        counts = orders.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = join_lookup(pairs, counts, f"product_{side}")
    return pairs.select("product_a", "product_b", "orders_together", (F.col("orders_together") / F.col("n_a")).alias("share_a"),
                        (F.col("orders_together") / F.col("n_b")).alias("share_b"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS ({SHOPPER_ORDER_ITEMS_SQL}),
b AS (SELECT DISTINCT customer_id, coalesce(order_id, '') AS o, order_id IS NULL AS missing, product_id FROM items
      WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y USING (customer_id, o, missing) WHERE x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.*, orders_together / na.n AS share_a, orders_together / nb.n AS share_b
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
