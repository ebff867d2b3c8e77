"""Sales jobs over ``order_records`` and ``product_catalog``.

``order_records`` is the large, growing fact table (with one hot product
holding about a tenth of the rows); ``product_catalog`` is a reference table
of bounded size, so joins to it broadcast the catalog after a size check and
never shuffle the orders. Aggregates rely on Spark's partial (map-side)
aggregation, which collapses a hot key before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (AMOUNT_BAND_OTHERWISE, AMOUNT_BANDS, band,
                                           calendar_parts, divide_round, iso_weekday, month_start)
from tablewright.operators import aggregates as agg
from tablewright.operators import dashboard as dash
from tablewright.operators import quality
from tablewright.operators import relational as rel
from tablewright.session import configure, load, scratch_path, write_table
from tablewright.sources.files import export_csv, read_csv
from tablewright.streaming.ingest import refresh_streaming_table, table_source, refresh_with_batches


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "order_records")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "product_catalog")


def _with_category(orders: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    return rel.join_lookup(orders, catalog.select("productid", "category"), "productid", how)


# ------------------------------------------------------------- silver


def sales_orders_silver_frame(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders with a catalog product, renamed and enriched: product name,
    unit price, upper-cased rep, calendar parts and an amount band."""
    names = catalog.select("productid", F.col("productname").alias("product_name"))
    j = rel.join_lookup(orders, names, "productid", "inner")
    cal = calendar_parts("orderdate", "order")
    return j.select(
        F.col("orderid").alias("orders_id"),
        F.col("customerid").alias("customer_id"),
        F.col("productid").alias("product_id"),
        "product_name",
        "quantity",
        F.col("orderamt").alias("order_amt"),
        divide_round("orderamt", "quantity", 2).alias("price_per_item"),
        F.upper("salesrep").alias("sales_rep"),
        F.col("orderdate").alias("order_date"),
        *[c.alias(n) for n, c in cal.items()],
        band("orderamt", AMOUNT_BANDS, AMOUNT_BAND_OTHERWISE).alias("order_amt_category"),
    )


def sales_orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the silver table and returns it.

    Each version is written in full to a folder of its own. Then the session's
    view ``sales_orders_silver`` is pointed to it in place of the one before, so
    that a reader of the view never meets half a table.
    """
    silver = sales_orders_silver_frame(_orders(spark, data_dir), _catalog(spark, data_dir))
    stored = write_table(silver, scratch_path(spark, "sales_orders_silver"))
    stored.createOrReplaceTempView("sales_orders_silver")
    return stored


SALES_ORDERS_SILVER_SQL = """
SELECT o.orderid AS orders_id, o.customerid AS customer_id, o.productid AS product_id,
       p.productname AS product_name, o.quantity, o.orderamt AS order_amt,
       CASE WHEN o.quantity = 0 THEN NULL ELSE
         sign(round(o.orderamt * 100)) * sign(o.quantity) * ((2 * abs(CAST(round(o.orderamt * 100) AS HUGEINT)) + abs(o.quantity)) // (2 * abs(o.quantity))) / 100.0
       END AS price_per_item,
       upper(o.salesrep) AS sales_rep, o.orderdate AS order_date,
       CAST(year(o.orderdate) AS INT) AS order_year, CAST(month(o.orderdate) AS INT) AS order_month,
       CAST(day(o.orderdate) AS INT) AS order_day, strftime(o.orderdate, '%a') AS order_dayofweek,
       CAST(quarter(o.orderdate) AS INT) AS order_quarter,
       year(o.orderdate) || '-Q' || quarter(o.orderdate) AS order_year_quarter,
       CASE WHEN o.orderamt <= 250000 THEN 'Low' WHEN o.orderamt < 1000000 THEN 'Middle'
            ELSE 'High' END AS order_amt_category
FROM order_records o JOIN product_catalog p ON o.productid = p.productid
"""


def salesrep_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rep rounded total and its fraction of the unrounded grand total."""
    silver = sales_orders_silver_frame(_orders(spark, data_dir), _catalog(spark, data_dir))
    per_rep = silver.groupBy("sales_rep").agg(
        F.round(F.sum("order_amt"), 2).alias("sales_rep_total_sales"))
    return _share_against_raw_total(silver, per_rep)


def _share_against_raw_total(silver: DataFrame, per_rep: DataFrame) -> DataFrame:
    total = rel.scalar(silver.agg(F.sum("order_amt").alias("_t")))
    return per_rep.select(
        "sales_rep", "sales_rep_total_sales",
        F.round(F.try_divide(F.col("sales_rep_total_sales"), total), 2).alias(
            "percentage_of_sales"))


SALESREP_SALES_SHARE_SQL = f"""
WITH silver AS ({SALES_ORDERS_SILVER_SQL})
SELECT sales_rep, round(sum(order_amt), 2) AS sales_rep_total_sales,
       round(round(sum(order_amt), 2) / (SELECT sum(order_amt) FROM silver), 2)
         AS percentage_of_sales
FROM silver GROUP BY sales_rep
"""


def sales_by_quarter_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold report: rounded amount sold per year-quarter and product name."""
    silver = sales_orders_silver_frame(_orders(spark, data_dir), _catalog(spark, data_dir))
    return silver.groupBy("order_year_quarter", "product_name").agg(
        F.round(F.sum("order_amt"), 2).alias("total_amount_sold")).orderBy(
        "order_year_quarter", "product_name")


SALES_BY_QUARTER_PRODUCT_SQL = f"""
WITH silver AS ({SALES_ORDERS_SILVER_SQL})
SELECT order_year_quarter, product_name, round(sum(order_amt), 2) AS total_amount_sold
FROM silver GROUP BY order_year_quarter, product_name
"""


# ------------------------------------------------------ simple reports


def orders_per_salesrep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per sales representative, largest first."""
    return _orders(spark, data_dir).groupBy("salesrep").agg(
        F.count(F.lit(1)).alias("order_count")).orderBy(F.col("order_count").desc())


ORDERS_PER_SALESREP_SQL = """
SELECT salesrep, count(*) AS order_count FROM order_records GROUP BY salesrep
"""


def distinct_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product and representative pairs in the orders."""
    return _orders(spark, data_dir).select("productid", "salesrep").distinct()


DISTINCT_ORDER_PRODUCTS_SQL = "SELECT DISTINCT productid, salesrep FROM order_records"


def order_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per delivered file, as a table history would list loads."""
    return _orders(spark, data_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.count_distinct("orderid").alias("distinct_orders"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


ORDER_LOAD_AUDIT_SQL = """
SELECT source_file, count(*) AS rows_written, count(DISTINCT orderid) AS distinct_orders,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM order_records GROUP BY source_file
"""

# Declared defaults for missing order values.
ORDER_DEFAULTS = {"customerid": "UNKNOWN", "salesrep": "Unassigned", "quantity": 0,
                  "orderamt": 0.0}


def orders_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with declared defaults in place of missing values."""
    return _orders(spark, data_dir).fillna(ORDER_DEFAULTS)


ORDERS_FILL_DEFAULTS_SQL = """
SELECT orderid, coalesce(customerid, 'UNKNOWN') AS customerid, productid, orderdate,
       coalesce(quantity, 0) AS quantity, coalesce(orderamt, 0.0) AS orderamt,
       coalesce(salesrep, 'Unassigned') AS salesrep, source_file, ingested_at
FROM order_records
"""


def order_expectation_rules() -> dict:
    """Named row constraints on orders."""
    return {
        "valid_quantity": F.col("quantity") > 0,
        "known_customer": F.col("customerid").isNotNull(),
        "valid_amount": F.col("orderamt") > 0,
        "known_rep": F.trim(F.col("salesrep")) != "",
    }


def order_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the order rules, keeping every row; the violation counts are
    stored as a table next to the (unchanged) data."""
    _, counts = quality.expect(_orders(spark, data_dir), order_expectation_rules())
    return write_table(counts, scratch_path(spark, "order_expectations"))


ORDER_EXPECTATIONS_SQL = """
WITH t AS (SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS valid_quantity,
  count(*) FILTER (WHERE customerid IS NULL) AS known_customer,
  count(*) FILTER (WHERE NOT coalesce(orderamt > 0, false)) AS valid_amount,
  count(*) FILTER (WHERE NOT coalesce(trim(salesrep) <> '', false)) AS known_rep
  FROM order_records)
SELECT rule, failed_rows, total_rows, failed_rows::DOUBLE / total_rows AS failed_fraction FROM (
  SELECT 'valid_quantity' AS rule, valid_quantity AS failed_rows, total_rows FROM t UNION ALL
  SELECT 'known_customer', known_customer, total_rows FROM t UNION ALL
  SELECT 'valid_amount', valid_amount, total_rows FROM t UNION ALL
  SELECT 'known_rep', known_rep, total_rows FROM t)
"""


def order_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of 2025 against a 2024 baseline: null rates and PSI."""
    orders = _orders(spark, data_dir)
    base = orders.filter((F.col("orderdate") >= F.lit(dt.date(2024, 1, 1)))
                         & (F.col("orderdate") < F.lit(dt.date(2025, 1, 1))))
    current = orders.filter((F.col("orderdate") >= F.lit(dt.date(2025, 1, 1)))
                            & (F.col("orderdate") < F.lit(dt.date(2026, 1, 1))))
    return quality.distribution_drift(base, current, ["quantity", "orderamt"],
                                      ["productid", "salesrep"], bins=10)


ORDER_DISTRIBUTION_DRIFT_SQL = """
WITH base AS (SELECT * FROM order_records WHERE year(orderdate) = 2024),
cur AS (SELECT * FROM order_records WHERE year(orderdate) = 2025),
b AS (SELECT min(quantity)::DOUBLE AS qlo, max(quantity)::DOUBLE AS qhi,
             min(orderamt) AS alo, max(orderamt) AS ahi FROM base),
labelled AS (
  SELECT s, col, CASE WHEN v IS NULL THEN NULL
       WHEN (hi - lo) = 0 THEN '1'
       ELSE CAST(least(greatest(floor((v - lo) / ((hi - lo) / 10)) + 1, 1), 10) AS BIGINT)::VARCHAR
       END AS bin
  FROM (SELECT 'p' AS s, 'quantity' AS col, quantity::DOUBLE AS v, qlo AS lo, qhi AS hi FROM base, b
        UNION ALL SELECT 'q', 'quantity', quantity::DOUBLE, qlo, qhi FROM cur, b
        UNION ALL SELECT 'p', 'orderamt', orderamt, alo, ahi FROM base, b
        UNION ALL SELECT 'q', 'orderamt', orderamt, alo, ahi FROM cur, b)
  UNION ALL SELECT 'p', 'productid', productid FROM base
  UNION ALL SELECT 'q', 'productid', productid FROM cur
  UNION ALL SELECT 'p', 'salesrep', salesrep FROM base
  UNION ALL SELECT 'q', 'salesrep', salesrep FROM cur),
nulls AS (SELECT col,
  avg(CASE WHEN s = 'p' THEN (bin IS NULL)::INT END) AS null_rate_base,
  avg(CASE WHEN s = 'q' THEN (bin IS NULL)::INT END) AS null_rate_current
  FROM labelled GROUP BY col),
cnt AS (SELECT col, bin, count(*) FILTER (WHERE s = 'p') AS pn, count(*) FILTER (WHERE s = 'q') AS qn
  FROM labelled WHERE bin IS NOT NULL GROUP BY col, bin),
shares AS (SELECT col, bin, greatest(pn / sum(pn) OVER (PARTITION BY col), 0.0001) AS p,
  greatest(qn / sum(qn) OVER (PARTITION BY col), 0.0001) AS q FROM cnt)
SELECT n.col AS column_name, n.null_rate_base, n.null_rate_current,
       (SELECT sum((q - p) * ln(q / p)) FROM shares s WHERE s.col = n.col) AS psi
FROM nulls n
"""


def order_product_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products found only in the orders or only in the catalog."""
    return rel.find_orphans(_orders(spark, data_dir).select("productid"),
                            _catalog(spark, data_dir).select("productid"), "productid",
                            "order_only", "catalog_only", "order_rows")


ORDER_PRODUCT_ORPHANS_SQL = """
SELECT productid, 'order_only' AS side, count(*) AS order_rows FROM order_records
WHERE productid NOT IN (SELECT productid FROM product_catalog) GROUP BY productid
UNION ALL
SELECT productid, 'catalog_only', 0 FROM product_catalog
WHERE productid NOT IN (SELECT productid FROM order_records WHERE productid IS NOT NULL)
"""


# ---------------------------------------------------------- dashboards


def monthly_sales_series(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Monthly (or weekly) totals and counts per category; orders without a
    catalog match form the NULL category."""
    j = _with_category(_orders(spark, data_dir), _catalog(spark, data_dir), "left")
    out = dash.time_series(j, "orderdate", grain, {
        "order_count": F.count(F.lit(1)),
        "_sum": F.sum("orderamt"),
    }, series=["category"], bucket_name=grain)
    return out.select(grain, "category", "order_count",
                      F.round("_sum", 2).alias("total_amt"))


MONTHLY_SALES_SERIES_SQL = """
SELECT CAST(date_trunc('month', o.orderdate) AS DATE) AS month, p.category,
       count(*) AS order_count, round(sum(o.orderamt), 2) AS total_amt
FROM order_records o LEFT JOIN product_catalog p ON o.productid = p.productid
GROUP BY 1, 2
"""

MONTHLY_SALES_GOAL = 150_000_000.0


def monthly_sales_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals against the monthly goal."""
    return dash.goal_counter(_orders(spark, data_dir), "orderdate", "month", "orderamt",
                             MONTHLY_SALES_GOAL)


MONTHLY_SALES_GOAL_SQL = """
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month,
       round(sum(orderamt), 2) AS total_amt, 150000000.0::DOUBLE AS goal,
       coalesce(round(sum(orderamt), 2) <= 150000000.0, false) AS below_goal
FROM order_records GROUP BY 1
"""


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and its share of the total."""
    j = _with_category(_orders(spark, data_dir), _catalog(spark, data_dir))
    per = j.groupBy("category").agg(F.sum("orderamt").alias("total_amt"))
    return rel.with_total_share(per, "total_amt", "share")


CATEGORY_REVENUE_SHARE_SQL = """
WITH per AS (SELECT p.category, sum(o.orderamt) AS total_amt
  FROM order_records o JOIN product_catalog p ON o.productid = p.productid GROUP BY 1)
SELECT category, total_amt, total_amt / (SELECT sum(total_amt) FROM per) AS share FROM per
"""


def category_amount_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of order amounts per category."""
    j = _with_category(_orders(spark, data_dir), _catalog(spark, data_dir))
    return j.groupBy("category").agg(F.count("orderamt").alias("n"),
                                     F.stddev_samp("orderamt").alias("stddev_amt"))


CATEGORY_AMOUNT_SPREAD_SQL = """
SELECT p.category, count(o.orderamt) AS n, stddev_samp(o.orderamt) AS stddev_amt
FROM order_records o JOIN product_catalog p ON o.productid = p.productid GROUP BY 1
"""


def sales_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amounts and counts per weekday and hour."""
    o = _orders(spark, data_dir)
    return o.groupBy(iso_weekday("orderdate").alias("weekday"),
                     F.hour("orderdate").alias("hour")).agg(
        F.sum("orderamt").alias("total_amt"), F.count(F.lit(1)).alias("order_count"))


SALES_HEATMAP_SQL = """
SELECT CAST(isodow(orderdate) AS INT) AS weekday, CAST(hour(orderdate) AS INT) AS hour,
       sum(orderamt) AS total_amt, count(*) AS order_count
FROM order_records GROUP BY 1, 2
"""

# Dashboard used by the filter jobs: two pages over the orders dataset.
SALES_DASHBOARD_FILTERS = (
    dash.Filter("orderdate", "range", "orders", start=dt.date(2025, 3, 1),
                end=dt.date(2025, 3, 31)),
    dash.Filter("category", "values", "orders", values=("Snacks", "Toys"), page=1),
)


def _rep_measures() -> dict:
    return {"total_amt": F.sum("orderamt"), "order_count": F.count(F.lit(1))}


def dashboard_filtered_widgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two widgets' data after the global date and page category filters."""
    data = _with_category(_orders(spark, data_dir), _catalog(spark, data_dir))
    widgets = [dash.Widget("w1", 1, "orders", ["salesrep"], _rep_measures()),
               dash.Widget("w2", 2, "orders", ["salesrep"], _rep_measures())]
    return dash.filtered_widgets(data, SALES_DASHBOARD_FILTERS, widgets, "salesrep").select(
        "widget", "salesrep", "total_amt", "order_count")


DASHBOARD_FILTERED_WIDGETS_SQL = """
WITH d AS (SELECT o.*, p.category FROM order_records o JOIN product_catalog p
           ON o.productid = p.productid
           WHERE o.orderdate >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
             AND o.orderdate < TIMESTAMPTZ '2025-04-01 00:00:00+00')
SELECT 'w1' AS widget, salesrep, sum(orderamt) AS total_amt, count(*) AS order_count
FROM d WHERE category IN ('Snacks', 'Toys') GROUP BY salesrep
UNION ALL
SELECT 'w2', salesrep, sum(orderamt), count(*) FROM d GROUP BY salesrep
"""


def cross_filter_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widgets recomputed for the category selected in another widget."""
    data = _with_category(_orders(spark, data_dir), _catalog(spark, data_dir)).withColumn(
        "month", F.date_format(month_start("orderdate"), "yyyy-MM-dd"))
    w0 = dash.Widget("w0", 1, "orders", ["category"], {"order_count": F.count(F.lit(1))})
    w1 = dash.Widget("w1", 1, "orders", ["salesrep"], _rep_measures())
    w2 = dash.Widget("w2", 1, "orders", ["month"], {"order_count": F.count(F.lit(1))})
    parts = []
    for w, df in dash.cross_filter(data, {"category": "Snacks"}, w0, [w0, w1, w2]):
        total = F.col("total_amt") if "total_amt" in w.measures else F.lit(None).cast("double")
        parts.append(df.select(F.lit(w.name).alias("widget"),
                               F.col(w.dimensions[0]).alias("group_value"),
                               total.alias("total_amt"), "order_count"))
    return parts[0].unionByName(parts[1])


CROSS_FILTER_SELECTION_SQL = """
WITH d AS (SELECT o.*, p.category FROM order_records o JOIN product_catalog p
           ON o.productid = p.productid WHERE p.category IS NOT DISTINCT FROM 'Snacks')
SELECT 'w1' AS widget, salesrep AS group_value, sum(orderamt) AS total_amt,
       count(*) AS order_count FROM d GROUP BY salesrep
UNION ALL
SELECT 'w2', strftime(date_trunc('month', orderdate), '%Y-%m-%d'), NULL::DOUBLE, count(*)
FROM d GROUP BY 2
"""


# --------------------------------------------------------- statistics


def order_amount_five_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, interpolated quartiles and max of order amounts per rep."""
    return agg.interpolated_quantiles(
        _orders(spark, data_dir), ["salesrep"], "orderamt",
        {"min_amt": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max_amt": 1.0})


ORDER_AMOUNT_FIVE_NUMBER_SQL = """
SELECT salesrep, min(orderamt) AS min_amt, quantile_cont(orderamt, 0.25) AS q1,
       quantile_cont(orderamt, 0.5) AS median, quantile_cont(orderamt, 0.75) AS q3,
       max(orderamt) AS max_amt
FROM order_records WHERE orderamt IS NOT NULL GROUP BY salesrep
"""


def order_amount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Order amounts in twenty equal-width bins."""
    return agg.histogram(_orders(spark, data_dir), "orderamt", bins)


ORDER_AMOUNT_HISTOGRAM_SQL = """
WITH b AS (SELECT min(orderamt) AS lo, max(orderamt) AS hi, (max(orderamt) - min(orderamt)) / 20 AS w
           FROM order_records),
c AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(floor((orderamt - lo) / w) + 1, 20) END AS bin,
             count(*) AS n
      FROM order_records, b WHERE orderamt IS NOT NULL GROUP BY 1)
SELECT CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * w AS bin_start, lo + (g.bin - 1) * w + w AS bin_end,
       coalesce(c.n, 0) AS row_count
FROM range(1, 21) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""


def sales_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded amounts per category and quarter, quarters as columns."""
    j = _with_category(_orders(spark, data_dir), _catalog(spark, data_dir))
    return agg.pivot_values(j, ["category"], F.quarter("orderdate"), [1, 2, 3, 4], "orderamt",
                            ["q1", "q2", "q3", "q4"])


SALES_QUARTER_PIVOT_SQL = """
SELECT p.category,
  round(sum(o.orderamt) FILTER (WHERE quarter(o.orderdate) = 1), 2) AS q1,
  round(sum(o.orderamt) FILTER (WHERE quarter(o.orderdate) = 2), 2) AS q2,
  round(sum(o.orderamt) FILTER (WHERE quarter(o.orderdate) = 3), 2) AS q3,
  round(sum(o.orderamt) FILTER (WHERE quarter(o.orderdate) = 4), 2) AS q4
FROM order_records o JOIN product_catalog p ON o.productid = p.productid GROUP BY 1
"""


def salesrep_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representatives ranked by rounded revenue, with gaps."""
    per = _orders(spark, data_dir).groupBy("salesrep").agg(
        F.round(F.sum("orderamt"), 2).alias("total_amt"))
    return rel.global_rank_desc(per, "total_amt", "revenue_rank").select(
        "salesrep", "total_amt", "revenue_rank")


SALESREP_REVENUE_RANK_SQL = """
WITH per AS (SELECT salesrep, round(sum(orderamt), 2) AS total_amt FROM order_records
             GROUP BY salesrep)
SELECT salesrep, total_amt,
       CAST(rank() OVER (ORDER BY total_amt DESC NULLS LAST) AS INT) AS revenue_rank FROM per
"""


def order_amount_ntiles(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Customers in four equal-count revenue tiles, summarised per tile."""
    per = _orders(spark, data_dir).filter(F.col("customerid").isNotNull()).groupBy(
        "customerid").agg(F.coalesce(F.sum("orderamt"), F.lit(0.0)).alias("revenue"))
    return rel.ntile_summary(per, "customerid", "revenue", n).select(
        "tile", "min_revenue", "max_revenue", F.col("count").alias("customers"))


ORDER_AMOUNT_NTILES_SQL = """
WITH per AS (SELECT customerid, coalesce(sum(orderamt), 0.0) AS revenue FROM order_records
             WHERE customerid IS NOT NULL GROUP BY customerid),
t AS (SELECT *, ntile(4) OVER (ORDER BY revenue, customerid) AS tile FROM per)
SELECT CAST(tile AS INT) AS tile, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       count(*) AS customers FROM t GROUP BY tile
"""


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top three products by revenue within each category, ties kept."""
    j = _with_category(_orders(spark, data_dir), _catalog(spark, data_dir))
    per = j.groupBy("category", "productid").agg(F.round(F.sum("orderamt"), 2).alias("revenue"))
    return rel.top_n_per_group(per, ["category"], "revenue", n, "revenue_rank").select(
        "category", "productid", "revenue", F.col("revenue_rank").cast("int"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH per AS (SELECT p.category, o.productid, round(sum(o.orderamt), 2) AS revenue
  FROM order_records o JOIN product_catalog p ON o.productid = p.productid GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INT)
      AS revenue_rank FROM per)
SELECT * FROM r WHERE revenue_rank <= 3
"""


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten customers with the highest order totals."""
    per = _orders(spark, data_dir).filter(F.col("customerid").isNotNull()).groupBy(
        "customerid").agg(F.round(F.sum("orderamt"), 2).alias("total_amt"),
                          F.count(F.lit(1)).alias("order_count"))
    order = [F.col("total_amt").desc_nulls_last(), F.col("customerid").asc()]
    top = per.orderBy(*order).limit(k)
    return rel.position_by(top, order).select("position", "customerid", "total_amt",
                                              "order_count")


TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH per AS (SELECT customerid, round(sum(orderamt), 2) AS total_amt, count(*) AS order_count
             FROM order_records WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT CAST(row_number() OVER (ORDER BY total_amt DESC NULLS LAST, customerid) AS INT) AS position,
       customerid, total_amt, order_count
FROM per ORDER BY total_amt DESC NULLS LAST, customerid LIMIT 10
"""


def repeat_buyer_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who ordered in 2024 and 2025, and those lapsed in 2025."""
    o = _orders(spark, data_dir).filter(F.col("customerid").isNotNull())

    def year(y: int) -> DataFrame:
        return o.filter((F.col("orderdate") >= F.lit(dt.date(y, 1, 1)))
                        & (F.col("orderdate") < F.lit(dt.date(y + 1, 1, 1)))).select("customerid")

    return rel.relation_by_sets(year(2024), year(2025), "both", "lapsed")


REPEAT_BUYER_SET_OPS_SQL = """
WITH a AS (SELECT customerid FROM order_records WHERE customerid IS NOT NULL AND year(orderdate) = 2024),
b AS (SELECT customerid FROM order_records WHERE customerid IS NOT NULL AND year(orderdate) = 2025)
SELECT customerid, 'both' AS relation FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL
SELECT customerid, 'lapsed' FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""


# ------------------------------------------------------ parameterized

ORDERS_BY_PARAMETERS_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY orderdate, orderid) AS INT) AS position,
       orderid, orderdate, customerid, orderamt
FROM (SELECT orderid, orderdate, customerid, orderamt FROM IDENTIFIER(:table)
      WHERE productid = :product AND orderdate >= :start AND orderdate < date_add(:end, 1)
      ORDER BY orderdate, orderid LIMIT :limit)
"""


def parameterized_query(spark: SparkSession, sql: str, args: dict) -> DataFrame:
    """Runs SQL with named parameter markers; values and table names are
    bound, never spliced into the text."""
    return spark.sql(sql, args=args)


def orders_by_parameters(spark: SparkSession, data_dir: str, product: str = "PRD-000042",
                         start: dt.date = dt.date(2025, 6, 1), end: dt.date = dt.date(2025, 6, 30),
                         limit: int = 100) -> DataFrame:
    """A parameterized report with bound product, dates, limit and table."""
    _orders(spark, data_dir).createOrReplaceTempView("order_records")
    return parameterized_query(spark, ORDERS_BY_PARAMETERS_TEMPLATE, {
        "table": "order_records", "product": product, "start": start, "end": end,
        "limit": limit})


ORDERS_BY_PARAMETERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY orderdate, orderid) AS INT) AS position,
       orderid, orderdate, customerid, orderamt
FROM (SELECT orderid, orderdate, customerid, orderamt FROM order_records
      WHERE productid = 'PRD-000042' AND orderdate >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
        AND orderdate < TIMESTAMPTZ '2025-07-01 00:00:00+00'
      ORDER BY orderdate, orderid LIMIT 100)
"""


# ---------------------------------------------------- stored summaries


def monthly_product_partials(orders: DataFrame) -> DataFrame:
    """Mergeable partial aggregates per (product, month)."""
    return orders.groupBy("productid", month_start("orderdate").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.round("orderamt", 2).cast("decimal(38,2)")).alias("total_amt"),
        F.min("orderamt").alias("min_amt"),
        F.max("orderamt").alias("max_amt"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count("orderamt").alias("amt_count"),
    )


def merge_monthly_partials(partials: DataFrame) -> DataFrame:
    """Re-aggregates stored partials into the summary; sums of sums, min of
    mins and max of maxes, so any split of the input gives the same result."""
    return partials.groupBy("productid", "order_month").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("total_amt").cast("decimal(38,2)").alias("total_amt"),
        F.min("min_amt").alias("min_amt"),
        F.max("max_amt").alias("max_amt"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("amt_count").alias("amt_count"),
    )


def refresh_materialized(build: DataFrame, path: str) -> DataFrame:
    """Recomputes ``build`` and stores it at ``path``; readers of the stored
    table see the old result until the next refresh."""
    return write_table(build, path)


def sales_summary_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes and returns the stored monthly product summary."""
    summary = merge_monthly_partials(monthly_product_partials(_orders(spark, data_dir))).drop(
        "amt_count")
    return refresh_materialized(summary, scratch_path(spark, "sales_summary_materialized"))


SALES_SUMMARY_MATERIALIZED_SQL = """
SELECT productid, CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
       count(*) AS order_count, CAST(sum(CAST(round(orderamt, 2) AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_amt,
       min(orderamt) AS min_amt, max(orderamt) AS max_amt, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_records GROUP BY 1, 2
"""


def summary_with_average(merged: DataFrame) -> DataFrame:
    """The merged summary with the average amount per group."""
    return merged.select(
        "productid", "order_month", "order_count", "total_amt", "min_amt", "max_amt",
        "total_quantity",
        F.try_divide(F.col("total_amt").cast("double"), F.col("amt_count")).alias("avg_amt"))


def refresh_sales_summary(spark: SparkSession, source_path: str, schema, state_path: str,
                          checkpoint_path: str, glob: str | None = None) -> int:
    """Incremental refresh: partial aggregates of only the newly arrived
    orders are stored under ``state_path/batch_id=<id>`` (rewritten whole if
    the batch is retried). Returns the number of new rows read."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        monthly_product_partials(batch).write.mode("overwrite").parquet(
            f"{state_path.rstrip('/')}/batch_id={batch_id}")

    return refresh_with_batches(spark, source_path, "parquet", schema, checkpoint_path, handle,
                                glob=glob)


def read_sales_summary(spark: SparkSession, state_path: str) -> DataFrame:
    """The summary from the stored partials: equal to a full recompute, with
    the average amount per (product, month)."""
    partials = spark.read.parquet(state_path).drop("batch_id")
    return summary_with_average(merge_monthly_partials(partials))


# Columns of the CSV export of the silver table.
EXPORT_COLUMNS = ["orders_id", "customer_id", "product_id", "product_name", "quantity",
                  "order_amt", "price_per_item", "sales_rep", "order_date", "order_amt_category"]


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the silver orders as CSV with a header and reads the folder
    back with the silver schema."""
    silver = sales_orders_silver_frame(_orders(spark, data_dir), _catalog(spark, data_dir)).select(
        *EXPORT_COLUMNS)
    path = scratch_path(spark, "orders_csv")
    export_csv(silver, path)
    return read_csv(spark, path, schema=silver.schema)


EXPORT_ORDERS_CSV_SQL = f"""
SELECT {", ".join(EXPORT_COLUMNS)} FROM ({SALES_ORDERS_SILVER_SQL})
"""


def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams order_records into a target table, stamping each refresh."""
    schema = _orders(spark, data_dir).schema
    base = scratch_path(spark, "order_stream")
    refresh_streaming_table(spark, table_source(data_dir, "order_records"), "parquet", schema,
                            f"{base}/table", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/table")


def create_view(spark: SparkSession, name: str, query: str, scope: str = "temporary") -> None:
    """A stored query, re-run on every read, so it sees rows inserted into
    its tables after it was created. ``scope`` is ``persistent``,
    ``temporary`` or ``global`` (global temporary)."""
    kind = {"persistent": "VIEW", "temporary": "TEMPORARY VIEW",
            "global": "GLOBAL TEMPORARY VIEW"}[scope]
    spark.sql(f"CREATE OR REPLACE {kind} {name} AS {query}")


def weekly_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales series at week grain (weeks start on Monday)."""
    return monthly_sales_series(spark, data_dir, grain="week")


WEEKLY_SALES_SERIES_SQL = """
SELECT CAST(date_trunc('week', o.orderdate) AS DATE) AS week, p.category,
       count(*) AS order_count, round(sum(o.orderamt), 2) AS total_amt
FROM order_records o LEFT JOIN product_catalog p ON o.productid = p.productid
GROUP BY 1, 2
"""


def salesrep_top_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each representative's top products by revenue (ties kept)."""
    per = _orders(spark, data_dir).groupBy("salesrep", "productid").agg(
        F.round(F.sum("orderamt"), 2).alias("revenue"))
    return rel.top_n_per_group(per, ["salesrep"], "revenue", n, "revenue_rank").select(
        "salesrep", "productid", "revenue", F.col("revenue_rank").cast("int"))


SALESREP_TOP_PRODUCTS_SQL = """
WITH per AS (SELECT salesrep, productid, round(sum(orderamt), 2) AS revenue
             FROM order_records GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY salesrep ORDER BY revenue DESC NULLS LAST) AS INT)
      AS revenue_rank FROM per)
SELECT * FROM r WHERE revenue_rank <= 3
"""


def customer_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the sorted distinct products ordered and their number.
    A set holds at most one entry per catalog product, so its size is
    bounded however many orders a customer has."""
    o = _orders(spark, data_dir).filter(F.col("customerid").isNotNull())
    sets = agg.collect_values(o.select("customerid", "productid"), ["customerid"], "productid",
                              distinct=True)
    return sets.select("customerid", F.col("productid_values").alias("products"),
                       F.size("productid_values").cast("int").alias("product_count"))


CUSTOMER_PRODUCT_SETS_SQL = """
SELECT customerid, list_sort(list_distinct(list(productid))) AS products,
       CAST(len(list_distinct(list(productid))) AS INT) AS product_count
FROM order_records WHERE customerid IS NOT NULL GROUP BY customerid
"""
