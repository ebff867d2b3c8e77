import pytest

from oracle import assert_same_rows
from tablewright.plans import sales, tpch

CASES = [
    (tpch.orders_by_segment_status, tpch.ORDERS_BY_SEGMENT_STATUS_SQL),
    (sales.sales_orders_silver, sales.SALES_ORDERS_SILVER_SQL),
    (sales.salesrep_sales_share, sales.SALESREP_SALES_SHARE_SQL),
    (sales.sales_by_quarter_product, sales.SALES_BY_QUARTER_PRODUCT_SQL),
    (sales.orders_per_salesrep, sales.ORDERS_PER_SALESREP_SQL),
    (sales.distinct_order_products, sales.DISTINCT_ORDER_PRODUCTS_SQL),
    (sales.order_load_audit, sales.ORDER_LOAD_AUDIT_SQL),
    (sales.orders_fill_defaults, sales.ORDERS_FILL_DEFAULTS_SQL),
    (sales.order_expectations, sales.ORDER_EXPECTATIONS_SQL),
    (sales.order_distribution_drift, sales.ORDER_DISTRIBUTION_DRIFT_SQL),
    (sales.order_product_orphans, sales.ORDER_PRODUCT_ORPHANS_SQL),
    (sales.monthly_sales_series, sales.MONTHLY_SALES_SERIES_SQL),
    (sales.monthly_sales_goal, sales.MONTHLY_SALES_GOAL_SQL),
    (sales.category_revenue_share, sales.CATEGORY_REVENUE_SHARE_SQL),
    (sales.category_amount_spread, sales.CATEGORY_AMOUNT_SPREAD_SQL),
    (sales.sales_heatmap, sales.SALES_HEATMAP_SQL),
    (sales.dashboard_filtered_widgets, sales.DASHBOARD_FILTERED_WIDGETS_SQL),
    (sales.cross_filter_selection, sales.CROSS_FILTER_SELECTION_SQL),
    (sales.order_amount_five_number, sales.ORDER_AMOUNT_FIVE_NUMBER_SQL),
    (sales.order_amount_histogram, sales.ORDER_AMOUNT_HISTOGRAM_SQL),
    (sales.sales_quarter_pivot, sales.SALES_QUARTER_PIVOT_SQL),
    (sales.salesrep_revenue_rank, sales.SALESREP_REVENUE_RANK_SQL),
    (sales.order_amount_ntiles, sales.ORDER_AMOUNT_NTILES_SQL),
    (sales.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (sales.top_customers_by_revenue, sales.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (sales.repeat_buyer_set_ops, sales.REPEAT_BUYER_SET_OPS_SQL),
    (sales.orders_by_parameters, sales.ORDERS_BY_PARAMETERS_SQL),
    (sales.sales_summary_materialized, sales.SALES_SUMMARY_MATERIALIZED_SQL),
    (sales.weekly_sales_series, sales.WEEKLY_SALES_SERIES_SQL),
    (sales.salesrep_top_products, sales.SALESREP_TOP_PRODUCTS_SQL),
    (sales.customer_product_sets, sales.CUSTOMER_PRODUCT_SETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, d), sql, d)


def test_new_silver_version_replaces_the_one_before(spark, sf_dir, tiny_dir):
    sizes = []
    for folder in (sf_dir, tiny_dir):
        stored = sales.sales_orders_silver(spark, folder)
        assert spark.table("sales_orders_silver").inputFiles() == stored.inputFiles()
        sizes.append(spark.table("sales_orders_silver").count())
    assert sizes[0] > sizes[1] > 0
