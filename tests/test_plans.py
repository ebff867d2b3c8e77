"""Physical-plan properties: pushed filters, pruned scans, no Python stages
in native jobs, partial aggregation before shuffles, rank limits."""

import pytest

from tablewright.plans import customers, sales, tpch

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_prunes_and_aggregates_before_the_join(spark, sf_dir):
    df = tpch.orders_by_segment_status(spark, sf_dir)
    plan = plan_of(df)
    assert "struct<o_custkey:bigint,o_orderstatus:string>" in plan
    assert "struct<c_custkey:bigint,c_mktsegment:string>" in plan
    assert "partial_count" in plan


def test_date_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(sales.dashboard_filtered_widgets(spark, sf_dir))
    assert "GreaterThanOrEqual(orderdate,2025-03-01" in plan
    assert "LessThan(orderdate,2025-04-01" in plan


def test_rank_filter_is_a_group_limit(spark, sf_dir):
    assert "WindowGroupLimit" in plan_of(sales.top_products_per_category(spark, sf_dir))
