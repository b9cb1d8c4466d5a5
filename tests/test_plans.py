"""Physical plans: built-in operators only, no pair-producing joins, pruned scans."""

import re

import pytest

from ordermart import jobs

BATCH_QUERIES = [
    "stg_sales", "daily_sales", "customer_ltv", "product_performance", "sales_by_category", "sales_by_date",
    "top_products_view", "total_revenue", "total_orders", "avg_order_value", "fact_row_count",
    "revenue_by_category", "orders_by_category", "top_products_by_title", "revenue_by_minute", "top_customers",
    "top_customers_from_star", "customer_segments", "top_customers_by_ltv", "top_customers_from_mart",
    "ltv_leaders", "vip_revenue_pct", "avg_ltv", "avg_orders_per_customer", "avg_tenure_days",
    "category_performance", "product_rankings", "best_products", "sales_history", "daily_trend",
    "parse_order_messages", "publish_order_events", "load_order_facts", "rejected_order_events",
    "infer_missing_users", "order_load_audit", "top_customers_after_load", "fact_orphan_keys",
    "populate_dim_date", "project_product_feed", "flatten_user_docs", "quarantine_product_feed",
    "quarantine_user_docs", "upsert_dim_product", "upsert_dim_user", "add_new_categories",
    "bootstrap_dimensions", "refresh_marts", "mart_revenue_reconciliation", "approx_daily_distinct_counts",
    "approx_category_order_counts", "operations_dashboard_refresh", "business_dashboard_refresh",
    "late_order_lines", "price_vs_list_price",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_uses_builtin_operators_only(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_fact_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.revenue_by_minute(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan) or re.findall(r"struct<[^>]*>", plan)
    assert any("revenue" in s and "created_at" in s and "sale_id" not in s for s in schemas), schemas


def test_stg_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.stg_sales(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(created_at)" in plan


def test_sales_cube_copies_no_lines_per_level(spark, data_root):
    # The levels are built from sums per combination of values; distinct counts would copy every line for each level.
    assert _plan(jobs.sales_cube(spark, f"{data_root}/sf0.001")).count("Expand") == 1
