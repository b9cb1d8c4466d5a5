"""Mart refresh, reconciliation, approximate counts and dashboard refreshes."""

import json
import os
from decimal import Decimal

import pytest

from ordermart import jobs
from ordermart.plans import refresh
from ordermart.sources.warehouse import Warehouse
from tests import brute_force as bf

SETS = ["sf0.01", "odd"]


def _close(approx, exact):
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("tables", SETS)
def test_approx_daily_distinct_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    exact = {r.full_date: r for r in jobs.daily_sales(spark, folder).collect()}
    got = jobs.approx_daily_distinct_counts(spark, folder).collect()
    assert {r.full_date for r in got} == set(exact)
    for r in got:
        assert _close(r.approx_orders, exact[r.full_date].total_orders)
        assert _close(r.approx_customers, exact[r.full_date].unique_customers)


@pytest.mark.parametrize("tables", SETS)
def test_approx_category_order_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    exact = {r.category_name: r.order_count for r in jobs.orders_by_category(spark, folder).collect()}
    got = {r.category_name: r.approx_order_count for r in jobs.approx_category_order_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in got)


@pytest.mark.parametrize("tables", SETS)
def test_mart_revenue_reconciliation(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    loaded = sum((r["revenue"] for r in bf.rows(folder, "fact_sales") if r["created_at"] is not None), Decimal(0))
    got = {r.mart: r.total_revenue for r in jobs.mart_revenue_reconciliation(spark, folder).collect()}
    assert got == {m: loaded for m in ["stg_sales", "daily_sales", "product_performance", "customer_ltv"]}


def test_refresh_marts_counts_and_names(spark, sf001):
    got = {r.mart: r.rows for r in jobs.refresh_marts(spark, sf001).collect()}
    assert got == {"daily_sales": jobs.daily_sales(spark, sf001).count(),
                   "customer_ltv": jobs.customer_ltv(spark, sf001).count(),
                   "product_performance": jobs.product_performance(spark, sf001).count()}
    only = {r.mart for r in jobs.refresh_marts(spark, sf001, names=["customer_ltv"]).collect()}
    assert only == {"customer_ltv"}
    with pytest.raises(ValueError):
        jobs.refresh_marts(spark, sf001, names=["no_such_mart"])


def test_refresh_marts_swaps_stored_tables(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    db = "refresh_test_" + os.path.basename(workdir).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    wh = Warehouse(spark, folder, target=os.path.join(workdir, "wh"), database=db)
    first = {r.mart: r.rows for r in refresh.refresh_marts(wh).collect()}
    location = wh.location("customer_ltv")
    second = {r.mart: r.rows for r in refresh.refresh_marts(wh, ["customer_ltv"]).collect()}
    assert second == {"customer_ltv": first["customer_ltv"]}
    assert wh.location("customer_ltv") != location
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    stored = sorted(wh.read("customer_ltv").collect(), key=key)
    fresh = sorted(jobs.customer_ltv(spark, folder).collect(), key=key)
    assert stored == fresh


def _panels(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.panel, []).append((r.position, json.loads(r.row, parse_float=Decimal)))
    return {k: [row for _, row in sorted(v, key=lambda t: t[0])] for k, v in out.items()}


def _plain(rows):
    return [{k: (None if v is None else str(v)) for k, v in r.asDict().items()} for r in rows]


def _json_plain(rows):
    return [{k: (None if v is None else str(v)) for k, v in r.items()} for r in rows]


def test_operations_dashboard_matches_panels(spark, sf001):
    panels = _panels(jobs.operations_dashboard_refresh(spark, sf001))
    for name in ["total_revenue", "total_orders", "avg_order_value", "revenue_by_category",
                 "orders_by_category", "top_products_by_title"]:
        want = getattr(jobs, name)(spark, sf001).collect()
        assert _json_plain(panels[name]) == _plain(want), name
    assert len(panels["revenue_by_minute"]) == jobs.revenue_by_minute(spark, sf001).count()


def test_business_dashboard_matches_panels(spark, sf001):
    panels = _panels(jobs.business_dashboard_refresh(spark, sf001))
    for name in ["avg_ltv", "avg_orders_per_customer", "avg_tenure_days", "vip_revenue_pct",
                 "customer_segments", "top_customers"]:
        want = getattr(jobs, name)(spark, sf001).collect()
        assert _json_plain(panels[name]) == _plain(want), name
    assert len(panels["product_rankings"]) == 15
    assert len(panels["daily_trend"]) == jobs.daily_trend(spark, sf001).count()


def test_series_panels_are_in_time_order(spark, sf001):
    ops = _panels(jobs.operations_dashboard_refresh(spark, sf001))
    minutes = [r.get("time") for r in ops["revenue_by_minute"]]
    assert minutes == sorted(minutes, key=lambda t: (t is None, t or ""))
    want = [r.time.isoformat() if r.time else None for r in jobs.daily_trend(spark, sf001).collect()]
    biz = _panels(jobs.business_dashboard_refresh(spark, sf001))
    assert [r.get("time") for r in biz["daily_trend"]] == want
