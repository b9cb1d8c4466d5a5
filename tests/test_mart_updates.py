"""Saved marts brought up to date key by key, against marts that are rebuilt whole."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart.plans import cycle, refresh
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.loader import FactLoader


def content(warehouse):
    return {mart: sorted(map(repr, warehouse.read(mart).collect())) for mart in refresh.MARTS}


def updated(warehouse, **options):
    return {r.mart: (r.rows, r.computed) for r in refresh.update_marts(warehouse, **options).collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_updated_marts_equal_rebuilt_ones(spark, data_root, workdir, tables):
    warehouse = Warehouse(spark, f"{data_root}/{tables}", target=os.path.join(workdir, "warehouse"))
    messages = warehouse.read("order_messages")
    assert all(rows == computed > 0 for rows, computed in updated(warehouse).values())  # none was saved before
    for part in (0, 1):
        FactLoader(warehouse).load(messages.where(F.col("msg_offset") % 40 == part), f"part-{part}")
        account = updated(warehouse)
        assert all(0 < computed <= rows for rows, computed in account.values())
        assert account["customer_ltv"][1] < account["customer_ltv"][0]
        now = content(warehouse)
        refresh.refresh_marts(warehouse)
        assert now == content(warehouse)
        # The second part meets sales lines that are stored by month.
        cycle.rewrite_sales_by_month(warehouse)
        assert [computed for _, computed in updated(warehouse).values()] == [0, 0, 0]
        assert now == content(warehouse)


def test_stale_rows_are_repaired(spark, data_root, workdir):
    warehouse = Warehouse(spark, f"{data_root}/sf0.001", target=os.path.join(workdir, "warehouse"))
    refresh.refresh_marts(warehouse)
    right = content(warehouse)
    # Damage made up for this test: a lost customer, a product and a day with wrong revenue.
    warehouse.replace("customer_ltv", warehouse.read("customer_ltv").where("user_id IS NULL OR user_id <> 42"))
    for mart, key in (("product_performance", "product_id"), ("daily_sales", "full_date")):
        saved = warehouse.read(mart)
        hit = F.col(key).eqNullSafe(F.lit(saved.agg(F.max(key)).first()[0]))
        warehouse.replace(mart, saved.withColumn("total_revenue", F.when(hit, 0).otherwise(F.col("total_revenue")).cast("decimal(22,2)")))
    account = updated(warehouse, stale=refresh.stale_mart_rows(warehouse))
    assert [computed for _, computed in account.values()] == [1, 1, 1]
    assert content(warehouse) == right
