"""Whole runs: repeated after a failure at any stage, with loads going on meanwhile."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import facts
from ordermart.plans import cycle, refresh
from ordermart.sources import pairs
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming import loader

STAMPS = ("created_at", "updated_at", "first_order_date", "last_order_date", "customer_tenure_days")


def content(warehouse, name):
    table = warehouse.read(name)
    return sorted(table.select(*[F.col(c).cast("string") for c in table.columns if c not in STAMPS]).collect(),
                  key=lambda row: [(v is None, v or "") for v in row])


def test_rows_appended_during_a_rewrite_survive(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    warehouse = Warehouse(spark, folder, target=os.path.join(workdir, "warehouse"))
    messages = spark.read.parquet(f"{folder}/order_messages.parquet")
    early = messages.where("msg_offset % 2 = 0")
    loader.FactLoader(warehouse).load(early, "early")
    known, sales = warehouse.loads("dim_user"), warehouse.loads("fact_sales")
    users, lines = warehouse.read("dim_user", known), warehouse.read("fact_sales", sales)
    loader.FactLoader(warehouse).load(messages, "late")
    before = {t: content(warehouse, t) for t in ("dim_user", "fact_sales")}
    warehouse.replace("dim_user", users, merged=known)
    warehouse.replace("fact_sales", lines, merged=sales)
    assert {t: content(warehouse, t) for t in before} == before
    # A user who comes in by both ways counts once, as the version has it.
    warehouse.replace("dim_user", warehouse.read("dim_user").withColumn("phone", F.lit("new")), merged=known)
    assert warehouse.read("dim_user").count() == len(before["dim_user"]) and warehouse.read("dim_user").where("phone <> 'new'").count() == 0
    # Both loads are still known, so repeating them adds nothing.
    cycle.rewrite_sales_by_month(warehouse)
    for load_id, batch in (("early", early), ("late", messages)):
        loader.FactLoader(warehouse).load(batch, load_id)
    assert content(warehouse, "fact_sales") == before["fact_sales"]
    again = loader.FactLoader(warehouse).load(messages.where("payload LIKE '%product_id%'"), "again").where("outcome = 'inserted'").first()["rows"]
    assert again == warehouse.read_loads("fact_sales", ["again"]).where("product_id IS NULL").count()


def test_sales_by_month(spark, data_root, workdir):
    folder = f"{data_root}/odd"
    warehouse = Warehouse(spark, folder, target=os.path.join(workdir, "warehouse"))
    fact, date = warehouse.read("fact_sales"), warehouse.read("dim_date")
    before = content(warehouse, "fact_sales")
    months = {tuple(r) for r in cycle.rewrite_sales_by_month(warehouse).collect()}
    assert months == {tuple(r) for r in fact.join(date, "date_id", "left").groupBy("year", "month").agg(
        F.count("*"), F.sum("revenue").cast("decimal(22,2)")).collect()}
    assert content(warehouse, "fact_sales") == before
    assert {tuple(r) for r in cycle.rewrite_sales_by_month(warehouse).collect()} == months
    # A report on a date range opens the files of its months only.
    start, end = dt.date(2026, 2, 10), dt.date(2026, 3, 5)
    report = warehouse.sales_between(start, end)
    assert report.count() == fact.join(date.where(F.col("full_date").between(start, end)), "date_id").count()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan and "202602" in plan


def test_a_small_batch_reads_few_stored_pairs(spark, workdir, monkeypatch):
    # A history of 200,000 lines, made up for the test.
    monkeypatch.setattr(pairs, "BUCKET_ROWS", 1 << 10)
    history = spark.range(200_000).selectExpr(
        "id AS sale_id", "id AS order_id", "1L AS user_id", "id % 7 AS product_id", "1L AS date_id", "1 AS quantity",
        "CAST(1 AS DECIMAL(10,2)) AS unit_price", "CAST(1 AS DECIMAL(12,2)) AS revenue", "current_timestamp() AS created_at")
    history.write.parquet(f"{workdir}/fact_sales.parquet")
    warehouse = Warehouse(spark, workdir)
    batch = spark.range(0, 200_000, 20_000).selectExpr("id + 3 AS order_id", "(id + 3 + id % 3) % 7 AS product_id")
    assert sorted(map(tuple, pairs.stored_among(warehouse, batch).collect())) == sorted(
        map(tuple, batch.where("order_id % 7 = product_id").collect()))
    read = pairs.possible_matches(warehouse, batch).select("_metadata.file_path").distinct().count()
    assert 0 < read <= 10 and warehouse.read("sales_pairs").select("bucket").distinct().count() == 4_096


def test_quarantine_replay(spark, data_root, workdir):
    folder = f"{data_root}/odd"
    warehouse = Warehouse(spark, folder, target=os.path.join(workdir, "warehouse"))
    loader.FactLoader(warehouse).load(spark.read.parquet(f"{folder}/order_messages.parquet"), "first")
    refused = loader.quarantine(warehouse).count()
    warehouse.replace("dim_product", jobs.upsert_dim_product(spark, folder))
    warehouse.replace("dim_date", jobs.populate_dim_date(spark, folder))
    expected = {r.outcome: r["count"] for r in jobs.replay_quarantined_orders(spark, folder).groupBy("outcome").count().collect()}
    settled = loader.replay_quarantine(warehouse, "replay").count()
    assert settled == expected["loaded"] + expected["duplicate"]
    assert warehouse.read_loads("fact_sales", ["replay"]).count() == expected["loaded"]
    assert loader.quarantine(warehouse).count() == refused - settled == expected["rejected"]
    assert loader.replay_quarantine(warehouse, "second").count() == 0
    assert warehouse.read_loads("fact_sales", ["second"]).count() == 0


def test_damaged_mart_rows_are_found(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    warehouse = Warehouse(spark, folder, target=os.path.join(workdir, "warehouse"))
    refresh.refresh_marts(warehouse)
    ltv = warehouse.read("customer_ltv")
    damaged = ltv.where("user_id IS NULL OR user_id <> 42").withColumn("lifetime_orders", F.when(F.col("user_id").isNull(), 0).otherwise(F.col("lifetime_orders")))
    warehouse.replace("customer_ltv", damaged)
    found = {(r.mart, r.row_key, r.saved_orders is None) for r in refresh.stale_mart_rows(warehouse).collect()}
    assert found == {("customer_ltv", "42", True)} | {("customer_ltv", None, False) for _ in range(ltv.where("user_id IS NULL").count())}
