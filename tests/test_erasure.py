"""Erasure of customers: nothing about them remains, and sales totals stay."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import cycle, erasure, refresh
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming import loader
from tests import brute_force as bf


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "user_id long")


def names(payload, user):
    try:
        parsed = json.loads(payload)
    except (TypeError, ValueError):
        parsed = None
    return (isinstance(parsed, dict) and type(parsed.get("user_id")) is int and parsed["user_id"] == user) or bool(
        payload and re.search(rf'"user_id"\s*:\s*"?{user}(?![0-9])', payload))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_account_of_an_erasure(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.table_name: tuple(r)[1:] for r in jobs.erase_customers(spark, folder).collect()}
    payloads = [r["payload"] for r in bf.rows(folder, "order_messages")]
    docs = [r["id"] for r in bf.rows(folder, "user_docs")]
    sales = [r["user_id"] for r in bf.rows(folder, "fact_sales")] + [r.user_id for r in jobs.load_order_facts(spark, folder).collect()]
    users = [r["user_id"] for r in bf.rows(folder, "dim_user")] + [r.user_id for r in jobs.infer_missing_users(spark, folder).collect()]
    named = sum(names(p, 42) for p in payloads)
    assert named > 0
    assert got == {
        "order_messages": (len(payloads), named, len(payloads) - named),
        "user_docs": (len(docs), docs.count(42), len(docs) - docs.count(42)),
        "dim_user": (len(users), users.count(42), len(users) - users.count(42)),
        "fact_sales": (len(sales), sales.count(42), len(sales)),
    }


def test_every_way_to_name_a_customer(spark):
    # Messages made up for the test.
    payloads = ['{"user_id": 42}', '{"user_id" : "42"}', '{"user_id":\n42, "cut', '{"user\\u005fid": 42}', '{"user_id": 42.0}',
                '{"user_id": 7, "user_id": 42}', '{"user_id": 42, "user_id": 7}', '{"user_id": 8, "x": {"user_id": 9}}',
                '{"user_id": 420}', '{"user_id": 142}', '{"user_id": " 42"}', '{"user": 42}', '{"user_id": -42}', "", "42", None,
                '{"user_id": 1, "x": {"user_id": 2}}', '{"user_id": 1, "x": {"user_id": 2}}']
    messages = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "msg_partition int, msg_offset long, payload string")
    messages = messages.withColumn("msg_time", F.current_timestamp())
    for erased in ([42], [9, 42], [], [2, 5], [-42]):
        kept = [r.msg_offset for r in erasure.messages_without(messages, ids(spark, *erased)).orderBy("msg_offset").collect()]
        assert kept == [i for i, p in enumerate(payloads) if not any(names(p, user) for user in erased)]


def test_no_trace_remains(spark, data_root, workdir):
    folder = f"{data_root}/odd"
    warehouse = Warehouse(spark, folder, target=os.path.join(workdir, "warehouse"))
    loader.FactLoader(warehouse).load(warehouse.read("order_messages"), "topic")
    cycle.rewrite_sales_by_month(warehouse)
    refresh.refresh_marts(warehouse)
    total = warehouse.read("fact_sales").agg(F.sum("revenue"), F.count("*")).first()
    customers = [42, *[r.user_id for r in warehouse.read("dim_user").where("user_id <> 42").orderBy("user_id").limit(3).collect()]]
    assert sum(r.rows_erased for r in erasure.erase_customers(warehouse, ids(spark, *customers, None, 42)).collect()) > 0

    assert warehouse.read("fact_sales").agg(F.sum("revenue"), F.count("*")).first() == total
    assert "sale_month" in warehouse.stored("fact_sales").columns
    for table, column in (*erasure.PROFILES.items(), ("fact_sales", "user_id"), ("customer_ltv", "user_id")):
        assert warehouse.read(table).where(F.col(column).isin(customers)).count() == 0
    for payloads in (warehouse.read("order_messages"), loader.quarantine(warehouse)):
        assert not [r for r in payloads.select("payload").collect() if any(names(r.payload, user) for user in customers)]
    assert refresh.stale_mart_rows(warehouse).count() == 0

    # What is listed for removal is all that the tables no longer need.
    old = erasure.files_to_remove(warehouse)
    tables = (*erasure.MESSAGES, *erasure.PROFILES, "fact_sales", *erasure.MARTS)
    assert all(f"{folder}/{t}.parquet" in " ".join(old) for t in ("order_messages", "user_docs", "dim_user", "fact_sales"))
    read = {path for t in tables for path in warehouse.read(t).inputFiles()}
    assert read and not [path for path in read if any(path.startswith(gone.replace("file:/", "file:///", 1)) for gone in old)]
    # Erasing again erases nothing, and the load is still known.
    assert sum(r.rows_erased for r in erasure.erase_customers(warehouse, ids(spark, *customers)).collect()) == 0
    loader.FactLoader(warehouse).load(spark.read.parquet(f"{folder}/order_messages.parquet"), "topic")
    assert warehouse.read("fact_sales").agg(F.sum("revenue"), F.count("*")).first() == total


def test_an_erasure_that_stops_can_be_repeated(spark, data_root, workdir, monkeypatch):
    warehouse = Warehouse(spark, f"{data_root}/sf0.001", target=os.path.join(workdir, "warehouse"))
    write = Warehouse.replace

    def stopped(self, name, *args, **options):
        if name == "dim_user":
            raise RuntimeError("interrupted")
        return write(self, name, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace", stopped)
        with pytest.raises(RuntimeError, match="interrupted"):
            erasure.erase_customers(warehouse, ids(spark, 42))
    left = {r.table_name: r.rows_erased for r in erasure.erase_customers(warehouse, ids(spark, 42)).collect()}
    assert left["order_messages"] == 0 < left["fact_sales"]
    assert sum(r.rows_erased for r in erasure.erase_customers(warehouse, ids(spark, 42)).collect()) == 0
