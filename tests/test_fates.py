"""What loads did with every message, against a row-at-a-time version."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import dimensions, fates
from ordermart.schemas import DIM_DATE
from tests import brute_force as bf

SETS = ["sf0.01", "odd"]
CENTS = 22


@pytest.fixture(scope="module")
def expected(data_root):
    return {s: bf.load(f"{data_root}/{s}") for s in SETS}


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("size", [1, 10, 1_000])
def test_load_audit_by_batch(spark, data_root, expected, tables, size):
    messages, _, inferred, totals = expected[tables]
    want, waiting = defaultdict(Counter), set(inferred)
    for m in messages:
        batch = want[m["place"] // size + 1]
        batch["received"] += 1
        batch[m["fate"] if m["fate"] in ("inserted", "duplicate") else "rejected"] += 1
        user = m["parsed"] and m["parsed"]["user_id"]
        if user in waiting:
            waiting.remove(user)
            batch["users_inferred"] += 1
    names = ["received", "inserted", "duplicate", "rejected", "users_inferred"]
    got = {r.batch_no: r for r in jobs.load_audit_by_batch(spark, f"{data_root}/{tables}", size).collect()}
    assert {b: [r[n] for n in names] for b, r in got.items()} == {b: [c[n] for n in names] for b, c in want.items()}
    assert {n: sum(r[n] for r in got.values()) for n in names} == totals


def test_a_batch_holds_messages(spark, sf001):
    with pytest.raises(ValueError):
        jobs.load_audit_by_batch(spark, sf001, 0)


@pytest.mark.parametrize("tables", SETS)
def test_explain_revenue_gap(spark, data_root, expected, tables):
    seen, want = set(), defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for m in expected[tables][0]:  # in arrival order
        p, stream = m["parsed"], "incomplete"
        if p and None not in p.values():
            stream = "repeat" if p["order_id"] in seen else "counted"
            seen.add(p["order_id"])
        row = want[stream, m["fate"]]
        row[0] += 1
        if stream == "counted":
            row[1] += bf.cents(p["price"] * float(p["quantity"]), CENTS)
        if m["fate"] == "inserted":
            row[2] += m["revenue"]
    got = {(r.stream_fate, r.load_fate): [r.messages, r.stream_revenue, r.warehouse_revenue]
           for r in jobs.explain_revenue_gap(spark, f"{data_root}/{tables}").collect()}
    assert got == dict(want)


@pytest.mark.parametrize("tables", SETS)
def test_replay_quarantined_orders(spark, data_root, expected, tables):
    folder = f"{data_root}/{tables}"
    messages = expected[tables][0]
    products = {r.product_id for r in jobs.upsert_dim_product(spark, folder).collect()}
    stored = {(r["order_id"], r["product_id"]) for r in bf.rows(folder, "fact_sales")}
    stored |= {(m["parsed"]["order_id"], m["parsed"]["product_id"]) for m in messages if m["fate"] == "inserted"}
    want = {}
    for m in messages:
        if m["reason"] is None:
            continue
        p, reason = m["parsed"], m["reason"]
        if reason in ("unknown_product", "no_date"):
            reason = None
            if p["product_id"] is not None and p["product_id"] not in products:
                reason = "unknown_product"
            elif p["event_time"] is None or not jobs.CALENDAR_START <= p["event_time"].date() <= jobs.CALENDAR_END:
                reason = "no_date"
        outcome, pair = "rejected", p and (p["order_id"], p["product_id"])
        if reason is None:
            outcome = "duplicate" if pair in stored and pair[1] is not None else "loaded"
            stored.add(pair)
        want[m["msg_partition"], m["msg_offset"]] = (m["reason"], outcome, reason)
    rows = jobs.replay_quarantined_orders(spark, folder).collect()
    assert {(r.msg_partition, r.msg_offset): (r.first_reason, r.outcome, r.new_reason) for r in rows} == want
    assert {outcome for _, outcome, _ in want.values()} == {"loaded", "duplicate", "rejected"}


def test_amounts_too_large_for_a_column(spark):
    # Messages made up for the test: prices of 1e17 fit the stream's columns only, 1e21 fits none.
    lines = [(1, 1e17, "a"), (1, 5.0, "a"), (2, 2.5, "a"), (3, 1e21, "b"), (3, 1.0, "b"), (4, 1.0, "b")]
    payloads = [(0, i, f'{{"order_id": {o}, "user_id": 1, "product_id": {i}, "product_title": "t", "category": "{c}", '
                 f'"price": {p}, "quantity": 1, "timestamp": 1789711516}}') for i, (o, p, c) in enumerate(lines)]
    messages = (spark.createDataFrame(payloads, "msg_partition int, msg_offset long, payload string")
                .withColumn("msg_time", F.timestamp_seconds(F.lit(1_789_711_520))))
    products = spark.range(len(lines)).select(F.col("id").alias("product_id"))
    calendar = dimensions.populate_dim_date(spark, spark.createDataFrame([], DIM_DATE), jobs.CALENDAR_START, jobs.CALENDAR_END)
    classified = fates.classified_once(messages, products, calendar)
    fact = spark.createDataFrame([], "sale_id long, order_id long, product_id long")
    got = {(r.stream_fate, r.load_fate): (r.messages, r.stream_revenue, r.warehouse_revenue)
           for r in fates.revenue_gap(classified, fact).collect()}
    assert got == {("counted", "bad_value"): (2, None, 0), ("repeat", "inserted"): (2, 0, 6), ("counted", "inserted"): (2, Decimal("3.5"), Decimal("3.5"))}
