"""Topic parsing and the fact load agree with a row-at-a-time Python version."""

import datetime as dt
import json

import pytest

from ordermart import jobs
from ordermart.operators import facts
from ordermart.operators.orders import parse_order_messages
from ordermart.sources.warehouse import read_table
from tests import brute_force as bf

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def expected(data_root):
    return {s: bf.load(f"{data_root}/{s}") for s in SETS}


def _naive(t):
    return t.replace(tzinfo=None) if isinstance(t, dt.datetime) and t.tzinfo else t


@pytest.mark.parametrize("tables", SETS)
def test_parse_order_messages(spark, data_root, expected, tables):
    classified = expected[tables][0]
    got = {(r.msg_partition, r.msg_offset): r for r in jobs.parse_order_messages(spark, f"{data_root}/{tables}").collect()}
    assert len(got) == len({(r["msg_partition"], r["msg_offset"]) for r in classified})
    fields = ["order_id", "user_id", "product_id", "product_title", "category", "price", "quantity", "event_time"]
    for r in classified:
        g = got[(r["msg_partition"], r["msg_offset"])]
        p = r["parsed"]
        assert g.parse_ok == (p is not None), r["payload"]
        for f in fields:
            want = None if p is None else p[f]
            assert getattr(g, f) == want, (f, r["payload"], getattr(g, f), want)


@pytest.mark.parametrize("tables", SETS)
def test_rejected_order_events(spark, data_root, expected, tables):
    classified = expected[tables][0]
    want = sorted((r["msg_partition"], r["msg_offset"], r["payload"], r["reason"])
                  for r in classified if r["reason"])
    got = sorted(tuple(r) for r in jobs.rejected_order_events(spark, f"{data_root}/{tables}").collect())
    assert got == want


@pytest.mark.parametrize("tables", SETS)
def test_load_order_facts(spark, data_root, expected, tables):
    folder = f"{data_root}/{tables}"
    _, loaded, _, _ = expected[tables]
    df = jobs.load_order_facts(spark, folder)
    assert df.columns == ["sale_id", "order_id", "user_id", "product_id", "date_id", "quantity",
                          "unit_price", "revenue", "created_at"]
    rows = df.collect()
    def key(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    got = sorted(((r.order_id, r.user_id, r.product_id, r.date_id, r.quantity, r.unit_price, r.revenue)
                  for r in rows), key=key)
    assert got == sorted(loaded, key=key)
    stored = {r["sale_id"] for r in bf.rows(folder, "fact_sales")}
    ids = [r.sale_id for r in rows]
    assert len(set(ids)) == len(ids)
    assert not set(ids) & stored
    assert all(r.created_at is not None for r in rows)


@pytest.mark.parametrize("tables", SETS)
def test_order_load_audit(spark, data_root, expected, tables):
    counts = expected[tables][3]
    got = {r.outcome: r.rows for r in jobs.order_load_audit(spark, f"{data_root}/{tables}").collect()}
    assert got == counts
    assert got["received"] == got["inserted"] + got["duplicate"] + got["rejected"]


@pytest.mark.parametrize("tables", SETS)
def test_infer_missing_users(spark, data_root, expected, tables):
    inferred = expected[tables][2]
    rows = jobs.infer_missing_users(spark, f"{data_root}/{tables}").collect()
    assert sorted(r.user_id for r in rows) == inferred
    for r in rows:
        assert r.username == f"user{r.user_id}" and r.email == f"user{r.user_id}@example.com"
        assert (r.first_name, r.last_name, r.phone) == ("User", str(r.user_id), "000-000-0000")
        assert r.address_city is None and r.address_street is None and r.address_zipcode is None


@pytest.mark.parametrize("tables", SETS)
def test_publish_round_trip(spark, data_root, expected, tables):
    folder = f"{data_root}/{tables}"
    classified = expected[tables][0]
    complete = {(r["msg_partition"], r["msg_offset"]): r["parsed"] for r in classified
                if r["parsed"] is not None and all(v is not None for v in r["parsed"].values())}
    published = jobs.publish_order_events(spark, folder)
    rows = published.collect()
    assert sorted((r.msg_partition, r.msg_offset) for r in rows) == sorted(complete)
    for r in rows:
        obj = json.loads(r.value)
        assert sorted(obj) == sorted(["order_id", "user_id", "product_id", "product_title", "category",
                                      "price", "quantity", "timestamp"])
        assert bf.parse(r.value) == complete[(r.msg_partition, r.msg_offset)]
    # Parsing the published values with the library gives the same fields again.
    reparsed = parse_order_messages(published.selectExpr(
        "msg_partition", "msg_offset", "timestamp'2026-01-01 00:00:00' AS msg_time", "value AS payload"))
    assert reparsed.where("NOT parse_ok").count() == 0


@pytest.mark.parametrize("tables", SETS)
def test_top_customers_after_load(spark, data_root, tables):
    rows = jobs.top_customers_after_load(spark, f"{data_root}/{tables}").collect()
    assert len(rows) == 10
    values = [r.lifetime_value for r in rows]
    assert values == sorted(values, reverse=True)


def test_event_times_outside_timestamp_range_are_null(spark):
    # Payloads made up for the test: far-future, far-past and ordinary timestamps.
    rows = [(0, i, None, p) for i, p in enumerate([
        '{"order_id": 1, "timestamp": 1e12}',
        '{"order_id": 2, "timestamp": -99999999999}',
        '{"order_id": 3, "timestamp": 1789711516.7588199}',
        '{"order_id": 4, "timestamp": "1789711516"}',
    ])]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp, payload string")
    got = {r.order_id: r.event_time for r in parse_order_messages(df).collect()}
    assert got[1] is None and got[2] is None and got[4] is None
    assert got[3] == dt.datetime(2026, 9, 18, 6, 5, 16, 758819)


def test_a_load_keeps_payloads_of_rejected_messages_only(spark, odd):
    messages, product, date = (read_table(spark, odd, name) for name in ("order_messages", "dim_product", "dim_date"))
    classified = facts.classify_messages(messages, product, date)
    kept = facts.load_columns(classified)
    assert kept.count() == messages.count()
    assert kept.where("reason IS NULL AND payload IS NOT NULL").count() == 0
    assert sorted(map(repr, facts.quarantined(kept).collect())) == sorted(map(repr, facts.quarantined(classified).collect()))
