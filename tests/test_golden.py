"""A small hand-made warehouse whose every output is known exactly.

The products, users and events below are made up for the test.
"""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators import dimensions, facts
from ordermart.plans import marts, reports
from ordermart.schemas import DIM_CATEGORY, DIM_DATE, DIM_PRODUCT, DIM_USER, FACT_SALES

PRODUCTS = [(1, "Trail Pack", "bags", 100.0), (2, "Desk Lamp", "home", 25.0),
            (3, "Desk Lamp", "office", 50.0), (4, "Floor Mat", "home", 10.0)]
EVENTS = [
    '{"order_id":10001,"user_id":1,"product_id":1,"product_title":"Trail Pack","category":"bags","price":100.0,"quantity":1,"timestamp":1704150000.0}',
    '{"order_id":10001,"user_id":1,"product_id":2,"product_title":"Desk Lamp","category":"home","price":25.0,"quantity":2,"timestamp":1704150030.0}',
    '{"order_id":10001,"user_id":1,"product_id":1,"product_title":"Trail Pack","category":"bags","price":100.0,"quantity":5,"timestamp":1704150600.0}',
    '{"order_id":10002,"user_id":1,"product_id":2,"product_title":"Desk Lamp","category":"home","price":25.0,"quantity":2,"timestamp":1704157200.0,"revenue":999.0}',
    '{"order_id":10003,"user_id":11,"product_id":3,"product_title":"Desk Lamp","category":"office","price":50.0,"quantity":1,"timestamp":1704159000.0}',
    '{"order_id":10004,"user_id":12,"product_id":1,"product_title":"Trail Pack","category":"bags","price":100.0,"quantity":1,"timestamp":1706745600.0}',
    '{"order_id":10005,"user_id":2,"product_id":99,"product_title":"Unlisted","category":"misc","price":5.0,"quantity":1,"timestamp":1704276000.0}',
    '{"order_id":10006,"user_id":2,"product_id":3,"product_title":"Desk Lamp","category":"office","price":null,"quantity":1,"timestamp":1704276300.0}',
    '{"order_id":10006,"user_id":2,"product_id":3,"product_title":"Desk Lamp","category":"office","price":30.0,"quantity":1,"timestamp":1704276600.0}',
    '{not json',
]


@pytest.fixture(scope="module")
def warehouse(spark):
    t0 = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame(
        [(i, t, p, None, c, None, None, t0) for i, t, c, p in PRODUCTS],
        "id long, title string, price double, description string, category string, image string, "
        "rating struct<rate:double,count:long>, fetched_at timestamp")
    docs = spark.createDataFrame([
        (1, "ada@example.com", "ada", "555-0100", ("Ada", "Lane"), ("Eastwick", "Mill Road", None, "01234", None), t0),
        (2, "bo@example.com", "bo", None, None, None, t0)],
        "id long, email string, username string, phone string, name struct<firstname:string,lastname:string>, "
        "address struct<city:string,street:string,number:long,zipcode:string,geolocation:struct<lat:string,long:string>>, "
        "fetched_at timestamp")
    now = F.lit(t0).cast("timestamp")
    dim_date = dimensions.populate_dim_date(spark, spark.createDataFrame([], DIM_DATE),
                                            dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    dim_product = dimensions.upsert_dim_product(spark.createDataFrame([], DIM_PRODUCT), feed, now)
    dim_user = dimensions.upsert_dim_user(spark.createDataFrame([], DIM_USER), docs, now)
    dim_category = dimensions.add_new_categories(spark.createDataFrame([], DIM_CATEGORY), dim_product, now)
    messages = spark.createDataFrame(
        [(0, i, t0 + dt.timedelta(seconds=i), p) for i, p in enumerate(EVENTS)],
        "msg_partition int, msg_offset long, msg_time timestamp, payload string")
    fact = spark.createDataFrame([], FACT_SALES)
    load = facts.load_facts(messages, fact, dim_product, dim_date, now)
    users = facts.infer_missing_users(messages, dim_user)
    # Stamp each loaded line with its event time as load time, so marts see real spread.
    event_times = (facts.classify_messages(messages, dim_product, dim_date).where("reason IS NULL")
                   .groupBy("order_id", "product_id", "quantity")
                   .agg(F.min("event_time").alias("created_at")))
    loaded = (load.facts.drop("created_at")
              .join(event_times, ["order_id", "product_id", "quantity"], "inner")
              .select(*[f.name for f in FACT_SALES.fields]))
    return {"messages": messages, "load": load, "users": users, "fact": loaded, "dim_date": dim_date,
            "dim_product": dim_product, "dim_user": dim_user, "dim_category": dim_category}


def test_load_outcomes(warehouse):
    load = warehouse["load"]
    audit = {r.outcome: r.rows for r in load.audit(warehouse["users"]).collect()}
    assert audit == {"received": 10, "inserted": 5, "duplicate": 1, "rejected": 4, "users_inferred": 2}
    reasons = {r.msg_offset: r.reason for r in load.rejects().collect()}
    assert reasons == {5: "no_date", 6: "unknown_product", 7: "missing_field", 9: "malformed"}
    assert sorted(r.user_id for r in warehouse["users"].collect()) == [11, 12]
    wire = {r.order_id: r.revenue for r in load.facts.collect() if r.order_id == 10002}
    assert wire == {10002: Decimal("50.00")}  # the wire revenue field is ignored


def test_totals(warehouse):
    fact = warehouse["fact"]
    assert reports.total_revenue(fact).first()[0] == Decimal("280.00")
    assert reports.total_orders(fact).first()[0] == 4
    assert reports.avg_order_value(fact).first()[0] == Decimal("56.00")


def test_daily_sales(warehouse):
    got = {r.full_date: (r.total_orders, r.unique_customers, r.total_items_sold, r.total_revenue)
           for r in marts.daily_sales(warehouse["fact"], warehouse["dim_date"]).collect()}
    assert got == {dt.date(2024, 1, 1): (1, 1, 3, Decimal("150.00")),
                   dt.date(2024, 1, 2): (2, 2, 3, Decimal("100.00")),
                   dt.date(2024, 1, 3): (1, 1, 1, Decimal("30.00"))}


def test_customer_ltv(warehouse):
    got = {r.user_id: (r.lifetime_orders, r.lifetime_value, r.total_items_purchased,
                       r.customer_tenure_days, r.customer_segment)
           for r in marts.customer_ltv(warehouse["fact"], warehouse["dim_user"]).collect()}
    assert got == {1: (2, Decimal("200.00"), 5, 0, "Casual"), 11: (1, Decimal("50.00"), 1, 0, "Casual"),
                   2: (1, Decimal("30.00"), 1, 0, "Casual")}


def test_product_performance_ties(warehouse):
    got = {r.product_id: (r.total_revenue, r.avg_sale_price, r.revenue_rank, r.category_rank, r.pct_of_total_revenue)
           for r in marts.product_performance(warehouse["fact"], warehouse["dim_product"]).collect()}
    assert got == {1: (Decimal("100.00"), 100.0, 1, 1, Decimal("35.71")),
                   2: (Decimal("100.00"), 25.0, 1, 1, Decimal("35.71")),
                   3: (Decimal("80.00"), 40.0, 3, 1, Decimal("28.57"))}


def test_titles_merge(warehouse):
    got = [(r.product_title, r.total_revenue)
           for r in reports.top_products_by_title(warehouse["fact"], warehouse["dim_product"]).collect()]
    assert got == [("Desk Lamp", Decimal("180.00")), ("Trail Pack", Decimal("100.00"))]


def test_segments_thresholds(spark):
    df = spark.createDataFrame([(9,), (10,), (19,), (20,)], "n long")
    assert [r[0] for r in df.select(marts.segment(F.col("n"))).collect()] == ["Casual", "Regular", "Regular", "VIP"]


def test_upsert_keeps_placeholder_and_restates_category(spark, warehouse):
    t1 = dt.datetime(2024, 2, 1)
    now = F.lit(t1).cast("timestamp")
    users = warehouse["dim_user"].unionByName(facts.with_timestamps(warehouse["users"], now))
    docs = spark.createDataFrame([(11, "real@example.com", "real11", "555-9999", ("Real", "Person"), None, t1)],
                                 "id long, email string, username string, phone string, "
                                 "name struct<firstname:string,lastname:string>, address struct<city:string,"
                                 "street:string,number:long,zipcode:string,geolocation:struct<lat:string,long:string>>, "
                                 "fetched_at timestamp")
    after = {r.user_id: r for r in dimensions.upsert_dim_user(users, docs, now).collect()}
    assert (after[11].username, after[11].email) == ("real11", "real@example.com")
    assert (after[11].first_name, after[11].phone) == ("User", "000-000-0000")

    feed = spark.createDataFrame([(2, "Desk Lamp", 25.0, None, "lighting", None, None, t1)],
                                 "id long, title string, price double, description string, category string, "
                                 "image string, rating struct<rate:double,count:long>, fetched_at timestamp")
    products = dimensions.upsert_dim_product(warehouse["dim_product"], feed, now)
    cats = {r.category_name for r in dimensions.add_new_categories(warehouse["dim_category"], products, now).collect()}
    assert {"home", "lighting"} <= cats
    by_cat = {r.category: r.category_revenue for r in
              reports.category_performance(marts.product_performance(warehouse["fact"], products)).collect()}
    assert by_cat["lighting"] == Decimal("100.00")


def test_empty_fact_table(spark):
    empty = spark.createDataFrame([], FACT_SALES)
    assert reports.total_revenue(empty).first()[0] is None
    assert reports.total_orders(empty).first()[0] == 0
    assert reports.avg_order_value(empty).first()[0] is None
