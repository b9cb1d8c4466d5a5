"""Document readers, text publishing, warehouse catalog setup and the live revenue sink."""

import datetime as dt
import json
import os

from ordermart import jobs
from ordermart.operators import dimensions
from ordermart.operators.orders import parse_order_messages
from ordermart.sources.documents import read_products, read_users
from ordermart.sources.warehouse import Warehouse

# Documents below are made up for the test.
PRODUCTS = [
    {"id": 1, "title": "Trail Pack", "category": "bags", "price": 100.0, "rating": {"rate": 4.5, "count": 3}},
    {"id": 2, "title": "Desk Lamp", "category": "home", "price": 25.0},
    {"id": 3, "title": "Desk Lamp", "category": "office", "price": "fifty"},
    {"id": None, "title": "Nameless", "category": "home", "price": 1.0},
]
USERS = [
    {"id": 1, "username": "ada", "email": "ada@example.com", "phone": "555-0100",
     "name": {"firstname": "Ada", "lastname": "Lane"},
     "address": {"city": "Eastwick", "street": "Mill Road", "zipcode": "01234"}},
    {"id": 2, "username": "bo", "email": "bo@example.com"},
]


def test_read_documents_line_and_array_files(spark, workdir):
    lines = os.path.join(workdir, "products.json")
    with open(lines, "w") as f:
        f.write("\n".join(json.dumps(p) for p in PRODUCTS))
    array = os.path.join(workdir, "users.json")
    with open(array, "w") as f:
        json.dump(USERS, f, indent=2)
    stamp = dt.datetime(2026, 1, 1)
    products = read_products(spark, lines, fetched_at=stamp)
    rows = {r.id: r for r in products.collect()}
    assert rows[1].rating["count"] == 3 and rows[2].rating is None
    assert rows[3].price is None  # a price written as text is not a number
    assert all(r.fetched_at == stamp for r in rows.values())
    reasons = {r.title: r.reason for r in dimensions.quarantine_product_feed(products).collect()}
    assert reasons == {"Desk Lamp": "missing_field", "Nameless": "missing_id"}

    users = dimensions.flatten_user_docs(read_users(spark, array, multi_line=True, fetched_at=stamp))
    flat = {r.user_id: r for r in users.collect()}
    assert flat[1].first_name == "Ada" and flat[1].address_zipcode == "01234"
    assert flat[2].first_name is None and flat[2].address_city is None


def test_create_tables_and_register_views(spark, data_root, workdir):
    db = "io_test_" + os.path.basename(workdir).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    empty = Warehouse(spark, os.path.join(workdir, "none"), target=os.path.join(workdir, "wh"), database=db)
    empty.create_tables()
    assert empty.read("fact_sales").count() == 0
    assert empty.read("dim_date").columns[:2] == ["date_id", "full_date"]

    wh = Warehouse(spark, f"{data_root}/sf0.001")
    names = wh.register_views()
    assert names == ["stg_sales", "vw_sales_by_category", "vw_sales_by_date", "vw_top_products"]
    assert spark.sql("SELECT count(*) FROM vw_top_products").first()[0] <= 100
    assert spark.table("stg_sales").count() == jobs.stg_sales(spark, f"{data_root}/sf0.001").count()
