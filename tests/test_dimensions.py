"""Dimension loads: reference SQL where the output is fixed, rules where it holds a load time."""

import datetime as dt

import pytest

from ordermart import jobs
from ordermart.operators import dimensions
from ordermart.plans.sql import reference_sql
from tests import brute_force as bf
from tests.oracle import compare_with_sql

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", ["populate_dim_date", "project_product_feed", "flatten_user_docs",
                                  "quarantine_product_feed", "quarantine_user_docs", "fact_orphan_keys"])
@pytest.mark.parametrize("tables", SETS)
def test_matches_reference_sql(spark, data_root, name, tables):
    folder = f"{data_root}/{tables}"
    compare_with_sql(getattr(jobs, name)(spark, folder), reference_sql(name), folder)


def test_calendar_attributes(spark):
    empty = spark.createDataFrame([], "date_id long, full_date date, year int, quarter int, month int, "
                                      "month_name string, week int, day int, day_of_week int, day_name string, "
                                      "is_weekend boolean, is_holiday boolean")
    cal = dimensions.populate_dim_date(spark, empty, dt.date(2024, 1, 1), dt.date(2026, 12, 31))
    rows = {r.full_date: r for r in cal.collect()}
    assert len(rows) == 1096
    assert rows[dt.date(2024, 1, 1)].day_of_week == 0 and rows[dt.date(2024, 1, 1)].date_id == 1
    assert rows[dt.date(2024, 12, 30)].year == 2024 and rows[dt.date(2024, 12, 30)].week == 1
    assert rows[dt.date(2024, 1, 6)].is_weekend and rows[dt.date(2024, 1, 6)].day_name == "Saturday"
    assert rows[dt.date(2024, 2, 1)].month_name == "February"
    reversed_range = dimensions.populate_dim_date(spark, empty, dt.date(2024, 2, 1), dt.date(2024, 1, 1))
    assert reversed_range.count() == 0


def _latest_valid_products(folder):
    best = {}
    for r in bf.rows(folder, "product_feed"):
        if None in (r["id"], r["title"], r["category"], r["price"]):
            continue
        if len(r["title"]) > 255 or len(r["category"]) > 100 or bf.cents(r["price"], 10) is None:
            continue
        key = (r["fetched_at"], r["title"].encode(), r["category"].encode(), r["price"])
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("tables", SETS)
def test_upsert_dim_product(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    stored = {r["product_id"]: r for r in bf.rows(folder, "dim_product")}
    latest = _latest_valid_products(folder)
    got = {r.product_id: r for r in jobs.upsert_dim_product(spark, folder).collect()}
    assert set(got) == set(stored) | set(latest)
    for pid, g in got.items():
        if pid in latest:
            w = latest[pid]
            assert (g.product_title, g.category, g.price) == (w["title"], w["category"], bf.cents(w["price"], 10))
        else:
            s = stored[pid]
            assert (g.product_title, g.category, g.price) == (s["product_title"], s["category"], s["price"])
        if pid in stored:
            want = stored[pid]["created_at"]
            assert g.created_at == (want.replace(tzinfo=None) if want else None)


USER_LIMITS = {"username": 100, "email": 255, "first_name": 100, "last_name": 100, "phone": 50,
               "address_city": 100, "address_street": 255, "address_zipcode": 20}


def _flat(r):
    name, addr = r["name"] or {}, r["address"] or {}
    return {"user_id": r["id"], "username": r["username"], "email": r["email"],
            "first_name": name.get("firstname"), "last_name": name.get("lastname"), "phone": r["phone"],
            "address_city": addr.get("city"), "address_street": addr.get("street"),
            "address_zipcode": addr.get("zipcode"), "fetched_at": r["fetched_at"]}


@pytest.mark.parametrize("tables", SETS)
def test_upsert_dim_user(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    stored = {r["user_id"]: r for r in bf.rows(folder, "dim_user")}
    docs = {}
    for r in map(_flat, bf.rows(folder, "user_docs")):
        if r["user_id"] is None or any(r[c] is not None and len(r[c]) > n for c, n in USER_LIMITS.items()):
            continue
        docs.setdefault(r["user_id"], []).append(r)

    def order(d):
        return (d["fetched_at"], d["email"] is None, d["email"] or "", d["username"] is None,
                d["username"] or "")

    got = {r.user_id: r for r in jobs.upsert_dim_user(spark, folder).collect()}
    assert set(got) == set(stored) | set(docs)
    for uid, g in got.items():
        if uid in docs:
            last = max(docs[uid], key=order)
            assert (g.username, g.email) == (last["username"], last["email"])
        if uid in stored:
            s = stored[uid]
            for c in ["first_name", "last_name", "phone", "address_city", "address_street", "address_zipcode"]:
                assert getattr(g, c) == s[c]
            if uid not in docs:
                assert (g.username, g.email) == (s["username"], s["email"])
        else:
            first = min(docs[uid], key=order)
            assert g.phone == first["phone"] and g.first_name == first["first_name"]


@pytest.mark.parametrize("tables", SETS)
def test_add_new_categories(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    stored = {r["category_name"]: r for r in bf.rows(folder, "dim_category")}
    names = {r["category"] for r in bf.rows(folder, "dim_product")}
    rows = jobs.add_new_categories(spark, folder).collect()
    got = {r.category_name: r for r in rows}
    assert len(got) == len(rows)
    assert set(got) == set(stored) | names
    top = max(r["category_id"] for r in stored.values())
    for name, r in got.items():
        if name in stored:
            assert r.category_id == stored[name]["category_id"]
        else:
            assert r.category_id > top
    assert len({r.category_id for r in rows}) == len(rows)


@pytest.mark.parametrize("tables", SETS)
def test_bootstrap_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.dimension: r.rows for r in jobs.bootstrap_dimensions(spark, folder).collect()}
    assert got["dim_date"] == jobs.populate_dim_date(spark, folder).count()
    assert got["dim_product"] == jobs.upsert_dim_product(spark, folder).count()
    assert got["dim_user"] == jobs.upsert_dim_user(spark, folder).count()
    assert got["dim_category"] >= len({r["category_name"] for r in bf.rows(folder, "dim_category")})
