"""Linked accounts, the sales cube and the forecast, against plain Python and laws."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest

from ordermart import jobs
from ordermart.plans.accounts import reachable_minimum
from tests import brute_force as bf

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", SETS)
def test_linked_accounts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = [(r["user_id"], r["email"], r["phone"]) for r in bf.rows(folder, "dim_user")]
    rows += [(r["id"], r["email"], r["phone"]) for r in bf.rows(folder, "user_docs") if r["id"] is not None]
    person, holders = {user: user for user, _, _ in rows}, defaultdict(set)
    for user, email, phone in rows:
        digits = re.sub("[^0-9]", "", phone or "")
        holders["email", (email or "").strip().lower()].add(user)
        holders["phone", digits if digits.strip("0") else ""].add(user)
    for (_, value), users in holders.items():
        if value:
            groups = {person[u] for u in users}
            person = {u: min(groups) if p in groups else p for u, p in person.items()}
    orders, value, accounts = defaultdict(set), defaultdict(Decimal), defaultdict(int)
    for p in person.values():
        accounts[p] += 1
    for r in bf.rows(folder, "fact_sales"):
        if r["user_id"] in person and r["created_at"] is not None:
            orders[person[r["user_id"]]].add(r["order_id"])
            value[person[r["user_id"]]] += r["revenue"]
    want = {u: (p, accounts[p], len(orders[p]), value[p], "VIP" if len(orders[p]) >= 20 else "Regular" if len(orders[p]) >= 10 else "Casual")
            for u, p in person.items()}
    assert {r.user_id: tuple(r)[1:] for r in jobs.linked_accounts(spark, folder).collect()} == want


def test_long_chains_and_stars_are_followed(spark):
    links = [(i + 1, i) for i in range(10, 40)] + [(i, 50) for i in range(51, 70)] + [(70, 55), (70, 60), (90, 80), (90, 85), (85, 81)]
    found = dict(map(tuple, reachable_minimum(spark.createDataFrame(links, "user_id long, low long")).collect()))
    assert found == {i: 10 for i in range(11, 41)} | {i: 50 for i in range(51, 71)} | {81: 80, 85: 80, 90: 80}


@pytest.mark.parametrize("tables", SETS)
def test_sales_cube(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    months = {r["date_id"]: r["full_date"].replace(day=1) for r in bf.rows(folder, "dim_date")}
    categories = {r["product_id"]: r["category"] for r in bf.rows(folder, "dim_product")}
    cities = {r["user_id"]: r["address_city"] for r in bf.rows(folder, "dim_user")}
    cells = defaultdict(lambda: [set(), set(), 0, Decimal(0)])
    for r in bf.rows(folder, "fact_sales"):
        values = months.get(r["date_id"]), categories.get(r["product_id"]), cities.get(r["user_id"])
        for kept in product((True, False), repeat=3):
            cell = cells[(*kept, *(v if keep else None for v, keep in zip(values, kept)))]
            cell[0].add(r["order_id"])
            cell[1].add(r["user_id"])
            cell[2] += r["quantity"]
            cell[3] += r["revenue"]
    want = {key: (len(orders), len(users - {None}), units, revenue) for key, (orders, users, units, revenue) in cells.items()}
    assert {tuple(r)[:6]: tuple(r)[6:] for r in jobs.sales_cube(spark, folder).collect()} == want


@pytest.mark.parametrize("tables", ["sf0.001", *SETS])
def test_revenue_forecast(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    days = {r["date_id"]: r["full_date"] for r in bf.rows(folder, "dim_date")}
    categories = {r["product_id"]: r["category"] for r in bf.rows(folder, "dim_product")}
    revenue = defaultdict(Decimal)
    for r in bf.rows(folder, "fact_sales"):
        if r["date_id"] in days and r["product_id"] in categories:
            revenue[categories[r["product_id"]], days[r["date_id"]]] += r["revenue"]
    last, names = max(day for _, day in revenue), {name for name, _ in revenue}
    rows = {(r.category, r.full_date): r for r in jobs.revenue_forecast(spark, folder).collect()}
    assert set(rows) == {(name, last + dt.timedelta(days=i)) for name in names for i in range(-27, 29)}
    error = simple = 0
    for (name, day), r in rows.items():
        assert r.forecast_revenue >= 0 and r.span == ("backtest" if day <= last else "forecast")
        assert r.actual_revenue == (revenue.get((name, day), 0) if day <= last else None)
        # The mean of the same weekday in the twelve weeks before the span.
        back = 7 * (((last - dt.timedelta(days=28) if day <= last else last) - day).days // 7)
        past = [revenue.get((name, day + dt.timedelta(days=back - 7 * i)), 0) for i in range(12)]
        assert r.forecast_revenue == pytest.approx(float(sum(past)) / 12)
        if day <= last:
            error += (r.forecast_revenue - float(r.actual_revenue)) ** 2
            simple += float(revenue.get((name, day - dt.timedelta(days=28)), 0) - r.actual_revenue) ** 2
    assert error < simple
