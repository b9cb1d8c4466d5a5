"""Retention and companions against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans.customers import bought_together
from tests import brute_force as bf

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", SETS)
def test_customer_retention(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    month = {r["date_id"]: (r["year"], r["month"]) for r in bf.rows(folder, "dim_date")}
    lines = [(r["user_id"], month[r["date_id"]], r["revenue"]) for r in bf.rows(folder, "fact_sales")
             if r["user_id"] is not None and r["date_id"] in month]
    first = {}
    for user, when, _ in lines:
        first[user] = min(when, first.get(user, when))
    active, revenue = defaultdict(set), defaultdict(Decimal)
    for user, when, money in lines:
        key = dt.date(*first[user], 1), 12 * (when[0] - first[user][0]) + when[1] - first[user][1]
        active[key].add(user)
        revenue[key] += money
    want = {k: (len(active[k[0], 0]), len(users), revenue[k]) for k, users in active.items()}
    rows = jobs.customer_retention(spark, folder).collect()
    assert {(r.cohort_month, r.months_since): (r.cohort_customers, r.active_customers, r.revenue) for r in rows} == want


def companions(lines, best=5):
    orders, shared = defaultdict(set), defaultdict(Counter)
    for order, product in lines:
        if product is not None:
            orders[order].add(product)
    sold = Counter(p for products in orders.values() for p in products)
    for products in orders.values():
        for a, b in permutations(products, 2):
            shared[a][b] += 1
    for product, others in shared.items():
        ranked = sorted(others.items(), key=lambda t: (-t[1], t[0]))[:best]
        yield from ((product, rank, other, n, pytest.approx(n / sold[product])) for rank, (other, n) in enumerate(ranked, 1))


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("part", [1_000, 7])
def test_bought_together(spark, data_root, tables, part):
    folder = f"{data_root}/{tables}"
    fact, product = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("fact_sales", "dim_product"))
    # One order holds every product.
    everything = fact.select("product_id").distinct().select(F.lit(-1).cast("long").alias("order_id"), "product_id")
    lines = fact.select("order_id", "product_id").unionByName(everything)
    rows = sorted(bought_together(lines, product, order_part=part).collect())
    assert [(r.product_id, r.companion_rank, r.companion_id, r.shared_orders, r.share) for r in rows] == sorted(
        companions(map(tuple, lines.collect())), key=lambda t: t[:2])
    titles = {r["product_id"]: r["product_title"] for r in bf.rows(folder, "dim_product")}
    assert all(r.product_title == titles.get(r.product_id) and r.companion_title == titles.get(r.companion_id) for r in rows)
