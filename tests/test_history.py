"""Versions of products, sales by category at the time, and skipped lines, against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ordermart import jobs
from ordermart.operators import history
from ordermart.sources.warehouse import Warehouse
from tests import brute_force as bf

SETS = ["sf0.01", "odd"]


def versions(folder):
    pulls = defaultdict(dict)
    for r in bf.rows(folder, "dim_product"):
        pulls[r["product_id"]][dt.datetime.min] = (r["product_title"], r["category"], r["price"])
    best = {}
    for r in bf.rows(folder, "product_feed"):
        title, category, price = r["title"], r["category"], r["price"]
        if None in (r["id"], title, category, price) or len(title) > 255 or len(category) > 100 or bf.cents(price, 10) is None:
            continue
        key = r["id"], r["fetched_at"].replace(tzinfo=None)
        best[key] = max(best.get(key, ()), (title.encode(), category.encode(), price))
    for (product, when), (title, category, price) in best.items():
        pulls[product][when] = (title.decode(), category.decode(), bf.cents(price, 10))
    for product, known in pulls.items():
        rows = []
        for when, content in sorted(known.items()):
            if not rows or rows[-1][1] != content:
                rows.append((None if when == dt.datetime.min else when, content))
        ends = [when for when, _ in rows[1:]] + [None]
        yield from ((product, i, *content, when, end) for i, ((when, content), end) in enumerate(zip(rows, ends), 1))


@pytest.mark.parametrize("tables", SETS)
def test_product_history(spark, data_root, tables, workdir):
    folder = f"{data_root}/{tables}"
    want = sorted(versions(folder), key=lambda r: r[:2])
    assert sorted(map(tuple, jobs.product_history(spark, folder).collect()), key=lambda r: r[:2]) == want
    # Saved in two steps and once more: the same history.
    warehouse, feed = Warehouse(spark, folder, target=f"{workdir}/warehouse"), spark.read.parquet(f"{folder}/product_feed.parquet")
    middle = feed.selectExpr("percentile(unix_micros(fetched_at), 0.5) AS m").first().m
    warehouse.replace("product_history", history.product_history(warehouse.read("dim_product"), feed.where(f"unix_micros(fetched_at) <= {middle}")))
    for _ in range(2):
        assert sorted(map(tuple, history.save_product_history(warehouse).collect()), key=lambda r: r[:2]) == want


@pytest.mark.parametrize("tables", SETS)
def test_category_revenue_as_sold(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    known = defaultdict(list)
    for row in versions(folder):
        known[row[0]].append(row)
    days = {r["date_id"]: r["full_date"] for r in bf.rows(folder, "dim_date")}
    sales = [(r["product_id"], r["date_id"], r["revenue"]) for r in bf.rows(folder, "fact_sales")]
    sales += [(r[2], r[3], r[6]) for r in bf.load(folder)[1]]
    want = defaultdict(lambda: [0, Decimal(0)])
    for product, day, revenue in sales:
        rows = known.get(product, [])
        then = None
        if day in days:
            midnight = dt.datetime.combine(days[day], dt.time()) + dt.timedelta(days=1)
            for row in rows:
                if row[1] == 1 or row[5] < midnight:
                    then = row[3]
        total = want[then, rows[-1][3] if rows else None]
        total[0] += 1
        total[1] += revenue
    got = {(r.category_as_sold, r.category_now): [r.lines, r.revenue] for r in jobs.category_revenue_as_sold(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("tables", SETS)
def test_skipped_order_lines(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    lines = {}
    for r in sorted(bf.rows(folder, "fact_sales"), key=lambda r: r["sale_id"]):
        lines.setdefault((r["order_id"], r["product_id"]), (r["sale_id"], r["user_id"], r["quantity"], r["unit_price"], r["revenue"]))
    messages, want = bf.load(folder)[0], {}
    for m in messages:
        p = m["parsed"]
        if m["fate"] == "inserted":
            lines[p["order_id"], p["product_id"]] = (None, p["user_id"], p["quantity"], m["unit_price"], m["revenue"])
    for m in messages:
        if m["fate"] == "duplicate":
            p = m["parsed"]
            sale, user, *rest = lines[p["order_id"], p["product_id"]]
            kind = "other_customer" if user != p["user_id"] else "repeat" if rest == [p["quantity"], m["unit_price"], m["revenue"]] else "changed"
            want[m["msg_partition"], m["msg_offset"]] = (sale, kind, m["revenue"] - rest[2])
    got = {(r.msg_partition, r.msg_offset): (r.stored_sale_id, r.kind, r.revenue_change) for r in jobs.skipped_order_lines(spark, folder).collect()}
    assert got == want and {"repeat", "changed"} <= {kind for _, kind, _ in want.values()}
