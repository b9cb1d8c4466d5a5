"""Summary views and panels, recomputed row by row in Python."""

from collections import defaultdict

import pytest

from ordermart import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    products = {r.product_id: r for r in read("dim_product")}
    users = {r.user_id: r for r in read("dim_user")}
    days = {r.date_id: r for r in read("dim_date")}
    return folder, read("fact_sales"), products, users, days, [r.category_name for r in read("dim_category")]


def grouped(lines, key):
    """Per key: distinct orders, units, revenue and lines; lines with no key are left out."""
    groups = defaultdict(list)
    for line in lines:
        if (name := key(line)) is not None:
            groups[name].append(line)
    return {name: (len({x.order_id for x in own}), sum(x.quantity for x in own), sum(x.revenue for x in own), len(own))
            for name, own in groups.items()}


def of(table, key, field):
    return lambda line: getattr(table[getattr(line, key)], field) if getattr(line, key) in table else None


def result(spark, name, folder):
    return [tuple(row) for row in getattr(jobs, name)(spark, folder).collect()]


def test_views_per_category_and_day(spark, warehouse):
    folder, lines, products, _, days, categories = warehouse
    per = grouped(lines, of(products, "product_id", "category"))
    assert {r[0]: r[1:] for r in result(spark, "sales_by_category", folder)} == {
        c: (o, q, r, pytest.approx(float(r) / n)) for c, (o, q, r, n) in per.items()}
    assert dict(result(spark, "revenue_by_category", folder)) == {c: per[c][2] for c in categories if c in per}
    assert dict(result(spark, "orders_by_category", folder)) == {c: per[c][0] for c in categories if c in per}
    per = grouped(lines, of(days, "date_id", "date_id"))
    newest = sorted(per, key=lambda d: days[d].full_date, reverse=True)
    assert result(spark, "sales_by_date", folder) == [
        (days[d].full_date, days[d].year, days[d].month, days[d].month_name, per[d][0], per[d][2]) for d in newest]


def test_top_products_and_customers(spark, warehouse):
    folder, lines, products, users, _, _ = warehouse
    per = grouped(lines, of(products, "product_id", "product_id"))
    best = sorted(per, key=lambda p: (-per[p][2], p))[:100]
    assert result(spark, "top_products_view", folder) == [
        (p, products[p].product_title, products[p].category, *per[p][:3]) for p in best]
    per = grouped(lines, of(products, "product_id", "product_title"))
    best = sorted(per, key=lambda t: (-per[t][2], t))[:10]
    assert result(spark, "top_products_by_title", folder) == [(t, per[t][2]) for t in best]
    per = grouped(lines, of(users, "user_id", "user_id"))
    best = sorted(per, key=lambda u: (-per[u][2], u))[:5]
    assert result(spark, "top_customers", folder) == [(users[u].username, users[u].email, per[u][0], per[u][2]) for u in best]


def test_top_customers_by_days_of_sale(spark, warehouse):
    folder, lines, _, users, days, _ = warehouse
    sold = [x for x in lines if x.date_id in days]
    per, when = grouped(sold, of(users, "user_id", "user_id")), defaultdict(list)
    for line in sold:
        when[line.user_id].append(days[line.date_id].full_date)
    best = sorted(per, key=lambda u: (-per[u][2], u))[:10]
    assert result(spark, "top_customers_from_star", folder) == [
        (u, users[u].username, users[u].email, per[u][0], per[u][2], pytest.approx(float(per[u][2]) / per[u][3]), min(when[u]), max(when[u]))
        for u in best]


def test_staging_view_adds_attributes_to_loaded_lines(spark, warehouse):
    folder, lines, products, users, days, _ = warehouse
    rows = {r.sale_id: r for r in jobs.stg_sales(spark, folder).collect()}
    assert rows.keys() == {x.sale_id for x in lines if x.created_at is not None}
    for line in lines:
        if line.sale_id in rows:
            row = rows[line.sale_id]
            assert (row.revenue, row.category, row.email, row.full_date) == (
                line.revenue, of(products, "product_id", "category")(line), of(users, "user_id", "email")(line),
                of(days, "date_id", "full_date")(line))
