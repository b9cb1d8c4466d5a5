"""Mart refresh, revenue reconciliation and dashboard refresh jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.keys import with_sequence
from ordermart.functions.money import rounded_ratio
from ordermart.operators.bootstrap import row_counts
from ordermart.plans import marts, reports
from ordermart.session import materialized
from ordermart.sources.warehouse import Warehouse

MARTS = ("daily_sales", "customer_ltv", "product_performance")


def build_marts(fact: DataFrame, dim_product: DataFrame, dim_user: DataFrame, dim_date: DataFrame,
                names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The named marts (all three by default), in refresh order."""
    builders = {
        "daily_sales": lambda: marts.daily_sales(fact, dim_date),
        "customer_ltv": lambda: marts.customer_ltv(fact, dim_user),
        "product_performance": lambda: marts.product_performance(fact, dim_product),
    }
    return {name: builders[name]() for name in _wanted(names)}


def _wanted(names: Iterable[str] | None) -> list[str]:
    """The named marts, or all, in refresh order."""
    wanted = set(MARTS if names is None else names)
    if wanted - set(MARTS):
        raise ValueError(f"unknown marts: {sorted(wanted - set(MARTS))}")
    return [name for name in MARTS if name in wanted]


def mart_counts(built: dict[str, DataFrame]) -> DataFrame:
    return row_counts(built, "mart")


def refresh_marts(warehouse: Warehouse, names: Iterable[str] | None = None) -> DataFrame:
    """Rebuild the named marts and swap each in atomically; returns their row counts.

    Each mart is written as a new version, so concurrent readers see the old or
    the new mart.  It names the loads of sales lines that it covers.
    """
    loads = warehouse.loads("fact_sales")
    built = build_marts(warehouse.read("fact_sales", loads), warehouse.read("dim_product"),
                        warehouse.read("dim_user"), warehouse.read("dim_date"), names)
    for name, df in built.items():
        warehouse.replace(name, df, merged=loads)
    return mart_counts({name: warehouse.read(name) for name in built})


def mart_revenue_reconciliation(fact: DataFrame, dim_product: DataFrame, dim_user: DataFrame,
                                dim_date: DataFrame) -> DataFrame:
    """Total revenue carried by the staging view and by each mart (all should agree)."""
    built = build_marts(fact, dim_product, dim_user, dim_date)
    stg = marts.stg_sales(fact, dim_product, dim_user, dim_date)
    parts = [
        stg.agg(F.sum("revenue").cast("decimal(22,2)").alias("total_revenue")).select(
            F.lit("stg_sales").alias("mart"), "total_revenue"),
        built["daily_sales"].agg(F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue")).select(
            F.lit("daily_sales").alias("mart"), "total_revenue"),
        built["product_performance"].agg(F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue")).select(
            F.lit("product_performance").alias("mart"), "total_revenue"),
        built["customer_ltv"].agg(F.sum("lifetime_value").cast("decimal(22,2)").alias("total_revenue")).select(
            F.lit("customer_ltv").alias("mart"), "total_revenue"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- approximate distinct counts --------------------------------------------------

def approx_daily_distinct_counts(fact: DataFrame, dim_date: DataFrame,
                                 lg_k: int | None = None) -> DataFrame:
    """Daily distinct orders and customers from mergeable HLL sketches.

    Sketches are built per date key (combined map-side, so a hot day or
    customer costs no more than any other) and merged per calendar day;
    lines whose date key has no calendar row merge into one null day.
    """
    lg_k = SKETCH_LG_K if lg_k is None else lg_k
    per_key = (marts.loaded_lines(fact).groupBy("date_id")
               .agg(F.hll_sketch_agg("order_id", lg_k).alias("orders"),
                    F.hll_sketch_agg("user_id", lg_k).alias("customers")))
    date = F.broadcast(dim_date.select("date_id", "full_date", "year", "month", "quarter"))
    return (per_key.join(date, "date_id", "left")
            .groupBy("full_date", "year", "month", "quarter")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
                 F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
            .orderBy(F.col("full_date").desc_nulls_first()))


# log2 of the HLL sketch size for mergeable sketches (about 0.8% relative error).
SKETCH_LG_K = 14


def approx_category_order_counts(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                                 lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct orders per stored category from mergeable HLL sketches.

    One sketch of order ids is built per product (combined map-side), only
    those sketches meet the product and category joins, and each category's
    sketches are merged.  The sketches could equally be stored per product and
    day and merged later, so the panel never rescans old lines.
    """
    per_product = (fact.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.hll_sketch_agg("order_id", lg_k).alias("sketch")))
    product = dim_product.select("product_id", "category")
    category = dim_category.select("category_name")
    sketches = (per_product.join(product, "product_id", "inner")
                .join(category, F.col("category") == F.col("category_name"), "inner"))
    return (sketches.groupBy("category_name")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_order_count"))
            .orderBy(F.col("approx_order_count").desc(), "category_name"))


# -- dashboards -------------------------------------------------------------------

def _panel(name: str, rows: DataFrame, order: list[Column]) -> DataFrame:
    """A short panel (top-k, totals, categories) as (panel, position, row JSON)."""
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return rows.select(F.lit(name).alias("panel"), position.alias("position"),
                       F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("row"))


#: Microseconds numbered together: about a million minutes.
SERIES_BLOCK = 60_000_000 << 20


def _series_panel(name: str, rows: DataFrame, time: str) -> DataFrame:
    """A time-series panel, oldest first and a null time last, numbered in parallel.

    A series grows with the time span (one row per minute or day), so its
    positions come from block-wise numbering rather than a single window.
    """
    last = F.lit(2 ** 62)
    keyed = rows.select(F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("row"),
                        F.lit(0).alias("_series"),
                        F.coalesce(F.unix_micros(F.col(time).cast("timestamp")), last).alias("_at"))
    numbered = with_sequence(keyed, "position", F.lit(0), group="_series", position="_at",
                             block=SERIES_BLOCK)
    return numbered.select(F.lit(name).alias("panel"), F.col("position").cast("int"), "row")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def operations_dashboard(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                         top_titles: int = 10) -> DataFrame:
    """All seven operations panels from one pass over the sales lines.

    The lines are enriched once (product by key, category by exact name) and
    aggregated once with grouping sets: overall, per stored category, per
    product title and per load minute.  Each panel then reads its grouping set.
    """
    product = dim_product.select("product_id", "product_title", "category")
    category = dim_category.select("category_name")
    lines = (fact.select("order_id", "product_id", "revenue", "created_at")
             .join(product, "product_id", "left")
             .join(category, F.col("category") == F.col("category_name"), "left")
             .withColumn("time", F.date_trunc("minute", F.col("created_at"))))
    sets = (lines.groupingSets([[], ["category_name"], ["product_title"], ["time"]],
                               "category_name", "product_title", "time")
            .agg(F.grouping_id().alias("gid"), F.sum("revenue").alias("revenue"),
                 F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines")))
    # Stored, so that the panels don't each read the sales lines.
    sets = materialized(sets, "operations-panels")
    # grouping_id bits follow the column order: category_name, product_title, time.
    overall = sets.where(F.col("gid") == 7)
    by_category = sets.where((F.col("gid") == 3) & F.col("category_name").isNotNull())
    by_title = sets.where((F.col("gid") == 5) & F.col("product_title").isNotNull())
    by_minute = sets.where(F.col("gid") == 6)
    return _union([
        _panel("total_revenue", overall.select(F.col("revenue").cast("decimal(22,2)").alias("total_revenue")),
               [F.lit(1)]),
        _panel("total_orders", overall.select(F.col("orders").alias("total_orders")), [F.lit(1)]),
        _panel("avg_order_value", overall.select(
            rounded_ratio(F.col("revenue"), F.col("lines"), 2).alias("avg_order_value")), [F.lit(1)]),
        _panel("revenue_by_category", by_category.select(
            "category_name", F.col("revenue").cast("decimal(22,2)").alias("revenue")),
            [F.col("revenue").desc(), F.col("category_name")]),
        _panel("top_products_by_title", by_title.select(
            "product_title", F.col("revenue").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), "product_title").limit(top_titles),
            [F.col("total_revenue").desc(), F.col("product_title")]),
        _series_panel("revenue_by_minute", by_minute.select(
            "time", F.col("revenue").cast("decimal(22,2)").alias("revenue")), "time"),
        _panel("orders_by_category", by_category.select("category_name", F.col("orders").alias("order_count")),
               [F.col("order_count").desc(), F.col("category_name")]),
    ])


def business_dashboard(fact: DataFrame, dim_user: DataFrame, ltv: DataFrame, perf: DataFrame,
                       daily: DataFrame) -> DataFrame:
    """All business panels, read from the marts (and the star schema for top customers)."""
    return _union([
        _panel("category_performance", reports.category_performance(perf),
               [F.col("category_revenue").desc(), F.col("category").asc_nulls_first()]),
        _panel("avg_ltv", reports.avg_ltv(ltv), [F.lit(1)]),
        _panel("avg_orders_per_customer", reports.avg_orders_per_customer(ltv), [F.lit(1)]),
        _panel("avg_tenure_days", reports.avg_tenure_days(ltv), [F.lit(1)]),
        _panel("product_rankings", reports.product_rankings(perf),
               [F.col("revenue_rank"), F.col("total_revenue").desc(), F.col("product_title")]),
        _panel("top_customers_by_ltv", reports.top_customers_by_ltv(ltv),
               [F.col("lifetime_value").desc(), F.col("username")]),
        _panel("top_customers", reports.top_customers(fact, dim_user),
               [F.col("total_revenue").desc(), F.col("username")]),
        _panel("customer_segments", reports.customer_segments(ltv),
               [F.col("customer_count").desc(), F.col("customer_segment")]),
        _series_panel("daily_trend", reports.daily_trend(daily), "time"),
        _panel("vip_revenue_pct", reports.vip_revenue_pct(ltv), [F.lit(1)]),
    ])


def saved_business_dashboard(warehouse: Warehouse) -> DataFrame:
    """Every business panel, read from the marts as last refreshed."""
    return business_dashboard(warehouse.read("fact_sales"), warehouse.read("dim_user"),
                              warehouse.read("customer_ltv"), warehouse.read("product_performance"),
                              warehouse.read("daily_sales"))


# -- marts against the warehouse ------------------------------------------------

#: Per mart: its key, orders and revenue.
_MEASURES = {
    "daily_sales": ("full_date", "total_orders", "total_revenue"),
    "customer_ltv": ("user_id", "lifetime_orders", "lifetime_value"),
    "product_performance": ("product_id", "times_ordered", "total_revenue"),
}


def stale_rows(saved: dict[str, DataFrame], fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Rows of saved marts whose orders or revenue no longer follow from the warehouse.

    Also finds rows that a mart lacks, and those whose key has no sales any
    more.  A mart's row without a key is compared like any other.  Orders and
    revenue per key are all that is computed anew, not the marts.
    """
    lines = marts.loaded_lines(fact).join(F.broadcast(dim_date.select("date_id", "full_date")), "date_id", "left")
    found = []
    for mart, (key, orders, revenue) in _MEASURES.items():
        current = lines.groupBy(F.col(key).cast("string").alias("row_key")).agg(
            F.countDistinct("order_id").alias("current_orders"), F.sum("revenue").cast("decimal(22,2)").alias("current_revenue"))
        old = saved[mart].select(F.col(key).cast("string").alias("saved_key"), F.col(orders).alias("saved_orders"),
                                 F.col(revenue).cast("decimal(22,2)").alias("saved_revenue"))
        both = old.join(current, F.col("saved_key").eqNullSafe(F.col("row_key")), "full_outer")
        # Orders are never null where a side has the key.
        differs = ~(F.col("saved_orders").eqNullSafe(F.col("current_orders")) & F.col("saved_revenue").eqNullSafe(F.col("current_revenue")))
        found.append(both.where(differs).select(F.lit(mart).alias("mart"), F.coalesce("saved_key", "row_key").alias("row_key"),
                                                "saved_orders", "current_orders", "saved_revenue", "current_revenue"))
    return _union(found)


def stale_mart_rows(warehouse: Warehouse) -> DataFrame:
    """``stale_rows`` of the marts as they are saved; none right after a refresh."""
    return stale_rows({mart: warehouse.read(mart) for mart in MARTS}, warehouse.read("fact_sales"), warehouse.read("dim_date"))


def update_marts(warehouse: Warehouse, names: Iterable[str] | None = None, stale: DataFrame | None = None) -> DataFrame:
    """Bring saved marts up to date; only changed days, customers and products are computed anew.

    Changed are those with sales lines in loads that the mart doesn't cover yet
    and, to repair damage, those in ``stale`` (see ``stale_mart_rows``).  Other
    rows keep their figures, while names, titles, ranks and shares become current
    in every row, so the marts equal rebuilt ones.  This holds as long as sales
    lines are only added: after changing stored lines, call ``refresh_marts``.
    A mart is rebuilt whole if it was never saved or a load that it lacks can't
    be read by itself any more.

    Returns each mart's rows and how many of them were computed anew.
    """
    loads = warehouse.loads("fact_sales")
    product, user, date = (warehouse.read(name) for name in ("dim_product", "dim_user", "dim_date"))
    if stale is not None:
        stale = materialized(stale, "stale-mart-rows")
    account = []
    for mart in _wanted(names):
        missing = set(loads) - set(warehouse.loads(mart))
        if warehouse.version(mart) is None or not missing <= set(warehouse.separate_loads("fact_sales")):
            refresh_marts(warehouse, [mart])
            rows = warehouse.read(mart).count()
            account.append((mart, rows, rows))
            continue
        key, saved = _MEASURES[mart][0], warehouse.read(mart)
        changed = warehouse.read_loads("fact_sales", missing).join(F.broadcast(date.select("date_id", "full_date")), "date_id", "left")
        changed = marts.loaded_lines(changed).select(F.col(key).alias("changed"))
        if stale is not None:
            changed = changed.union(stale.where(F.col("mart") == mart).select(F.col("row_key").try_cast(saved.schema[key].dataType)))
        changed = materialized(changed.distinct(), "changed-mart-keys")
        is_changed = F.col(key).eqNullSafe(F.col("changed"))
        kept = saved.join(changed, is_changed, "left_anti")
        if mart == "daily_sales":
            lines = _lines_of_days(warehouse, loads, changed).join(changed, is_changed, "left_semi").drop("full_date")
            fresh = materialized(marts.daily_sales(lines, date), "changed-mart-rows")
            current = kept.unionByName(fresh).orderBy(F.col("full_date").desc_nulls_first())
        else:
            lines = warehouse.read("fact_sales", loads).join(changed, is_changed, "left_semi")
            if mart == "customer_ltv":
                fresh = materialized(marts.customer_ltv(lines, user), "changed-mart-rows")
                current = marts.with_names(kept.unionByName(fresh).drop("username", "email"), user)
            else:
                fresh = materialized(marts.product_sales(lines, product), "changed-mart-rows")
                products = kept.select(*fresh.columns).unionByName(fresh).drop("product_title", "category")
                products = materialized(products, "product-figures")
                total = products.agg(F.sum("total_revenue").cast("decimal(22,2)")).scalar()
                current = marts.with_ranks(marts.with_titles(products, product), total)
        warehouse.replace(mart, current, merged=loads)
        account.append((mart, warehouse.read(mart).count(), fresh.count()))
    return warehouse.spark.createDataFrame(account, "mart string, rows long, computed long")


def _lines_of_days(warehouse: Warehouse, loads: list[str], days: DataFrame) -> DataFrame:
    """Sales lines with their ``full_date``: at least those of ``days.changed``, and no other month's if possible."""
    first, last, undated = days.agg(F.min("changed"), F.max("changed"), F.coalesce(F.bool_or(F.col("changed").isNull()), F.lit(False))).first()
    if first is not None and not undated:
        return warehouse.sales_between(first, last)
    date = warehouse.read("dim_date").select("date_id", "full_date")
    return warehouse.read("fact_sales", loads).join(F.broadcast(date), "date_id", "left")
