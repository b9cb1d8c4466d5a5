"""Runnable jobs: one function per query, each taking ``(spark, warehouse_dir)``.

``warehouse_dir`` is a folder holding the warehouse tables as
``<name>.parquet`` (see :mod:`ordermart.sources.warehouse`).  Every job reads
the whole tables it needs and returns a DataFrame; nothing is collected.
Jobs that must also write (loads, dimension swaps, mart refreshes, streams)
have a writing counterpart in :mod:`ordermart.operators` and
:mod:`ordermart.streaming`; the functions here return the rows those writes
would add, so they can be inspected or tested without touching the warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import bootstrap, dimensions, facts, fates, history, orders, quality
from ordermart.plans import accounts, customers, cycle, erasure, marts, outlook, refresh, reports, views
from ordermart.session import materialized, scratch_path, use_utc
from ordermart.sources import topic
from ordermart.sources.warehouse import Warehouse, read_table
from ordermart.streaming import revenue, runner
from ordermart.streaming.loader import FactLoader


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base, n) for n in names]


# -- staging view and marts -------------------------------------------------

def stg_sales(spark: SparkSession, base: str) -> DataFrame:
    return marts.stg_sales(*_tables(spark, base, "fact_sales", "dim_product", "dim_user", "dim_date"))


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    return marts.daily_sales(*_tables(spark, base, "fact_sales", "dim_date"))


def customer_ltv(spark: SparkSession, base: str) -> DataFrame:
    return marts.customer_ltv(*_tables(spark, base, "fact_sales", "dim_user"))


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    return marts.product_performance(*_tables(spark, base, "fact_sales", "dim_product"))


# -- summary views ------------------------------------------------------------

def sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    return views.sales_by_category(*_tables(spark, base, "fact_sales", "dim_product"))


def sales_by_date(spark: SparkSession, base: str) -> DataFrame:
    return views.sales_by_date(*_tables(spark, base, "fact_sales", "dim_date"))


def top_products_view(spark: SparkSession, base: str) -> DataFrame:
    return views.top_products_view(*_tables(spark, base, "fact_sales", "dim_product"))


# -- operations panels ----------------------------------------------------------

def total_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.total_revenue(*_tables(spark, base, "fact_sales"))


def total_orders(spark: SparkSession, base: str) -> DataFrame:
    return reports.total_orders(*_tables(spark, base, "fact_sales"))


def avg_order_value(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_order_value(*_tables(spark, base, "fact_sales"))


def fact_row_count(spark: SparkSession, base: str) -> DataFrame:
    return reports.fact_row_count(*_tables(spark, base, "fact_sales"))


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_category(*_tables(spark, base, "fact_sales", "dim_product", "dim_category"))


def orders_by_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_by_category(*_tables(spark, base, "fact_sales", "dim_product", "dim_category"))


def top_products_by_title(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_products_by_title(*_tables(spark, base, "fact_sales", "dim_product"))


def revenue_by_minute(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_minute(*_tables(spark, base, "fact_sales"))


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers(*_tables(spark, base, "fact_sales", "dim_user"))


def top_customers_from_star(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers_from_star(*_tables(spark, base, "fact_sales", "dim_user", "dim_date"))


# -- business panels over the marts ----------------------------------------------

_Job = Callable[[SparkSession, str], DataFrame]


def _mart(spark: SparkSession, base: str, mart: _Job, instead: _Job | None = None) -> DataFrame:
    """A mart as last saved in the warehouse; where none is saved, it or what is needed ``instead`` is built."""
    warehouse = Warehouse(spark, base)
    return warehouse.read(mart.__name__) if warehouse.exists(mart.__name__) else (instead or mart)(spark, base)


def _ltv(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base, customer_ltv)


def _perf(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base, product_performance)


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_segments(_ltv(spark, base))


def top_customers_by_ltv(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers_by_ltv(_ltv(spark, base))


def top_customers_from_mart(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers_from_mart(_ltv(spark, base))


def ltv_leaders(spark: SparkSession, base: str) -> DataFrame:
    return reports.ltv_leaders(_ltv(spark, base))


def vip_revenue_pct(spark: SparkSession, base: str) -> DataFrame:
    return reports.vip_revenue_pct(_ltv(spark, base))


def avg_ltv(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_ltv(_ltv(spark, base))


def avg_orders_per_customer(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_orders_per_customer(_ltv(spark, base))


def avg_tenure_days(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_tenure_days(_ltv(spark, base))


def category_performance(spark: SparkSession, base: str) -> DataFrame:
    # Needs no ranks, so without a saved mart it is spared them.
    return reports.category_performance(_mart(spark, base, product_performance, _product_sales))


def _product_sales(spark: SparkSession, base: str) -> DataFrame:
    return marts.product_sales(*_tables(spark, base, "fact_sales", "dim_product"))


def product_rankings(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_rankings(_perf(spark, base))


def best_products(spark: SparkSession, base: str) -> DataFrame:
    return reports.best_products(_perf(spark, base))


def sales_history(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_history(_mart(spark, base, daily_sales))


def daily_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_trend(_mart(spark, base, daily_sales))


# -- the order topic and the fact load -----------------------------------------

def parse_order_messages(spark: SparkSession, base: str) -> DataFrame:
    return orders.parse_order_messages(*_tables(spark, base, "order_messages"))


def publish_order_events(spark: SparkSession, base: str) -> DataFrame:
    return orders.publish_order_events(*_tables(spark, base, "order_messages"))


def load_order_facts(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines a one-off load of the whole topic adds to the fact table."""
    return facts.load_facts(*_tables(spark, base, "order_messages", "fact_sales", "dim_product", "dim_date")).facts


def rejected_order_events(spark: SparkSession, base: str) -> DataFrame:
    messages, product, date = _tables(spark, base, "order_messages", "dim_product", "dim_date")
    return facts.rejected_events(facts.classify_messages(messages, product, date))


def infer_missing_users(spark: SparkSession, base: str) -> DataFrame:
    return facts.infer_missing_users(*_tables(spark, base, "order_messages", "dim_user"))


def order_load_audit(spark: SparkSession, base: str) -> DataFrame:
    fact, dim_user = _tables(spark, base, "fact_sales", "dim_user")
    load = facts.load_classified(_classified(spark, base), fact)
    return load.audit(facts.missing_users(load.classified, dim_user))


def top_customers_after_load(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Ten most valuable customers over stored history plus a fresh topic load."""
    fact, dim_user = _tables(spark, base, "fact_sales", "dim_user")
    load = facts.load_classified(_classified(spark, base), fact)
    new_facts = load.facts
    new_users = facts.with_timestamps(facts.missing_users(load.classified, dim_user))
    ltv = marts.customer_ltv(fact.unionByName(new_facts), dim_user.unionByName(new_users))
    return (reports.ltv_leaders(ltv, n)
            .select("user_id", "username", "email", "lifetime_orders", "lifetime_value",
                    "avg_order_value", "customer_segment", "customer_tenure_days"))


def fact_orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.fact_orphan_keys(*_tables(spark, base, "fact_sales", "dim_user", "dim_product", "dim_date"))


# -- dimension loads --------------------------------------------------------------

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def populate_dim_date(spark: SparkSession, base: str, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    return dimensions.populate_dim_date(spark, *_tables(spark, base, "dim_date"), start, end)


def project_product_feed(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.project_product_feed(*_tables(spark, base, "product_feed"))


def flatten_user_docs(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.flatten_user_docs(*_tables(spark, base, "user_docs"))


def quarantine_product_feed(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.quarantine_product_feed(*_tables(spark, base, "product_feed"))


def quarantine_user_docs(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.quarantine_user_docs(*_tables(spark, base, "user_docs"))


def upsert_dim_product(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.upsert_dim_product(*_tables(spark, base, "dim_product", "product_feed"))


def upsert_dim_user(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.upsert_dim_user(*_tables(spark, base, "dim_user", "user_docs"))


def add_new_categories(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.add_new_categories(*_tables(spark, base, "dim_category", "dim_product"))


def bootstrap_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the four dimensions after a calendar, product, user, category load."""
    built = bootstrap.build_dimensions(spark, *_tables(
        spark, base, "dim_date", "dim_product", "product_feed", "dim_user", "user_docs", "dim_category"),
        start=CALENDAR_START, end=CALENDAR_END)
    return bootstrap.dimension_counts(built)


# -- live revenue streams ---------------------------------------------------------

def _message_stream(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return topic.read_order_stream_files(spark, f"{base.rstrip('/')}/order_messages.parquet",
                                         min_partitions=spark.sparkContext.defaultParallelism)


def hourly_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The live job as run in production: processing-time windows, complete output."""
    df = revenue.hourly_revenue_processing_time(_message_stream(spark, base))
    return runner.run_until_caught_up(spark, df, "complete", "hourly_category_revenue", revenue.RESULT_COLUMNS)


def hourly_category_revenue_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Event-time windows, each order once (first complete line in arrival order)."""
    df = revenue.hourly_revenue_event_time(_message_stream(spark, base))
    return runner.run_until_caught_up(spark, df, "complete", "hourly_category_revenue_event_time",
                                      revenue.RESULT_COLUMNS)


def hourly_category_revenue_watermarked(spark: SparkSession, base: str) -> DataFrame:
    """Bounded-state windows, each emitted once after the lateness allowance."""
    df = revenue.hourly_revenue_watermarked(_message_stream(spark, base))
    return runner.run_until_caught_up(spark, df, "append", "hourly_category_revenue_watermarked",
                                      revenue.RESULT_COLUMNS)


# -- refresh, reconciliation and approximate panels --------------------------------

def refresh_marts(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Row counts of the rebuilt marts (all three, or the named ones)."""
    built = refresh.build_marts(*_tables(spark, base, "fact_sales", "dim_product", "dim_user", "dim_date"),
                                names=names)
    return refresh.mart_counts(built)


def mart_revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return refresh.mart_revenue_reconciliation(
        *_tables(spark, base, "fact_sales", "dim_product", "dim_user", "dim_date"))


def approx_daily_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return refresh.approx_daily_distinct_counts(*_tables(spark, base, "fact_sales", "dim_date"))


def approx_category_order_counts(spark: SparkSession, base: str) -> DataFrame:
    return refresh.approx_category_order_counts(*_tables(spark, base, "fact_sales", "dim_product", "dim_category"))


def operations_dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The seven operations panels as (panel, position, row) from one pass."""
    return refresh.operations_dashboard(*_tables(spark, base, "fact_sales", "dim_product", "dim_category"))


def business_dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Every business panel as (panel, position, row), from the marts."""
    fact, user = _tables(spark, base, "fact_sales", "dim_user")
    # Several panels read each mart, so one that isn't saved is stored once.
    saved = [_mart(spark, base, mart, lambda spark, base, mart=mart: materialized(mart(spark, base), mart.__name__))
             for mart in (customer_ltv, product_performance, daily_sales)]
    return refresh.business_dashboard(fact, user, *saved)


def late_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Complete order lines per event day and category that arrive after the 2-hour allowance."""
    return revenue.late_order_lines(*_tables(spark, base, "order_messages"))


def price_vs_list_price(spark: SparkSession, base: str) -> DataFrame:
    """Per stored product: sale prices against the dimension's list price."""
    return views.price_vs_list_price(*_tables(spark, base, "fact_sales", "dim_product"))


# -- whole runs and upkeep ------------------------------------------------------------

def _copy(spark: SparkSession, base: str) -> Warehouse:
    """A warehouse that starts with the tables of ``base`` and writes to scratch space."""
    use_utc(spark)
    return Warehouse(spark, base, target=scratch_path(spark, "warehouse"))


def warehouse_refresh_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Rows and revenue of every table after a complete run over all documents and messages."""
    warehouse = _copy(spark, base)
    return cycle.run_cycle(warehouse, _message_stream(spark, base), f"{warehouse.target}/checkpoint", "first-run", CALENDAR_START, CALENDAR_END)


def rewrite_sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines and revenue per month of sale, after storing them by month."""
    return cycle.rewrite_sales_by_month(_copy(spark, base))


def erase_customers(spark: SparkSession, base: str, user_ids: Iterable[int] = (42,)) -> DataFrame:
    """Rows of each table that an erasure of customers removes or changes, after a load of the topic."""
    warehouse = _copy(spark, base)
    FactLoader(warehouse).load(warehouse.read("order_messages"), "topic")
    account = erasure.erase_customers(warehouse, spark.createDataFrame([(i,) for i in user_ids], "user_id long"))
    return account.where(F.col("table_name").isin("order_messages", "user_docs", "dim_user", "fact_sales"))


def update_marts_after_load(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each saved mart, and how many of them a load of the topic makes it compute anew."""
    warehouse = _copy(spark, base)
    refresh.refresh_marts(warehouse)
    FactLoader(warehouse).load(warehouse.read("order_messages"), "topic")
    return refresh.update_marts(warehouse)


# -- what loads did, and what to do about it ----------------------------------------

def _classified(spark: SparkSession, base: str) -> DataFrame:
    return fates.classified_once(*_tables(spark, base, "order_messages", "dim_product", "dim_date"))


def load_audit_by_batch(spark: SparkSession, base: str, batch_size: int = 10) -> DataFrame:
    """What each batch of a replayed topic would insert, skip, reject and infer."""
    return fates.audit_by_batch(_classified(spark, base), *_tables(spark, base, "fact_sales", "dim_user"), batch_size)


def explain_revenue_gap(spark: SparkSession, base: str) -> DataFrame:
    """Messages and revenue by what the live stream and the warehouse made of them."""
    return fates.revenue_gap(_classified(spark, base), *_tables(spark, base, "fact_sales"))


def replay_quarantined_orders(spark: SparkSession, base: str) -> DataFrame:
    """What becomes of refused messages once the calendar and the catalog are up to date."""
    return fates.replayed_rejects(_classified(spark, base), *_tables(spark, base, "fact_sales"),
                                  upsert_dim_product(spark, base), populate_dim_date(spark, base))


def stale_mart_rows(spark: SparkSession, base: str) -> DataFrame:
    """Mart rows that a load of the whole topic makes out of date."""
    fact, product, user, date = _tables(spark, base, "fact_sales", "dim_product", "dim_user", "dim_date")
    loaded = facts.load_classified(_classified(spark, base), fact).facts
    return refresh.stale_rows(refresh.build_marts(fact, product, user, date), fact.unionByName(loaded), date)


def skipped_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Messages skipped as duplicates that correct a stored line, or belong to somebody else."""
    return fates.skipped_lines(_classified(spark, base), *_tables(spark, base, "fact_sales"))


# -- products over time -----------------------------------------------------------------

def product_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every product with its period of validity."""
    return history.product_history(*_tables(spark, base, "dim_product", "product_feed"))


def category_revenue_as_sold(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by category at the time of sale and by category now, after a load of the topic."""
    fact, date = _tables(spark, base, "fact_sales", "dim_date")
    sales = fact.unionByName(facts.load_classified(_classified(spark, base), fact).facts)
    return history.category_revenue_as_sold(sales, product_history(spark, base), date)


# -- analysis ---------------------------------------------------------------------------

def sales_cube(spark: SparkSession, base: str) -> DataFrame:
    """Orders, customers, units and revenue at every level of month, category and city."""
    return outlook.sales_cube(*_tables(spark, base, "fact_sales", "dim_product", "dim_user", "dim_date"))


def revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per category for the next four weeks, with a check against the last four."""
    return outlook.revenue_forecast(*_tables(spark, base, "fact_sales", "dim_product", "dim_date"))


# -- customers ------------------------------------------------------------------------

def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that belong to one person, and that person's value."""
    return accounts.linked_accounts(*_tables(spark, base, "dim_user", "user_docs", "fact_sales"))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many customers of each month's newcomers buy again later, and for how much."""
    return customers.customer_retention(*_tables(spark, base, "fact_sales", "dim_date"))


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """The five products most often ordered together with each product."""
    return customers.bought_together(*_tables(spark, base, "fact_sales", "dim_product"))
