"""One complete run of the warehouse, and the upkeep of its sales lines."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.bootstrap import run_bootstrap
from ordermart.plans.refresh import refresh_marts
from ordermart.sources.pairs import build_pairs
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.loader import start_fact_load

#: The tables a run writes, with their money column.
ACCOUNT = {
    "dim_date": None, "dim_product": None, "dim_user": None, "dim_category": None, "fact_sales": "revenue",
    "daily_sales": "total_revenue", "customer_ltv": "lifetime_value", "product_performance": "total_revenue",
}


def run_cycle(warehouse: Warehouse, stream: DataFrame, checkpoint: str, run_id: str, start: dt.date, end: dt.date) -> DataFrame:
    """Load the dimensions, then all new order messages, then rebuild the marts; returns ``table_account``.

    Each stage reads what the one before has saved.  A run that failed is simply
    started again with the same ``checkpoint``: dimensions and marts are written
    as whole versions, and the checkpoint and the loads' ids keep messages from
    being lost or loaded twice.  ``run_id`` marks the documents the run refused.
    """
    run_bootstrap(warehouse, start, end, run_id)
    query = start_fact_load(warehouse, stream, checkpoint, available_now=True)
    query.awaitTermination()
    refresh_marts(warehouse)
    return table_account(warehouse)


def table_account(warehouse: Warehouse) -> DataFrame:
    """Rows and revenue of every table that a run writes; the marts' revenue must agree."""
    def row(table: str, money: str | None) -> DataFrame:
        total = F.sum(money) if money else F.lit(None)
        return warehouse.read(table).agg(F.count(F.lit(1)).alias("rows"), total.cast("decimal(22,2)").alias("revenue")).select(
            F.lit(table).alias("table_name"), "rows", "revenue")

    return reduce(DataFrame.unionByName, (row(table, money) for table, money in ACCOUNT.items()))


def store_by_month(warehouse: Warehouse, lines: DataFrame, loads: list[str]) -> None:
    """Replace the sales lines, those of ``loads`` included, by ``lines`` in one folder per month of sale."""
    date = F.broadcast(warehouse.read("dim_date").select("date_id", (100 * F.col("year") + F.col("month")).alias("sale_month")))
    lines = lines.join(date, "date_id", "left").repartitionByRange("sale_month", "order_id")
    warehouse.replace("fact_sales", lines.sortWithinPartitions("sale_month", "order_id"), merged=loads, partition_by=["sale_month"])


def rewrite_sales_by_month(warehouse: Warehouse) -> DataFrame:
    """Join the sales lines of many small loads and store them by month of sale.

    Every line is kept as it is.  Reports on a date range (``sales_between``)
    then read only its months.  Loads that are appended meanwhile stay, and loads
    and pairs already stored are still recognised.  Rows are spread by month and
    order, so a busy month fills several files and not one task.  Returns the
    lines and revenue of each month; the month of lines without a calendar date
    is null.
    """
    loads = warehouse.loads("fact_sales")
    store_by_month(warehouse, warehouse.read("fact_sales", loads), loads)
    build_pairs(warehouse)
    return (warehouse.stored("fact_sales").groupBy("sale_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .select(F.floor(F.col("sale_month") / 100).cast("int").alias("year"), (F.col("sale_month") % 100).alias("month"), "rows", "revenue"))
