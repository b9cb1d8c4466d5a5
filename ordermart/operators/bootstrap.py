"""Initial or scheduled dimension load: calendar, products, users, categories.

``build_dimensions`` computes the four merged dimensions (categories from the
upserted products).  ``run_bootstrap`` writes them: each dimension as a new
version that readers see only when it is complete, and invalid documents to
quarantine tables under the load's identifier.  Re-running on the
same documents rewrites the same keys and attribute values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import dimensions
from ordermart.sources.warehouse import Warehouse


@dataclass
class Dimensions:
    dim_date: DataFrame
    dim_product: DataFrame
    dim_user: DataFrame
    dim_category: DataFrame
    product_rejects: DataFrame
    user_rejects: DataFrame

    def named(self) -> list[tuple[str, DataFrame]]:
        return [("dim_date", self.dim_date), ("dim_product", self.dim_product),
                ("dim_user", self.dim_user), ("dim_category", self.dim_category)]


def build_dimensions(spark: SparkSession, dim_date: DataFrame, dim_product: DataFrame,
                     product_feed: DataFrame, dim_user: DataFrame, user_docs: DataFrame,
                     dim_category: DataFrame, start: dt.date, end: dt.date,
                     load_time: Column | None = None) -> Dimensions:
    now = F.current_timestamp() if load_time is None else load_time
    products = dimensions.upsert_dim_product(dim_product, product_feed, now)
    return Dimensions(
        dim_date=dimensions.populate_dim_date(spark, dim_date, start, end),
        dim_product=products,
        dim_user=dimensions.upsert_dim_user(dim_user, user_docs, now),
        dim_category=dimensions.add_new_categories(dim_category, products, now),
        product_rejects=dimensions.quarantine_product_feed(product_feed),
        user_rejects=dimensions.quarantine_user_docs(user_docs),
    )


def dimension_counts(built: Dimensions) -> DataFrame:
    return row_counts(dict(built.named()), "dimension")


def row_counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One row per table with its number of ``rows``; ``name`` is the column with the tables' names."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias(name), "rows") for table, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def run_bootstrap(warehouse: Warehouse, start: dt.date, end: dt.date, load_id: str) -> DataFrame:
    """Load and swap in all four dimensions; returns their row counts.

    Each dimension takes in the loads that were there when it was read.  Rows
    appended later, such as placeholder users of a running fact load, stay.
    """
    load_time = F.lit(warehouse.spark.range(1).select(F.current_timestamp()).first()[0])
    feed, docs = warehouse.read("product_feed"), warehouse.read("user_docs")
    warehouse.append_load("product_feed_rejects", dimensions.quarantine_product_feed(feed), load_id)
    warehouse.append_load("user_docs_rejects", dimensions.quarantine_user_docs(docs), load_id)
    # Categories come last, from the products as stored.
    steps = {
        "dim_date": lambda stored: dimensions.populate_dim_date(warehouse.spark, stored, start, end),
        "dim_product": lambda stored: dimensions.upsert_dim_product(stored, feed, load_time),
        "dim_user": lambda stored: dimensions.upsert_dim_user(stored, docs, load_time),
        "dim_category": lambda stored: dimensions.add_new_categories(stored, warehouse.read("dim_product"), load_time),
    }
    for name, step in steps.items():
        loads = warehouse.loads(name)
        warehouse.replace(name, step(warehouse.read(name, loads)), merged=loads)
    return row_counts({name: warehouse.read(name) for name in steps}, "dimension")
