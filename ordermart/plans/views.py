"""Summary views over the star schema (all stored lines, no load-time filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import line_mean

TOP_PRODUCTS = 100


def sales_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product category: distinct orders, units, revenue, mean line revenue."""
    product = dim_product.select("product_id", "category")
    return (fact.join(product, "product_id", "inner")
            .groupBy("category")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.sum("revenue").alias("total_revenue"),
                 F.count(F.lit(1)).alias("_lines"))
            .withColumn("avg_order_value", line_mean(F.col("total_revenue"), F.col("_lines")))
            .drop("_lines")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category")))


def sales_by_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day with sales: distinct orders and revenue, newest first."""
    date = F.broadcast(dim_date.select("date_id", "full_date", "year", "month", "month_name"))
    return (fact.join(date, "date_id", "inner")
            .groupBy("full_date", "year", "month", "month_name")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("revenue").alias("total_revenue"))
            .orderBy(F.col("full_date").desc()))


def top_products_view(fact: DataFrame, dim_product: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the highest revenue, with orders and units."""
    per_product = (fact.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.countDistinct("order_id").alias("order_count"),
                        F.sum("quantity").cast("long").alias("quantity_sold"),
                        F.sum("revenue").alias("total_revenue")))
    product = dim_product.select("product_id", "product_title", "category")
    return (per_product.join(product, "product_id", "inner")
            .select("product_id", "product_title", "category", "order_count",
                    "quantity_sold", "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_id"))
            .limit(n))


def price_vs_list_price(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per stored product: lines sold, mean sale price, and lines sold below or above list price.

    Sale prices come from the order lines as the customer saw them, while the
    dimension holds the latest list price; the gap shows stale catalogue
    prices and discounts.  Lines are first counted per (product, sale price),
    a small set, and only that is joined to the dimension.
    """
    by_price = (fact.where(F.col("product_id").isNotNull())
                .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n")))
    product = dim_product.select("product_id", "product_title", F.col("price").alias("list_price"))
    below = F.when(F.col("unit_price") < F.col("list_price"), F.col("n")).otherwise(F.lit(0))
    above = F.when(F.col("unit_price") > F.col("list_price"), F.col("n")).otherwise(F.lit(0))
    return (by_price.join(product, "product_id", "inner")
            .groupBy("product_id", "product_title", "list_price")
            .agg(F.sum("n").cast("long").alias("lines"),
                 F.sum(F.col("unit_price") * F.col("n")).alias("_price_sum"),
                 F.min("unit_price").alias("min_unit_price"),
                 F.max("unit_price").alias("max_unit_price"),
                 F.sum(below).cast("long").alias("below_list_lines"),
                 F.sum(above).cast("long").alias("above_list_lines"))
            .select("product_id", "product_title", "list_price", "lines",
                    line_mean(F.col("_price_sum"), F.col("lines")).alias("avg_unit_price"),
                    "min_unit_price", "max_unit_price", "below_list_lines", "above_list_lines")
            .orderBy("product_id"))
