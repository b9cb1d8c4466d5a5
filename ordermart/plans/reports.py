"""Dashboard panels and ad-hoc reports.

Operations panels read the star schema directly (every stored line counts);
business panels read the marts.  Top-k panels break ties by their key so the
result is deterministic; a top-k is one sort with a limit, which Spark runs as
a per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import line_mean, rounded_ratio


# -- operations panels (star schema) ----------------------------------------

def total_revenue(fact: DataFrame) -> DataFrame:
    """Sum of revenue over every stored line; null when there are none."""
    return fact.agg(F.sum("revenue").alias("total_revenue"))


def total_orders(fact: DataFrame) -> DataFrame:
    """Number of distinct orders over every stored line."""
    return fact.agg(F.countDistinct("order_id").alias("total_orders"))


def avg_order_value(fact: DataFrame) -> DataFrame:
    """Mean revenue per stored line, rounded once to cents."""
    totals = fact.agg(F.sum("revenue").alias("s"), F.count(F.lit(1)).alias("n"))
    return totals.select(rounded_ratio(F.col("s"), F.col("n"), 2).alias("avg_order_value"))


def fact_row_count(fact: DataFrame) -> DataFrame:
    """Number of stored sales lines."""
    return fact.agg(F.count(F.lit(1)).alias("rows"))


def _snowflake_lines(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame) -> DataFrame:
    product = dim_product.select("product_id", "category")
    category = dim_category.select("category_name")
    return (fact.join(product, "product_id", "inner")
            .join(category, F.col("category") == F.col("category_name"), "inner"))


def revenue_by_category(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Revenue per stored category through the product snowflake, highest first.

    Revenue is summed per product first, so only one row per product meets
    the product and category joins.
    """
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("revenue").alias("r")))
    return (_snowflake_lines(per_product, dim_product, dim_category)
            .groupBy("category_name").agg(F.sum("r").cast("decimal(22,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("category_name")))


def orders_by_category(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Distinct orders per stored category through the product snowflake."""
    return (_snowflake_lines(fact, dim_product, dim_category)
            .groupBy("category_name").agg(F.countDistinct("order_id").alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("category_name")))


def top_products_by_title(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product titles with the highest revenue; equal titles merge."""
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("revenue").alias("r")))
    product = dim_product.select("product_id", "product_title")
    return (per_product.join(product, "product_id", "inner")
            .groupBy("product_title").agg(F.sum("r").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_title"))
            .limit(n))


def revenue_by_minute(fact: DataFrame) -> DataFrame:
    """Revenue per minute of load time, oldest first, unloaded lines last."""
    return (fact.groupBy(F.date_trunc("minute", F.col("created_at")).alias("time"))
            .agg(F.sum("revenue").alias("revenue"))
            .orderBy(F.col("time").asc_nulls_last()))


def top_customers(fact: DataFrame, dim_user: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the highest revenue, with distinct orders."""
    per_user = (fact.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.countDistinct("order_id").alias("total_orders"),
                     F.sum("revenue").alias("total_revenue")))
    user = dim_user.select("user_id", "username", "email")
    return (per_user.join(user, "user_id", "inner")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("user_id"))
            .limit(n)
            .select("username", "email", "total_orders", "total_revenue"))


def top_customers_from_star(fact: DataFrame, dim_user: DataFrame, dim_date: DataFrame,
                            n: int = 10) -> DataFrame:
    """Top customers by value from the star schema; first/last order as event dates."""
    date = F.broadcast(dim_date.select("date_id", "full_date"))
    # Aggregating per user before the user join gives the same rows (each
    # user's figures depend only on its own lines) without a fact-sized join.
    lines = fact.where(F.col("user_id").isNotNull()).join(date, "date_id", "inner")
    per_user = (lines.groupBy("user_id")
                .agg(F.countDistinct("order_id").alias("lifetime_orders"),
                     F.sum("revenue").alias("lifetime_value"),
                     F.count(F.lit(1)).alias("_lines"),
                     F.min("full_date").alias("first_order_date"),
                     F.max("full_date").alias("last_order_date")))
    user = dim_user.select("user_id", "username", "email")
    return (per_user.join(user, "user_id", "inner")
            .withColumn("avg_order_value", line_mean(F.col("lifetime_value"), F.col("_lines")))
            .orderBy(F.col("lifetime_value").desc_nulls_first(), F.col("user_id"))
            .limit(n)
            .select("user_id", "username", "email", "lifetime_orders", "lifetime_value",
                    "avg_order_value", "first_order_date", "last_order_date"))


# -- business panels (marts) ------------------------------------------------

def _top_by_value(ltv: DataFrame, n: int) -> DataFrame:
    return ltv.orderBy(F.col("lifetime_value").desc_nulls_first(),
                       F.col("user_id").asc_nulls_last()).limit(n)


def customer_segments(ltv: DataFrame) -> DataFrame:
    """Number of customers per segment, largest first."""
    return (ltv.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.col("customer_count").desc(), F.col("customer_segment")))


def top_customers_by_ltv(ltv: DataFrame, n: int = 10) -> DataFrame:
    return _top_by_value(ltv, n).select(
        "username", "email", "lifetime_orders", "lifetime_value", "avg_order_value",
        "customer_segment", "customer_tenure_days")


def top_customers_from_mart(ltv: DataFrame, n: int = 10) -> DataFrame:
    return _top_by_value(ltv, n).select(
        "username", "email", "lifetime_orders", "lifetime_value", "avg_order_value",
        "first_order_date", "last_order_date", "customer_segment")


def ltv_leaders(ltv: DataFrame, n: int = 10) -> DataFrame:
    return _top_by_value(ltv, n)


def vip_revenue_pct(ltv: DataFrame) -> DataFrame:
    """Share of all lifetime value held by VIP customers, in percent (2 places)."""
    vip = F.sum(F.when(F.col("customer_segment") == "VIP", F.col("lifetime_value"))
                .otherwise(F.lit(0).cast("decimal(22,2)")))
    totals = ltv.agg(vip.alias("vip"), F.sum("lifetime_value").alias("total"))
    return totals.select(rounded_ratio(F.col("vip") * F.lit(100), F.col("total"), 2, precision=7)
                         .alias("vip_revenue_pct"))


def avg_ltv(ltv: DataFrame) -> DataFrame:
    totals = ltv.agg(F.sum("lifetime_value").alias("s"), F.count(F.lit(1)).alias("n"))
    return totals.select(rounded_ratio(F.col("s"), F.col("n"), 2).alias("avg_ltv"))


def avg_orders_per_customer(ltv: DataFrame) -> DataFrame:
    totals = ltv.agg(F.sum("lifetime_orders").alias("s"), F.count(F.lit(1)).alias("n"))
    return totals.select(rounded_ratio(F.col("s"), F.col("n"), 2).alias("avg_orders"))


def avg_tenure_days(ltv: DataFrame) -> DataFrame:
    totals = ltv.agg(F.sum("customer_tenure_days").alias("s"), F.count(F.lit(1)).alias("n"))
    return totals.select(rounded_ratio(F.col("s"), F.col("n"), 0).alias("avg_tenure_days"))


def category_performance(perf: DataFrame) -> DataFrame:
    """Per category of the product mart: revenue, units and products sold."""
    return (perf.groupBy("category")
            .agg(F.sum("total_revenue").cast("decimal(22,2)").alias("category_revenue"),
                 F.sum("total_units_sold").cast("long").alias("units_sold"),
                 F.count(F.lit(1)).alias("product_count"))
            .orderBy(F.col("category_revenue").desc_nulls_first(), F.col("category").asc_nulls_first()))


def product_rankings(perf: DataFrame, n: int = 15) -> DataFrame:
    return (perf.orderBy(F.col("revenue_rank").asc_nulls_last(), F.col("product_id").asc_nulls_last())
            .limit(n)
            .select("product_title", "category", "total_revenue", "total_units_sold",
                    "revenue_rank", "category_rank", "pct_of_total_revenue"))


def best_products(perf: DataFrame, max_rank: int = 5) -> DataFrame:
    """Every product ranked ``max_rank`` or better; ties may give more rows."""
    return perf.where(F.col("revenue_rank") <= max_rank).orderBy("revenue_rank", "product_id")


def sales_history(daily: DataFrame) -> DataFrame:
    return daily.orderBy(F.col("full_date").desc_nulls_first())


def daily_trend(daily: DataFrame) -> DataFrame:
    return (daily.select(F.col("full_date").alias("time"), "total_revenue", "total_orders",
                         "unique_customers", "avg_order_value")
            .orderBy(F.col("time").asc_nulls_last()))
