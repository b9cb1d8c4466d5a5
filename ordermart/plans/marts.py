"""The staging view and the three marts.

``stg_sales`` enriches every loaded sales line (non-null ``created_at``) with
product, user and calendar attributes, keeping lines without a match.  The
marts are defined over it, but each one is planned to touch only what it
needs: the sales lines are aggregated by the mart's key *before* the one
dimension it uses is joined, so the large fact table is never joined to a
dimension it does not read and never shuffled more than once.  Grouping by the
key and then joining its attributes gives the same rows as grouping by key and
attributes, because the dimensions are keyed.

Calendar joins are broadcast: ``dim_date`` holds one row per day, a size fixed
by its date range.  Product and user joins are left to the planner, which
broadcasts them only when their measured size is under the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import whole_days_between
from ordermart.functions.money import line_mean, rounded_ratio
from ordermart.functions.ranking import ranks_desc

FACT_COLUMNS = ["sale_id", "order_id", "user_id", "product_id", "date_id", "quantity",
                "unit_price", "revenue", "created_at"]

# Lifetime distinct orders at which a customer becomes Regular and VIP.
REGULAR_FROM_ORDERS = 10
VIP_FROM_ORDERS = 20


def loaded_lines(fact: DataFrame) -> DataFrame:
    """Sales lines written by a load (``created_at`` set)."""
    return fact.where(F.col("created_at").isNotNull())


def stg_sales(fact: DataFrame, dim_product: DataFrame, dim_user: DataFrame,
              dim_date: DataFrame) -> DataFrame:
    """Loaded sales lines with product, user and calendar attributes (left joins)."""
    product = dim_product.select("product_id", "product_title", "category")
    user = dim_user.select("user_id", "username", "email")
    date = F.broadcast(dim_date.select("date_id", "full_date", "year", "month", "quarter"))
    return (loaded_lines(fact).select(*FACT_COLUMNS)
            .join(product, "product_id", "left")
            .join(user, "user_id", "left")
            .join(date, "date_id", "left")
            .select(*FACT_COLUMNS, "product_title", "category", "username", "email",
                    "full_date", "year", "month", "quarter"))


def _calendar_of_lines(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    date = F.broadcast(dim_date.select("date_id", "full_date", "year", "month", "quarter"))
    return loaded_lines(fact).join(date, "date_id", "left")


def daily_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day: orders, customers, units, revenue and line statistics.

    Lines without a calendar match form one row with a null date.  Newest day
    first, the null day before all others.
    """
    lines = _calendar_of_lines(fact, dim_date)
    out = (lines.groupBy("full_date", "year", "month", "quarter")
           .agg(F.countDistinct("order_id").alias("total_orders"),
                F.countDistinct("user_id").alias("unique_customers"),
                F.sum("quantity").cast("long").alias("total_items_sold"),
                F.sum("revenue").alias("total_revenue"),
                F.count(F.lit(1)).alias("_lines"),
                F.max("revenue").alias("max_order_value"),
                F.min("revenue").alias("min_order_value")))
    return (out.withColumn("avg_order_value", line_mean(F.col("total_revenue"), F.col("_lines")))
            .select("full_date", "year", "month", "quarter", "total_orders", "unique_customers",
                    "total_items_sold", "total_revenue", "avg_order_value",
                    "max_order_value", "min_order_value")
            .orderBy(F.col("full_date").desc_nulls_first()))


def segment(orders):
    """Customer segment from lifetime distinct orders."""
    return (F.when(orders >= VIP_FROM_ORDERS, F.lit("VIP"))
            .when(orders >= REGULAR_FROM_ORDERS, F.lit("Regular"))
            .otherwise(F.lit("Casual")))


def customer_ltv(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Per customer: lifetime orders, value, items, first/last load time, tenure, segment.

    Lines with a null user form one row; users missing from ``dim_user`` keep
    null username and email.  Highest lifetime value first.
    """
    per_user = (loaded_lines(fact).groupBy("user_id")
                .agg(F.countDistinct("order_id").alias("lifetime_orders"),
                     F.sum("revenue").alias("lifetime_value"),
                     F.count(F.lit(1)).alias("_lines"),
                     F.sum("quantity").cast("long").alias("total_items_purchased"),
                     F.min("created_at").alias("first_order_date"),
                     F.max("created_at").alias("last_order_date")))
    return with_names(per_user
                      .withColumn("avg_order_value", line_mean(F.col("lifetime_value"), F.col("_lines")))
                      .withColumn("customer_tenure_days",
                                  whole_days_between(F.col("first_order_date"), F.col("last_order_date")))
                      .withColumn("customer_segment", segment(F.col("lifetime_orders"))), dim_user)


def with_names(customers: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Figures per customer with current username and email, as ``customer_ltv`` lists them."""
    user = dim_user.select("user_id", "username", "email")
    return (customers.join(user, "user_id", "left")
            .select("user_id", "username", "email", "lifetime_orders", "lifetime_value",
                    "avg_order_value", "total_items_purchased", "first_order_date",
                    "last_order_date", "customer_tenure_days", "customer_segment")
            .orderBy(F.col("lifetime_value").desc_nulls_first(), F.col("user_id").asc_nulls_last()))


def percent_of(part, whole):
    """100 x part / whole as DECIMAL(7,2), rounded half away from zero; null if whole is 0."""
    return rounded_ratio(part * F.lit(100), whole, 2, precision=7)


def product_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product: title, category, orders, units, revenue and mean sale price."""
    per_product = (loaded_lines(fact).groupBy("product_id")
                   .agg(F.countDistinct("order_id").alias("times_ordered"),
                        F.sum("quantity").cast("long").alias("total_units_sold"),
                        F.sum("revenue").alias("total_revenue"),
                        F.sum("unit_price").alias("_price_sum"),
                        F.count("unit_price").alias("_price_n")))
    return with_titles(per_product.withColumn("avg_sale_price", line_mean(F.col("_price_sum"), F.col("_price_n")))
                       .drop("_price_sum", "_price_n"), dim_product)


def with_titles(products: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Figures per product with current title and category."""
    return products.join(dim_product.select("product_id", "product_title", "category"), "product_id", "left")


def product_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """``product_sales`` with ranks and each product's share of all revenue.

    Ranks follow SQL ``RANK()`` (ties share a rank, gaps follow), globally and
    within a category (a null category is one group).  Highest revenue first.
    """
    # Two columns of the sales lines, added up in place, are cheaper than a second grouping by product.
    grand_total = loaded_lines(fact).agg(F.sum("revenue")).scalar()
    return with_ranks(product_sales(fact, dim_product), grand_total)


def with_ranks(products: DataFrame, grand_total: Column) -> DataFrame:
    """``product_sales`` with ranks and shares of ``grand_total``, as ``product_performance`` lists them."""
    rows = ranks_desc(products, "total_revenue", {"revenue_rank": [], "category_rank": ["category"]})
    return (rows.withColumn("pct_of_total_revenue", percent_of(F.col("total_revenue"), grand_total))
            .select("product_id", "product_title", "category", "times_ordered", "total_units_sold",
                    "total_revenue", "avg_sale_price", "revenue_rank", "category_rank",
                    "pct_of_total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_id").asc_nulls_last()))
