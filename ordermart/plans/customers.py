"""How customers come back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of one order that are paired in one group.
ORDER_PART = 1_000


def customer_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly cohorts: customers by the month of their first purchase, how many
    of them bought again each later month, and for how much.

    Purchases are first added up per customer and month, so a customer with a
    tenth of all lines takes part in the later steps with one row a month.  Lines
    without a user or a calendar date are left out.
    """
    date = F.broadcast(dim_date.select("date_id", F.trunc("full_date", "month").alias("month")))
    monthly = (fact.where(F.col("user_id").isNotNull()).join(date, "date_id")
               .groupBy("user_id", "month").agg(F.sum("revenue").alias("revenue")))
    # Both sides of this join are spread by user already.
    cohort = monthly.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    active = monthly.join(cohort, "user_id")
    since = F.months_between("month", "cohort_month").cast("int")
    table = (active.groupBy("cohort_month", since.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
    # Every customer is active in the first month, so that row has the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return table.select("cohort_month", "months_since", size.alias("cohort_customers"), "active_customers", "revenue")


def bought_together(fact: DataFrame, dim_product: DataFrame, companions: int = 5, order_part: int = ORDER_PART) -> DataFrame:
    """For every product, the products that most orders hold together with it.

    Products of an order are paired by a join on the order.  An order with more
    than ``order_part`` products is cut into parts that meet each other one by
    one, so no task gets all its pairs.  Each pair is counted once, with its
    smaller product first, and mirrored afterwards.
    """
    lines = fact.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / F.lit(order_part)).cast("int")
    lines = lines.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))
    left = lines.select("order_id", "part", F.col("product_id").alias("low"))
    right = lines.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("high"))
    counted = left.join(right, ["order_id", "part"]).where("low < high").groupBy("low", "high").agg(F.count(F.lit(1)).alias("shared_orders"))
    both = counted.select(F.explode(F.array(F.struct(F.col("low").alias("product_id"), F.col("high").alias("companion_id")),
                                            F.struct(F.col("high").alias("product_id"), F.col("low").alias("companion_id")))).alias("pair"),
                          "shared_orders").select("pair.*", "shared_orders")
    # Spark cuts each task's rows to the best few before it gathers a product's companions.
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id"))
    best = both.withColumn("companion_rank", place).where(F.col("companion_rank") <= companions)
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    title = dim_product.select("product_id", "product_title")
    companion = dim_product.select(F.col("product_id").alias("companion_id"), F.col("product_title").alias("companion_title"))
    return (best.join(orders, "product_id").join(title, "product_id", "left").join(companion, "companion_id", "left")
            .select("product_id", "companion_rank", "companion_id", "product_title", "companion_title", "shared_orders",
                    (F.col("shared_orders") / F.col("orders")).alias("share")))
