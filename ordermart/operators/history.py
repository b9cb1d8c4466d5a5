"""Product history: what the dimension overwrites, kept with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import to_price
from ordermart.operators.dimensions import product_feed_reason
from ordermart.sources.warehouse import Warehouse

_ATTRIBUTES = ["product_title", "category", "price"]


def product_history(known: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of a product's title, category and price, numbered from 1.

    ``known`` is the product dimension, whose rows come before every pull, or an
    earlier history, which is continued.  A pull that changes nothing starts no
    version, so only pulls that differ from the one before are kept, and running
    the same feed again gives the same history.  A version is valid from its
    first pull (null for a row of the dimension) to that of the next version.
    """
    valid = feed.where(product_feed_reason(feed).isNull())
    # Of several documents pulled at one time, the dimension's rule picks one.
    pulled = (valid.groupBy(F.col("id").alias("product_id"), F.col("fetched_at").alias("valid_from"))
              .agg(F.max(F.struct("title", "category", "price")).alias("d"))
              .select("product_id", F.col("d.title").alias("product_title"), F.col("d.category").alias("category"),
                      to_price(F.col("d.price")).alias("price"), "valid_from"))
    start = F.col("valid_from") if "valid_from" in known.columns else F.lit(None).cast("timestamp").alias("valid_from")
    pulls = known.select("product_id", *_ATTRIBUTES, start).unionByName(pulled).dropDuplicates(["product_id", "valid_from"])
    by_time = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    content = F.struct(*_ATTRIBUTES)
    starts = pulls.withColumn("_same", content.eqNullSafe(F.lag(content).over(by_time))).where(~F.col("_same"))
    return starts.select("product_id", F.row_number().over(by_time).alias("version"), *_ATTRIBUTES, "valid_from",
                         F.lead("valid_from").over(by_time).alias("valid_to"))


def save_product_history(warehouse: Warehouse) -> DataFrame:
    """Bring the saved history up to date; run it before the dimension takes in the same documents for the first time."""
    name = "product_history"
    known = warehouse.read(name if warehouse.exists(name) else "dim_product")
    warehouse.replace(name, product_history(known, warehouse.read("product_feed")))
    return warehouse.read(name)


def category_revenue_as_sold(sales: DataFrame, history: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue by the category a product had at the end of the day of sale, beside its category now.

    Sales are added up per product and day before they meet the versions, so a
    best seller joins with one row a day.  Before its first pull a product has
    its first category; without a calendar date the category at sale is null.
    """
    date = F.broadcast(dim_date.select("date_id", "full_date"))
    daily = (sales.join(date, "date_id", "left").groupBy("product_id", "full_date")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")))
    midnight = F.date_add("full_date", 1).cast("timestamp")
    then = history.select(F.col("product_id").alias("_then"), "version", F.col("category").alias("category_as_sold"), "valid_from", "valid_to")
    in_force = ((F.col("version") == 1) | (F.col("valid_from") < midnight)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight))
    now = history.where("valid_to IS NULL").select("product_id", F.col("category").alias("category_now"))
    return (daily.join(then, (F.col("product_id") == F.col("_then")) & F.col("full_date").isNotNull() & in_force, "left").join(now, "product_id", "left")
            .groupBy("category_as_sold", "category_now")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
