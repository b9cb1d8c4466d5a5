"""Dimension loads: calendar, products, users and categories.

All loads are set-based merges of incoming documents into the stored
dimension (a full outer join on the key), computed as a new version of the
table; nothing is deleted.  The latest document per key is chosen with an
aggregate (``max`` of a struct led by ``fetched_at``), which combines
map-side, so a key that appears in a large share of the documents is reduced
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.calendar import calendar_columns
from ordermart.functions.keys import next_keys_by_order
from ordermart.functions.money import to_price
from ordermart.schemas import PRODUCT_TEXT_LIMITS, USER_TEXT_LIMITS

DATE_COLUMNS = ["date_id", "full_date", "year", "quarter", "month", "month_name", "week", "day",
                "day_of_week", "day_name", "is_weekend", "is_holiday"]
PRODUCT_COLUMNS = ["product_id", "product_title", "category", "price", "created_at", "updated_at"]
USER_COLUMNS = ["user_id", "username", "email", "first_name", "last_name", "phone",
                "address_city", "address_street", "address_zipcode", "created_at", "updated_at"]
USER_ATTRIBUTES = ["username", "email", "first_name", "last_name", "phone",
                   "address_city", "address_street", "address_zipcode"]
# Attributes a document may change on a user the dimension already holds.
USER_UPDATE_COLUMNS = ("username", "email")


def _now(load_time: Column | None) -> Column:
    return F.current_timestamp() if load_time is None else load_time


# -- calendar -------------------------------------------------------------------

def populate_dim_date(spark: SparkSession, dim_date: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The stored calendar plus every day of [start, end] it lacks.

    New days get keys after the current maximum, consecutive in date order.
    An end before the start adds nothing.  The new rows are bounded by the
    length of the range.
    """
    days = (spark.range(1)
            .where(F.lit(start) <= F.lit(end))
            .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date")))
    new_days = days.join(dim_date.select("full_date"), "full_date", "left_anti")
    base = F.coalesce(dim_date.agg(F.max("date_id")).scalar(), F.lit(0)).cast("long")
    keyed = next_keys_by_order(new_days, "date_id", base, [F.col("full_date")])
    attrs = calendar_columns(F.col("full_date"))
    new_rows = keyed.select("date_id", "full_date", *[c.alias(n) for n, c in attrs.items()])
    return dim_date.select(*DATE_COLUMNS).unionByName(new_rows.select(*DATE_COLUMNS))


# -- products -------------------------------------------------------------------

def project_product_feed(feed: DataFrame) -> DataFrame:
    """Product documents as typed rows with the dimension's column names."""
    return feed.select(F.col("id").alias("product_id"), F.col("title").alias("product_title"),
                       "category", to_price(F.col("price")).alias("price"), "fetched_at")


def product_feed_reason(feed: DataFrame) -> Column:
    """Why a product document cannot enter the dimension (null when it can)."""
    return (F.when(F.col("id").isNull(), F.lit("missing_id"))
            .when(F.col("title").isNull() | F.col("category").isNull() | F.col("price").isNull(),
                  F.lit("missing_field"))
            .when((F.length("title") > PRODUCT_TEXT_LIMITS["product_title"])
                  | (F.length("category") > PRODUCT_TEXT_LIMITS["category"]), F.lit("too_long"))
            .when(to_price(F.col("price")).isNull(), F.lit("bad_price")))


def quarantine_product_feed(feed: DataFrame) -> DataFrame:
    """Invalid product documents with the first reason that applies."""
    return (feed.withColumn("reason", product_feed_reason(feed))
            .where(F.col("reason").isNotNull())
            .select("id", "title", "fetched_at", "reason"))


def latest_products(feed: DataFrame) -> DataFrame:
    """The winning valid document per product: latest fetch, then greatest title, category, price."""
    valid = feed.where(product_feed_reason(feed).isNull())
    win = F.max(F.struct("fetched_at", "title", "category", "price")).alias("w")
    return valid.groupBy(F.col("id").alias("product_id")).agg(win).select(
        "product_id", F.col("w.title").alias("product_title"), F.col("w.category").alias("category"),
        to_price(F.col("w.price")).alias("price"))


def upsert_dim_product(dim_product: DataFrame, feed: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Type-1 upsert: a winning document overwrites title, category and price."""
    now = _now(load_time)
    incoming = latest_products(feed).withColumn("_incoming", F.lit(True))
    stored = dim_product.select(*PRODUCT_COLUMNS).withColumn("_stored", F.lit(True))
    j = stored.alias("s").join(incoming.alias("i"), "product_id", "full_outer")
    has_new = F.col("_incoming").isNotNull()
    return j.select(
        "product_id",
        *[F.when(has_new, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in ["product_title", "category", "price"]],
        F.when(F.col("_stored").isNotNull(), F.col("s.created_at")).otherwise(now).alias("created_at"),
        F.when(has_new, now).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


# -- users ----------------------------------------------------------------------

def flatten_user_docs(docs: DataFrame) -> DataFrame:
    """Nested user documents as flat rows with the dimension's column names."""
    return docs.select(
        F.col("id").alias("user_id"), "username", "email",
        F.col("name.firstname").alias("first_name"), F.col("name.lastname").alias("last_name"),
        "phone",
        F.col("address.city").alias("address_city"), F.col("address.street").alias("address_street"),
        F.col("address.zipcode").alias("address_zipcode"),
        "fetched_at")


def user_doc_reason(flat: DataFrame) -> Column:
    """Why a flattened user document cannot enter the dimension (null when it can)."""
    too_long = F.lit(False)
    for col, limit in USER_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(col) > limit, F.lit(False))
    return (F.when(F.col("user_id").isNull(), F.lit("missing_id"))
            .when(too_long, F.lit("too_long")))


def quarantine_user_docs(docs: DataFrame) -> DataFrame:
    """Invalid user documents with the first reason that applies."""
    flat = flatten_user_docs(docs)
    return (flat.withColumn("reason", user_doc_reason(flat)).where(F.col("reason").isNotNull())
            .select(F.col("user_id").alias("id"), "username", "fetched_at", "reason"))


def upsert_dim_user(dim_user: DataFrame, docs: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Upsert user documents.

    Valid documents are ordered per user by ``fetched_at``, ties by email then
    username (nulls last).  A user already in the dimension takes only username and email
    from the last document (a null included) and keeps everything else, so a
    placeholder keeps its first name 'User'.  A new user takes username and
    email from the last document and every other attribute from the first.
    """
    now = _now(load_time)
    flat = flatten_user_docs(docs)
    valid = flat.where(user_doc_reason(flat).isNull())
    # Ascending order with nulls last, as SQL orders by default: a null email
    # or username sorts after every value.
    order = [F.col("fetched_at"),
             F.col("email").isNull().alias("_email_null"), F.col("email"),
             F.col("username").isNull().alias("_username_null"), F.col("username")]
    rest = [c for c in USER_ATTRIBUTES if c not in ("email", "username")]
    per_user = valid.groupBy("user_id").agg(
        F.max(F.struct(*order)).alias("last"),
        F.min(F.struct(*order, *[F.col(c) for c in rest])).alias("first"))
    incoming = per_user.select(
        "user_id",
        *[F.col(f"last.{c}").alias(c) for c in USER_UPDATE_COLUMNS],
        *[F.col(f"first.{c}").alias(c) for c in rest],
        F.lit(True).alias("_incoming"))
    stored = dim_user.select(*USER_COLUMNS).withColumn("_stored", F.lit(True))
    j = stored.alias("s").join(incoming.alias("i"), "user_id", "full_outer")
    is_stored = F.col("_stored").isNotNull()
    has_new = F.col("_incoming").isNotNull()

    def attr(c: str) -> Column:
        if c in USER_UPDATE_COLUMNS:
            return F.when(has_new, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        return F.when(is_stored, F.col(f"s.{c}")).otherwise(F.col(f"i.{c}")).alias(c)

    return j.select(
        "user_id", *[attr(c) for c in USER_ATTRIBUTES],
        F.when(is_stored, F.col("s.created_at")).otherwise(now).alias("created_at"),
        F.when(has_new, now).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


# -- categories -------------------------------------------------------------------

def add_new_categories(dim_category: DataFrame, dim_product: DataFrame,
                       load_time: Column | None = None) -> DataFrame:
    """Stored categories plus each product category they lack (exact text).

    New names get keys above the current maximum, in name order.  The
    dimension holds one row per distinct category name, a small set.
    """
    now = _now(load_time)
    names = (dim_product.where(F.col("category").isNotNull())
             .select(F.col("category").alias("category_name")).distinct())
    new_names = names.join(dim_category.select("category_name"), "category_name", "left_anti")
    base = F.coalesce(dim_category.agg(F.max("category_id")).scalar(), F.lit(0)).cast("long")
    keyed = next_keys_by_order(new_names, "category_id", base, [F.col("category_name")])
    new_rows = keyed.select("category_id", "category_name", now.alias("created_at"))
    return dim_category.select("category_id", "category_name", "created_at").unionByName(new_rows)

