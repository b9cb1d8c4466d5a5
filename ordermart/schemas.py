"""Declared schemas of the warehouse, the topic and the source documents.

Nothing in ordermart infers a schema: tables, documents and message payloads
are read with the types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw topic records: one JSON order line per message.
ORDER_MESSAGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# The eight fields of an order line on the wire, in wire order.
ORDER_FIELDS = ("order_id", "user_id", "product_id", "product_title", "category",
                "price", "quantity", "timestamp")

PRODUCT_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StructType([
        T.StructField("rate", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ])),
    T.StructField("fetched_at", T.TimestampType()),
])

USER_DOCS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("name", T.StructType([
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
    ])),
    T.StructField("address", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("geolocation", T.StructType([
            T.StructField("lat", T.StringType()),
            T.StructField("long", T.StringType()),
        ])),
    ])),
    T.StructField("fetched_at", T.TimestampType()),
])

PRICE = T.DecimalType(10, 2)
LINE_REVENUE = T.DecimalType(12, 2)

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

DIM_USER = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address_city", T.StringType()),
    T.StructField("address_street", T.StringType()),
    T.StructField("address_zipcode", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_holiday", T.BooleanType()),
])

DIM_CATEGORY = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

FACT_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", PRICE),
    T.StructField("revenue", LINE_REVENUE),
    T.StructField("created_at", T.TimestampType()),
])

TABLES = {
    "order_messages": ORDER_MESSAGES,
    "product_feed": PRODUCT_FEED,
    "user_docs": USER_DOCS,
    "dim_product": DIM_PRODUCT,
    "dim_user": DIM_USER,
    "dim_date": DIM_DATE,
    "dim_category": DIM_CATEGORY,
    "fact_sales": FACT_SALES,
}

# Longest text each dimension column accepts (the warehouse's VARCHAR sizes).
PRODUCT_TEXT_LIMITS = {"product_title": 255, "category": 100}
USER_TEXT_LIMITS = {
    "username": 100, "email": 255, "first_name": 100, "last_name": 100,
    "phone": 50, "address_city": 100, "address_street": 255, "address_zipcode": 20,
}
CATEGORY_NAME_LIMIT = 100

# Tables written only by loads: quarantines, audits and the lookup of stored pairs.
REJECTED_ORDER_EVENTS = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])
SETTLED_ORDER_EVENTS = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
])
SALES_PAIRS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
])
LOAD_RUNS = T.StructType([
    T.StructField("started_at", T.TimestampType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("messages", T.LongType()),
    T.StructField("messages_per_second", T.DoubleType()),
    T.StructField("error", T.StringType()),
])
ORDER_LOAD_AUDIT = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("rows", T.LongType()),
])
PRODUCT_FEED_REJECTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
USER_DOCS_REJECTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
LOAD_TABLES = {
    "rejected_order_events": REJECTED_ORDER_EVENTS,
    "settled_order_events": SETTLED_ORDER_EVENTS,
    "sales_pairs": SALES_PAIRS,
    "load_runs": LOAD_RUNS,
    "order_load_audit": ORDER_LOAD_AUDIT,
    "product_feed_rejects": PRODUCT_FEED_REJECTS,
    "user_docs_rejects": USER_DOCS_REJECTS,
}
TABLES.update(LOAD_TABLES)
