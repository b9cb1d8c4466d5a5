"""Product and user documents landed from the store API as JSON files.

Documents are read with the declared schemas; a field missing from a
document reads as null, a field of another type reads as null, and extra
fields are ignored.  ``multi_line`` reads files that hold one JSON array (or
one pretty-printed document) instead of one document per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import PRODUCT_FEED, USER_DOCS


def _read(spark: SparkSession, path: str, schema, multi_line: bool, fetched_at) -> DataFrame:
    body = schema[:-1] if "fetched_at" in schema.fieldNames() else schema
    df = spark.read.schema(body).option("multiLine", str(multi_line).lower()).json(path)
    stamp = F.current_timestamp() if fetched_at is None else F.lit(fetched_at).cast("timestamp")
    return df.withColumn("fetched_at", stamp)


def read_products(spark: SparkSession, path: str, multi_line: bool = False, fetched_at=None) -> DataFrame:
    """Product documents, stamped with their pull time (default: now)."""
    return _read(spark, path, PRODUCT_FEED, multi_line, fetched_at)


def read_users(spark: SparkSession, path: str, multi_line: bool = False, fetched_at=None) -> DataFrame:
    """Nested user documents, stamped with their pull time (default: now)."""
    return _read(spark, path, USER_DOCS, multi_line, fetched_at)
