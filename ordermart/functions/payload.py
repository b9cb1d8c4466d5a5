"""Typed fields of an order-line JSON payload.

The payload is read once with ``from_json`` and a declared schema, each field as a
VARIANT, which keeps the JSON type that was sent: an id written as text or with a
fraction is not an id, and the timestamp keeps all its decimal digits, so that
those below the microsecond are dropped and not rounded.

Field names are matched exactly (case-sensitive) and extra fields are ignored.
As many producers do, payloads may hold bare NaN and Infinity and may repeat a
name; the last value counts, and a number that isn't finite is null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = ("array<struct<order_id: variant, user_id: variant, product_id: variant, product_title: variant, "
                  "category: variant, price: variant, quantity: variant, timestamp: variant>>")
#: Stands behind the payload in an array.  Spark stops reading where a value ends, so
#: only a payload that is one whole object has this as the second element.
END = "end of payload"


def _is(v: Column, json_type: str) -> Column:
    """Whether a variant has a type; JSON integers that fit a long are BIGINT."""
    return F.schema_of_variant(v) == F.lit(json_type)


def _is_number(v: Column) -> Column:
    return F.regexp_like(F.schema_of_variant(v), F.lit("^(BIGINT|DECIMAL|DOUBLE)"))


def instant(seconds: Column) -> Column:
    """Exact epoch seconds (DECIMAL(38,18)) as a timestamp, truncated toward zero to microseconds."""
    # Only instants from year 1 to year 9999 are timestamps.
    return F.when((seconds > F.lit(BEFORE_FIRST)) & (seconds < F.lit(AFTER_LAST)), seconds.cast("timestamp"))


# Epoch seconds: the microsecond before 0001-01-01 00:00:00 UTC, and 10000-01-01 00:00:00 UTC.
BEFORE_FIRST = Decimal("-62135596800.000001")
AFTER_LAST = Decimal("253402300800")


def parse_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed order-line columns of a payload column to ``df``.

    ``parse_ok`` is true when the payload is one JSON object; when it is false
    every field is null.  ``event_time`` is the timestamp's instant with digits
    below the microsecond dropped.  The work is staged so that the JSON parse,
    the price and the exact timestamp are each computed once per row.
    """
    framed = F.concat(F.lit("["), F.col(payload), F.lit(f', {{"order_id": "{END}"}}]'))
    read = F.from_json(framed, PAYLOAD_SCHEMA, {"allowSingleQuotes": "false"})
    end = F.try_variant_get(F.get("_read", F.lit(1))["order_id"], "$", "string")
    whole = (F.size("_read") == 2) & F.get("_read", F.lit(0)).isNotNull() & (end == END)
    j = F.col("_j")
    staged = (df.withColumn("_read", read).withColumn("parse_ok", F.coalesce(whole, F.lit(False)))
              .withColumn("_j", F.when(F.col("parse_ok"), F.get("_read", F.lit(0))))
              .withColumn("_ts", F.when(_is_number(j["timestamp"]), F.try_variant_get(j["timestamp"], "$", "decimal(38,18)")))
              .withColumn("_price", F.when(_is_number(j["price"]), F.try_variant_get(j["price"], "$", "double")))
              .withColumn("_time", instant(F.col("_ts"))))

    def integer(name: str, kind: str) -> Column:
        return F.when(_is(j[name], "BIGINT"), F.try_variant_get(j[name], "$", kind)).alias(name)

    def text(name: str) -> Column:
        return F.when(_is(j[name], "STRING"), F.variant_get(j[name], "$", "string")).alias(name)

    fields = F.struct(
        F.col("parse_ok"), integer("order_id", "long"), integer("user_id", "long"), integer("product_id", "long"),
        text("product_title"), text("category"), F.when(F.abs("_price") < float("inf"), F.col("_price")).alias("price"),
        integer("quantity", "int"), F.col("_time").alias("event_time"))
    # The typed fields come out of a generator (one row in, one row out).
    # Filters on them therefore stay above it: the optimizer cannot push a
    # predicate such as "order_id is not null" below the parse, where it
    # would re-parse the payload once per predicate.
    return staged.select(*[F.col(c) for c in df.columns], F.inline(F.array(fields)))
