"""The fact load: order messages to validated, deduplicated sales lines.

Every message ends in exactly one outcome:

* ``rejected`` with the first reason that applies, in this order:
  ``malformed`` (not a JSON object), ``missing_field`` (null order_id,
  user_id, quantity or price), ``bad_value`` (unit price or line revenue
  does not fit its decimal column), ``unknown_product`` (a product id the
  product dimension lacks), ``no_date`` (the UTC event date is null or
  outside the stored calendar);
* ``inserted`` when it is the first valid message of its
  (order_id, product_id) pair in arrival order (msg_time, msg_partition,
  msg_offset) and the pair is not stored yet; messages without a product id
  always load;
* ``duplicate`` otherwise.

Deduplication is an aggregation, not a window: ``min(struct(arrival, ...))``
per pair combines map-side, so a pair redelivered millions of times is reduced
inside each input task before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import utc_date
from ordermart.functions.keys import with_sequence
from ordermart.functions.money import to_line_revenue, to_price
from ordermart.operators.orders import parse_messages

REASONS = ("malformed", "missing_field", "bad_value", "unknown_product", "no_date")
OUTCOMES = ("received", "inserted", "duplicate", "rejected", "users_inferred")
FACT_COLUMNS = ["sale_id", "order_id", "user_id", "product_id", "date_id", "quantity",
                "unit_price", "revenue", "created_at"]
USER_COLUMNS = ["user_id", "username", "email", "first_name", "last_name", "phone",
                "address_city", "address_street", "address_zipcode"]
_CARRIED = ["user_id", "quantity", "unit_price", "revenue", "date_id"]


def classify_messages(messages: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every message with its parsed fields, money, date key and ``reason`` (null if valid)."""
    return judged(parse_messages(messages), dim_product, dim_date)


def judged(parsed: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``classify_messages`` over parsed messages."""
    d = (parsed
         .withColumn("unit_price", to_price(F.col("price")))
         .withColumn("revenue", to_line_revenue(F.col("price"), F.col("quantity")))
         .withColumn("event_date", utc_date(F.col("event_time"))))
    # The calendar is bounded by its date range, so it is broadcast.
    calendar = F.broadcast(dim_date.select(F.col("full_date").alias("event_date"), "date_id"))
    products = dim_product.select("product_id", F.lit(True).alias("_known_product"))
    d = d.join(calendar, "event_date", "left").join(products, "product_id", "left")
    reason = (F.when(~F.col("parse_ok"), F.lit("malformed"))
              .when(F.col("order_id").isNull() | F.col("user_id").isNull()
                    | F.col("quantity").isNull() | F.col("price").isNull(), F.lit("missing_field"))
              .when(F.col("unit_price").isNull() | F.col("revenue").isNull(), F.lit("bad_value"))
              .when(F.col("product_id").isNotNull() & F.col("_known_product").isNull(),
                    F.lit("unknown_product"))
              .when(F.col("date_id").isNull(), F.lit("no_date")))
    return d.withColumn("reason", reason).drop("_known_product")


def rejected_events(classified: DataFrame) -> DataFrame:
    """Quarantine rows: topic position, raw payload and reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("msg_partition", "msg_offset", "payload", "reason"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected messages as stored: with their arrival time, so that they can be loaded later."""
    return (classified.where(F.col("reason").isNotNull())
            .select("msg_partition", "msg_offset", "msg_time", "payload", "reason"))


def load_columns(classified: DataFrame) -> DataFrame:
    """What a load needs of classified messages; only rejected ones keep their payload.

    Payloads are most of a message's bytes, so without them a load can keep many more messages at hand.
    """
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    return classified.select("msg_partition", "msg_offset", "msg_time", payload, "parse_ok", "order_id", "product_id", *_CARRIED, "reason")


@dataclass
class FactLoad:
    """The outputs of one load over a set of messages."""

    classified: DataFrame
    facts: DataFrame
    new_lines: DataFrame | None = None  # the loaded lines before keys are assigned

    def rejects(self) -> DataFrame:
        return rejected_events(self.classified)

    def audit(self, inferred_users: DataFrame) -> DataFrame:
        """One row per outcome; received = inserted + duplicate + rejected."""
        counts = self.classified.agg(
            F.count(F.lit(1)).alias("received"),
            F.count("reason").alias("rejected"),
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("valid"))
        # Counting needs no surrogate keys, so count the lines before numbering.
        lines = self.new_lines if self.new_lines is not None else self.facts
        inserted = lines.agg(F.count(F.lit(1))).scalar()
        users = inferred_users.agg(F.count(F.lit(1))).scalar()
        row = counts.select("received", "rejected", "valid", inserted.alias("inserted"),
                            users.alias("users_inferred"))
        return row.select(F.explode(F.array(
            *[F.struct(F.lit(o).alias("outcome"), c.cast("long").alias("rows")) for o, c in [
                ("received", F.col("received")),
                ("inserted", F.col("inserted")),
                ("duplicate", F.col("valid") - F.col("inserted")),
                ("rejected", F.col("rejected")),
                ("users_inferred", F.col("users_inferred")),
            ]])).alias("r")).select("r.*")


def stored_pairs(fact: DataFrame) -> DataFrame:
    """(order_id, product_id) pairs already in the fact table."""
    return fact.where(F.col("product_id").isNotNull()).select("order_id", "product_id")


def load_facts(messages: DataFrame, fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
               load_time: Column | None = None, history_pairs: DataFrame | None = None, last_sale_id: int | None = None) -> FactLoad:
    """Classify messages and build the sales lines they add to ``fact``.

    ``history_pairs`` may replace the stored pairs the load is checked against
    (the streaming loader passes those of its batch only).  New ``sale_id``
    values continue after the largest stored one, or after ``last_sale_id`` if
    the caller knows it, numbered in topic order (partition, offset).
    """
    return load_classified(classify_messages(messages, dim_product, dim_date), fact, load_time, history_pairs, last_sale_id)


def load_classified(classified: DataFrame, fact: DataFrame, load_time: Column | None = None,
                    history_pairs: DataFrame | None = None, last_sale_id: int | None = None) -> FactLoad:
    """``load_facts`` over messages that are classified already."""
    load_time = F.current_timestamp() if load_time is None else load_time
    valid = classified.where(F.col("reason").isNull())
    arrival = ["msg_time", "msg_partition", "msg_offset"]

    # One aggregation serves both kinds of line: a pair groups all its
    # messages, while a line without a product id is its own group (keyed by
    # its unique topic position) and never matches a stored pair.
    solo = F.when(F.col("product_id").isNull(), F.struct("msg_partition", "msg_offset"))
    first = (valid.groupBy("order_id", "product_id", solo.alias("_solo"))
             .agg(F.min(F.struct(*arrival, *_CARRIED)).alias("w")))
    pairs = stored_pairs(fact) if history_pairs is None else history_pairs
    new_first = first.join(pairs, ["order_id", "product_id"], "left_anti")
    loaded = new_first.select("order_id", "product_id", *[F.col(f"w.{c}").alias(c)
                                                           for c in arrival + _CARRIED])

    largest = fact.agg(F.max("sale_id")).scalar() if last_sale_id is None else F.lit(last_sale_id)
    base = F.coalesce(largest, F.lit(0)).cast("long")
    keyed = with_sequence(loaded, "sale_id", base, group="msg_partition", position="msg_offset")
    facts = keyed.select("sale_id", "order_id", "user_id", "product_id", "date_id", "quantity",
                          "unit_price", "revenue", load_time.alias("created_at"))
    return FactLoad(classified=classified, facts=facts, new_lines=loaded)


def infer_missing_users(messages: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Placeholder users for ids seen in parseable messages but absent from ``dim_user``.

    A parseable message names its user even when something else is wrong with
    it, so the placeholder is created anyway (as the user would be once a
    real profile arrives).
    """
    return missing_users(parse_messages(messages), dim_user)


def missing_users(parsed: DataFrame, dim_user: DataFrame) -> DataFrame:
    """``infer_missing_users`` over messages already parsed (or classified)."""
    ids = (parsed.where(F.col("parse_ok") & F.col("user_id").isNotNull())
           .select("user_id").distinct())
    missing = ids.join(dim_user.select("user_id"), "user_id", "left_anti")
    return placeholder_users(missing)


def placeholder_users(ids: DataFrame) -> DataFrame:
    """The placeholder profile of each user id (username ``user<id>``, etc.)."""
    uid = F.col("user_id").cast("string")
    username = F.concat(F.lit("user"), uid)
    return ids.select(
        "user_id",
        username.alias("username"),
        F.concat(username, F.lit("@example.com")).alias("email"),
        F.lit("User").alias("first_name"),
        uid.alias("last_name"),
        F.lit("000-000-0000").alias("phone"),
        F.lit(None).cast("string").alias("address_city"),
        F.lit(None).cast("string").alias("address_street"),
        F.lit(None).cast("string").alias("address_zipcode"),
    )


def with_timestamps(users: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Dimension rows of new users, stamped with the load time."""
    load_time = F.current_timestamp() if load_time is None else load_time
    return users.select(*USER_COLUMNS, load_time.alias("created_at"), load_time.alias("updated_at"))
