"""What became of every order message: in the fact load, and in the revenue stream.

A message is found again by its topic position, never by its order or product,
so a reseller's order or a best seller isn't gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.keys import numbered
from ordermart.operators import facts
from ordermart.operators.orders import is_complete
from ordermart.session import materialized
from ordermart.streaming.revenue import REVENUE, exact_total, stream_revenue

POSITION = ["msg_partition", "msg_offset"]
ARRIVAL = ["msg_time", *POSITION]
_KEPT = [*ARRIVAL, "parse_ok", "order_id", "user_id", "product_id", "product_title", "category", "price", "quantity",
         "event_time", "unit_price", "revenue", "date_id", "reason"]


def classified_once(messages: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every message as the fact load sees it, parsed once and stored without its payload."""
    return materialized(facts.classify_messages(messages, dim_product, dim_date).select(*_KEPT), "classified-messages")


def load_fates(load: facts.FactLoad) -> DataFrame:
    """Every message of a load with its ``load_fate``: ``inserted``,
    ``duplicate``, or the reason of its rejection.

    Rows that share a topic position are copies of one record; only one of them
    can be inserted.
    """
    copy = F.row_number().over(Window.partitionBy(*POSITION).orderBy("msg_time"))
    inserted = load.new_lines.select(*POSITION, F.lit(1).alias("_copy"), F.lit("inserted").alias("_fate"))
    return (load.classified.withColumn("_copy", copy).join(inserted, [*POSITION, "_copy"], "left")
            .withColumn("load_fate", F.coalesce("reason", "_fate", F.lit("duplicate"))).drop("_fate"))


# -- audit of a replay in batches -----------------------------------------------

def audit_by_batch(classified: DataFrame, fact: DataFrame, dim_user: DataFrame, batch_size: int) -> DataFrame:
    """One row per batch of ``batch_size`` messages in arrival order: what a
    topic replayed in such batches would insert, skip, reject and infer.

    A batch sees what earlier ones stored, so the first valid message of an
    (order, product) pair is inserted in whichever batch it falls, and a user is
    inferred in the batch that names it first.  Both follow from one load over
    all messages; only their number in arrival order has to be known.
    """
    if batch_size < 1:
        raise ValueError("a batch holds at least one message")
    named = (classified.where(F.col("parse_ok") & F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min(F.struct(*ARRIVAL)).alias("first")))
    inferred = (named.join(dim_user.select("user_id"), "user_id", "left_anti")
                .select(*[F.col(f"first.{c}").alias(c) for c in POSITION], F.lit(1).alias("_copy"), F.lit(1).alias("_inferred")))
    fates = (load_fates(facts.load_classified(classified, fact)).join(inferred, [*POSITION, "_copy"], "left")
             .select(*ARRIVAL, "load_fate", "_inferred"))
    fate = F.col("load_fate")
    batch_no = F.floor(F.col("number") / F.lit(batch_size)) + 1
    return (numbered(fates, "number", *ARRIVAL).groupBy(batch_no.cast("long").alias("batch_no"))
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count_if(fate == "inserted").alias("inserted"),
                 F.count_if(fate == "duplicate").alias("duplicate"),
                 F.count_if(fate.isin(*facts.REASONS)).alias("rejected"),
                 F.count("_inferred").alias("users_inferred")))


# -- stream against warehouse ------------------------------------------------------

def stream_fates(messages: DataFrame) -> DataFrame:
    """Add ``stream_fate`` and ``line_revenue``, as the exact revenue stream treats a message.

    ``incomplete`` lines lack a field, the first complete line of an order in
    arrival order is ``counted``, and each later one is a ``repeat``.
    """
    first = messages.where(is_complete()).groupBy("order_id").agg(F.min(F.struct(*ARRIVAL)).alias("first"))
    counted = first.select(*[F.col(f"first.{c}").alias(c) for c in POSITION], F.lit(1).alias("_copy"), F.lit("counted").alias("_fate"))
    fate = F.when(~is_complete(), F.lit("incomplete")).otherwise(F.coalesce("_fate", F.lit("repeat")))
    return (messages.join(counted, [*POSITION, "_copy"], "left").withColumn("stream_fate", fate)
            .withColumn("line_revenue", stream_revenue()).drop("_fate"))


def revenue_gap(classified: DataFrame, fact: DataFrame) -> DataFrame:
    """Messages and revenue per pair of fates, in the live stream and in the warehouse.

    The stream counts one line per order and knows no catalog or calendar; the
    warehouse loads every new line it can place.  Each row names one such
    difference and what it is worth.
    """
    def total(mine: Column, revenue: str) -> Column:
        return F.when(F.count_if(mine) == 0, F.lit(0).cast(REVENUE)).otherwise(exact_total(F.col(revenue), mine))

    both = stream_fates(load_fates(facts.load_classified(classified, fact)))
    return (both.groupBy("stream_fate", "load_fate")
            .agg(F.count(F.lit(1)).alias("messages"),
                 total(F.col("stream_fate") == "counted", "line_revenue").alias("stream_revenue"),
                 total(F.col("load_fate") == "inserted", "revenue").alias("warehouse_revenue")))


# -- rejects, tried again -----------------------------------------------------------

def replayed_rejects(classified: DataFrame, fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """What becomes of every rejected message when it is tried again against a
    newer catalog and calendar.

    The messages that were valid at first are in the warehouse by then, so a
    reject can turn out to be a ``duplicate``; it can be ``loaded``, or stay
    ``rejected``, with the reason that it has now.
    """
    first = facts.load_classified(classified, fact).new_lines
    rejects = classified.where(F.col("reason").isNotNull()).withColumnRenamed("reason", "first_reason").drop("unit_price", "revenue", "date_id")
    again = facts.judged(rejects, dim_product, dim_date)
    pairs = facts.stored_pairs(fact).unionByName(facts.stored_pairs(first))
    fate = F.col("load_fate")
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(fate == "inserted", "loaded").otherwise(fate)
    return load_fates(facts.load_classified(again, fact, history_pairs=pairs)).select(
        *POSITION, "first_reason", outcome.alias("outcome"), F.col("reason").alias("new_reason"))


# -- lines skipped as duplicates -------------------------------------------------------

def skipped_lines(classified: DataFrame, fact: DataFrame) -> DataFrame:
    """Every message skipped as a duplicate, compared with the line that it repeats.

    ``kind`` tells a plain ``repeat`` from a correction (``changed``) and from an
    order that another customer placed under the same number
    (``other_customer``); ``revenue_change`` is what taking it would change.
    """
    load = facts.load_classified(classified, fact)
    line = ["user_id", "quantity", "unit_price", "revenue"]
    pair = ["order_id", "product_id"]
    skipped = load_fates(load).where("load_fate = 'duplicate'").select(*POSITION, *pair, *line)
    # Only the stored lines of skipped pairs are looked at; the first sale of a pair counts.
    stored = (fact.join(skipped.select(*pair).distinct(), pair, "left_semi").groupBy(*pair)
              .agg(F.min(F.struct("sale_id", *line)).alias("line")))
    loaded = load.new_lines.select(*pair, F.struct(F.lit(None).cast("long").alias("sale_id"), *line).alias("line"))
    same = [F.col(c).eqNullSafe(F.col(f"line.{c}")) for c in line]
    kind = F.when(~same[0], "other_customer").when(~(same[1] & same[2] & same[3]), "changed").otherwise("repeat")
    return skipped.join(stored.unionByName(loaded), pair).select(
        *POSITION, F.col("line.sale_id").alias("stored_sale_id"), kind.alias("kind"),
        (F.col("revenue") - F.col("line.revenue")).cast("decimal(13,2)").alias("revenue_change"))
