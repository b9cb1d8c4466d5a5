"""Order messages from the topic: parsing, completeness and republishing."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.payload import parse_payloads

POSITION = ["msg_partition", "msg_offset", "msg_time"]
PARSED_FIELDS = ["parse_ok", "order_id", "user_id", "product_id", "product_title", "category",
                 "price", "quantity", "event_time"]
COMPLETE_FIELDS = ["order_id", "user_id", "product_id", "product_title", "category", "price",
                   "quantity", "event_time"]


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan that yields fewer tasks than the cluster has cores.

    JSON parsing is CPU-bound; a scan of a few large row groups would
    otherwise parse on a few cores.  Scans that already have enough
    partitions (the normal case for a large table) are left untouched, and
    streams keep the partitioning of their source.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Topic position, raw payload and typed fields of every record (repeats kept)."""
    return parse_payloads(spread(messages).select(*POSITION, "payload"))


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Typed order-line rows with their topic position; unparseable ones keep null fields."""
    return parse_messages(messages).select(*POSITION, *PARSED_FIELDS)


def is_complete() -> Column:
    """Whether a parsed message is a JSON object with all eight wire fields."""
    return F.col("parse_ok") & reduce(and_, (F.col(c).isNotNull() for c in COMPLETE_FIELDS))


def complete_lines(parsed: DataFrame) -> DataFrame:
    """Parsed JSON objects with all eight wire fields present."""
    return parsed.where(is_complete())


def publish_order_events(messages: DataFrame) -> DataFrame:
    """Complete order lines re-encoded as one JSON object per record.

    ``value`` holds exactly the eight wire fields; ``timestamp`` is written as
    exact epoch seconds of the parsed event time, so reading the message back
    gives the same values.
    """
    lines = complete_lines(parse_messages(messages))
    seconds = (F.unix_micros("event_time").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    value = F.to_json(F.struct(
        F.col("order_id"), F.col("user_id"), F.col("product_id"), F.col("product_title"),
        F.col("category"), F.col("price"), F.col("quantity"), seconds.alias("timestamp")))
    return lines.select("msg_partition", "msg_offset", value.alias("value"))
