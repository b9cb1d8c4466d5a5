"""The stored (order, product) pairs, kept apart from the sales lines for lookups.

A load must know which of its pairs are stored already.  Pairs are therefore
kept in buckets by a hash of the order id, one folder each, and every load adds
its own.  A small batch then reads a few buckets of two columns instead of the
whole history of sales.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.facts import stored_pairs
from ordermart.sources.warehouse import Warehouse

TABLE = "sales_pairs"
#: Pairs that are written together fill one of these numbers of buckets, the first
#: that keeps a bucket below BUCKET_ROWS, so that small loads don't write many files.
BUCKETS = (8, 128, 4_096)
BUCKET_ROWS = 1 << 17
_PARTITIONS = ["buckets", "bucket"]


def _write_form(pairs: DataFrame, rows: int) -> DataFrame:
    """Pairs with their bucket, the rows of a bucket together and in order of their ids."""
    buckets = next((n for n in BUCKETS if rows <= n * BUCKET_ROWS), BUCKETS[-1])
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
    return (pairs.select("order_id", "product_id", F.lit(buckets).alias("buckets"), bucket.alias("bucket"))
            .repartition("bucket").sortWithinPartitions("bucket", "order_id"))


def build_pairs(warehouse: Warehouse) -> None:
    """Write the pairs of all stored sales lines anew, joining the small files of many loads."""
    loads = warehouse.loads("fact_sales")
    pairs = stored_pairs(warehouse.read("fact_sales", loads))
    warehouse.replace(TABLE, _write_form(pairs, pairs.count()), merged=loads, partition_by=_PARTITIONS)


def add_pairs(warehouse: Warehouse, load_id: str) -> None:
    """Add the pairs of a load whose sales lines are stored."""
    pairs = stored_pairs(warehouse.read_loads("fact_sales", [load_id]))
    warehouse.append_load(TABLE, _write_form(pairs, pairs.count()), load_id, partition_by=_PARTITIONS)


def possible_matches(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    """All stored pairs of the buckets that a batch's pairs fall into."""
    if warehouse.version(TABLE) is None:
        build_pairs(warehouse)
    # The largest number of buckets is a multiple of the others; at most as many numbers are collected.
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS[-1])).alias("bucket")
    hit = [row["bucket"] for row in pairs.select(bucket).distinct().collect()]
    return warehouse.read(TABLE).where(reduce(or_, (
        (F.col("buckets") == n) & F.col("bucket").isin(sorted({b % n for b in hit})) for n in BUCKETS)))


def stored_among(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    """Those pairs of a batch that are stored."""
    key = ["order_id", "product_id"]
    return possible_matches(warehouse, pairs).select(*key).join(pairs.select(*key).distinct(), key, "left_semi")
