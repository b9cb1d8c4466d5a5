"""Surrogate keys that continue after the current maximum.

``with_sequence`` numbers rows 1, 2, 3, ... in the order of a (group, position)
pair, for example (topic partition, offset), without sending all rows through
one task: rows are cut into blocks of consecutive positions, only the small
per-block row counts are ordered globally to find each block's first number,
and rows are numbered inside their block in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import materialized

BLOCK = 1 << 20


def with_sequence(df: DataFrame, out: str, base: Column, group: str, position: str,
                  block: int = BLOCK) -> DataFrame:
    """Add ``out = base + n`` where n = 1, 2, ... follows (group, position).

    ``base`` is a scalar column (a literal or a scalar subquery such as the
    current maximum key).  Rows sharing a (group, position) pair get distinct
    numbers in an unspecified order.
    """
    blk = "_seq_block"
    d = df.withColumn(blk, F.floor(F.col(position) / F.lit(block)))
    counts = d.groupBy(group, blk).agg(F.count(F.lit(1)).alias("_seq_rows"))
    starts = counts.withColumn(
        "_seq_start",
        F.coalesce(F.sum("_seq_rows").over(
            Window.orderBy(F.col(group).asc_nulls_first(), F.col(blk).asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_seq_rows")
    within = F.row_number().over(Window.partitionBy(group, blk).orderBy(F.col(position)))
    numbered = d.withColumn("_seq_within", within)
    joined = numbered.join(starts, on=[numbered[group].eqNullSafe(starts[group]),
                                       numbered[blk].eqNullSafe(starts[blk])], how="inner")
    result = joined.select(numbered["*"], starts["_seq_start"])
    return (result.withColumn(out, base + F.col("_seq_start") + F.col("_seq_within"))
                  .drop(blk, "_seq_start", "_seq_within"))


def next_keys_by_order(df: DataFrame, out: str, base: Column, order: list[Column]) -> DataFrame:
    """``base + row_number()`` in a total order, for small sets of new rows.

    Used where the new rows are bounded by a parameter or a small dimension
    (new calendar days of a date range, new category names).
    """
    return df.withColumn(out, base + F.row_number().over(Window.orderBy(*order)))


def numbered(df: DataFrame, out: str, *order: str) -> DataFrame:
    """Number the rows 0, 1, 2, ... in the order of some columns.

    Spark sorts by ranges of all these columns, so no value of one of them can
    fill a task.  The sorted rows are stored, and only how many each range holds
    is added up, one row per range.
    """
    place = F.monotonically_increasing_id()  # the range above bit 33, the row in it below
    rows = materialized(df.orderBy(*order).withColumn("_place", place), "numbered").withColumn("_range", F.shiftright("_place", 33))
    counts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    return (rows.join(F.broadcast(starts), "_range")
            .withColumn(out, F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_range", "_place", "_start"))
