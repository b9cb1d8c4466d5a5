"""SQL ``RANK()`` over a whole result without a single-partition window.

A plain ``rank().over(Window.orderBy(...))`` moves every row into one task.
``rank_desc`` instead cuts the value range into buckets at approximate
quantiles (one small aggregate, evaluated once as a scalar subquery), ranks
rows inside each bucket in parallel, and adds the number of rows in all
higher buckets.  Equal values always share a bucket, so ties share a rank and
leave gaps exactly as ``RANK()`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def rank_desc(df: DataFrame, value: str, out: str, partition_by: list[str] | None = None,
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out = RANK() OVER (PARTITION BY partition_by ORDER BY value DESC)``.

    Null values rank after all others, as Spark orders them descending.  A
    null partition key forms one group.
    """
    return ranks_desc(df, value, {out: list(partition_by or [])}, buckets)


def ranks_desc(df: DataFrame, value: str, ranks: dict[str, list[str]],
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Several ``RANK()`` columns over the same value, sharing one bucketing.

    ``ranks`` maps each output column to its partition columns (empty for a
    rank over all rows).
    """
    v = F.col(value).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(v, probs, 10_000).alias("_b")).scalar()
    below = F.array_position(F.sort_array(F.array_union(bounds, F.array(v))), v) - 1
    b = "_rank_bucket"
    d = df.withColumn(b, F.coalesce(below, F.lit(-1)).cast("int"))
    for out, keys in ranks.items():
        inner = F.rank().over(Window.partitionBy(*keys, b).orderBy(F.col(value).desc_nulls_last()))
        d = d.withColumn(f"_inner_{out}", inner)
        counts = d.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_rank_rows"))
        above = F.coalesce(F.sum("_rank_rows").over(
            Window.partitionBy(*keys).orderBy(F.col(b).desc())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        offsets = counts.withColumn(f"_above_{out}", above).drop("_rank_rows")
        cond = [d[k].eqNullSafe(offsets[k]) for k in keys] + [d[b] == offsets[b]]
        d = (d.join(offsets, on=cond, how="inner").select(d["*"], offsets[f"_above_{out}"])
             .withColumn(out, (F.col(f"_above_{out}") + F.col(f"_inner_{out}")).cast("int"))
             .drop(f"_above_{out}", f"_inner_{out}"))
    return d.drop(b)
