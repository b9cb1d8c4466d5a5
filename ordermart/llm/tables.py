"""Reading corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Hand texts to Python in batches of at most about ``size`` bytes, or one text.

    Spark's own limit is 64 MB, of which each worker holds several copies.  Applies
    to what runs inside the block, not to a plan that runs after it.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and random or
    positional values in them are fixed.  Spark's own checkpoint cleaning does
    not cover these files: the folder is scratch space.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, out: str, *order: Column) -> DataFrame:
    """Number the rows 0, 1, 2, ... in an order, without one task seeing them all.

    A global sort leaves consecutive stretches of the order in its partitions;
    only how many rows each partition holds is added up on the driver.
    """
    place = F.monotonically_increasing_id()  # the partition above bit 33, the row in it below
    df = stored(df.orderBy(*order).withColumn(out, place), "numbered")
    part = F.shiftright(out, 33)
    total, starts = 0, []
    for row in df.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((row["part"], total))
        total += row["count"]
    starts = df.sparkSession.createDataFrame(starts or [(0, 0)], "part long, start long")
    return (df.join(F.broadcast(starts), part == F.col("part"))
            .withColumn(out, F.col(out).bitwiseAND((1 << 33) - 1) + F.col("start")).drop("part", "start"))


def most_frequent(df: DataFrame, count: str, most: int) -> DataFrame:
    """The rows of largest ``count``, at most ``most`` of them.

    Rows whose counts are within about a tenth of each other are taken or left
    together.  Only the number of rows in each such step reaches the driver.
    """
    step = F.floor(F.log2(count) * 8)
    least, total = None, 0
    for row in df.where(F.col(count) > 0).groupBy(step.alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).collect():
        total += row["rows"]
        if total > most:
            break
        least = row["step"]
    return df.where(step >= least) if least is not None else df.limit(0)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal first columns stay together."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        differs = np.zeros(batch.num_rows, dtype=bool)
        for k in range(keys):
            values = batch.column(k).to_numpy()
            differs[1:] |= values[1:] != values[:-1]
            differs[0] |= not held or held[-1].column(k)[-1].as_py() != values[0]
        cuts = np.flatnonzero(differs)
        if len(cuts):
            if held or cuts[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, int(cuts[-1]))])
            held = []
        held.append(batch.slice(int(cuts[-1]) if len(cuts) else 0))
    if held:
        yield pa.Table.from_batches(held)
