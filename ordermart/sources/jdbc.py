"""Warehouse tables held in an external database, read and appended over JDBC.

Reads are split into ``num_partitions`` ranges of a numeric key so that many
tasks read in parallel; appends are batched by the JDBC writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key ranges."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = 10_000) -> None:
    """Append rows to ``table`` in batches of ``batch_size``."""
    opts = dict(properties or {})
    opts.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=opts)
