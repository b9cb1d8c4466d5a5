"""Embedding columns as whole numbers, in Spark and in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False))


def scaled(table: DataFrame, column: str, by: int, plus: int = 0) -> DataFrame:
    """Replace every entry ``c`` of a vector column by the long ``floor(by * c) + plus``.

    Shorter vectors are filled up with zeros to the length of the longest.
    """
    longest = table.agg(F.max(F.size(column))).first()[0] or 0
    missing = F.array_repeat(F.lit(plus).cast("long"), F.lit(longest) - F.size(column))
    whole = F.transform(column, lambda c: F.floor(by * c.cast("double")) + F.lit(plus))
    return table.withColumn(column, F.concat(whole, missing))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1 if len(column) else 0)
