"""Whitening embeddings: uncorrelated components of variance one.

Copied texts have equal embeddings, so vectors are grouped first.  Each distinct
vector then enters the covariance once, weighted by how often it occurs, and is
projected once; its rows get the result by a join.  Vectors become whole numbers,
which makes equality, sums and deviations exact on any number of executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import stored
from ordermart.llm.vectors import matrix, scaled, usable

#: Entries become floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: A vector that makes up more than one row in this many is joined by broadcast; there can't be more such vectors.
HOT = 1_000
#: Components with a smaller share of the largest variance are rounding noise.
LEAST_SHARE = 1e-12


def whiten(table: DataFrame, components: int = 8, count_copies: bool = True, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Columns ``<id_col>, component, n, deviation, whitened, explained,
    identity_error``: a row per vector and principal component, largest first.

    ``n`` vectors were fitted: all rows, or each distinct vector once if
    ``count_copies`` is false.  ``deviation`` is the exact sum over dimensions
    of ``(n * x - sum of x) ** 2``, null where it doesn't fit a long;
    ``explained`` is the component's share of all variance, and
    ``identity_error`` how far the covariance of the result is from the identity.

    Rows whose vector is null, empty or has a null or non-finite entry are left out.
    Shorter vectors are filled up with zeros.  Rows with equal or null ids each
    get their own result; further columns are ignored.  Components without
    variance are left out, so equal vectors alone, or no vectors, give no rows.
    """
    rows = scaled(table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(usable(F.col("x"))), "x", SCALE, SHIFT)
    # Two hashes tell vectors apart, so that rows needn't carry them through the joins.
    rows = rows.withColumn("hash", F.xxhash64("x")).withColumn("check", F.xxhash64("x", F.lit(1)))
    distinct = stored(rows.groupBy("hash", "check", "x").agg(F.count("*").alias("copies"))
                      .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "distinct-vectors")
    total, n = distinct.agg(F.sum("copies"), F.sum("weight")).first()
    if not n:
        return _result(rows.select("id").limit(0).withColumn("deviation", F.lit(0).cast("long"))
                       .withColumn("z", F.array().cast("array<double>")), id_col, 0, np.empty(0), 0.0)
    sums = _added(distinct, "x", lambda x, weight: weight @ x, "long")
    # Whole numbers are centred in two steps: first exactly by the mean's whole part, then by what is left of it.
    whole, left = sums // n, (sums % n) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - left

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        x = centred(x)
        return ((x * weight[:, None]).T @ x).ravel()

    covariance = _added(distinct, "x", products).reshape(len(sums), -1) / n
    variance, directions = np.linalg.eigh(covariance)
    variance, directions = variance[::-1], directions[:, ::-1]
    keep = variance[:components] > LEAST_SHARE * max(variance[0], 0)
    explained = (variance / np.trace(covariance))[:components][keep] if keep.any() else np.empty(0)
    project = directions[:, :components][:, keep] / np.sqrt(variance[:components][keep])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"])
            if not len(x):
                continue
            apart = n * x - sums
            too_large = (apart.astype(float) ** 2).sum(1) >= 2.0 ** 63
            z = centred(x) @ project
            lengths = pa.array(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1])
            yield pa.RecordBatch.from_arrays([
                batch["hash"], batch["check"], batch["copies"], batch["weight"], pa.array((apart * apart).sum(1), mask=too_large),
                pa.ListArray.from_arrays(lengths, pa.array(z.ravel()))], ["hash", "check", "copies", "weight", "deviation", "z"])

    done = stored(distinct.mapInArrow(transform, "hash long, check long, copies long, weight long, deviation long, z array<double>"),
                  "whitened-vectors")
    error = 0.0
    if len(explained):
        # The projected vectors are centred already.
        found = _added(done, "z", lambda z, weight: ((z * weight[:, None]).T @ z).ravel()).reshape(len(explained), -1) / n
        error = float(np.abs(found - np.eye(len(explained))).max())
    hot = F.broadcast(done.where(F.col("copies") * HOT > total))
    rest = done.where(F.col("copies") * HOT <= total)
    key, rows = ["hash", "check"], rows.select("id", "hash", "check")
    joined = rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(rest, key))
    return _result(joined, id_col, n, explained, error)


def _result(joined: DataFrame, id_col: str, n: int, explained: np.ndarray, error: float) -> DataFrame:
    shares = F.array(*(F.lit(float(share)) for share in explained)).cast("array<double>")
    return (joined.select("id", "deviation", F.posexplode("z").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def _added(table: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over a whole table of what ``part`` makes of some vectors and their weights.

    Every task adds up its own rows.  The result has as many entries as a
    vector or a covariance matrix, however long the table is.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(matrix(batch[column]), batch["weight"].to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(total)], pa.int32()), pa.array(total))], ["total"])

    totals = table.select(column, "weight").mapInArrow(add, f"total array<{kind}>")
    places = totals.select(F.posexplode("total").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in places.orderBy("place").collect()])
