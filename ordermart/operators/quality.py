"""Referential checks on stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fact_orphan_keys(fact: DataFrame, dim_user: DataFrame, dim_product: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    """One row per fact row and key whose non-null value has no dimension row.

    Each check reads only ``sale_id`` and one key of the fact table and is an
    anti-join; the calendar side is broadcast (bounded by its date range).
    """
    checks = [
        ("user_id", dim_user.select("user_id")),
        ("product_id", dim_product.select("product_id")),
        ("date_id", F.broadcast(dim_date.select("date_id"))),
    ]
    parts = []
    for key, dim in checks:
        orphans = (fact.select("sale_id", key).where(F.col(key).isNotNull())
                   .join(dim, key, "left_anti"))
        parts.append(orphans.select("sale_id", F.lit(key).alias("key_column"),
                                    F.col(key).cast("long").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
