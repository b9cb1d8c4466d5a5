"""Mixing sources to target weights, by balanced sampling with the cube method.

A source whose target is 1.3 times its size gives every document once and a
further time with probability 0.3.  Drawing these chances independently would
scatter both the number of documents and the number of words.  The cube method
instead moves the chances of a few documents at a time, along a direction that
leaves both expected totals as they are, until each is 0 or 1.  For the last few
documents of a source, the landing, the nearest rounding is chosen.

Sources are cut into parts of bounded size that are balanced side by side; what
each part can't settle is balanced again in larger company, until one part is
left.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.tables import numbered, stored

#: Documents balanced in one task at a time.
PART = 5_000
#: No document is taken more often than this.
MOST_REPEATS = 2
#: Documents of a source that are left to the landing, which tries all roundings.
LANDING = 14


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], percent: int) -> DataFrame:
    """Columns ``source, documents, source_size, target``.

    Sources take ``weights`` in turn, ordered by code point with null last, and
    share ``percent`` % of all words by weight.  No target passes MOST_REPEATS
    times its source's size: what is cut off there goes to the others, again by
    weight, until none is above.
    """
    sources = numbered(sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size")),
                       "place", F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = stored(sources.withColumn("weight", weight), "sources")
    most = MOST_REPEATS * F.col("source_size")
    whole = (sources.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    per_weight = before = 0.0
    while True:
        # Sources above their limit at the last share stay there, as the share only grows.
        full = F.col("weight") * F.lit(before) > most
        left, open_weight = sources.agg(F.lit(whole) - F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        per_weight = left / open_weight if open_weight else before
        if per_weight <= before:
            break
        before = per_weight
    return sources.select("source", "documents", "source_size",
                          F.least(most.cast("double"), F.col("weight") * F.lit(float(before))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), percent: int = 150,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Columns ``<id_col>, size, source_size, target, taken, copies``, one row per
    document.

    ``size`` counts the document's words, ``target`` is its source's (see
    ``source_targets``), ``copies`` how often the mix takes it and ``taken``
    how many words that makes.  The same table gives the same mix.  Null and blank texts
    have no words and add none; a null source is a source of its own; rows with
    equal ids are drawn one by one.  Further columns are ignored.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, percent), "targets")
    units = (sizes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("copies", F.floor("rate").cast("long"))
             .withColumn("chance", F.col("rate") - F.col("copies")).drop("of", "rate"))
    copies = F.col("copies") + F.col("chance").cast("long")
    return balanced(units).select(F.col("id").alias(id_col), "size", "source_size", "target",
                                  (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def balanced(units: DataFrame) -> DataFrame:
    """The same rows with every ``chance`` turned into 0 or 1.

    ``units`` has columns ``id, source, documents, size, chance`` and others.
    Within each source, the sums of ``chance`` and of ``chance * size`` stay as
    near as whole documents allow.
    """
    settled, level = [], 0
    while True:
        parts = F.ceil(F.col("documents") / (PART * (PART // 2) ** level)).cast("int")
        units = units.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        last = units.agg(F.max(parts)).first()[0] or 1
        schema = T.StructType([*units.drop("part").schema, T.StructField("open", T.BooleanType())])
        moved = stored(units.groupBy("source", "part").applyInPandas(_flight(level, schema.names), schema), "balanced")
        settled.append(moved.where("not open").drop("open"))
        if last == 1:
            return reduce(DataFrame.union, settled)
        units, level = moved.where("open").drop("open"), level + 1


def _flight(level: int, columns: list[str]):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "size"], kind="stable")
        random = np.random.default_rng([level, int(rows["size"].sum()), len(rows), int(rows["part"].iloc[0])])
        rows = rows.iloc[random.permutation(len(rows))]
        chance, size = rows["chance"].to_numpy(float), rows["size"].to_numpy(float)
        if rows["documents"].iloc[0] <= PART * (PART // 2) ** level:
            chance = land(fly(chance, size, random, LANDING), size)
        else:
            chance = fly(chance, size, random)
        return rows.assign(chance=chance, open=(chance > 0) & (chance < 1))[columns]
    return settle


def fly(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, leave: int = 2) -> np.ndarray:
    """Move chances until at most ``leave`` lie between 0 and 1, keeping their sum
    and the sum of ``chance * size``; on average each stays what it was."""
    chance = chance.copy()
    waiting = np.flatnonzero((chance > 0) & (chance < 1))[::-1].tolist()
    draws = iter(random.random(len(waiting) + 3).tolist())
    now: list[int] = []
    while len(now) + len(waiting) > leave:
        while len(now) < 3:
            now.append(waiting.pop())
        a, b, c = size[now].tolist()
        way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        p = chance[now].tolist()
        # How far the three can go forward and back before one of them is 0 or 1.
        ahead = min((1 - x) / u if u > 0 else -x / u for x, u in zip(p, way) if u)
        back = min(x / u if u > 0 else (x - 1) / u for x, u in zip(p, way) if u)
        go = ahead if next(draws) * (ahead + back) < back else -back
        for i, x, u in zip(now, p, way):
            x += go * u
            chance[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        now = [i for i in now if 0 < chance[i] < 1]
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last chances so that the sum of ``chance * size`` moves least,
    and among equals the sum of ``chance``."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    ways = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    moved = np.abs((ways - chance[left]) @ size[left])
    more = np.abs((ways - chance[left]).sum(axis=1))
    chance = chance.copy()
    chance[left] = ways[np.lexsort((more, moved))[0]]
    return chance
