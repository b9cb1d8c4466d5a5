"""Test items inside training documents, by MinHash containment search.

A short item inside a long document is invisible to a sketch of the whole
document.  The search therefore sketches only the items: each is represented by
its smallest shingle hashes, as many as leave no gap.  If at most m shingles of
an item may be missing, one of its m + 1 smallest must be in the document.
Items are partitioned by size, and every partition has its own number m + 1, so
short items are probed with few hashes.  Found pairs are verified by counting
the shingles they share.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Probe hashes that are sent to every task; with more, both sides are shuffled.
MOST_PROBES = 1_000_000


def word_shingles(text: Column, size: int) -> Column:
    """The hashed runs of ``size`` words, without regard to case and punctuation;
    empty for null and for shorter texts."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    # As the only element of an array, the words are found once and not for every run.
    runs = lambda words: F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size))))
    return F.coalesce(F.transform(F.array(words), runs)[0], F.array().cast("array<bigint>"))


def short_items(items: DataFrame, words: int) -> dict[int, DataFrame]:
    """The items of fewer than ``words`` words, by their number of words."""
    length = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+"))
    found = items.where(length.between(1, words - 1)).select(length.alias("n")).distinct().orderBy("n").collect()
    return {row["n"]: items.where(length == row["n"]) for row in found}


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Columns ``text_key, item_id, n_shingles, n_shared``: each text of ``docs``
    (as its hash) with each item that it holds to ``percent`` % or more."""
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    items = (items.select("item_id", F.array_distinct(word_shingles(F.col("text"), words)).alias("item"))
             .where("size(item) > 0").distinct()
             .withColumn("item_key", F.xxhash64("item_id", "item")))  # also of items without an id

    missing = lambda n: n - F.ceil(n * percent / 100)
    largest = F.pow(2, F.floor(F.log2(F.size("item"))) + 1) - 1  # of the item's partition: 1, 2-3, 4-7, 8-15, ...
    probes = items.select("item_key", F.explode(F.slice(F.sort_array("item"), 1, (missing(largest) + 1).cast("int"))).alias("shingle"))
    if probes.count() <= MOST_PROBES:
        probes = F.broadcast(probes)
    found = (keyed.select("text_key", F.explode(word_shingles(F.col("text"), words)).alias("shingle"))
             .join(probes, "shingle").select("text_key", "item_key").distinct())

    texts = keyed.join(found.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    sets = texts.select("text_key", word_shingles(F.col("text"), words).alias("document"))
    return (found.join(sets, "text_key").join(items, "item_key")
            .select("text_key", "item_id", F.size("item").alias("n_shingles"),
                    F.size(F.array_intersect("item", "document")).alias("n_shared"))
            .where(100 * F.col("n_shared") >= percent * F.col("n_shingles")))


def find_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Columns ``doc_id, item_id, n_shingles, n_shared``: every document with
    every test item of which it has at least ``percent`` % of the distinct runs
    of ``words`` words.

    An item of fewer words counts as one run, which a document holds or not.
    Null texts on either side, and items without words, match nothing.  Rows
    with equal or null ids are searched one by one.  Of ``items``, the columns
    ``item_id`` and ``text`` are used; further columns of both are ignored.
    """
    found = contained_items(docs, items, words, percent)
    for length, some in short_items(items, words).items():
        found = found.unionByName(contained_items(docs, some, length, percent))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(found, "text_key").drop("text_key")


def without_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that hold no test item, with all their columns.

    Items of fewer than ``words`` words condemn no document: such a phrase is
    found in many that never saw the test.
    """
    found = contained_items(docs, items, words, percent).select(F.col("text_key").alias("_leaky_text")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == F.col("_leaky_text"), "left_anti")
