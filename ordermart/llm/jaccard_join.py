"""Groups of documents whose word shingles overlap, by an exact set join.

An inverted index lists, per rare shingle, the sets that hold it.  Two kinds of
set relations save most of the work that such an index would cause:

* **Within a list**, sets are ordered by size.  A set is compared with larger
  ones up to the first that is too large, and only if the positions of the
  shared shingle leave room for the overlap that the threshold asks for.  Long
  lists are cut into blocks of neighbouring sizes and positions.  Two blocks meet
  only if their bounds allow a link between different groups; others are skipped
  before any entry is copied.
* **Between similar sets**, answers carry over.  Sets found similar count as one:
  what is linked to one is reachable from all, so only sets of different groups
  are still compared, and a list that one group fills is skipped whole.  A first
  pass takes just enough pairs to span the groups that sketches call similar; a
  last one takes every pair that is still open.

Equal sets are one set from the start.  No pair above the threshold between
different groups is missed: the indexed part of a set is long enough that two
similar sets share an indexed shingle, and parity sketches only discard pairs
whose difference is provably too large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.components import connected_components
from ordermart.llm.hashing import mix, shingle_sets, text_blocks
from ordermart.llm.tables import most_frequent, small_batches, stored, whole_groups

#: How many of the most frequent shingles are ordered last.  The order decides
#: only how long the index lists are, never which documents link.
FREQUENT = 200_000
#: Shingles counted together before their counts leave a task, and the least count that does.
CHUNK, LEAST = 2_000_000, 4
#: A set's sketch has a bit per shingle or more, and at least so many; index lists carry a short form.
SKETCH_BITS, SHORT_BITS = 1024, 512
#: Sets of one index list that are compared in one place; longer lists are cut
#: into blocks, at most so many by size and position and the rest by set number.
LIST_BLOCK, RANGES = 2_000, 64
#: Sketches hide some differences.  Pairs that span groups use up at most this
#: share of the allowed difference by their sketches, so that most do link.
SURE = 0.85


def jaccard_groups(docs: DataFrame, shingle_words: int = 4, percent: int = 85,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``<id_col>, n_shingles, component_id``, one row per document.

    Words are runs of characters other than ASCII white space, without regard
    to the case of A-Z.  A document's set holds its distinct runs of
    ``shingle_words`` words, or its whole word sequence if that is shorter.  Two
    documents link when ``100 * intersection >= percent * union``;
    ``component_id`` is the smallest id that links reach.

    Null and blank texts have an empty set and link with nothing: their
    component is their own id.  Rows with the same text link whatever their
    ids; a null id is kept and never becomes a component's name unless the
    component has no other.  Further columns are ignored.
    """
    with small_batches(docs.sparkSession):
        return _groups(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col, id_col).alias("key")),
                       shingle_words, percent).toDF(id_col, "n_shingles", "component_id")


def _groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Id, size and component of every set of ``docs`` (``id, text, key``)."""
    ids = docs.schema["id"].dataType
    sets = stored(_sets(docs, ids, shingle_words, percent), "shingle-sets")
    nodes = stored(sets.where("node is not null").select("node", "n", "sketch", "short", "key").dropDuplicates(["node"]), "distinct-sets")
    index = stored(_shared_lists(sets), "shingle-index")

    first = index.select("node", "low", "high").distinct()
    first = first.select("node", F.explode(F.array("low", "high")).alias("other")).where("node <> other")
    pairs = first.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    links = _linked(_plausible(pairs, nodes, percent), docs, nodes, shingle_words, percent)
    near = connected_components(links)
    for spanning in (True, False):
        pairs = stored(_pairs_between_groups(index, nodes, near, percent, spanning), "pairs-between-groups")
        links = _linked(_plausible(pairs, nodes, percent), docs, nodes, shingle_words, percent)
        near = connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    group = nodes.select("node").join(near, "node", "left").select("node", F.coalesce("component", "node").alias("component"))

    members = sets.where("node is not null").groupBy("node").agg(F.min("id").alias("id")).join(group, "node")
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    names = members.join(smallest, "component").select("node", "component_id")
    return sets.select("id", "n", "node").join(names, "node", "left").select("id", "n", F.coalesce("component_id", "id"))


def _frequent(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and their counts over all documents
    (chunks that hold a shingle fewer than LEAST times don't report it)."""
    def count(batches):
        held, size = [], 0

        def counts():
            h, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(h[n >= LEAST].view(np.int64)), pa.array(n[n >= LEAST])], ["shingle", "n"])

        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                for own in shingle_sets(texts, words):
                    held.append(own)
                    size += len(own)
                if size >= CHUNK:
                    yield counts()
                    held, size = [], 0
        if held:
            yield counts()

    counts = stored(docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")),
                    "shingle-counts")
    top = most_frequent(counts, "n", FREQUENT).toPandas()
    h, n = top["shingle"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(h)
    return h[order], n[order]


def _sets(docs: DataFrame, ids: T.DataType, words: int, percent: int) -> DataFrame:
    """Per document: its set's size, its set's name ``node`` (equal sets share
    it), the rarest shingles, which the index holds, and parity sketches."""
    frequent, counts = _frequent(docs, words)

    def rarest(own: np.ndarray) -> np.ndarray:
        keep = len(own) - -(-percent * len(own) // 100) + 1
        if not len(frequent):
            return own[:keep]
        at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
        common = frequent[at] == own
        rare = own[~common]
        if len(rare) >= keep:
            return rare[:keep]
        return np.concatenate((rare, own[common][np.argsort(counts[at[common]], kind="stable")]))[:keep]

    def describe(batches):
        for batch in batches:
            sizes, names, prefixes, sketches, shorts = [], [], [], [], []
            for texts in text_blocks(batch.column(1)):
                for own in shingle_sets(texts, words):
                    sizes.append(len(own))
                    if len(own):
                        names.append(int(mix(np.array([own.sum() + np.uint64(len(own))], dtype=np.uint64)).view(np.int64)[0]))
                        prefixes.append(rarest(own).view(np.int64))
                        bits = max(SKETCH_BITS, 1 << (len(own) - 1).bit_length())
                        odd = np.bincount((own >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
                        sketch = np.packbits(odd.astype(np.uint8))
                        sketches.append(sketch.tobytes())
                        shorts.append(_folded(sketch, SHORT_BITS // 8).tobytes())
                    else:
                        names.append(None), prefixes.append(None), sketches.append(None), shorts.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.binary()), pa.array(shorts, pa.binary())],
                ["id", "key", "n", "node", "prefix", "sketch", "short"])

    schema = T.StructType([T.StructField("id", ids), *T.StructType.fromDDL(
        "key long, n long, node long, prefix array<long>, sketch binary, short binary")])
    return docs.select("id", "text", "key").mapInArrow(describe, schema)


def _shared_lists(sets: DataFrame) -> DataFrame:
    """The index: a row per distinct set and indexed shingle that another set shares."""
    entries = sets.select("node", "n", F.posexplode("prefix").alias("position", "shingle"))
    lists = entries.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    return entries.join(lists.where("low < high"), "shingle").dropDuplicates(["shingle", "node"])


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """All shingles of the wanted sets (``node, key``), made from one text each.

    A table of bits, one for each of 2**24 ranges of keys, goes to every task.
    It spares most texts the work; the join decides.
    """
    wanted = stored(wanted, "wanted-sets")
    bits = np.zeros(1 << 24, dtype=bool)
    bits[wanted.select(F.pmod("key", F.lit(len(bits))).cast("int").alias("bit")).distinct().toArrow().column(0).to_numpy()] = True
    packed = np.packbits(bits)

    def sets(batches):
        for batch in batches:
            bit = batch.column(0).to_numpy() % (1 << 24)
            batch = batch.filter(pa.array(packed[bit >> 3] >> (7 - (bit & 7)) & 1 == 1))
            for texts in text_blocks(batch.column(1)):
                part = batch.column(0).slice(texts.first, len(texts.bounds) - 1)
                rows = pa.array([own.view(np.int64) for own in shingle_sets(texts, words)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part, rows], ["key", "shingles"])

    return docs.select("key", "text").mapInArrow(sets, "key long, shingles array<long>").join(wanted, "key").drop("key")


def _room(n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two linked sets can differ in at most."""
    return n_a + n_b - 2 * -(-percent * (n_a + n_b) // (100 + percent))


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch of ``size`` bytes that the same set would have; both sizes are powers of two."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _sketch_rows(column: pa.Array) -> np.ndarray:
    width = SHORT_BITS // 8
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, width // 8)


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those pairs of sets that sizes and sketches don't rule out."""
    def test(batches):
        for batch in batches:
            a, b = batch.column(2).to_numpy(), batch.column(4).to_numpy()
            keep, room = np.ones(len(a), dtype=bool), _room(a, b, percent)
            for i in range(len(a)):
                x, y = (np.frombuffer(batch.column(k)[i].as_buffer(), dtype=np.uint8) for k in (3, 5))
                size = min(len(x), len(y))
                keep[i] = np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum(dtype=np.int64) <= room[i]
            yield batch.select([0, 1]).filter(pa.array(keep))

    size = lambda c: nodes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"))
    sketch = lambda c: nodes.select(F.col("node").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    # Sizes come first: they are small and spare most pairs the sketches.
    pairs = pairs.join(size("a"), "a").join(size("b"), "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return (pairs.join(sketch("a"), "a").join(sketch("b"), "b").select("a", "b", "n_a", "sketch_a", "n_b", "sketch_b")
            .mapInArrow(test, "a long, b long"))


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs of sets whose Jaccard similarity reaches the threshold."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "key"), "node")
    whole = stored(_whole_sets(docs, wanted, words), "whole-sets")
    side = lambda c: whole.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"),
                    (F.size("set_a") + F.size("set_b")).alias("total")))
    return stored(both.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"), "links")


def _pairs_between_groups(index: DataFrame, nodes: DataFrame, near: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Plausible pairs of sets that share an indexed shingle but no group yet.

    With ``spanning``, only clearly similar pairs are taken, and none whose
    groups earlier pairs of the same lists connect.
    """
    entries = (index.select("shingle", "node", "n", "position")
               .join(near.select("node", F.col("component").alias("near")), "node", "left")
               .withColumn("near", F.coalesce("near", "node")))
    mixed = stored(entries.groupBy("shingle").agg(F.min("near").alias("low"), F.max("near").alias("high"), F.count("*").alias("size"))
                   .where("low < high").select("shingle", "size"), "mixed-lists")
    entries = entries.join(mixed, "shingle")
    uncut = entries.where(F.col("size") <= LIST_BLOCK).withColumns({c: F.lit(0).cast("long") for c in ("i", "j", "part")})
    entries = (uncut.unionByName(_meeting_blocks(entries.where(F.col("size") > LIST_BLOCK), percent))
               .join(nodes.select("node", "short"), "node")
               .select("shingle", "i", "j", "n", "part", "position", "node", "near", "short"))

    def compare(batches):
        for rows in whole_groups(batches, keys=3):
            yield _close_pairs(rows, percent, spanning)

    return (entries.repartition("shingle", "i", "j").sortWithinPartitions("shingle", "i", "j", "n")
            .mapInArrow(compare, "a long, b long").distinct())


def _meeting_blocks(entries: DataFrame, percent: int) -> DataFrame:
    """Entries of long lists, once per pair of blocks ``i, j`` that they take part in.

    ``part`` is the entry's own block.  A pair of blocks is left out if even its
    closest sizes and earliest positions rule out a link, or if one group fills both.
    """
    entries = stored(entries.withColumn("place", F.col("n") + F.col("position") / (F.col("n") + 1)), "long-lists")
    cuts = entries.groupBy("shingle").agg(F.percentile_approx("place", [k / RANGES for k in range(1, RANGES)], 1_000).alias("cuts"))
    wanted = F.least(F.ceil(F.col("size") / LIST_BLOCK), F.lit(RANGES))
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("place")))
    entries = entries.join(cuts, "shingle").withColumn("range", F.floor(below * wanted / RANGES)).drop("cuts", "place")

    bounds = stored(entries.groupBy("shingle", "range").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("position")).alias("rest"),
        F.min("near").alias("low"), F.max("near").alias("high"), F.ceil(F.count("*") / LIST_BLOCK).alias("parts")), "block-bounds")
    a, b = bounds.alias("a"), bounds.alias("b")
    meet = a.join(b, "shingle").where(
        (100 * F.col("a.most") >= percent * F.col("b.least")) & (100 * F.col("b.most") >= percent * F.col("a.least"))
        & (F.least("a.rest", "b.rest") * (100 + percent) >= percent * (F.col("a.least") + F.col("b.least")))
        & (F.least("a.low", "b.low") < F.greatest("a.high", "b.high")))
    meet = meet.select("shingle", F.col("a.range").alias("range"), F.col("a.parts").alias("parts"),
                       F.col("b.range").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("b.parts") - 1)).alias("other_part"))
    block = lambda range_, part: F.shiftleft(range_, 48) + part
    return (entries.join(meet, ["shingle", "range"])
            .withColumn("part", block(F.col("range"), F.pmod("node", "parts"))).withColumn("other", block(F.col("other"), F.col("other_part")))
            .select("shingle", "node", "n", "position", "near", "size", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part"))


def _close_pairs(rows: pa.Table, percent: int, spanning: bool) -> pa.RecordBatch:
    """Compare each set with the larger ones of its list, up to the first that
    is too large; ``rows`` is ordered by list and size."""
    shingle, i, j, n, part, position, node, near = (rows.column(k).to_numpy() for k in range(8))
    sketch = _sketch_rows(rows.column(8))
    begins = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])))
    group = np.cumsum(begins)
    found = [np.empty((0, 2), dtype=np.int64)]
    names, near = np.unique(near, return_inverse=True)
    root = np.arange(len(names))
    x, step = np.arange(len(n)), 0
    while len(x):
        step += 1
        x = x[x + step < len(n)]
        y = x + step
        live = (group[x] == group[y]) & (percent * n[y] <= 100 * n[x])
        x, y = x[live], y[live]
        # A list cut into parts compares two parts in one place and each part with itself in another.
        ask = (near[x] != near[y]) & ((i[x] == j[x]) | (part[x] != part[y]))
        # Seen at their first shared shingle, two sets can share no more than what follows it.
        ask &= np.minimum(n[x] - position[x], n[y] - position[y]) * (100 + percent) >= percent * (n[x] + n[y])
        a, b = x[ask], y[ask]
        differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        close = differ <= _room(n[a], n[b], percent) * (SURE if spanning else 1)
        if spanning and close.any():
            close[close] = _connecting(root, near[a[close]], near[b[close]])
            near = root[near]
        if close.any():
            found.append(np.sort(np.stack((node[a[close]], node[b[close]]), axis=1), axis=1))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def _connecting(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[bool]:
    """Which edges between groups connect two that weren't yet; ``root``, a
    group's representative, is brought up to date."""
    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    new = []
    for x, y in zip(a.tolist(), b.tolist()):
        x, y = top(x), top(y)
        new.append(x != y)
        root[max(x, y)] = min(x, y)
    while (root[root] != root).any():
        root[:] = root[root]
    return new
