"""Removal of long passages that occur more than once, by prefix doubling.

A suffix array would rank every position of the corpus by the text that follows
it.  Deduplication needs less: whether the ``length`` bytes after a position
occur anywhere else.  Positions are therefore ranked by growing prefixes, a
quarter of the length, half of it and all of it, and leave as soon as theirs is
unique.  Ranks are 64-bit hashes of prefixes, so Spark groups positions by rank
without having to look up the rank of a second half.

The first two rounds rank samples.  All starts of ``length`` bytes whose string has
its smallest prefix in the same place form a range, and equal passages fall in ranges of equal
rank.  If a range occurs again with all text that its passages touch, all its
starts repeat; if no other range has its rank, none does.  Only ranges between
these two cases reach the next round, one for each distinct text.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.hashing import prefix_sums, range_hashes, text_blocks
from ordermart.llm.tables import stored, whole_groups

#: Ranges of one rank that are compared in one place, in about 250 MB at most;
#: larger groups are cut.
GROUP = 5_000
RANGE = "text_key long, start long, stop long"


def strip_repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``<id_col>, kept, spans``: what is left of each text, and where text went.

    Removed is each byte of a text's UTF-8 form that lies in a string of
    ``length`` bytes which also starts anywhere else, in another text or the
    same one.  ``spans`` lists the removed runs in order, from byte ``start`` up
    to before ``stop``; ``kept`` is the rest, joined.  It is binary, as a run may
    begin or end inside a character.  A null text counts as empty, a text shorter
    than ``length`` stays whole, and every copy of a repeated text goes.  Each row
    is answered by itself, so null and repeated ids are harmless; further columns
    are ignored.
    """
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    runs = repeated_starts(texts, length).groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    ids = docs.schema[id_col].dataType
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def strip(batches):
        for batch in batches:
            starts = batch.column(2)
            for texts in text_blocks(batch.column(1)):
                kept, spans = [], []
                for i in range(len(texts.bounds) - 1):
                    data = texts.data[texts.bounds[i]:texts.bounds[i + 1]]
                    gone = merged_runs(starts[texts.first + i].as_py() or [], length)
                    begin, end = [0, *(b for _, b in gone)], [*(a for a, _ in gone), len(data)]
                    kept.append(b"".join(data[a:b].tobytes() for a, b in zip(begin, end)))
                    spans.append([{"start": a, "stop": b} for a, b in gone])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(kept)), pa.array(kept, pa.binary()),
                                                  pa.array(spans, span)], [id_col, "kept", "spans"])

    schema = T.StructType([T.StructField(id_col, ids), *T.StructType.fromDDL(
        "kept binary, spans array<struct<start: long, stop: long>>")])
    return docs.join(runs, "text_key", "left").select("id", "text", "runs").mapInArrow(strip, schema)


def removal_figures() -> list[Column]:
    """``n_bytes, n_removed, n_spans, kept_sha256`` of a stripped text: its length
    before, the bytes and runs removed, and the hash of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return [(F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
            F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")]


def remove_repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``<id_col>, n_bytes, n_removed, n_spans, kept_sha256``: the figures of
    ``strip_repeated_spans`` without the texts."""
    return strip_repeated_spans(docs, length, id_col, text_col).select(id_col, *removal_figures())


def merged_runs(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """The bytes that runs of starts cover, as disjoint spans in order."""
    spans: list[tuple[int, int]] = []
    for start, stop in sorted((r["start"], r["stop"] - 1 + length) for r in runs):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    return spans


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """Runs of positions, ``start`` up to before ``stop``, at which a string of
    ``length`` bytes begins that also starts elsewhere.

    ``texts`` has columns ``text_key, text``; runs may repeat or touch.
    """
    ranges = stored(_ranges(texts.select("text_key", F.lit(0).cast("long").alias("start"), "text"), length, length // 4), "ranks")
    again, unsure = _settled(ranges)
    found = [again]
    pieces = stored(_cut(texts, unsure, length), "doubled-ranks")

    ranges = stored(_ranges(pieces, length, length // 2), "ranks")
    again, unsure = _settled(ranges)
    found.append(again)
    pieces = _cut_again(pieces, unsure, length)

    starts = stored(_compared(pieces, length), "ranks")
    found.append(starts.where("rank is null").select("text_key", "start", "stop"))
    spread = starts.where("rank is not null")
    twice = spread.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1")
    found.append(spread.join(twice, "rank").select("text_key", "start", "stop"))
    return reduce(DataFrame.union, found)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    k = 1
    while 2 * k <= width:
        x = np.minimum(x[:-k], x[k:])
        k *= 2
    return np.minimum(x[:len(x) - (width - k)], x[width - k:]) if width > k else x


def _ranges(pieces: DataFrame, length: int, prefix: int) -> DataFrame:
    """Ranges of starts that share their smallest prefix: its hash ``rank``, and
    the hash ``around`` of all text that strings from these starts touch.

    Periodic text repeats within itself, so ranges that touch the same text as
    the one before are joined into one row that is ``sure`` to repeat.
    """
    def rank(batches):
        for batch in batches:
            out = [[np.empty(0, dtype=np.int64)] for _ in range(6)]
            key, first = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for texts in text_blocks(batch.column(2)):
                for i in np.flatnonzero(np.diff(texts.bounds) >= length).tolist():
                    sums = prefix_sums(texts.data[texts.bounds[i]:texts.bounds[i + 1]])
                    at = np.arange(len(sums) - prefix)
                    h = range_hashes(sums, at, at + prefix)
                    least = _sliding_min(h, length - prefix + 1)
                    # A start's place is its first smallest prefix; passing that one begins a new range.
                    moved = (least[1:] != least[:-1]) | (h[:len(least) - 1] == least[:-1])
                    start = np.flatnonzero(np.concatenate(([True], moved)))
                    stop = np.append(start[1:], len(least))
                    around = range_hashes(sums, start, stop - 1 + length)
                    head = np.flatnonzero(np.concatenate(([True], around[1:] != around[:-1])))
                    tail = np.append(head[1:], len(start)) - 1
                    runs = np.flatnonzero(tail > head)
                    sure = np.repeat((0, 1), (len(head), len(runs)))
                    from_, to = np.concatenate((head, head[runs])), np.concatenate((head, tail[runs]))
                    row = texts.first + i
                    for column, values in zip(out, (np.full(len(sure), key[row]), start[from_] + first[row], stop[to] + first[row],
                                                    least[start[from_]].view(np.int64), around[from_].view(np.int64), sure)):
                        column.append(values)
            *columns, sure = map(np.concatenate, out)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(sure > 0)],
                                             ["text_key", "start", "stop", "rank", "around", "sure"])

    return pieces.mapInArrow(rank, f"{RANGE}, rank long, around long, sure boolean")


def _settled(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ranges that occur again as a whole, and one range for each distinct
    text whose rank occurs with other text too and isn't settled by that."""
    sure, ranges = ranges.where("sure"), ranges.where("not sure")
    kinds = ranges.groupBy("around").agg(
        F.count("*").alias("n"), F.first("rank").alias("rank"), F.first("text_key").alias("text_key"),
        F.first("start").alias("start"), F.first("stop").alias("stop"))
    place = ["text_key", "start", "stop"]
    again = ranges.join(kinds.where("n > 1").select("around"), "around").select(place).union(sure.select(place))
    ranks = kinds.groupBy("rank").agg(F.count("*").alias("size"), F.min("n").alias("least")).where("size > 1 and least = 1")
    return again, kinds.join(ranks.select("rank", "size"), "rank").select(*place, "rank", "size")


def _cut(texts: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The text that each range touches."""
    def cut(batches):
        for batch in batches:
            rows = []
            for key, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = text.encode()
                rows += [(key, r["start"], data[r["start"]:r["stop"] - 1 + length]) for r in wanted]
            key, start, piece = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(start, pa.int64()), pa.array(piece, pa.binary())],
                                             ["text_key", "start", "text"])

    wanted = ranges.groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return (texts.join(wanted, "text_key").dropDuplicates(["text_key"]).select("text_key", "text", "ranges")
            .mapInArrow(cut, "text_key long, start long, text binary"))


def _cut_again(pieces: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The same from pieces of texts, with the range's rank and its group's part."""
    parts = F.ceil(F.col("size") / GROUP).cast("int")
    ranges = ranges.select("text_key", F.col("start").alias("from"), "stop", "rank", parts.alias("parts"),
                           F.pmod(F.xxhash64("text_key", "start"), parts).cast("int").alias("part"))
    inside = (F.col("from") >= F.col("start")) & (F.col("stop") - 1 + length <= F.col("start") + F.length("text"))
    piece = F.expr(f"substring(text, cast(from - start as int) + 1, cast(stop - from as int) - 1 + {length})")
    return (pieces.join(ranges, "text_key").where(inside)
            .select("rank", "part", "parts", "text_key", F.col("from").alias("start"), piece.alias("text"))
            .dropDuplicates(["text_key", "start"]))


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of starts whose string repeats among the pieces of equal rank.

    Where such a group was cut into parts, each part also gives one row per
    distinct string with its hash ``rank``, to be compared between parts.
    """
    def compare(batches):
        for rows in whole_groups(batches, keys=2):
            rank, part, parts, key, first = (rows.column(i).to_numpy() for i in range(5))
            group = np.cumsum(np.concatenate(([True], (rank[1:] != rank[:-1]) | (part[1:] != part[:-1]))))
            hashes, keys, starts, groups, apart = [], [], [], [], []
            for i, piece in enumerate(rows.column(5).to_pylist()):
                sums = prefix_sums(np.frombuffer(piece, dtype=np.uint8))
                at = np.arange(len(sums) - length)
                hashes.append(range_hashes(sums, at, at + length))
                keys.append(np.full(len(at), key[i])), starts.append(at + first[i])
                groups.append(np.full(len(at), group[i])), apart.append(np.full(len(at), parts[i] > 1))
            h, key, start, group, apart = map(np.concatenate, (hashes, keys, starts, groups, apart))
            order = np.lexsort((h, group))
            same = (h[order][1:] == h[order][:-1]) & (group[order][1:] == group[order][:-1])
            twice = np.zeros(len(h), dtype=bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            one = order[np.concatenate(([True], ~same))]
            one = one[apart[one]]
            key_twice, start_twice = key[twice], start[twice]
            begins = np.concatenate(([True], (key_twice[1:] != key_twice[:-1]) | (start_twice[1:] != start_twice[:-1] + 1)))[:len(key_twice)]
            begin = np.flatnonzero(begins)
            end = np.append(begin[1:], len(key_twice))[:len(begin)] - 1
            columns = [np.concatenate((key_twice[begin], key[one])), np.concatenate((start_twice[begin], start[one])),
                       np.concatenate((start_twice[end] + 1, start[one] + 1))]
            ranks = np.concatenate((np.zeros(len(begin), dtype=np.int64), h[one].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(ranks, mask=np.arange(len(ranks)) < len(begin))],
                ["text_key", "start", "stop", "rank"])

    return (pieces.repartition("rank", "part").sortWithinPartitions("rank", "part")
            .mapInArrow(compare, f"{RANGE}, rank long"))
