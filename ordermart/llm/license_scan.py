"""Finding licence notices in texts by an exact set-similarity join.

Texts are read in blocks of words, each overlapping the next by half, so that a
notice is never cut.  A block matches a template that it holds to a given
percentage of its distinct words.  All template words are ordered by how often
the corpus has them, rarest first.  A match must then share one of a template's
first words (prefix), hold enough template words at all (length), and have enough
of them left after the first shared one (position), which rules out nearly all
blocks before any two sets are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordermart.llm.hashing import BLOCK, Texts, prefix_sums, range_hashes, text_blocks, word_bounds
from ordermart.llm.tables import stored

#: Bytes inside words: digits, letters, and all of other scripts.
WORD = np.zeros(256, dtype=bool)
WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)]] = True


class Template(NamedTuple):
    """Wording to look for.  An exact one counts only where its words follow each other."""

    label: str
    text: str
    exact: bool = False


#: Names that tell a licence wherever they stand.
NAMES = [
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
]

#: The usual openings of further notices, and short references to them.
NOTICES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("lgpl", "GNU Lesser General Public License", exact=True),
    Template("agpl", "GNU Affero General Public License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("epl", "Eclipse Public License", exact=True),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    Template("bsd", "BSD License", exact=True),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    Template("cc-by", "licensed under CC BY 4.0", exact=True),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", exact=True),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", exact=True),
    Template("cc-by-nd", "licensed under CC BY-ND 4.0", exact=True),
    Template("cc-by-nc-sa", "licensed under CC BY-NC-SA 4.0", exact=True),
    Template("cc-by-nc-nd", "licensed under CC BY-NC-ND 4.0", exact=True),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", exact=True),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", exact=True),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", exact=True),
]


def find_templates(docs: DataFrame, templates: list[Template], percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``<id_col>, n_words, matches``, one row per row of ``docs``.

    ``matches`` lists what a text holds as structs ``template`` (its number in
    ``templates``), ``label, exact, containment, words``.  ``words`` are the places,
    counted from 0, where an exact template starts, or the first word of the
    matching block otherwise; two blocks that share a notice both list it.

    A block has twice as many words as the longest template.  Words are runs of
    letters, digits and characters beyond ASCII; the case of A-Z is ignored.
    Null and empty texts have no words and no matches, repeated rows and ids are
    each searched, further columns are ignored.  Very long texts are hashed
    piece by piece.  Templates must hold a word each.
    """
    spark = docs.sparkSession
    wording = [re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.text.lower().encode()) for t in templates]
    known = sorted({word for words in wording for word in words})
    hashes = np.concatenate([_word_hashes(word) for word in known])
    by_hash = np.argsort(hashes)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in batches:
            for words in _template_words(batch["text"], hashes[by_hash], by_hash):
                total += np.bincount(words + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(known))), pa.array(total[1:])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    often = {known[row["word"]]: row["n"] for row in counts}
    rank = {word: i for i, word in enumerate(sorted(known, key=lambda w: (often.get(w, 0), w)))}
    ranks = np.array([rank[known[i]] for i in by_hash])

    half = max(map(len, wording))
    index, first_words = [], np.zeros(len(known) + 1, dtype=bool)
    for number, (template, words) in enumerate(zip(templates, wording)):
        ordered = sorted({rank[word] for word in words})
        needed = len(ordered) if template.exact else -(-len(ordered) * percent // 100)
        for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
            first_words[word] = True
            index.append((word, len(ordered) - place, needed, number, template.label, template.exact, ordered, [rank[w] for w in words]))
    index = spark.createDataFrame(index, "word int, left int, needed int, template int, label string, exact boolean, ordered array<int>, wording array<int>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, blocks, starts, held = [], [0], [], [np.empty(0, dtype=np.int32)]
            for words in _template_words(batch["text"], hashes[by_hash], ranks):
                at = np.flatnonzero(first_words[words]) // half
                at = np.unique(np.concatenate((at, at[at > 0] - 1))) * half
                starts += at.tolist()
                held += [words[a:a + 2 * half] for a in at.tolist()]
                lengths.append(len(words)), blocks.append(len(starts))
            places = pa.array(np.cumsum([len(h) for h in held]), pa.int32())
            block = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.ListArray.from_arrays(places, pa.array(np.concatenate(held)))], ["start", "words"])
            yield pa.RecordBatch.from_arrays([batch["id"].cast(id_type), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(blocks, pa.int32()), block)],
                                             ["id", "n_words", "blocks"])

    id_type = to_arrow_type(docs.schema["id"].dataType)
    kind = docs.schema["id"].dataType.simpleString()
    read = stored(docs.mapInArrow(cut, f"id {kind}, n_words long, blocks array<struct<start: long, words: array<int>>>")
                  .withColumn("row", F.monotonically_increasing_id()), "template-blocks")

    held, ordered, word = F.col("held"), F.col("ordered"), F.col("word")
    shared = F.array_intersect(held, ordered)
    pairs = (read.select("row", F.inline("blocks"))
             .withColumn("held", F.array_sort(F.array_distinct(F.filter("words", lambda w: w >= 0))))
             .withColumn("word", F.explode("held")).join(F.broadcast(index), "word")
             .where(F.size(held) >= F.col("needed"))
             .where(F.least(F.col("left"), F.size(held) - F.array_position(held, word) + 1) >= F.col("needed"))
             .where((F.array_min(shared) == word) & (F.size(shared) >= F.col("needed"))))
    # The second half of a block is the first half of the next.
    follow = F.filter(F.sequence(F.lit(0), F.lit(half - 1)), lambda i: F.slice("words", i + 1, F.size("wording")) == F.col("wording"))
    places = F.when(F.col("exact"), F.transform(follow, lambda i: i + F.col("start"))).otherwise(F.array("start"))
    match = F.struct("template", "label", "exact", (F.size(shared) / F.size(ordered)).alias("containment"), places.alias("words"))
    found = pairs.select("row", match.alias("match")).where(F.size("match.words") > 0).groupBy("row").agg(F.array_sort(F.collect_list("match")).alias("matches"))
    return read.join(found, "row", "left").select(F.col("id").alias(id_col), "n_words", F.coalesce("matches", F.array()).alias("matches"))


def _word_hashes(data: bytes) -> np.ndarray:
    return _hashes(Texts(0, np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)])))[0]


def _hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    start, end, owner = word_bounds(texts, WORD[texts.data])
    return range_hashes(prefix_sums(texts.data, lower=True), start, end), owner


def _template_words(column: pa.Array, hashes: np.ndarray, numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Per text, the number of each word: that of its hash in the sorted ``hashes``, or -1."""
    for texts in text_blocks(column):
        # A text longer than a block is cut at gaps between words.
        gaps = np.flatnonzero(~WORD[texts.data]) if len(texts.data) > 2 * BLOCK else np.empty(0, dtype=np.int64)
        cuts = gaps[np.searchsorted(gaps, np.arange(BLOCK, gaps[-1], BLOCK))] if len(gaps) else gaps
        found, owners = [], []
        for a, b in zip([0, *cuts], [*cuts, len(texts.data)]):
            part = Texts(0, texts.data[a:b], np.array([0, b - a])) if len(cuts) else texts
            h, owner = _hashes(part)
            at = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            found.append(np.where(hashes[at] == h, numbers[at], -1).astype(np.int32)), owners.append(owner)
        yield from np.split(np.concatenate(found), np.searchsorted(np.concatenate(owners), np.arange(1, len(texts.bounds) - 1)))
