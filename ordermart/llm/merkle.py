"""Document fingerprints as Merkle trees over sections, paragraphs and phrases.

A text's paragraphs are its lines.  Sections end at empty lines and, in long
runs of lines, where a paragraph's own hash says so; phrases of a few words are
cut in the same way.  Cuts therefore depend on nearby text only, and an edit
changes the branches above it and no others.

A fingerprint is written as the root's hash, a colon, and the phrases' short
hashes, with ``.`` before each further paragraph and ``/`` before each further
section.  Equal roots mean equal texts; where roots differ, comparing branches
shows how much is shared and which paragraphs were touched.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ordermart.llm.hashing import Texts, prefix_sums, range_hashes, text_blocks, word_bounds
from ordermart.llm.tables import numbered

#: One in so many words ends a phrase, and one in so many paragraphs a section.
PHRASE, SECTION = np.uint64(4), np.uint64(8)
#: Characters of text that are fingerprinted together.
CHUNK = 1 << 20


def fingerprints(column: pa.Array) -> list[str]:
    """The fingerprint of each text; null and empty texts share one."""
    return [own for texts in text_blocks(column) for own in _fingerprints(texts)]


def _fingerprints(texts: Texts) -> Iterator[str]:
    data, bounds = texts.data, texts.bounds
    sums = prefix_sums(data)
    start, end, owner = word_bounds(texts)
    closes = range_hashes(sums, start, end) % PHRASE == 0
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    line = np.flatnonzero(data == 10) + 1
    cut[line] = True
    cut[start[1:][closes[:-1]]] = True
    at = np.flatnonzero(cut[:-1])
    phrase = range_hashes(sums, at, np.append(at[1:], len(data))) if len(at) else np.empty(0, dtype=np.uint64)

    first = np.isin(at, bounds)
    paragraph = first | np.isin(at, line)
    section = paragraph & ((phrase % SECTION == 0) | (data[at] == 10) | first) if len(at) else paragraph
    cells = np.zeros((len(at), 5), dtype=np.uint8)
    cells[:, 0] = np.where(first, 0, np.where(section, ord("/"), np.where(paragraph, ord("."), 0)))
    short = phrase.view(np.uint8).reshape(-1, 8)[:, :3]
    cells[:, 1:] = np.frombuffer(base64.b64encode(short.tobytes(), b"-_"), dtype=np.uint8).reshape(-1, 4)
    widths = np.concatenate(([0], np.cumsum(4 + (cells[:, 0] > 0))))
    flat = cells.ravel()
    written = flat[flat > 0].tobytes().decode("ascii")

    of_text = np.searchsorted(at, bounds)
    raw = phrase.tobytes()
    breaks = np.flatnonzero(paragraph)
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
        root, branch = hashlib.sha256(), hashlib.sha256()
        own = breaks[np.searchsorted(breaks, a):np.searchsorted(breaks, b)].tolist()
        for p, q in zip(own, [*own[1:], b]):
            if section[p] and p > a:
                root.update(branch.digest())
                branch = hashlib.sha256()
            branch.update(hashlib.sha256(raw[8 * p:8 * q]).digest())
        root.update(branch.digest())
        yield f"{root.hexdigest()[:32]}:{written[widths[a]:widths[b]]}"


def _phrases(fingerprint: str) -> list[str]:
    leaves = fingerprint.partition(":")[2].replace(".", "").replace("/", "")
    return [leaves[i:i + 4] for i in range(0, len(leaves), 4)]


def likeness(a: str, b: str) -> float:
    """1 for equal roots, otherwise the share of phrases in common, below 1."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    own, other = Counter(_phrases(a)), Counter(_phrases(b))
    total = own.total() + other.total()
    return min(2 * (own & other).total(), total - 1) / total


def edited_paragraphs(before: str, after: str) -> list[int]:
    """Which paragraphs of the later text, counted from 0, aren't in the earlier."""
    split = lambda f: f.partition(":")[2].replace("/", ".").split(".")
    if before.partition(":")[0] == after.partition(":")[0]:
        return []
    known = Counter(split(before))
    changed = []
    for i, paragraph in enumerate(split(after)):
        if known[paragraph]:
            known[paragraph] -= 1
        else:
            changed.append(i)
    return changed


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints under a heavy edit: columns ``<id_col>, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    The edited text has the last half of its characters, rounded down, replaced
    by as many from the start of the next document, or all that it has.  The
    next document is the one with the next larger id, after the last the first.
    Null texts count as empty.  Rows with equal ids follow each other in a fixed
    order, rows without an id come last; further columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Ids are cut into buckets; the first document of each also goes to the end of the bucket before.
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = numbered(docs.select("id").where("id is not null"), "place", F.col("id"))
    step = max(1, -(-(places.agg(F.max("place")).first()[0] or 0) // buckets))
    firsts = np.array(sorted({row[0] for row in places.where(F.col("place") % step == 0).select("id").collect()}))

    @F.arrow_udf("array<int>")
    def bucket(ids: pa.Array) -> pa.Array:
        known = ids.drop_null().to_numpy(zero_copy_only=False)
        at = iter(zip((np.searchsorted(firsts, known, side="right") - 1).tolist(), np.isin(known, firsts).tolist()))
        last = max(len(firsts) - 1, 0)
        rows = []
        for there in ids.is_valid().to_pylist():
            own, is_first = next(at) if there else (last, False)
            # A guest is marked by a negative number.
            rows.append([own, -1 - (own - 1 if own else last)] if is_first else [own])
        return pa.array(rows, pa.list_(pa.int32()))

    def describe(batches):
        for ids, texts in _runs(batches):
            after = texts[1:]
            texts = texts[:-1]
            edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, after)]
            own = fingerprints(pa.array([*texts, after[-1]], pa.large_string()))
            other = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, id_type), pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(own[:-1]), pa.array(other),
                pa.array(map(likeness, own, other), pa.float64()), pa.array(map(likeness, own, own[1:]), pa.float64())],
                schema.names)

    schema = T.StructType([T.StructField(id_col, docs.schema["id"].dataType), *T.StructType.fromDDL(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")])
    id_type = to_arrow_type(docs.schema["id"].dataType)
    to = F.col("to")
    return (docs.withColumn("to", F.explode(bucket("id")))
            .select(F.when(to < 0, -1 - to).otherwise(to).alias("bucket"), (to < 0).alias("guest"), "id", "text")
            .repartition("bucket").sortWithinPartitions("bucket", "guest", F.asc_nulls_last("id"), F.xxhash64("text"))
            .mapInArrow(describe, schema))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids of consecutive documents with their texts and the text after the last."""
    bucket, start, ids, texts, size, closed = None, "", [], [], 0, True
    for batch in batches:
        for b, guest, own, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if b != bucket:
                if ids and not closed:
                    yield ids, [*texts, start]
                bucket, start, ids, texts, size, closed = b, text, [], [], 0, False
            if closed:
                continue
            if ids and (guest or size > CHUNK):
                yield ids, [*texts, text]
                ids, texts, size = [], [], 0
            if guest:
                closed = True
            else:
                ids.append(own), texts.append(text)
                size += len(text)
    if ids and not closed:
        yield ids, [*texts, start]
