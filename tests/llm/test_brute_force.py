"""Corpus operators against plain Python, on random texts made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.llm.decontamination import find_leaks, without_leaks
from ordermart.llm.lattice_lm import score_texts
from ordermart.llm.pii import find_pii
from ordermart.llm.quality import quality, quality_model

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def spans(text):
    for kind, pattern in PATTERNS.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            if {"email": True, "ip": all(int(p) < 256 for p in found[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield f"{kind}:{found.start()}:{found.end()}"


def test_plain_identifiers_equal_regular_expressions(spark):
    draw = random.Random(3)
    parts = ["a.b@c-d.example", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-5678", "+1", " ", "\n", "é", "x", "7", "-", "0"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(600)), "x" * 20_000 + " 1.2.3.4"]
    rows = find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    wanted = {i: list(spans(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r.base_sha256 for r in rows} == {i: hashlib.sha256(",".join(s).encode()).hexdigest() for i, s in wanted.items()}
    assert all(set(wanted[r.doc_id]) <= set(r.spans.split(",")) | {""} for r in rows) and sum(map(len, wanted.values())) > 300


def runs(text, size):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_contained_items_equal_all_pairs(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices("abcdefgh", k=n))
    docs = [None, "", *(text(draw.randint(0, 80)) for _ in range(60))]
    docs += [f"{text(30)} {d} {text(30)}" for d in docs[10:20]]
    items = [None, "", "...", "H g, f", *(text(n) for n in (1, 2, 3, 4, 5, 6)), *docs[10:20], *(d[:-6] + "z" for d in docs[20:30])]
    found = find_leaks(*(spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items))))
    wanted = set()
    for k, item in enumerate(items):
        size = min(5, len(re.findall(r"\w+", item or "")))
        own = runs(item, size) if size else set()
        wanted |= {(i, k) for i, doc in enumerate(docs) if own and 10 * len(own & runs(doc, size)) >= 8 * len(own)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted


def test_short_items_condemn_no_document(spark):
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two"), (2, "Two three four five six")], "item_id long, text string")
    assert [r.doc_id for r in without_leaks(docs, items).collect()] == [2]
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(1, 1), (1, 2), (2, 1)]


def test_base_scores_follow_from_counts(spark):
    texts = ["The cat saw the dog", "the end", None, "", "A dog  saw\na bird", "unseen words only", "THE"]
    held_out = {4, 5}
    rows = {r.doc_id: r for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                            ~F.col("doc_id").isin(*held_out), [b" the", b" do", b"g"]).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i not in held_out for t in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert rows[i].base_score == pytest.approx(base)


def test_quality_is_learned_from_positives(spark):
    # "buy now" stands for poor texts, whole sentences for good ones.
    text = F.when(F.col("doc_id") % 2 == 0, F.concat_ws(" ", F.lit("The report explains how topic"), F.col("doc_id") % 17, F.lit("was studied and what followed.")))
    docs = spark.range(1_000).withColumnRenamed("id", "doc_id").withColumn("text", text.otherwise(F.concat(F.lit("BUY now!!! $$$ "), F.col("doc_id") % 17)))
    labels = docs.select("doc_id", ((F.col("doc_id") + 1) % 2).cast("int").alias("quality"))
    model = quality_model(docs.where("doc_id < 800"), labels.where("doc_id < 800"))
    scored = docs.where("doc_id >= 800").select("doc_id", quality(F.col("text"), model).alias("score")).collect()
    good, poor = ([r.score for r in scored if r.doc_id % 2 == rest] for rest in (0, 1))
    assert min(good) > max(poor) and min(good) >= 0.3
    odd = spark.createDataFrame([(None,), ("",), ("word " * 200_000,)], "text string").select(quality(F.col("text"), model).alias("score"))
    assert all(0 <= r.score <= 1 for r in odd.collect())
