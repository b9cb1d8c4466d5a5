"""Corpus operators against brute-force versions on small tables with odd rows."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermart.llm import jaccard_join, merkle, pii, queries, repeated_spans
from ordermart.llm.components import connected_components
from ordermart.llm.decontamination import find_leaks, without_leaks
from ordermart.llm.lattice_lm import Lattice, ranked_pieces, score_texts
from ordermart.llm.mixing import mix_sources
from ordermart.llm.token_counts import LongestMatch, count_tokens
from ordermart.llm.toxicity import toxicity, toxicity_model

# Texts made up for these tests; "x0 x1 ..." stands for prose.
LONG = " ".join(f"x{i}" for i in range(300))
EDITED = LONG.replace("x150 ", "y150 ")
TEXTS = [LONG, EDITED, LONG, None, "", "  ", "One", "one", "same " * 200, LONG[:900] + " é ü " + LONG[-700:], "zz " + LONG]
SCHEMA = "doc_id long, text string, source string, n_shingles string, score string, id string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 2}" if i % 5 else None, "clash", "clash", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def linked_groups(texts, percent=85):
    sets, name = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((name[a], name[b]))
            name = [low if n == high else n for n in name]
    return [(i, len(s), n) for i, (s, n) in enumerate(zip(sets, name))]


@pytest.mark.parametrize("block", [2_000, 1])
def test_near_copies_equal_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "LIST_BLOCK", block)
    assert sorted(map(tuple, jaccard_join.jaccard_groups(docs).collect())) == linked_groups(TEXTS)


@pytest.mark.parametrize("block", [1, 7])
def test_near_copies_of_many_sizes_equal_all_pairs(spark, monkeypatch, block):
    # All texts share runs of words, so the index lists are long next to the block size.
    monkeypatch.setattr(jaccard_join, "LIST_BLOCK", block)
    draw = random.Random(7)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:draw.randint(5, 200)]) for _ in range(60)]
    for text in texts[:40]:
        own = text.split()
        for _ in range(draw.randint(1, 3)):
            own[draw.randrange(len(own))] = f"v{draw.randrange(9)}"
        texts.append(" ".join(own))
    found = jaccard_join.jaccard_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == linked_groups(texts)


def test_blocks_that_cannot_link_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LIST_BLOCK", 10)
    # One list of 200 sets, all in groups of their own, whose sizes double every 20 sets.
    entries = spark.range(200).select(F.lit(1).cast("long").alias("shingle"), F.col("id").alias("node"), F.col("id").alias("near"),
                                      F.expr("shiftleft(100, cast(id / 20 AS int))").cast("long").alias("n"),
                                      F.lit(0).alias("position"), F.lit(200).cast("long").alias("size"))
    met = jaccard_join._meeting_blocks(entries, 85)
    assert met.select("node").distinct().count() == 200
    # All pairs of the 20 blocks would take 4,000 copies; a block needs those of its own size only.
    assert met.count() <= 800
    assert jaccard_join._meeting_blocks(entries.withColumn("near", F.lit(0).cast("long")), 85).count() == 0


def stripped(texts, length):
    data = [(t or "").encode() for t in texts]
    starts = {}
    for i, d in enumerate(data):
        for k in range(len(d) - length + 1):
            starts.setdefault(d[k:k + length], []).append((i, k))
    gone = [bytearray(len(d)) for d in data]
    for places in starts.values():
        for i, k in places if len(places) > 1 else ():
            gone[i][k:k + length] = b"\1" * length
    for i, (d, g) in enumerate(zip(data, gone)):
        kept = bytes(c for c, out in zip(d, g) if not out)
        yield i, len(d), sum(g), len(re.findall(b"\1+", bytes(g))), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("group", [5_000, 1])
def test_repeated_passages_equal_all_substrings(docs, monkeypatch, group):
    monkeypatch.setattr(repeated_spans, "GROUP", group)
    assert sorted(map(tuple, repeated_spans.remove_repeated_spans(docs, 400).collect())) == list(stripped(TEXTS, 400))


def test_documents_are_returned_without_their_repeated_passages(spark, workdir):
    # Made-up texts: é and ĩ end in the same byte, so the shared run begins inside them.
    texts = [f"first é{LONG} end", f"other ĩ{LONG} stop", "alone", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    rows = {r.doc_id: r for r in queries.without_repeated_passages(spark, workdir).collect()}
    assert [rows[i].text for i in range(4)] == ["first \ufffdend", "other \ufffdstop", "alone", ""]
    assert [rows[i][:5] for i in range(4)] == list(stripped(texts, 400))


def test_removed_spans_are_what_the_kept_text_lacks(docs):
    for row in repeated_spans.strip_repeated_spans(docs, 400).collect():
        data = (TEXTS[row.doc_id] or "").encode()
        for span in reversed(row.spans):
            data = data[:span.start] + data[span.stop:]
        assert data == bytes(row.kept)


def test_components_of_a_chain_and_a_star(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 30)] + [(i, 50) for i in range(40, 60)] + [(1, None)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {i: 10 for i in range(10, 31)} | {i: 40 for i in range(40, 60)}


def test_disguised_identifiers_keep_their_place():
    text = "Write jo [at] mail (dot) example (dot) org or a@b.example"
    found = pii.all_identifiers(text, pii.find_identifiers(text))
    assert [text[a:b] for a, b in found["email"]] == ["jo [at] mail (dot) example (dot) org", "a@b.example"]
    assert pii.mask("call plus four nine one five one two three four five six seven") == "call <phone>"
    assert pii.find_identifiers("4111 1111 1111 1111, 256.1.1.1 1.2.3.4")["card"] == [(0, 19)]


def test_spelled_numbers_hold_common_words():
    # Made-up numbers.
    assert pii.mask("ruf plus vier neun eins fünf eins null null zwei drei vier fünf sechs an") == "ruf <phone> an"
    assert pii.mask("plus trois trois un deux trois quatre un six sept huit un") == "<phone>"
    assert pii.mask("carte un " + "quatre deux " * 8 + "un jour") == "carte un <card> un jour"
    assert pii.mask("null " * 16) == "null " * 16


@pytest.mark.parametrize("text", ["jane [at] example dot org", "jane@example dot org", "jane at example [dot] org", "jane at mail.example dot org",
                                  "jane dot doe at example dot org", "jane at example dot org"])
def test_partly_disguised_addresses(text):
    # Made-up addresses.
    assert pii.mask(f"Ask {text}, connect the dot to it.") == "Ask <email>, connect the dot to it."


def test_dots_between_numbers_and_in_prose():
    assert pii.mask("from 192 dot 168 dot 0 dot 1 on") == "from <ip> on"
    for prose in ("Look at example.org and connect the dot to it.", "We met at noon (point) and left."):
        assert pii.mask(prose) == prose


def test_personal_data_of_odd_texts(docs):
    rows = pii.find_pii(docs).collect()
    assert len(rows) == len(TEXTS) and {r.spans for r in rows} == {""}


def test_longest_match_counts_like_a_greedy_tokeniser(docs):
    tokens = [b" x", b" x1", b"12", b"123", b"0 ", b"one", b" on"]
    matcher = LongestMatch(tokens)

    def greedy(word):
        count = 0
        while word:
            word = word[max([len(t) for t in tokens if word.startswith(t)], default=1):]
            count += 1
        return count

    words = [b" x1234", b" one", b" x12", b"", b" \xff123123"]
    assert [matcher.count(w) for w in words] == [greedy(w) for w in words]
    counted = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, tokens).collect()}
    assert counted[3] == counted[4] == counted[5] == (0, 0) and counted[0][1] == sum(greedy(b" " + w.encode()) for w in LONG.split())


def test_leaks_are_found_inside_long_texts(spark, docs):
    items = spark.createDataFrame([(1, " ".join(LONG.split()[20:60]).upper()), (2, "never seen words in this text"), (3, None), (4, "x1")],
                                  "item_id long, text string")
    # The fourth item is a single word.
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(i, item) for i in (0, 1, 2, 9, 10) for item in (1, 4)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {3, 4, 5, 6, 7, 8}


def test_leaked_items_need_no_id(spark, docs):
    items = spark.createDataFrame([(None, " ".join(LONG.split()[20:60])), (None, "never seen words in this text")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(i, None) for i in (0, 1, 2, 9, 10)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {3, 4, 5, 6, 7, 8}


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
                                     F.repeat(F.lit("w "), (F.col("id") * 7 % 50).cast("int")).alias("text"))
    mixed = mix_sources(docs)
    totals = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 2 * F.col("size")).alias("over"))
    for row in totals.collect():
        assert abs(row.taken - row.target) < 50 and row.over <= 0
    assert sorted(mixed.collect()) == sorted(mix_sources(docs).collect())


def test_fingerprints_locate_edits():
    lines = [f"Line {i} says something of its own, number {i * i}." for i in range(30)]
    before = merkle.fingerprints(merkle.pa.array(["\n".join(lines)]))[0]
    lines[17] = "This line is new."
    after, again = merkle.fingerprints(merkle.pa.array(["\n".join(lines)] * 2))
    assert after == again and merkle.edited_paragraphs(before, after) == [17]
    assert 0.8 < merkle.likeness(before, after) < 1 == merkle.likeness(after, again)


def test_edited_texts_take_from_the_next_document(docs):
    rows = {r.doc_id: r for r in merkle.fingerprint_edits(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_lattice_sums_over_all_cuts():
    lattice = Lattice({b"a": 1, b"b": 1, b"ab": 2})
    assert lattice.forward(b"ab")[0][-1] == pytest.approx(__import__("math").log(1 / 16 + 1 / 2))


def test_short_and_long_words_are_added_up_alike():
    lattice, found = Lattice(ranked_pieces([b" responsibilities", b" re", b"ties", b"sp"])), []
    assert b" responsibilities" in lattice.chances
    for lattice.short in (lattice.short, 0):
        lattice.expected(b" responsibilities", used := Counter())
        found.append({**used, b"": lattice.log_probability(b" responsibilities")})
    assert found[0] == pytest.approx(found[1])


def test_pieces_are_learned_from_words_that_recur(spark):
    # Every training text has a copy, so no word occurs once.
    texts = ["aab aac aad aae", "aab aac aad aae", "aaq", "zzq"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 2, [b" zz", b" aa"]).collect()}
    assert rows[2] > rows[3]


def test_text_probabilities_of_odd_texts(docs):
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") > 0, [b" x", b"one"], "source").collect()}
    assert rows[3].n_tokens == rows[4].n_tokens == 1 and rows[0].n_known == 301
    assert all(r.score < 0 and r.base_score < 0 for r in rows.values())


def test_toxic_words_are_learned_from_positives(spark):
    # Made-up texts: "vile" stands for a toxic word.
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.concat(F.lit("w"), F.col("id") % 13), F.lit("and so on"), F.when(F.col("id") % 5 == 0, "vile")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity_model(docs.where("doc_id < 500"), labels.where("doc_id < 500"))
    scored = docs.where("doc_id >= 500").select("doc_id", toxicity(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_pipeline_keeps_the_columns_of_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, f"{data_root}/{folder}")
    assert result.columns == [*docs.columns, "copy"] and 0 < result.count()


def test_operators_accept_an_empty_table(docs):
    none = docs.limit(0)
    for operator in (jaccard_join.jaccard_groups, repeated_spans.remove_repeated_spans, pii.find_pii, mix_sources, merkle.fingerprint_edits):
        assert operator(none).count() == 0
    assert score_texts(none, F.lit(True), [b"a"]).count() == 0
