"""A language model of words that sums over all ways to build them from pieces.

Frequent words are best predicted by how often they occurred.  For rare and new
words, the pieces of an existing subword vocabulary say more: every way to cut
the word into pieces has a probability, and a forward pass over the lattice of
cuts adds them all up.  The two are joined by absolute discounting: what is
taken off the counts of seen words is spread over all words by their lattice
probability.  Starting from the vocabulary's own ranks, the pieces' scores are
fitted to all distinct training words, which new words resemble more than
running text does.

Texts differ most by language, or whatever else the training texts are labelled
with.  Each such kind has its own word counts, backed by the common model, and a
text's probability is the sum over all kinds: its own label is never used.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.hashing import text_blocks, word_hashes
from ordermart.llm.tables import most_frequent, stored

#: Words counted together before their counts leave a task.
CHUNK = 500_000
#: Frequent words whose scores are sent to every task; the others are joined.
FREQUENT = 200_000
#: The most frequent kinds of training texts are told apart; the others are one.
KINDS = 8


class Lattice:
    """Log probabilities of pieces; ``scores`` has None for mere beginnings of pieces.

    No cut of a word of up to ``short`` bytes is so unlikely that its probability
    would underflow.  Such words are added up without logarithms, from
    ``chances``, which has 0 for mere beginnings.
    """

    def __init__(self, weights: dict[bytes, float]):
        total = sum(weights.values())
        self.scores: dict[bytes, float | None] = {}
        for piece, weight in weights.items():
            for i in range(1, len(piece)):
                self.scores.setdefault(piece[:i], None)
            self.scores[piece] = math.log(weight / total)
        self.chances = {piece: 0.0 if score is None else math.exp(score) for piece, score in self.scores.items()}
        self.short = int(700 / max(1.0, *(-score for score in self.scores.values() if score is not None)))

    def log_probability(self, word: bytes) -> float:
        """Of all ways to cut a word, together."""
        return math.log(self._ways(word)[0][-1]) if len(word) <= self.short else self.forward(word)[0][-1]

    def _ways(self, word: bytes) -> tuple[list[float], list[tuple[int, int, bytes, float]]]:
        """What ``forward`` finds, for a short word and as plain probabilities."""
        chances, n = self.chances, len(word)
        reach, edges = [1.0] + [0.0] * n, []
        for i in range(n):
            here = reach[i]
            for j in range(i + 1, n + 1):
                piece = word[i:j]
                if piece not in chances:
                    break
                chance = chances[piece]
                if chance:
                    reach[j] += here * chance
                    edges.append((i, j, piece, chance))
        return reach, edges

    def forward(self, word: bytes) -> tuple[list[float], list[tuple[int, int, float]]]:
        """For each position the log probability of all ways to reach it, and the
        lattice's edges in order."""
        scores, n = self.scores, len(word)
        ways: list[list[float]] = [[] for _ in range(n + 1)]
        reach, edges = [0.0] * (n + 1), []
        for i in range(n):
            if i:
                reach[i] = log_sum(ways[i])
            for j in range(i + 1, n + 1):
                piece = word[i:j]
                if piece not in scores:
                    break
                score = scores[piece]
                if score is not None:
                    ways[j].append(reach[i] + score)
                    edges.append((i, j, score))
        reach[n] = log_sum(ways[n])
        return reach, edges

    def expected(self, word: bytes, into: Counter) -> None:
        """Add how often each piece is used on average over all cuts of a word."""
        if len(word) <= self.short:
            reach, edges = self._ways(word)
            rest = [0.0] * len(word) + [1 / reach[-1]]
            for i, j, piece, chance in reversed(edges):
                chance *= rest[j]
                rest[i] += chance
                into[piece] += reach[i] * chance
            return
        reach, edges = self.forward(word)
        rest: list[list[float]] = [[] for _ in range(len(word) + 1)]
        rest[-1].append(0.0)
        after = {}
        for i, j, score in reversed(edges):
            if j not in after:
                after[j] = log_sum(rest[j])
            rest[i].append(score + after[j])
            into[word[i:j]] += math.exp(reach[i] + score + after[j] - reach[-1])


def log_sum(logs: list[float]) -> float:
    if len(logs) == 1:
        return logs[0]
    top = max(logs)
    return top + math.log(sum([math.exp(x - top) for x in logs]))


def ranked_pieces(vocabulary: Iterable[bytes]) -> dict[bytes, float]:
    """Weights by Zipf's law for the lower-case tokens of a ranked vocabulary, in
    its order.  A space begins a word.  All single bytes and the bare space are
    pieces too, so every word has a cut."""
    weights: dict[bytes, float] = {}
    for rank, token in enumerate(vocabulary):
        if token == token.lower() and len(token.split()) == 1 and token == b" " * (token[:1] == b" ") + token.split()[0]:
            weights[token] = 1 / (rank + 10)
    for c in range(256):
        weights.setdefault(bytes([c]), 1e-6)
    return weights


def score_texts(docs: DataFrame, training: Column, vocabulary: Iterable[bytes], kind_col: str | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``<id_col>, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows for which ``training`` is true, told apart by
    ``kind_col`` if that is given, and scores all.  Tokens are a text's words
    (runs of characters other than ASCII white space, A-Z in lower case) and one
    end.  ``base_score`` is the log10 probability under word counts with 0.5
    added to each, ``score`` that of the lattice model.  Null and blank texts
    consist of their end.  Without training rows, words are judged by their
    pieces alone.  Rows with null or equal ids are scored one by one; further
    columns are ignored.
    """
    kind = F.coalesce(F.col(kind_col).cast("string"), F.lit("")) if kind_col else F.lit("")
    learned = docs.where(F.coalesce(training, F.lit(False))).groupBy(kind.alias("kind")).count().orderBy(F.desc("count"), "kind")
    ends = learned.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    kinds = {row["kind"]: (i, row["count"]) for i, row in enumerate(learned.limit(KINDS).collect())}
    number = F.coalesce(*(F.when(kind == name, i) for name, (i, _) in kinds.items()), F.lit(len(kinds)))
    shares = np.array([n for _, n in kinds.values()] + [ends - sum(n for _, n in kinds.values())]) + 1e-6
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), F.col(text_col).alias("text"),
                       F.when(training, number).otherwise(-1).cast("int").alias("kind"))

    words = stored(_word_counts(docs, len(shares)), "word-counts")
    own = [f"n{k}" for k in range(len(shares))]
    seen, distinct, once, twice, *of_kinds = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2),
        *(F.coalesce(F.sum(c), F.lit(0)) for c in own), *(F.count_if(F.col(c) > 0) for c in own)).first()
    discount = once / (once + 2 * twice) if once else 0.5
    pieces = ranked_pieces(vocabulary)
    lattice = Lattice(_fitted(words.where("n > 0"), Lattice(pieces), pieces))
    total = seen + ends
    added = total + 0.5 * (distinct + (ends > 0) + 1)
    end = math.log10((ends + 0.5) / added)

    def judge(batches):
        for batch in batches:
            keys = np.concatenate([word_hashes(t)[0] for t in text_blocks(batch.column(0))] or [np.empty(0, np.uint64)])
            n = batch.column(1).to_numpy()
            built = np.array([lattice.log_probability(b" " + w) for w in batch.column(0).to_pylist()]) / math.log(10)
            built = _backed(n, seen, distinct, discount, built)
            models = [_backed(batch.column(3 + k).to_numpy(), of_kinds[k], of_kinds[len(own) + k], discount, built)
                      + math.log10(1 - 10 ** end) for k in range(len(own))]  # the end leaves the rest to words
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(2), pa.array((n > 0).astype(float)),
                                              pa.array(np.log10((n + 0.5) / added)), *map(pa.array, models)],
                                             ["key", "everywhere", *sums])

    sums = ["known", "base", *(f"model{k}" for k in range(len(own)))]
    doubles = ", ".join(f"{name} double" for name in sums)
    scores = stored(words.mapInArrow(judge, f"key long, everywhere long, {doubles}"), "word-scores")
    rows = stored(_frequent_sums(docs, scores, sums), "text-scores")
    rare = (rows.select("row", F.explode("rare").alias("key")).join(scores, "key").groupBy("row")
            .agg(*(F.sum(name).alias(f"more_{name}") for name in sums)))
    plus = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0.0))
    weighted = F.array(*(plus(f"model{k}") + math.log10(share / shares.sum()) for k, share in enumerate(shares.tolist())))
    likeliest = F.array_max("weighted")
    model = likeliest + F.log10(F.aggregate("weighted", F.lit(0.0), lambda all, x: all + F.pow(F.lit(10.0), x - likeliest)))
    return rows.join(rare, "row", "left").withColumn("weighted", weighted).select(
        F.col("id").alias(id_col), (F.col("words") + 1).alias("n_tokens"),
        (F.round(plus("known")).cast("long") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (plus("base") + end).alias("base_score"), (model + end).alias("score"))


def _backed(n: np.ndarray, total: int, distinct: int, discount: float, others: np.ndarray) -> np.ndarray:
    """Log10 probabilities from counts ``n``, with what is taken off them spread
    over all words as ``others`` says, also in log10."""
    if not total:
        return others
    counted = np.log(np.maximum(n - discount, 1e-300) / total)
    return np.logaddexp(counted, others * math.log(10) + math.log(discount * distinct / total)) / math.log(10)


def _word_counts(docs: DataFrame, kinds: int) -> DataFrame:
    """Every word of all texts: its count in training texts, ``n``, everywhere,
    and in training texts of each kind, ``n0``, ``n1``, ..."""
    def count(batches):
        found = [Counter() for _ in range(kinds + 1)]  # the last one is of texts that teach nothing

        def counts():
            for kind, words in enumerate(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.keys(), pa.binary()), pa.array([kind] * len(words), pa.int32()), pa.array(words.values(), pa.int64())],
                    ["word", "kind", "count"])
                words.clear()

        for batch in batches:
            kind = batch.column(0).to_pylist()
            for texts in text_blocks(batch.column(1)):
                data = texts.data.tobytes().lower()
                for i, (a, b) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())):
                    found[kind[texts.first + i]].update(data[a:b].split())
                if sum(map(len, found)) > CHUNK:
                    yield from counts()
        yield from counts()

    of = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return (docs.select("kind", "text").mapInArrow(count, "word binary, kind int, count long").groupBy("word")
            .agg(of(F.col("kind") < kinds).alias("n"), F.sum("count").alias("everywhere"),
                 *(of(F.col("kind") == k).alias(f"n{k}") for k in range(kinds))))


def _fitted(words: DataFrame, lattice: Lattice, pieces: dict[bytes, float]) -> dict[bytes, float]:
    """Weights of the pieces after one step of expectation maximisation over
    distinct words; there are as many as the vocabulary has."""
    def expect(batches):
        used = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                lattice.expected(b" " + word, used)
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.binary()), pa.array(used.values(), pa.float64())], ["piece", "n"])

    used = words.select("word").mapInArrow(expect, "piece binary, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    if not used:
        return pieces
    counts = {bytes(row["piece"]): row["n"] for row in used}
    return {piece: counts.get(piece, 0.0) + 0.01 for piece in pieces}


def _frequent_sums(docs: DataFrame, scores: DataFrame, names: list[str]) -> DataFrame:
    """Per text the summed scores of its frequent words, and its other words."""
    top = most_frequent(scores, "everywhere", FREQUENT).select("key", *names).toPandas()
    keys = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, values = keys[order], top[names].to_numpy(float)[order]

    def add(batches):
        for batch in batches:
            words, sums, rare = [], [], []
            for texts in text_blocks(batch.column(2)):
                h, begin = word_hashes(texts)
                count = len(texts.bounds) - 1
                owner = np.repeat(np.arange(count), np.diff(begin))
                at = np.minimum(np.searchsorted(keys, h), max(len(keys) - 1, 0))
                hit = keys[at] == h if len(keys) else np.zeros(len(h), dtype=bool)
                words.append(np.diff(begin))
                sums.append([np.bincount(owner[hit], v, minlength=count) for v in values.T[:, at[hit]]])
                left = h[~hit].view(np.int64)
                begin = np.searchsorted(owner[~hit], np.arange(count + 1)).tolist()
                rare += [left[a:b] for a, b in zip(begin, begin[1:])]
            if rare:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.concatenate(words)),
                     *map(pa.array, np.concatenate(sums, axis=1).astype(float)), pa.array(rare, pa.list_(pa.int64()))],
                    ["row", "id", "words", *names, "rare"])

    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", docs.schema[1].dataType), *T.StructType.fromDDL(
        f"words long, {', '.join(f'{name} double' for name in names)}, rare array<long>")])
    return docs.select("row", docs.columns[1], "text").mapInArrow(add, schema)
