"""The corpus operators, each applied to a whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import find_leaks
from ordermart.llm.jaccard_join import jaccard_groups
from ordermart.llm.lattice_lm import score_texts
from ordermart.llm.license_scan import NAMES, NOTICES, find_templates
from ordermart.llm.merkle import fingerprint_edits
from ordermart.llm.mixing import mix_sources
from ordermart.llm.pii import find_pii
from ordermart.llm.quality import quality, quality_model
from ordermart.llm.repeated_spans import removal_figures, strip_repeated_spans
from ordermart.llm.tables import read_table
from ordermart.llm.token_counts import count_tokens, read_vocabulary
from ordermart.llm.toxicity import toxicity, toxicity_model
from ordermart.llm.whitening import whiten


def fold(folds: int = 5) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return find_pii(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; fold 0 teaches nothing, so it can test the model."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality_model(docs.where(fold() != 0), labels.where(fold() != 0))
    return _scored(docs, quality(F.col("text"), model), least=0.3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% takes from every document, sources weighing 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), percent=150)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens by greedy longest match."""
    return count_tokens(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; fold 0 teaches nothing, so it can test the model."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity_model(docs.where(fold() != 0), labels.where(fold() != 0))
    return _scored(docs, toxicity(F.col("text"), model), least=0.5)


def _scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    return (docs.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with each benchmark item that it holds to 80% or more."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), words=5, percent=80)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return jaccard_groups(read_table(spark, folder, "documents"), shingle_words=4, percent=85)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that recur, as figures and as ``text``."""
    left = strip_repeated_spans(read_table(spark, folder, "documents"), length=400)
    return left.select("doc_id", *removal_figures(), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of a version with its second half replaced."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under word counts and under the lattice model; fold 1 teaches nothing."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    scores = score_texts(read_table(spark, folder, "documents"), fold() != 1, vocabulary, kind_col="lang")
    return scores.withColumn("held_out", fold() == 1)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names (``base_labels``) or also quotes (``labels``), and where names stand."""
    found = find_templates(read_table(spark, folder, "documents"), NAMES + NOTICES)
    names = F.filter("matches", lambda m: m["template"] < len(NAMES))
    places = F.flatten(F.transform(names, lambda m: m["words"]))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first eight whitened components."""
    return whiten(read_table(spark, folder, "embeddings"), components=8)
