"""Prepare a ``documents`` table for language-model training, stage by stage.

Each stage takes what the one before kept, writes its result as Parquet to the
cluster's shared folder and leaves out, changes or repeats documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import without_leaks
from ordermart.llm.jaccard_join import jaccard_groups
from ordermart.llm.mixing import mix_sources
from ordermart.llm.pii import mask_pii
from ordermart.llm.tables import read_table, small_batches, stored
from ordermart.llm.toxicity import toxicity, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less than half likely to be toxic."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80% of their runs of five words, the
    one with the smallest id.  Rows with one id stay or go together; those
    without an id stay."""
    groups = jaccard_groups(docs, shingle_words=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"), words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with identifiers replaced by their kind."""
    masked = mask_pii(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for,
    numbered by ``copy``.  Rows with one id are taken equally often."""
    taken = mix_sources(docs, weights=(3, 1, 2), percent=150).groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("copies").alias("_copies"))
    return (docs.join(taken.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_mixed")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_mixed", "_copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
