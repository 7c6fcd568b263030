"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of the
tables; it returns documents with the same columns, the last one the mix.  `run` writes each
stage's result to the shared work folder and reads it again, so a lost executor costs no more
than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.llm import decontamination, lines, mixing, near_duplicates, toxicity
from natalflow.session import read_table, saved

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under TOXIC_FROM; learned from `labels` and the texts they mark."""
    sample = toxicity.labelled_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), "doc_id", "toxic", 20_000)
    scored = toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), toxicity.train(sample))
    return scored.where(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occurred before; one that has no words left goes."""
    left = lines.remove_repeated_lines(docs)
    left = left.where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.when(F.col("n_lines_removed") == 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first, of each group of near-duplicates."""
    others = near_duplicates.near_duplicates(docs.select("doc_id", "text")).where("not kept")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.find_leaks(docs.select(F.struct("*").alias("doc"), "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: spans of the documents with their text, in shards and blocks."""
    return mixing.mix(docs, with_text=True)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
