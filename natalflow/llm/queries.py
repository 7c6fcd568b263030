"""Corpus preparation jobs over the tables of a folder, each (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from natalflow.llm import byte_bpe, decontamination, lines, merkle, mixing, near_duplicates, ranked_search, substrings, tokens, toxicity, warc
from natalflow.session import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the WARC packages it was written to."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a weighted training mix takes."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occurred before."""
    return lines.documents_without_repeated_lines(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, by the tokenizer file in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.document_tokens(read_table(spark, data_dir, "documents"), tokenizer)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that are also in benchmark items."""
    return decontamination.leaked_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared."""
    return merkle.compare_with_edits(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps without the passages of earlier ones."""
    return substrings.shortened_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def byte_pair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of the rank file in the folder that TOKENIZER_DIR names, and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.document_codes(read_table(spark, data_dir, "documents"), ranks)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
