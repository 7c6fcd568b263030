"""Proposing the contract column of unseen raw headers from steward labels.

A nearest-neighbour classifier over character trigrams of normalized names:
each labeled raw header (and each contract column name, labeled with itself)
is an example; an unseen header gets the label of the example whose trigram
set is most similar (Jaccard), with that similarity as confidence.  Training
and scoring are Spark joins on the trigram, so only headers sharing a
trigram are ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalflow.contract import BIRTHS, Contract
from natalflow.functions.text import normalize_name_udf
from natalflow.operators.reports import raw_headers
from natalflow.operators.sheets import BirthsSheets
from natalflow.session import bounded_broadcast

NGRAM = 3
MIN_SIMILARITY = 0.35


def trigrams(name: Column, n: int = NGRAM) -> Column:
    """Distinct character n-grams of '#name#' (empty for an empty name)."""
    padded = F.concat(F.lit("#"), name, F.lit("#"))
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1))),
        lambda i: F.substr(padded, i, F.lit(n)),
    )
    return F.when(F.length(name) > 0, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def training_examples(header_labels: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """(example, canonical, grams): labeled headers plus the contract names."""
    spark = header_labels.sparkSession
    labeled = header_labels.select(
        normalize_name_udf(F.col("raw_header")).alias("example"), "canonical"
    )
    names = spark.createDataFrame([(c, c) for c in contract.columns], "example string, canonical string")
    examples = labeled.unionByName(names).dropDuplicates(["example", "canonical"])
    return examples.select("example", "canonical", trigrams(F.col("example")).alias("grams"))


def classify_headers(sheets: BirthsSheets, header_labels: DataFrame,
                     contract: Contract = BIRTHS) -> DataFrame:
    """raw_header, predicted, confidence for raw headers without a label."""
    labeled = header_labels.select("raw_header")
    unseen = (
        raw_headers(sheets)
        .select("raw_header", "clean_name")
        .dropDuplicates(["raw_header"])
        .join(labeled, "raw_header", "left_anti")
        .withColumn("grams", trigrams(F.col("clean_name")))
    )
    examples = training_examples(header_labels, contract).withColumn("n_ex", F.size("grams"))
    ex_grams = bounded_broadcast(
        examples.select("example", "canonical", "n_ex", F.explode("grams").alias("gram"))
    )
    scored = (
        unseen.select("raw_header", F.size("grams").alias("n_h"), F.explode("grams").alias("gram"))
        .join(ex_grams, "gram")
        .groupBy("raw_header", "example", "canonical", "n_h", "n_ex")
        .agg(F.count("*").alias("shared"))
        .withColumn("sim", F.col("shared") / (F.col("n_h") + F.col("n_ex") - F.col("shared")))
    )
    named = F.col("canonical").isNotNull()
    best = scored.groupBy("raw_header").agg(
        F.max(F.when(named, F.struct("sim", "canonical"))).alias("b"),
        F.max(F.when(~named, F.col("sim"))).alias("none_sim"),
    )
    # A contract column is proposed when its best example is similar enough
    # and closer than every example labeled as outside the contract.
    best_sim = F.coalesce(F.col("b.sim"), F.lit(0.0))
    chosen = (best_sim >= MIN_SIMILARITY) & (best_sim >= F.coalesce(F.col("none_sim"), F.lit(0.0)))
    predicted = F.when(chosen, F.col("b.canonical"))
    confidence = F.when(chosen, best_sim).otherwise(1.0 - best_sim)
    return unseen.select("raw_header").join(best, "raw_header", "left").select(
        "raw_header",
        predicted.alias("predicted"),
        F.coalesce(confidence, F.lit(1.0)).cast("double").alias("confidence"),
    )
