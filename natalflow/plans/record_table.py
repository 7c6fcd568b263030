"""Records as a table that batches are merged into: every report, and its place in the record's history.

The table is divided into slices by record number.  Merging a batch reads and replaces the slices
that hold its records, and no others.  Both the current snapshot and the validity history are plain
filters on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.operators.records import HISTORY_VALUES, ORDER, SNAPSHOT_VALUES, history_versions, with_validity
from natalflow.plans.exclusions import without_excluded
from natalflow.plans.storage import Storage, partition_name
from natalflow.session import saved

#: Slices of a new table.  It must stay the same for all merges into a table.
SLICES = 32

STORED = (
    "record_id long, ingest_date date, file_id long, row_num long, edad_madre long, edad_padre long, ano long, sexo string, "
    "starts boolean, valid_to date, latest boolean, slice int"
)


def read_records(spark: SparkSession, base: str) -> DataFrame:
    """Every report of every record, with `starts`, `valid_to` and `latest` (see operators.records.with_validity)."""
    storage = Storage(spark, base)
    if not storage.list_dirs("slice="):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(base)


def merge_batches(spark: SparkSession, versions: DataFrame, dates: Iterable[dt.date], base: str, slices: int = SLICES) -> list[int]:
    """Replace the reports of `dates` by `versions`, the rows of those batches that have a record number.

    Batches may come in any order, late ones too, and merging one twice changes nothing.  A merge
    that stopped between two slices is completed by running it again.  Births that were erased from
    the table stay out.  Returns the slices replaced.
    """
    days = spark.createDataFrame([(d,) for d in dates], "ingest_date date")
    part = F.pmod(F.xxhash64("record_id"), F.lit(slices)).cast("int").alias("slice")
    new = saved(without_excluded(versions, base).join(F.broadcast(days), "ingest_date", "left_semi").select("record_id", *ORDER, *HISTORY_VALUES, part), "reports")
    stored = read_records(spark, base)
    before = stored.join(F.broadcast(days), "ingest_date", "left_semi").select("slice")
    touched = sorted(r["slice"] for r in new.select("slice").union(before).distinct().collect())
    if not touched:
        return []
    kept = stored.where(F.col("slice").isin(touched)).join(F.broadcast(days), "ingest_date", "left_anti").select(*new.columns)
    rows = with_validity(kept.unionByName(new).repartition(len(touched), "slice"), "slice")
    _replace_slices(spark, rows, touched, base)
    return touched


def erase_excluded(spark: SparkSession, base: str) -> list[int]:
    """Write the slices that hold births excluded from the table again, without these; returns the slices."""
    stored = read_records(spark, base)
    kept = without_excluded(stored, base)
    counts = [df.groupBy("slice").agg(F.count("*").alias(name)) for df, name in ((stored, "all"), (kept, "kept"))]
    touched = sorted(r["slice"] for r in counts[0].join(counts[1], "slice", "left").where("NOT all <=> kept").collect())
    if touched:
        _replace_slices(spark, kept.where(F.col("slice").isin(touched)), touched, base)
    return touched


def _replace_slices(spark: SparkSession, rows: DataFrame, touched: list[int], base: str) -> None:
    storage = Storage(spark, base)
    staged = storage.new_staging()
    rows.write.partitionBy("slice").parquet(staged)
    for n in touched:
        name = partition_name("slice", n)
        if not storage.exists(f"{staged}/{name}"):
            storage.mkdirs(f"{staged}/{name}")  # all of the slice's reports are gone
        storage.swap_in(f"{staged}/{name}", name)


def current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One row per record: its latest report."""
    return read_records(spark, base).where("latest").select("record_id", *ORDER, *SNAPSHOT_VALUES)


def record_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per version of a record, with the batch dates between which it was valid."""
    return history_versions(read_records(spark, base))
