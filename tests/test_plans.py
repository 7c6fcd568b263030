"""Physical plans: filters reach the scans, columns are pruned, and the data
path has no row-at-a-time Python."""

from __future__ import annotations

from natalflow import jobs
from natalflow.operators.batches import Batches
from natalflow.operators.sheets import BirthsSheets
from natalflow.session import read_table


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line]


def test_raw_partition_filters_are_pushed(spark, sf001):
    scans = _scans(_plan(jobs.read_raw_partition(spark, sf001)), "raw_zone")
    assert scans and all("EqualTo(ingest_date,2024-01-02)" in s and "EqualTo(marker,true)" in s for s in scans)


def test_one_batch_reads_only_its_date(spark, sf001):
    batches = Batches(BirthsSheets(read_table(spark, sf001, "sheet_rows")),
                      read_table(spark, sf001, "raw_zone"), "2024-01-02")
    scans = _scans(_plan(batches.cells()), "sheet_rows")
    assert any("EqualTo(ingest_date,2024-01-02)" in s for s in scans)


def test_unneeded_columns_are_not_read(spark, sf001):
    scans = _scans(_plan(jobs.uncommitted_raw_files(spark, sf001)), "raw_zone")
    assert scans and all("length" not in s.split("ReadSchema:")[1] for s in scans)


def test_cleaning_rows_needs_no_python(spark, sf001):
    assert "EvalPython" not in _plan(jobs.clean_births_rows(spark, sf001))
