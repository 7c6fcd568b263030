"""From drop-folder files to judged batches, without a pre-decoded row table.

Lands the requested source files into a raw table, decodes the births sheets
of the landed workbooks on the executors, and judges each landed date as a
batch with the same rules as refining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.operators.batches import Batches, is_workbook_name
from natalflow.operators.sheets import BirthsSheets
from natalflow.plans import landing
from natalflow.sources import workbook


def landed_sheet_rows(spark: SparkSession, raw_base: str) -> tuple[DataFrame, DataFrame]:
    """Decode the committed workbooks of a raw table.

    Returns (sheet_rows, catalog): decoded rows of every sheet, and a raw-zone
    catalog of the landed files.  A landed file is identified by a hash of its
    date and name, which are unique together in the raw zone.
    """
    landed = landing.read_raw(spark, raw_base).withColumn(
        "file_id", F.xxhash64("ingest_date", "file_name")
    )
    catalog = landed.select(
        "file_id", "ingest_date", "file_name", "modification_time", "length",
        F.lit(True).alias("marker"),
    )
    files = landed.where(is_workbook_name(F.col("file_name"))).select("file_id", "content")
    decoded = workbook.decode_sheet_rows(files)
    rows = decoded.join(catalog.select("file_id", "ingest_date"), "file_id").select(
        "file_id", "ingest_date", "sheet_name", "row_num", "cells"
    )
    return rows, catalog


def refine_landed_files(spark: SparkSession, run_requests: DataFrame, source_files: DataFrame,
                        raw_zone: DataFrame, work_base: str) -> DataFrame:
    """Land the requests' files, decode them and judge each landed date."""
    raw_base = f"{work_base}/raw"
    landing.land_requested_files(spark, run_requests, source_files, raw_zone, raw_base)
    rows, catalog = landed_sheet_rows(spark, raw_base)
    return Batches(BirthsSheets(rows), catalog).outcomes()
