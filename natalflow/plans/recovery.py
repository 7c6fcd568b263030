"""Recovery of rejected dates: what is wrong is set aside with its rule, and the rest is published.

A date is rejected as a whole for one bad file or row.  Here the stewards' labels first name the
headers that the usual rule misses.  Files that then still lack the sheet or a column, or have
colliding names, are set aside whole, and so are single rows that break a rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.functions import cells as C
from natalflow.operators.batches import SILVER_COLUMNS, Batches, extra_values
from natalflow.operators.cleaning import clean_values, record_id, typed_columns, with_value_classes
from natalflow.operators.sheets import BirthsSheets, broadcast_within
from natalflow.plans import refine
from natalflow.plans.storage import Storage, partition_name
from natalflow.session import saved

QUARANTINE = "ingest_date date, file_id bigint, row_num bigint, rule string"


def unusable_files(batches: Batches) -> DataFrame:
    """Workbooks that can't be used at all, with the first rule they break: ingest_date, file_id, rule."""
    layouts = batches.sheets.layouts.select("file_id", "collision", "missing")
    rule = (
        F.when(F.col("collision").isNull(), "missing_sheet")
        .when(F.col("collision"), "name_collision")
        .when(F.size("missing") > 0, "missing_columns")
    )
    files = batches.workbooks.join(broadcast_within(layouts, batches.sheets.n_files), "file_id", "left")
    return files.select("ingest_date", "file_id", rule.alias("rule")).where("rule IS NOT NULL")


def judged_rows(batches: Batches) -> DataFrame:
    """Cleaned rows of the usable files, each with the first rule that it breaks or null.

    Types are decided over all of these rows.  A fraction counts in an integer column whose
    values are all numbers, as elsewhere it is text and gets truncated.  The needed cells are stored
    before the types are decided, and the rows before they are judged, so no sheet is read twice.
    """
    contract = batches.contract
    cells = saved(batches.cells(extra_values().alias("extras")), "rejected-cells")
    types = batches.judged(cells).select("ingest_date", *[f"t_{c}" for c in typed_columns(contract)])
    rows = cells.join(broadcast_within(types, batches.n_workbooks), "ingest_date")
    classed = with_value_classes(rows, contract.integer_columns, contract)
    fraction = " OR ".join(f"coalesce(t_{c} = '{C.DOUBLE}' AND k_{c} = {C.FRACTION_NUMBER}, false)" for c in contract.integer_columns)
    values = saved(classed.select("ingest_date", "file_id", "row_num", *clean_values(contract), "extras", record_id(contract).alias("record_id"), F.expr(fraction).alias("fraction")), "rejected-rows")
    rule = F.when(F.col("fraction"), "fraction_in_integer")
    for name, lo, hi in contract.ranges:
        rule = rule.when(~F.col(name).between(lo, hi), f"{name}_range")
    return values.select(*SILVER_COLUMNS, "extras", "record_id", rule.alias("rule"))


def recover_rejected(spark: SparkSession, sheet_rows: DataFrame, raw_zone: DataFrame, header_labels: DataFrame,
                     silver_base: str, quarantine_base: str) -> list[dt.date]:
    """Publish what is left of every rejected date, and list what was set aside.

    The dates' files and rows that were set aside replace those dates in the table at
    `quarantine_base` (row_num is null for whole files).  Dates that pass as they are aren't
    touched, and neither is the silver of a date with nothing left.  The inputs decide the result
    alone, so a second run gives the same.  Returns the dates published.
    """
    sheets = BirthsSheets(sheet_rows)
    outcomes = Batches(sheets, raw_zone).outcomes()
    rejected = saved(outcomes.where("NOT passed").select("ingest_date"), "rejected-dates")
    batches = Batches(sheets.labelled(header_labels), raw_zone, rejected)
    batches.layouts = batches.layouts.where(F.size("missing") == 0)
    rows = judged_rows(batches)
    left = {r["ingest_date"]: r["n"] for r in rows.where("rule IS NULL").groupBy("ingest_date").agg(F.count("*").alias("n")).collect()}
    if left:
        refine.publish(spark, rows.where("rule IS NULL").drop("rule"), silver_base, sorted(left), left)
    files = unusable_files(batches).withColumn("row_num", F.lit(None).cast("long"))
    aside = rows.where("rule IS NOT NULL").select("ingest_date", "file_id", "row_num", "rule").unionByName(files)
    storage = Storage(spark, quarantine_base)
    staged = storage.new_staging()
    aside.write.partitionBy("ingest_date").parquet(staged)
    for day in [r["ingest_date"] for r in rejected.collect()]:
        part = partition_name("ingest_date", day)
        if not storage.exists(f"{staged}/{part}"):
            storage.mkdirs(f"{staged}/{part}")
        storage.swap_in(f"{staged}/{part}", part)
    return sorted(left)


def read_quarantine(spark: SparkSession, quarantine_base: str) -> DataFrame:
    """Files and rows set aside: ingest_date, file_id, row_num (null for a whole file), rule."""
    return spark.read.schema(QUARANTINE).parquet(quarantine_base)
