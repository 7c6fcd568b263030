"""Erase births from what is published, and keep them out.

Replaced partitions are moved aside and not deleted (see `storage`).  To have the erased births gone
from the disk too, empty the `_replaced` folders of both tables afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.contract import BIRTHS
from natalflow.operators.cleaning import record_id
from natalflow.operators.sheets import BirthsSheets, contract_cells
from natalflow.plans import record_table, refine
from natalflow.plans.exclusions import exclude, excluded
from natalflow.session import bounded_broadcast, saved


def erase_births(spark: SparkSession, requests: DataFrame, sheet_rows: DataFrame | BirthsSheets, silver_base: str, records_base: str) -> DataFrame:
    """Erase the births of `requests` (record_id) from the silver table and the table of records.

    Only dates and slices that hold such a birth are written again.  The requests are remembered
    first: an erasure that stopped midway is completed by running it again, and whatever is
    published later leaves these births out.  `sheet_rows` tells the record number of published
    rows.  Returns, for each published date, its rows before, those erased and its rows afterwards.
    """
    for base in (silver_base, records_base):
        exclude(spark, requests, base)
    cells = contract_cells(BirthsSheets.of(sheet_rows).usable_data(), BIRTHS)
    asked = bounded_broadcast(excluded(spark, silver_base))
    rows = cells.select("file_id", "row_num", record_id().alias("record_id")).join(asked, "record_id", "left_semi").distinct()
    published = refine.read_silver(spark, silver_base, with_extras=True)
    found = saved(published.select("ingest_date", "file_id", "row_num").join(rows, ["file_id", "row_num"]), "births-to-erase")
    before = refine.published_partitions(spark, silver_base).select("ingest_date", F.col("n_rows").alias("n_before")).transform(saved)
    erased = found.groupBy("ingest_date").agg(F.count("*").alias("n_erased"))
    dates = sorted(r["ingest_date"] for r in erased.collect())
    if dates:
        held = published.where(F.col("ingest_date").isin(dates)).join(found.drop("ingest_date"), ["file_id", "row_num"], "left")
        refine.publish(spark, held.select(*published.columns, "record_id"), silver_base, dates)
    record_table.erase_excluded(spark, records_base)
    after = refine.published_partitions(spark, silver_base).select("ingest_date", F.col("n_rows").alias("n_after"))
    return before.join(erased, "ingest_date", "left").join(after, "ingest_date").select(
        "ingest_date", "n_before", F.coalesce("n_erased", F.lit(0)).alias("n_erased"), "n_after"
    )
