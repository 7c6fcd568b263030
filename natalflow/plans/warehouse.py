"""Loading published silver partitions into a warehouse table.

The project's architecture names an external warehouse as the final stop.
This loader writes through Spark's own table APIs, so the target is any
catalog table (the default), or any JDBC database when a URL and driver are
configured on the cluster.  In a catalog table, loading replaces exactly the
dates loaded.  Spark can only add rows to a JDBC table, so there the dates
must be cleared before they are loaded again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.plans.refine import SILVER_SCHEMA


def load_catalog_table(spark: SparkSession, silver: DataFrame, table: str, location: str,
                       dates: Iterable[dt.date] = ()) -> DataFrame:
    """Insert silver rows into a catalog table partitioned by ingest_date,
    overwriting only the dates present in `silver`.  Of `dates`, those without
    any rows there are taken out of the table, as they are empty now.  Returns
    rows per date read back from the table."""
    rows = silver.select(*SILVER_SCHEMA.fieldNames())
    ordered = rows.select(*[c for c in SILVER_SCHEMA.fieldNames() if c != "ingest_date"], "ingest_date")
    # A task sorts its rows by date before it writes them.  Silver files unpack to many times their
    # size, so the rows are first dealt out in parts of bounded size.
    ordered = ordered.hint("rebalance", "ingest_date")
    if not spark.catalog.tableExists(table):
        ordered.write.partitionBy("ingest_date").option("path", location).saveAsTable(table)
    else:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            ordered.write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    present = {r[0] for r in silver.select("ingest_date").distinct().collect()} if dates else set()
    for day in set(dates) - present:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (ingest_date = DATE '{day}')")
    return spark.table(table).groupBy("ingest_date").agg(F.count("*").alias("n_rows"))


def load_jdbc(silver: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append silver rows to a JDBC table (for an external warehouse).

    Dates that it holds already must be cleared first, or their rows are there twice."""
    silver.write.mode("append").jdbc(url, table, properties=properties)
