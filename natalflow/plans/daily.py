"""One scheduled day: land the day's requests, then refine each requested date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.operators.batches import Batches
from natalflow.operators.raw import resolve_ingest_dates
from natalflow.operators.sheets import BirthsSheets
from natalflow.plans import landing, refine
from natalflow.session import bounded_broadcast, saved


def scheduled_daily_run(spark: SparkSession, run_requests: DataFrame, source_files: DataFrame,
                        raw_zone: DataFrame, sheet_rows: DataFrame, work_base: str) -> DataFrame:
    """Run landing first, then refine every date named by a refine request once.

    Landing writes `<work_base>/raw`; passing dates are published to
    `<work_base>/silver`.  Returns one row per distinct resolved refine date:
    ingest_date, requests, committed (the raw zone holds a committed file
    that day) and passed (the batch would publish).  Requests with an
    unresolvable date are left out; `plans.requests` reports every request.
    """
    landing.land_requested_files(spark, run_requests, source_files, raw_zone, f"{work_base}/raw")
    refine_reqs = resolve_ingest_dates(run_requests).where(F.col("job") == "refine")
    dates = refine_reqs.where(F.col("valid")).groupBy("ingest_date").agg(
        F.count("*").alias("requests")
    ).transform(saved)
    committed = (
        raw_zone.where(F.col("marker"))
        .select("ingest_date")
        .distinct()
        .withColumn("committed", F.lit(True))
    )
    requested = sheet_rows.join(bounded_broadcast(dates.select("ingest_date")), "ingest_date", "left_semi")
    batches = Batches(BirthsSheets(requested), raw_zone, dates)
    judged = refine.judge(batches)
    passing = [r["ingest_date"] for r in judged.where(F.col("passed")).select("ingest_date").collect()]
    if passing:
        refine.publish(spark, refine.silver_rows(batches, judged), f"{work_base}/silver", passing)
    return (
        dates.join(committed, "ingest_date", "left")
        .join(judged.select("ingest_date", "passed"), "ingest_date", "left")
        .select(
            "ingest_date",
            "requests",
            F.coalesce("committed", F.lit(False)).alias("committed"),
            (F.coalesce("committed", F.lit(False)) & F.coalesce("passed", F.lit(False))).alias("passed"),
        )
    )
