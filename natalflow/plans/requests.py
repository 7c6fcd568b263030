"""Run every landing and refining request, and report how each of them ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.operators.batches import Batches
from natalflow.operators.raw import resolve_ingest_dates
from natalflow.operators.sheets import BirthsSheets
from natalflow.plans import landing, refine
from natalflow.session import bounded_broadcast, saved


def _report(requests: DataFrame, outcome, reason, n_files) -> DataFrame:
    """One row per request; a reason makes it a failure, and only successes have files."""
    return requests.select(
        "request_id", "job", "ingest_date",
        F.when(reason.isNotNull(), "failed").otherwise(outcome).alias("outcome"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), 0).otherwise(F.coalesce(n_files, F.lit(0))).cast("long").alias("n_files"),
    )


def run_all_requests(spark: SparkSession, run_requests: DataFrame, source_files: DataFrame, raw_zone: DataFrame,
                     sheet_rows: DataFrame, work_base: str) -> DataFrame:
    """Land into `<work_base>/raw` and refine into `<work_base>/silver` what is asked for.

    Returns request_id, job, ingest_date, outcome ('landed', 'skipped', 'published' or 'failed'),
    reason (only of failures: 'invalid_date', 'source_missing', 'raw_missing' or the contract's rule)
    and n_files.  All requests of a kind run as one job that judges each on its own, so a failed
    one stops no other; a date that several requests name is refined once.
    """
    requests = saved(resolve_ingest_dates(run_requests), "requests")
    invalid = F.when(~F.col("valid"), "invalid_date")

    plan = landing.land_requested_files(spark, run_requests, source_files, raw_zone, f"{work_base}/raw")
    landed = plan.landed.groupBy("request_id").agg(F.count("*").alias("files"))
    lands = requests.where("job = 'land'").join(landed, "request_id", "left").join(plan.failed, "request_id", "left")
    land_report = _report(lands, F.when(F.col("files") > 0, "landed").otherwise("skipped"), F.col("reason"), F.col("files"))

    dates = saved(requests.where("job = 'refine' AND valid").select("ingest_date").distinct(), "requested-dates")
    wanted = sheet_rows.join(bounded_broadcast(dates), "ingest_date", "left_semi")
    batches = Batches(BirthsSheets(wanted), raw_zone, dates)
    judged = refine.judge(batches)
    rows = {r["ingest_date"]: r["n_data_rows"] for r in judged.where("passed").collect()}
    if rows:
        refine.publish(spark, refine.silver_rows(batches, judged), f"{work_base}/silver", sorted(rows), rows)
    outcomes = judged.select("ingest_date", F.col("reason").alias("rule"), F.col("n_files").alias("files"))
    refines = requests.where("job = 'refine'").join(outcomes, "ingest_date", "left")
    reason = F.coalesce(invalid, F.when(F.col("files").isNull(), "raw_missing"), F.col("rule"))
    return land_report.unionByName(_report(refines, F.lit("published"), reason, F.col("files")))
