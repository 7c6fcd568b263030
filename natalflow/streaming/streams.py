"""Structured Streaming jobs: landing, refining, alerts and running counts.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint folder (so a restart resumes after the last committed
micro-batch) and writes through `foreachBatch` into tables under a work
folder.  A micro-batch touches only the files or dates it brings; results
that depend on a whole file or date are recomputed for those keys only and
appended as a new version, and readers take the latest version per key.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from natalflow.contract import BIRTHS, BIRTHS_SHEET
from natalflow.functions import cells as C
from natalflow.functions.text import utc_date
from natalflow.operators.batches import Batches, committed_workbooks, is_workbook_name, judgement
from natalflow.operators.cleaning import FLAG_NAMES, clean_births_rows, typed_columns
from natalflow.operators.gold import with_codes
from natalflow.operators.sheets import BirthsSheets, contract_cells, row_is_nonempty
from natalflow.plans import landing, refine
from natalflow.plans.storage import Storage
from natalflow.session import saved
from natalflow.sources import workbook


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table `<folder>/<name>.parquet`, one file or a folder of files (new files as they come)."""
    table = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if Storage(spark, table).is_dir(table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)  # streams start from folders alone


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now through `handler(batch_df, epoch_id)`."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if Storage(spark, path).exists(path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


def _append(df: DataFrame, path: str, epoch: int) -> None:
    """Append one micro-batch's rows as partition epoch=<id>.

    A micro-batch replayed after a failure finds its partition already
    committed and writes nothing, so every epoch is stored exactly once.
    """
    storage = Storage(df.sparkSession, path)
    if storage.exists(storage.path(f"epoch={epoch}")):
        return
    df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").partitionBy("epoch").parquet(path)


# ------------------------------------------------------------------ landing


LANDED_DDL = "file_id bigint, ingest_date date, file_name string, length bigint, sha256 string, epoch long"


def stream_land_arriving_files(spark: SparkSession, source_folder: str, raw_zone: DataFrame,
                               work: str) -> DataFrame:
    """Land each arriving source file into the raw partition of its UTC arrival
    date, skipping names committed on that date or already landed by the stream."""
    raw_base = f"{work}/raw"
    log = f"{work}/landed"
    committed = raw_zone.where(F.col("marker")).select("ingest_date", "file_name").distinct()

    def handle(batch: DataFrame, epoch: int) -> None:
        if Storage(spark, log).exists(f"{log}/epoch={epoch}"):
            return  # this epoch was landed and logged before a restart
        seen = _read_or_empty(spark, log, LANDED_DDL).where(F.col("epoch") != epoch)
        arriving = batch.select(
            "file_id",
            "modification_time",
            utc_date(F.col("modification_time")).alias("ingest_date"),
            F.substring_index("path", "/", -1).alias("file_name"),
        )
        blocked = committed.unionByName(seen.select("ingest_date", "file_name"))
        fresh = arriving.join(blocked, ["ingest_date", "file_name"], "left_anti")
        order = Window.partitionBy("ingest_date", "file_name").orderBy("modification_time", "file_id")
        chosen = fresh.withColumn("o", F.row_number().over(order)).where(F.col("o") == 1).select(
            F.col("file_id").alias("request_id"), "ingest_date", "file_id", "file_name",
            "modification_time",
        ).transform(saved)
        plan = landing.LandingPlan(landed=chosen, failed=None)
        landing.write_landed(spark, plan, batch.select("file_id", "content"), raw_base,
                             tag=f"epoch{epoch}")
        manifest = chosen.join(batch.select("file_id", "content"), "file_id").select(
            "file_id",
            "ingest_date",
            "file_name",
            F.octet_length("content").cast("long").alias("length"),
            F.sha2(F.col("content"), 256).alias("sha256"),
        )
        _append(manifest, log, epoch)

    run_available(table_stream(spark, source_folder, "source_files"), handle,
                  f"{work}/checkpoints/land", "land_arriving_files")
    return _read_or_empty(spark, log, LANDED_DDL).drop("epoch").dropDuplicates(["file_id"])


# ------------------------------------------------------------------ decoding


DECODED_DDL = (
    "file_id bigint, ingest_date date, sheet_name string, row_num bigint, "
    "cells array<struct<kind: string, text: string>>, problem string"
)


def decode_landed_files(landed: DataFrame, work: str) -> None:
    """Decode the workbooks of a stream of landed files (file_id, ingest_date, file_name, content, marker).

    Each micro-batch becomes the partition `<work>/decoded/epoch=N`, staged and swapped in with its
    marker.  Files and their partition stand or fall together: a batch that is replayed after a
    stop is skipped if its partition is complete, and decoded afresh if it isn't.  No earlier rows
    are read.  Uncommitted files and other names than workbooks' are passed over.
    """
    spark = landed.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        storage = Storage(spark, f"{work}/decoded")
        if storage.has_marker(storage.path(f"epoch={epoch}")):
            return
        files = batch.where(F.col("marker") & is_workbook_name(F.col("file_name")))
        rows = workbook.decode_stored_rows(files).join(files.select("file_id", "ingest_date"), "file_id")
        staged = storage.new_staging()
        rows.select("file_id", "ingest_date", "sheet_name", "row_num", "cells", "problem").write.parquet(staged)
        storage.swap_in(staged, f"epoch={epoch}")

    run_available(landed, handle, f"{work}/checkpoints/decode", "decode_landed_files")


def decoded_rows(spark: SparkSession, work: str) -> DataFrame:
    """Sheet rows decoded so far, ready for refining: file_id, ingest_date, sheet_name, row_num, cells."""
    return _read_or_empty(spark, f"{work}/decoded", DECODED_DDL).where("problem IS NULL").drop("problem", "epoch")


def undecoded_files(spark: SparkSession, work: str) -> DataFrame:
    """Workbooks that couldn't be decoded: file_id, ingest_date and the problem."""
    return _read_or_empty(spark, f"{work}/decoded", DECODED_DDL).where("problem IS NOT NULL").select("file_id", "ingest_date", "problem")


# ------------------------------------------------------------------ refining


SEEN_DDL = "file_id bigint, ingest_date date, file_name string, modification_time timestamp, marker boolean, epoch long"


def refine_by_arrival(batches: Batches, arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver rows per date as left by refining after each committed arrival, and the dates that pass.

    Every prefix of a date's arrivals (ordered by modification_time, file_id)
    is judged at once from cumulative per-file sums; the date keeps the rows
    of its last passing prefix (none if no prefix passes).
    """
    contract = batches.contract
    order = Window.partitionBy("ingest_date").orderBy("modification_time", "file_id")
    arrived = arrivals.withColumn("k", F.row_number().over(order)).select("file_id", "ingest_date", "k")
    lay = batches.sheets.layouts.select(
        "file_id", F.lit(True).alias("has_sheet"), "collision", F.size("missing").alias("n_missing")
    )
    per_file = (
        arrived.join(lay, "file_id", "left")
        .join(batches.value_facts(("ingest_date", "file_id")).drop("ingest_date"), "file_id", "left")
    )
    cum = Window.partitionBy("ingest_date").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    sums = [f"{c}__{f}" for c in typed_columns(contract) for f in FLAG_NAMES]
    sums += ["n_data_rows"] + [f"{n}__violations" for n, _lo, _hi in contract.ranges]
    prefix = per_file.select(
        "ingest_date",
        "k",
        F.col("k").cast("long").alias("n_files"),
        (F.max(F.col("has_sheet").isNull().cast("int")).over(cum) > 0).alias("missing_sheet"),
        (F.max(F.coalesce(F.col("collision"), F.lit(False)).cast("int")).over(cum) > 0).alias("name_collision"),
        (F.max(F.coalesce(F.col("n_missing"), F.lit(0))).over(cum) > 0).alias("missing_columns"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(cum).alias(c) for c in sums],
    )
    judged = judgement(prefix, contract, ["ingest_date", "k"])
    best = judged.where(F.col("passed")).groupBy("ingest_date").agg(F.max("k").alias("k"))
    types = judged.join(best, ["ingest_date", "k"]).select(
        "ingest_date", F.col("k").alias("k_best"), *[f"t_{c}" for c in typed_columns(contract)]
    ).transform(saved)  # a row per date, read three times
    keep = arrived.join(types, "ingest_date").where(F.col("k") <= F.col("k_best")).select("file_id")
    passing = types.drop("k_best")
    rows = batches.silver(with_record_id=True, passing=passing)
    return rows.join(keep, "file_id", "left_semi"), passing.select("ingest_date")


def stream_refine_committed_batches(spark: SparkSession, raw_folder: str, sheet_rows: DataFrame,
                                    work: str) -> DataFrame:
    """Re-refine each date whenever a committed raw file of it arrives, and
    republish it when it passes; a rejected date keeps its last published rows."""
    seen_path = f"{work}/seen"
    silver_base = f"{work}/silver"
    sheets = BirthsSheets(sheet_rows)

    def handle(batch: DataFrame, epoch: int) -> None:
        arrived = batch.select("file_id", "ingest_date", "file_name", "modification_time", "marker")
        _append(arrived, seen_path, epoch)
        seen = _read_or_empty(spark, seen_path, SEEN_DDL).dropDuplicates(["file_id"])
        touched = arrived.where(F.col("marker")).select("ingest_date").distinct().transform(saved)
        if touched.isEmpty():
            return
        batches = Batches(sheets, seen, touched)
        arrivals = committed_workbooks(seen, touched).join(
            seen.select("file_id", "modification_time"), "file_id"
        )
        rows, passing = refine_by_arrival(batches, arrivals)
        # Passing dates include header-only batches, which publish no rows.
        dates = sorted(r[0] for r in passing.collect())
        if dates:
            refine.publish(spark, rows.select(*refine.SILVER_SCHEMA.fieldNames(), "record_id"), silver_base, dates)

    run_available(table_stream(spark, raw_folder, "raw_zone"), handle,
                  f"{work}/checkpoints/refine", "refine_committed_batches")
    if not Storage(spark, silver_base).exists(silver_base):  # no date has passed so far
        published = spark.createDataFrame([], refine.SILVER_SCHEMA)
    else:
        published = refine.read_silver(spark, silver_base)
    return published.select("ingest_date", "file_id", "row_num", "ano", "edad_madre", "sexo")


# ------------------------------------------------------------------ per-file views


ROWS_DDL = "file_id bigint, ingest_date date, sheet_name string, row_num bigint, cells array<struct<kind:string,text:string>>, epoch long"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def _deduplicated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """sheet_rows as a stream, each (file_id, sheet_name, row_num) once across
    micro-batches and restarts (the state lives in the checkpoint).

    Rows may repeat at any distance in time, so the state keeps every key; it
    is held in the RocksDB state store (on local disk, checkpointed) unless
    the session chose another provider.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    return table_stream(spark, folder, "sheet_rows").dropDuplicates(["file_id", "sheet_name", "row_num"])


FILE_RULES = ("missing_sheet", "name_collision", "missing_columns", "fraction_in_integer",
              "edad_madre_range", "ano_range")


def file_alerts(rows: DataFrame) -> DataFrame:
    """Rules each file breaks on its own (files with rows only)."""
    sheets = BirthsSheets(rows.select("file_id", "ingest_date", "sheet_name", "row_num", "cells"))
    files = rows.groupBy("file_id").agg(F.first("ingest_date").alias("ingest_date"))
    lay = sheets.layouts.select("file_id", "collision", F.size("missing").alias("n_missing"))
    data = sheets.data(sheets.layouts.where(~F.col("collision")))
    cells = contract_cells(data)
    frac = F.lit(False)
    for name in BIRTHS.integer_columns:
        frac = frac | C.is_fraction_number_cell(f"c_{name}")
    ranges = [
        F.max((~C.to_integer(f"c_{n}").between(lo, hi)).cast("int")).alias(f"{n}_range")
        for n, lo, hi in BIRTHS.ranges
    ]
    values = cells.groupBy("file_id").agg(
        F.max(frac.cast("int")).alias("fraction_in_integer"), *ranges
    )
    facts = files.join(lay, "file_id", "left").join(values, "file_id", "left")
    checks = {
        "missing_sheet": F.col("collision").isNull(),
        "name_collision": F.coalesce(F.col("collision"), F.lit(False)),
        "missing_columns": F.coalesce(F.col("n_missing"), F.lit(0)) > 0,
        "fraction_in_integer": F.coalesce(F.col("fraction_in_integer"), F.lit(0)) > 0,
        "edad_madre_range": F.coalesce(F.col("edad_madre_range"), F.lit(0)) > 0,
        "ano_range": F.coalesce(F.col("ano_range"), F.lit(0)) > 0,
    }
    rules = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in sorted(FILE_RULES)]), lambda x: x.isNotNull()
    )
    return facts.select("file_id", "ingest_date", rules.alias("rules")).where(F.size("rules") > 0)


def _files_touched(batch: DataFrame, rows_path: str, spark: SparkSession) -> DataFrame:
    """All stored rows (each key once) of the files the micro-batch touched."""
    touched = batch.select("file_id").distinct()
    stored = _read_or_empty(spark, rows_path, ROWS_DDL)
    return stored.join(touched, "file_id", "left_semi").dropDuplicates(
        ["file_id", "sheet_name", "row_num"]
    )


ALERTS_DDL = "file_id bigint, ingest_date date, rules array<string>, epoch long"
CLEARED_DDL = "file_id bigint, epoch long"


def stream_file_validation_alerts(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """One alert per file whose rows (so far) break a rule of its batch."""
    rows_path, alerts_path, judged_path = f"{work}/rows", f"{work}/alerts", f"{work}/judged"

    def handle(batch: DataFrame, epoch: int) -> None:
        _append(batch.select("file_id", "ingest_date", "sheet_name", "row_num", "cells"), rows_path, epoch)
        rows = _files_touched(batch, rows_path, spark).transform(saved)
        _append(rows.select("file_id").distinct(), judged_path, epoch)
        _append(file_alerts(rows), alerts_path, epoch)

    run_available(_deduplicated_rows(spark, folder), handle, f"{work}/checkpoints/alerts",
                  "file_validation_alerts")
    # A file's alert stands only if it came from the file's latest judgement.
    latest_epoch = _read_or_empty(spark, judged_path, CLEARED_DDL).groupBy("file_id").agg(
        F.max("epoch").alias("epoch")
    )
    alerts = _read_or_empty(spark, alerts_path, ALERTS_DDL)
    return alerts.join(latest_epoch, ["file_id", "epoch"]).select("file_id", "ingest_date", "rules")


FILE_ROWS = "file_id bigint, ingest_date date, rows bigint"
#: What is known of a births sheet: the row numbers seen, as first and last of each unbroken run, and the last row with content.
FILE_STATE = "firsts array<bigint>, lasts array<bigint>, last_row bigint"


def merged_runs(numbers: np.ndarray, firsts: list[int], lasts: list[int]) -> tuple[list[int], list[int]]:
    """Runs of consecutive numbers, from single numbers in any order and earlier runs; repeated ones count once."""
    starts, ends = np.concatenate([firsts, numbers]).astype(np.int64), np.concatenate([lasts, numbers]).astype(np.int64)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1] + 1])
    return starts[new].tolist(), ends[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(ends) - 1]])].tolist()


def count_file_rows(key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Data rows of one births sheet so far: those after the header, up to the last row with content."""
    firsts, lasts, last_row = state.get if state.exists else ([], [], 1)
    day = None
    for part in parts:
        firsts, lasts = merged_runs(part["row_num"].to_numpy(), firsts, lasts)
        last_row = max([last_row, *part["row_num"][part["nonempty"]]])
        day = part["ingest_date"].iloc[0]
    state.update((list(firsts), list(lasts), int(last_row)))
    rows = sum(max(0, min(last, last_row) - max(first, 2) + 1) for first, last in zip(firsts, lasts))
    yield pd.DataFrame({"file_id": [key[0]], "ingest_date": [day], "rows": [rows]})


def stream_weekly_births_windows(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Births data rows per weekly ingest window, as sheet rows arrive in a table."""
    return weekly_births_windows(table_stream(spark, folder, "sheet_rows"), work)


def weekly_births_windows(sheet_rows: DataFrame, work: str) -> DataFrame:
    """Take in what a stream of sheet rows has, and count data rows per 7-day ingest window starting on Monday.

    The stream's state is a few numbers per file, which also tell repeated rows, so a micro-batch
    reads its own rows and the state of their files.  It stores a new count for each of these."""
    counts_path = f"{work}/counts"
    births = sheet_rows.where(F.col("sheet_name") == BIRTHS_SHEET).select(
        "file_id", "ingest_date", "row_num", row_is_nonempty("cells").alias("nonempty")
    )
    counts = births.groupBy("file_id").applyInPandasWithState(count_file_rows, FILE_ROWS, FILE_STATE, "update", "NoTimeout")
    query = counts.writeStream.queryName("weekly_births_windows").outputMode("update").trigger(availableNow=True)
    query.option("checkpointLocation", f"{work}/checkpoints/weekly").foreachBatch(
        lambda batch, epoch: _append(batch, counts_path, epoch)
    ).start().awaitTermination()
    latest = _read_or_empty(sheet_rows.sparkSession, counts_path, f"{FILE_ROWS}, epoch long").groupBy("file_id").agg(
        F.max_by(F.struct("ingest_date", "rows"), "epoch").alias("file")
    ).select("file.*").where("rows > 0")
    monday = F.date_sub(F.col("ingest_date"), (F.dayofweek("ingest_date") + 5) % 7)
    return latest.groupBy(monday.alias("window_start")).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))


FILE_COUNTS_DDL = "file_id bigint, muni_code string, births bigint, epoch long"


def stream_municipality_running_counts(spark: SparkSession, folder: str, municipalities: DataFrame,
                                       work: str) -> DataFrame:
    """Births per municipality code, kept up to date as decoded rows arrive.

    Each micro-batch re-cleans only the files it touched (cleaning types a
    file by all its rows) and replaces their per-file counts."""
    rows_path, counts_path = f"{work}/rows", f"{work}/counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        _append(batch.select("file_id", "ingest_date", "sheet_name", "row_num", "cells"), rows_path, epoch)
        rows = _files_touched(batch, rows_path, spark).drop("epoch")
        clean = clean_births_rows(BirthsSheets(rows))
        per_spelling = clean.groupBy("file_id", "municipio_residencia").agg(F.count("*").alias("n"))
        coded = with_codes(per_spelling, municipalities).groupBy("file_id", "muni_code").agg(
            F.sum("n").cast("long").alias("births")
        )
        touched = rows.select("file_id").distinct().withColumn("muni_code", F.lit(None).cast("string")) \
            .withColumn("births", F.lit(0).cast("long"))
        _append(coded.unionByName(touched), counts_path, epoch)

    run_available(_deduplicated_rows(spark, folder), handle, f"{work}/checkpoints/munis",
                  "municipality_running_counts")
    counts = _read_or_empty(spark, counts_path, FILE_COUNTS_DDL)
    latest = counts.groupBy("file_id").agg(F.max("epoch").alias("epoch"))
    current = counts.join(latest, ["file_id", "epoch"])
    return current.groupBy("muni_code").agg(F.sum("births").cast("long").alias("births")).where(
        F.col("births") > 0
    )
