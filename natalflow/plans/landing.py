"""Landing: copy requested source files into the dated raw zone, once.

The raw zone is a Parquet table partitioned by ingest_date with columns
file_name, modification_time, length, sha256, content and request_id.  A
partition counts as committed only when its `_SUCCESS` marker exists; a
folder without one is the trace of an interrupted landing and is landed
afresh (the old folder is moved aside, never deleted).

Choosing what to land touches metadata only (ids, names, times); file bytes
are joined back by file_id just before the write, so they are never sorted
or shuffled by the selection windows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalflow.operators.raw import (
    committed_names,
    file_name_of,
    files_of_requests,
    land_requests,
)
from natalflow.plans.storage import REPLACED, Storage, partition_name
from natalflow.session import saved

RAW_SCHEMA = T.StructType(
    [
        T.StructField("ingest_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("request_id", T.LongType()),
    ]
)

# Requests that failed, one folder for each run, beside the dated partitions.
FAILED = "_failed_requests"
FAILED_DDL = "request_id bigint, reason string, failed_at timestamp"


@dataclass
class LandingPlan:
    """What a landing run will write, and the requests that fail."""

    landed: DataFrame  # request_id, ingest_date, file_id, file_name, modification_time
    failed: DataFrame  # request_id, reason


def plan_landing(run_requests: DataFrame, source_files: DataFrame,
                 committed: DataFrame) -> LandingPlan:
    """Decide which files each landing request lands.

    Requests run in requested_at order, then request_id.  A file is skipped
    when `committed` (ingest_date, file_name) or an earlier request already
    holds its name on that date.  Within one request the latest version of a
    name wins.
    """
    reqs = land_requests(run_requests)
    valid = reqs.where(F.col("valid"))
    meta = source_files.select("file_id", "path", "modification_time")
    files = files_of_requests(
        valid.select("request_id", "requested_at", "ingest_date", "source_prefix"), meta
    ).select(
        "request_id",
        "requested_at",
        "ingest_date",
        "file_id",
        file_name_of(F.col("path")).alias("file_name"),
        "modification_time",
    )
    latest = Window.partitionBy("request_id", "file_name").orderBy(
        F.desc("modification_time"), F.desc("file_id")
    )
    newest = files.withColumn("v", F.row_number().over(latest)).where(F.col("v") == 1).drop("v")
    fresh = newest.join(committed, ["ingest_date", "file_name"], "left_anti")
    first = Window.partitionBy("ingest_date", "file_name").orderBy("requested_at", "request_id")
    landed = fresh.withColumn("o", F.row_number().over(first)).where(F.col("o") == 1).select(
        "request_id", "ingest_date", "file_id", "file_name", "modification_time"
    )
    has_files = files.select("request_id").distinct().withColumn("has_files", F.lit(True))
    failed = (
        reqs.join(has_files, "request_id", "left")
        .select(
            "request_id",
            F.when(~F.col("valid"), F.lit("invalid_date"))
            .when(F.col("has_files").isNull(), F.lit("source_missing"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    return LandingPlan(landed=landed, failed=failed)


def raw_catalog(spark: SparkSession, raw_base: str) -> DataFrame:
    """(ingest_date, file_name) of the committed partitions of a raw table."""
    storage = Storage(spark, raw_base)
    committed = [
        name for name in storage.list_dirs("ingest_date=")
        if storage.has_marker(storage.path(name))
    ]
    if not committed:
        return spark.createDataFrame([], "ingest_date date, file_name string")
    paths = [storage.path(name) for name in committed]
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("basePath", storage.base)
        .parquet(*paths)
        .select("ingest_date", "file_name")
        .distinct()
    )


def _parts(storage: Storage, name: str, tag: str) -> list[str]:
    """The part files that a run with `tag` has moved into a partition."""
    statuses = storage.fs.listStatus(storage._Path(storage.path(name)))
    found = [status.getPath().getName() for status in statuses]
    return [part for part in found if part.startswith(f"{tag}-part-")]


def write_landed(spark: SparkSession, plan: LandingPlan, source_files: DataFrame,
                 raw_base: str, tag: str | None = None) -> list[dt.date]:
    """Write the planned files into their raw partitions, then mark each one.

    New part files are added beside earlier ones of a committed partition; a
    partition folder without a marker is moved aside and landed afresh.
    With a `tag` (such as a stream's micro-batch id) the part files are named
    after it, and each partition gets a file `_landed-<tag>` once all of them
    are there.  A replayed run skips these partitions.  Where it was stopped
    midway, it moves aside the parts that it finds and lands them all again,
    so nothing is landed twice or left out.  Returns the dates written.
    """
    storage = Storage(spark, raw_base)
    content = source_files.select("file_id", "content")
    rows = plan.landed.join(content, "file_id").select(
        "ingest_date",
        "file_name",
        "modification_time",
        F.octet_length("content").cast("long").alias("length"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        "content",
        "request_id",
    )
    staged = storage.new_staging()
    rows.write.partitionBy("ingest_date").parquet(staged)
    staged_store = Storage(spark, staged)
    dates = []
    for name in staged_store.list_dirs("ingest_date="):
        target = storage.path(name)
        landed = storage.path(name, f"_landed-{tag}")
        if tag is not None and storage.exists(landed):
            continue
        if tag is not None and storage.exists(target):
            for part in _parts(storage, name, tag):
                storage.rename(storage.path(name, part), storage.path(REPLACED, f"{name}-{uuid.uuid4().hex}", part))
        if storage.exists(target) and not storage.has_marker(target):
            storage.rename(target, storage.path(REPLACED, f"{name}-{uuid.uuid4().hex}"))
        storage.mkdirs(target)
        for status in staged_store.fs.listStatus(staged_store._Path(staged_store.path(name))):
            part = status.getPath().getName()
            if part.startswith("part-"):
                final = f"{tag}-{part}" if tag is not None else part
                storage.rename(staged_store.path(name, part), storage.path(name, final))
        storage.touch_marker(target)
        if tag is not None:
            storage.fs.create(storage._Path(landed), True).close()
        dates.append(dt.date.fromisoformat(name.split("=", 1)[1]))
    return dates


def land_requested_files(spark: SparkSession, run_requests: DataFrame, source_files: DataFrame,
                         raw_zone: DataFrame, raw_base: str) -> LandingPlan:
    """Land every request's files into `raw_base`; returns the executed plan.

    Names already committed in the given catalog `raw_zone` or in the raw
    table at `raw_base` are skipped, so a re-run with unchanged inputs lands
    nothing.  Requests that fail stop no other; they are kept with their reason
    beside the raw table (see `failed_requests`).
    """
    committed = committed_names(raw_zone).unionByName(raw_catalog(spark, raw_base)).distinct()
    plan = plan_landing(run_requests, source_files, committed)
    plan.landed = plan.landed.transform(saved)
    write_landed(spark, plan, source_files, raw_base)
    failed = Storage(spark, raw_base).path(FAILED, uuid.uuid4().hex)
    plan.failed.withColumn("failed_at", F.current_timestamp()).write.parquet(failed)
    plan.failed = spark.read.schema(FAILED_DDL).parquet(failed).drop("failed_at")
    return plan


def failed_requests(spark: SparkSession, raw_base: str) -> DataFrame:
    """Requests that failed in any landing into `raw_base`: request_id, reason, failed_at."""
    storage = Storage(spark, raw_base)
    runs = [storage.path(FAILED, name) for name in Storage(spark, storage.path(FAILED)).list_dirs()]
    return spark.read.schema(FAILED_DDL).parquet(*runs) if runs else spark.createDataFrame([], FAILED_DDL)


def read_raw(spark: SparkSession, raw_base: str) -> DataFrame:
    """Committed rows of a raw table written by this module."""
    storage = Storage(spark, raw_base)
    committed = [
        storage.path(name) for name in storage.list_dirs("ingest_date=")
        if storage.has_marker(storage.path(name))
    ]
    if not committed:
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).option("basePath", storage.base).parquet(*committed)


__all__ = ["LandingPlan", "RAW_SCHEMA", "failed_requests", "land_requested_files", "partition_name", "plan_landing",
           "raw_catalog", "read_raw", "write_landed"]


def pending_files(sources: DataFrame, landed: DataFrame) -> DataFrame:
    """Source files whose name has no committed copy in `landed` (file_name)."""
    return sources.join(landed.select("file_name").distinct(), "file_name", "left_anti")


def land_raw(spark: SparkSession, source: str, raw_base: str, ingest_date=None) -> DataFrame:
    """Land the files matching `source` (a path or glob, read with Spark's
    binaryFile source) into the raw partition of `ingest_date` (blank: today,
    UTC).  Names already committed on that date are skipped, so a re-run lands
    nothing.  Raises FileNotFoundError when nothing matches.  Returns the
    manifest of the files landed by this call.
    """
    text = "" if ingest_date is None else str(ingest_date).strip()
    day = dt.datetime.now(dt.timezone.utc).date() if text == "" else dt.date.fromisoformat(text)
    files = spark.read.format("binaryFile").load(source).select(
        F.xxhash64("path").alias("file_id"),
        file_name_of(F.col("path")).alias("file_name"),
        F.col("modificationTime").alias("modification_time"),
        "content",
    )
    if files.isEmpty():
        raise FileNotFoundError(f"no source file matches {source}")
    committed = raw_catalog(spark, raw_base).where(F.col("ingest_date") == F.lit(day))
    pending = pending_files(files.select("file_id", "file_name", "modification_time"), committed)
    plan = LandingPlan(
        landed=pending.select(
            F.lit(None).cast("long").alias("request_id"),
            F.lit(day).alias("ingest_date"),
            "file_id",
            "file_name",
            "modification_time",
        ).transform(saved),
        failed=None,
    )
    write_landed(spark, plan, files.select("file_id", "content"), raw_base)
    return plan.landed.join(files.select("file_id", "content"), "file_id").select(
        "ingest_date", "file_name", "modification_time",
        F.octet_length("content").cast("long").alias("length"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def read_partition(spark: SparkSession, raw_base: str, ingest_date, file_name: str | None = None) -> DataFrame:
    """Committed raw files of one date (optionally one name) from a raw table.

    Only that partition is read; a partition without its marker does not
    count.  Raises FileNotFoundError naming the date and file when nothing
    matches.
    """
    storage = Storage(spark, raw_base)
    folder = storage.path(partition_name("ingest_date", ingest_date))
    if not storage.has_marker(folder):
        raise FileNotFoundError(f"no committed raw partition ingest_date={ingest_date}")
    data_schema = T.StructType([f for f in RAW_SCHEMA if f.name != "ingest_date"])
    rows = spark.read.schema(data_schema).parquet(folder).withColumn(
        "ingest_date", F.lit(str(ingest_date)).cast("date")
    )
    if file_name is not None:
        rows = rows.where(F.col("file_name") == F.lit(file_name))
        if rows.isEmpty():
            raise FileNotFoundError(f"raw partition ingest_date={ingest_date} has no file {file_name!r}")
    return rows
