"""Raw to silver: refine one ingest date or every committed date, and publish.

A refine run makes exactly two passes over the data: one aggregate that
judges every date (types, file facts, range violations; a few numbers per
date reach the driver), and one write of the passing rows, partitioned by
ingest_date, into a staging folder.  Each passing date's folder is then
swapped into the silver table and marked complete.  A rejected date is never
written, so the silver table keeps its previous rows and marker.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalflow.operators.batches import SILVER_COLUMNS, Batches
from natalflow.operators.cleaning import typed_columns
from natalflow.operators.reports import batch_columns
from natalflow.operators.sheets import BirthsSheets
from natalflow.plans.exclusions import excluded, without_excluded
from natalflow.plans.storage import MARKER, Storage, partition_name

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("ingest_date", T.DateType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("ano", T.LongType()),
        T.StructField("periodo_de_reporte", T.LongType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("fecha_nacimiento", T.TimestampNTZType()),
        T.StructField("edad_madre", T.LongType()),
        T.StructField("municipio_residencia", T.StringType()),
        T.StructField("edad_padre", T.LongType()),
        T.StructField("nivel_educativo_madre", T.StringType()),
        T.StructField("nivel_educativo_padre", T.StringType()),
        T.StructField("profesion_certificador", T.StringType()),
        T.StructField("extras", T.MapType(T.StringType(), T.StringType())),
    ]
)


class BatchNotFound(FileNotFoundError):
    """No committed raw workbook exists for the requested ingest date."""


class BatchRejected(ValueError):
    """A batch broke a contract rule; nothing was written for it."""

    def __init__(self, ingest_date, rule: str):
        super().__init__(f"batch ingest_date={ingest_date} rejected: {rule}")
        self.ingest_date = ingest_date
        self.rule = rule


@dataclass
class RefineReport:
    """What a refine run decided and published."""

    outcomes: list[dict] = field(default_factory=list)
    published: dict = field(default_factory=dict)  # ingest_date -> rows written
    columns: dict = field(default_factory=dict)  # ingest_date -> names of the data columns it brought

    @property
    def passed_dates(self) -> list[dt.date]:
        return [o["ingest_date"] for o in self.outcomes if o["passed"]]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def judge(batches: Batches) -> DataFrame:
    """Collect the per-date judgement (a few numbers per date) and return it
    as a small local DataFrame, so the write pass does not recompute it."""
    judged = batches.judged()
    rows = judged.collect()
    return batches.sheets.layouts.sparkSession.createDataFrame(rows, judged.schema)


def silver_rows(batches: Batches, judged: DataFrame) -> DataFrame:
    passing = judged.where(F.col("passed")).select(
        "ingest_date", *[f"t_{c}" for c in typed_columns(batches.contract)]
    )
    return batches.silver(with_record_id=True, passing=passing).select(*SILVER_COLUMNS, "extras", "record_id")


def publish(spark: SparkSession, rows: DataFrame, silver_base: str,
            dates: list[dt.date], expected: dict | None = None) -> dict:
    """Write `rows` partitioned by ingest_date to staging, then swap each date in.

    `expected` (rows per date, from the judgement) is checked against the row
    count observed while writing, so no extra pass is needed; without it the
    staged files are counted.  Births that were erased from the table are
    left out by their `record_id`, which isn't written itself.  Returns rows
    written per date.
    """
    storage = Storage(spark, silver_base)
    if excluded(spark, silver_base) is not None:
        rows, expected = without_excluded(rows, silver_base), None
    # Rows of a date come together, in parts of bounded size: few files, and little to sort at once.
    rows = rows.drop("record_id").hint("rebalance", "ingest_date")
    staged = storage.new_staging()
    obs = Observation("silver_write")
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy("ingest_date").parquet(staged)
    total = obs.get.get("rows", 0)
    if expected is None:
        written = spark.read.schema(SILVER_SCHEMA).parquet(staged) if dates else None
        expected = {} if written is None else {
            r["ingest_date"]: r["n"]
            for r in written.groupBy("ingest_date").agg(F.count("*").alias("n")).collect()
        }
    published = {d: expected.get(d, 0) for d in dates}
    if sum(published.values()) != total:
        raise RuntimeError(
            f"wrote {total} silver rows but the batches hold {sum(published.values())}; nothing published"
        )
    for d in dates:
        src = f"{staged}/{partition_name('ingest_date', d)}"
        if not storage.exists(src):
            storage.mkdirs(src)  # a batch with a header and no rows
        storage.swap_in(src, partition_name("ingest_date", d))
    return published


def _report(batches: Batches, judged: DataFrame) -> RefineReport:
    """Outcomes of all judged dates, and the columns of those that pass."""
    outcomes = [r.asDict() for r in judged.select("ingest_date", "passed", "reason", "n_files", "n_data_rows").collect()]
    passed = {o["ingest_date"] for o in outcomes if o["passed"]}
    columns = {r["ingest_date"]: r["cols"] for r in batch_columns(batches).collect() if r["ingest_date"] in passed}
    return RefineReport(outcomes=outcomes, columns=columns)


def _expected_rows(report: RefineReport) -> dict:
    return {o["ingest_date"]: o["n_data_rows"] for o in report.outcomes if o["passed"]}


def refine_batch(spark: SparkSession, sheet_rows: DataFrame, raw_zone: DataFrame,
                 silver_base: str, ingest_date, strict: bool = True) -> RefineReport:
    """Refine one ingest date into `<silver_base>/ingest_date=D`.

    Raises BatchNotFound when D has no committed raw workbook, and (when
    strict) BatchRejected naming the first failed rule; a rejected batch
    writes nothing and leaves the earlier partition and marker intact.
    """
    d = _as_date(ingest_date)
    # Only this batch's rows are read (the filter reaches the scan).
    one_date = sheet_rows.where(F.col("ingest_date") == F.lit(d))
    batches = Batches(BirthsSheets(one_date), raw_zone, d)
    if batches.n_workbooks == 0:
        raise BatchNotFound(f"no committed raw workbook for ingest_date={d}")
    judged = judge(batches)
    report = _report(batches, judged)
    if not report.passed_dates:
        if strict:
            raise BatchRejected(d, report.outcomes[0]["reason"])
        return report
    report.published = publish(spark, silver_rows(batches, judged), silver_base, [d],
                               _expected_rows(report))
    return report


def refine_all_batches(spark: SparkSession, sheet_rows: DataFrame | BirthsSheets, raw_zone: DataFrame,
                       silver_base: str) -> RefineReport:
    """Refine every committed date; publish those that pass, each on its own."""
    batches = Batches(BirthsSheets.of(sheet_rows), raw_zone)
    judged = judge(batches)
    report = _report(batches, judged)
    report.published = publish(
        spark, silver_rows(batches, judged), silver_base, report.passed_dates, _expected_rows(report)
    )
    return report


def read_silver(spark: SparkSession, silver_base: str, ingest_date=None,
                with_extras: bool = False) -> DataFrame:
    """Read the published silver table (or one date of it): the contract
    columns with lineage, and with `with_extras` the map of extra columns."""
    columns = [*SILVER_COLUMNS, "extras"] if with_extras else list(SILVER_COLUMNS)
    if ingest_date is not None:
        d = _as_date(ingest_date)
        path = f"{silver_base.rstrip('/')}/{partition_name('ingest_date', d)}"
        data_schema = T.StructType([f for f in SILVER_SCHEMA if f.name != "ingest_date"])
        return spark.read.schema(data_schema).parquet(path).withColumn(
            "ingest_date", F.lit(d)
        ).select(*columns)
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_base).select(*columns)


def published_partitions(spark: SparkSession, silver_base: str) -> DataFrame:
    """One row per published date folder: ingest_date, n_rows, marker."""
    storage = Storage(spark, silver_base)
    folders = storage.list_dirs("ingest_date=")
    listing = [
        (dt.date.fromisoformat(name.split("=", 1)[1]), storage.has_marker(storage.path(name)))
        for name in folders
    ]
    parts = spark.createDataFrame(
        listing, "ingest_date date, marker boolean"
    )
    if not listing:
        return parts.select("ingest_date", F.lit(0).cast("long").alias("n_rows"), "marker")
    counts = read_silver(spark, silver_base).groupBy("ingest_date").agg(
        F.count("*").alias("n_rows")
    )
    return parts.join(counts, "ingest_date", "left").select(
        "ingest_date", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "marker"
    )


__all__ = [
    "MARKER",
    "BatchNotFound",
    "BatchRejected",
    "RefineReport",
    "SILVER_SCHEMA",
    "publish",
    "published_partitions",
    "read_silver",
    "refine_all_batches",
    "refine_batch",
]


def publish_partition(df: DataFrame, base: str, ingest_date) -> int:
    """Publish any table as the partition `<base>/ingest_date=D`: staged write,
    swap, marker.  Other dates are untouched.  Returns the rows written."""
    d = _as_date(ingest_date)
    spark = df.sparkSession
    storage = Storage(spark, base)
    staged = storage.new_staging()
    obs = Observation("partition_write")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(staged)
    storage.swap_in(staged, partition_name("ingest_date", d))
    return obs.get.get("rows", 0)
