"""Silver with every column that a batch brought, each in its own type.

Columns outside the contract differ from date to date, and so may their types.  Each date is
therefore a table of its own, `<base>/ingest_date=D`, with its own schema; Spark reads them
together where the schemas agree.  One pass frees the rows of all passing dates from copies, reads
their values and divides them by date; then every date is written from its part with its own
columns, several at once.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalflow.functions import cells as C
from natalflow.operators.batches import Batches
from natalflow.operators.reports import batch_columns, infer_column_types
from natalflow.operators.sheets import BirthsSheets, broadcast_within
from natalflow.plans.refine import publish_partition
from natalflow.plans.storage import Storage, partition_name
from natalflow.session import new_work_dir, saved

#: Dates that are written at the same time.
PARALLEL_DATES = 8

#: Columns, told apart by name and type, whose values are read in one pass; dates with others wait for the next.
COLUMNS_AT_ONCE = 200

WRITTEN = "ingest_date date, column_name string, column_type string, n_rows bigint, n_values bigint"


@dataclass(frozen=True)
class DateSchema:
    """The columns of one date in order, with the type inferred for each and the type it is stored in."""

    ingest_date: dt.date
    columns: tuple[tuple[str, str, str], ...]


class WrittenColumn(NamedTuple):
    """A column of a published date, as read back."""

    ingest_date: dt.date
    column_name: str
    column_type: str
    n_rows: int
    n_values: int


class StoredDates(NamedTuple):
    """Published dates that can be read as one table, as no column has two types among them."""

    rows: DataFrame
    schemas: dict[dt.date, T.StructType]


def stored_value(cell: str, inferred: str, stored: str) -> Column:
    """A cell as a value of the type its column is stored in; null tokens, errors and empty texts are null."""
    if stored == C.BIGINT:
        return C.to_integer(cell)
    if stored == C.TIMESTAMP:
        return C.to_timestamp(cell)
    if stored == C.STRING:
        return C.render_as_string(cell, f"'{inferred}'")
    value = f"try_cast({cell}.text AS DOUBLE)" if stored == C.DOUBLE else f"{cell}.text = 'true'"
    return F.expr(f"CASE WHEN NOT {C.sql_missing(cell)} THEN {value} END")


def date_schemas(batches: Batches) -> list[DateSchema]:
    """The schema of every passing date: its data columns in order of first appearance.

    The contract fixes the types of its integer and categorical columns.
    """
    contract = batches.contract
    fixed = dict.fromkeys(contract.integer_columns, C.BIGINT) | dict.fromkeys(contract.categorical_columns, C.STRING)
    types: dict[dt.date, dict[str, str]] = {r.ingest_date: {} for r in batches.outcomes().where("passed").collect()}
    for r in infer_column_types(batches).collect():
        types.get(r.ingest_date, {})[r.column_name] = r.inferred_type
    return [
        DateSchema(r.ingest_date, tuple((c, types[r.ingest_date][c], fixed.get(c, types[r.ingest_date][c])) for c in r.cols))
        for r in batch_columns(batches).collect() if r.ingest_date in types
    ]


def passes(schemas: list[DateSchema], most: int = COLUMNS_AT_ONCE) -> list[list[DateSchema]]:
    """The dates in groups with at most `most` different columns each, or a single date with more."""
    groups: list[list[DateSchema]] = []
    seen: set = set()
    for schema in schemas:
        if not groups or len(seen | {*schema.columns}) > most:
            groups.append([])
            seen = set()
        groups[-1].append(schema)
        seen |= {*schema.columns}
    return groups


def gather(batches: Batches, schemas: list[DateSchema], columns: list[tuple[str, str, str]], to: str) -> None:
    """Write the values of all `schemas` to `to`, divided by `day`: v0, v1... are the `columns`, null where a date has no such one."""
    spark = batches.workbooks.sparkSession
    wanted = [(s.ingest_date, [c[0] if c in s.columns else None for c in columns]) for s in schemas]
    places = batches.layouts.join(F.broadcast(spark.createDataFrame(wanted, "ingest_date date, wanted array<string>")), "ingest_date").select(
        "file_id", F.col("ingest_date").alias("day"), "last_row",
        F.expr("transform(wanted, name -> CAST(nullif(array_position(columns, name), 0) - 1 AS INT))").alias("at"),
    ).transform(saved)
    rows = batches.sheets.rows.join(broadcast_within(places, batches.n_workbooks), "file_id").where("row_num > 1 AND row_num <= last_row")
    cells = [F.expr(f"CASE WHEN at[{i}] IS NOT NULL THEN get(cells, at[{i}]) END").alias(f"c{i}") for i in range(len(columns))]
    placed = rows.select("day", "file_id", "row_num", *cells).hint("rebalance", "day")
    values = [stored_value(f"c{i}", inferred, stored).alias(f"v{i}") for i, (_, inferred, stored) in enumerate(columns)]
    placed.select("day", "file_id", "row_num", *values).write.partitionBy("day").parquet(to)


def publish_full_width(spark: SparkSession, sheet_rows: DataFrame, raw_zone: DataFrame, base: str) -> list[DateSchema]:
    """Write every passing date with all its data columns, file_id and row_num.

    Each date is staged, swapped in and marked complete on its own, so publishing again replaces
    that date alone and a failure leaves the earlier table.  Dates that fail the contract are left
    as they are.  Returns the schemas of the dates written.
    """
    batches = Batches(BirthsSheets(sheet_rows), raw_zone)
    schemas = date_schemas(batches)
    for some in passes(schemas):
        columns = sorted({c for schema in some for c in schema.columns})
        at = {c: i for i, c in enumerate(columns)}
        gathered = Storage(spark, new_work_dir(spark, "gathered"))
        gather(batches, some, columns, gathered.base)

        def write(schema: DateSchema) -> None:
            part = gathered.path(partition_name("day", schema.ingest_date))
            stored = ", ".join(["file_id bigint", "row_num bigint", *[f"v{at[c]} {c[2]}" for c in schema.columns]])
            data = spark.read.schema(stored).parquet(part) if gathered.exists(part) else spark.createDataFrame([], stored)
            publish_partition(data.toDF("file_id", "row_num", *[name for name, _, _ in schema.columns]), base, schema.ingest_date)

        with ThreadPoolExecutor(PARALLEL_DATES) as pool:
            list(pool.map(inheritable_thread_target(spark)(write), some))
    return schemas


def read_full_width(spark: SparkSession, base: str, ingest_date) -> DataFrame:
    """One published date, with the columns and types it was written with."""
    return spark.read.parquet(Storage(spark, base).path(partition_name("ingest_date", ingest_date)))


def stored_dates(spark: SparkSession, base: str) -> list[StoredDates]:
    """All published dates, in as few tables as their types allow; each has `ingest_date` and every column of its dates."""
    storage = Storage(spark, base)
    days = [dt.date.fromisoformat(name.split("=", 1)[1]) for name in storage.list_dirs("ingest_date=") if storage.has_marker(storage.path(name))]
    with ThreadPoolExecutor(PARALLEL_DATES) as pool:
        schemas = list(pool.map(inheritable_thread_target(spark)(lambda day: read_full_width(spark, base, day).schema), days))
    groups: list[tuple[dict, dict]] = []
    for day, schema in zip(days, schemas):
        own = {f.name: f.dataType for f in schema}
        fitting = [g for g in groups if all(g[0].get(name, kind) == kind for name, kind in own.items())]
        if not fitting:
            groups.append(({}, {}))
        types, members = (fitting or groups[-1:])[0]
        types.update(own)
        members[day] = schema
    found = []
    for types, members in groups:
        schema = T.StructType([T.StructField("ingest_date", T.DateType()), *[T.StructField(name, kind) for name, kind in types.items()]])
        paths = [storage.path(partition_name("ingest_date", day)) for day in members]
        found.append(StoredDates(spark.read.schema(schema).option("basePath", storage.base).parquet(*paths), members))
    return found


def count_values(stored: list[StoredDates]) -> list[WrittenColumn]:
    """For each date and column: its type, the date's rows and the column's values."""
    found = []
    for rows, schemas in stored:
        names = [name for name in rows.columns if name not in ("ingest_date", "file_id", "row_num")]
        counts = rows.groupBy("ingest_date").agg(F.count(F.lit(1)), *[F.count(F.col(f"`{name}`")) for name in names]).collect()
        by_day = {r[0]: (r[1], dict(zip(names, r[2:]))) for r in counts}
        for day, schema in schemas.items():
            n_rows, values = by_day.get(day, (0, {}))
            found += [WrittenColumn(day, f.name, f.dataType.simpleString(), n_rows, values.get(f.name, 0)) for f in schema if f.name not in ("file_id", "row_num")]
    return found


def written_columns(spark: SparkSession, base: str) -> DataFrame:
    """What the published dates hold, as read back: for each column its type, the date's rows and the column's values."""
    return spark.createDataFrame(count_values(stored_dates(spark, base)), WRITTEN)
