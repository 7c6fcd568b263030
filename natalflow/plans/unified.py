"""One table of all dates and all their columns, though a column's type differs from date to date.

`full_width` publishes every date in its own types.  Here each column gets the one type that holds
the values of all dates, and every date is written again in those types, with null for the columns
that it lacks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalflow.functions import cells as C
from natalflow.plans.full_width import count_values, stored_dates
from natalflow.plans.storage import Storage, partition_name

LINEAGE = "file_id bigint, row_num bigint"


def common_type(types: set[str]) -> str:
    """The type that holds values of all `types`: numbers meet in double, anything else in text."""
    if len(types) == 1:
        return next(iter(types))
    return C.DOUBLE if types == {C.BIGINT, C.DOUBLE} else C.STRING


def plain_text(column: Column, kind: str) -> Column:
    """A value as text: numbers without exponent or needless fraction, True or False, dates with a T."""
    text = column.cast("string")
    if kind == C.BOOLEAN:
        return F.initcap(text)
    if kind == C.TIMESTAMP:
        return F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss")
    if kind != C.DOUBLE:
        return text
    # The digits of a double are those before its exponent, which says where the point goes.
    sign, digits = F.when(column < 0, "-").otherwise(""), F.regexp_replace(text, r"^-|\.|E.*", "")
    before = F.length(F.regexp_extract(text, r"^-?(\d+)", 1)) + F.coalesce(F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int"), F.lit(0))
    whole = F.when(before > 0, F.rpad(F.left(digits, before), before, F.lit("0"))).otherwise("0")
    rest = F.when(before >= 0, F.substr(digits, before + 1)).otherwise(F.concat(F.repeat(F.lit("0"), -before), digits))
    rest = F.rtrim(rest, F.lit("0"))
    plain = F.concat(sign, whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.when(column == 0, "0").when(text.rlike("[0-9]"), plain).otherwise(text)


def unified_types(written: list) -> dict[str, str]:
    """The type of every column, from what `count_values` returns; dates without values in a column don't count.

    If no date has values in it, all of them count.
    """
    found: dict[str, tuple[set[str], set[str]]] = {}
    for r in written:
        everywhere, filled = found.setdefault(r.column_name, (set(), set()))
        everywhere.add(r.column_type)
        if r.n_values:
            filled.add(r.column_type)
    return {name: common_type(filled or everywhere) for name, (everywhere, filled) in sorted(found.items())}


def unify(spark: SparkSession, silver_base: str, base: str) -> DataFrame:
    """Write all dates of a full-width silver table as one table at `base`, and describe its columns.

    A date is replaced as a whole, so writing again duplicates nothing.  All dates are written
    anew, as one new batch may change a column's type.  The result has, for each column, its type,
    the dates that have it, and its values and distinct values as read back.
    """
    stored = stored_dates(spark, silver_base)
    written = count_values(stored)  # a row for each date and column
    types = unified_types(written)

    def unified(rows: DataFrame) -> DataFrame:
        own = {f.name: f.dataType.simpleString() for f in rows.schema}

        def value(name: str, kind: str) -> Column:
            if name not in own:
                return F.lit(None).cast(kind).alias(name)
            column = F.col(f"`{name}`")
            return (plain_text(column, own[name]) if kind == C.STRING else column.cast(kind)).alias(name)

        return rows.select("ingest_date", "file_id", "row_num", *[value(*c) for c in types.items()])

    if stored:
        rows = reduce(DataFrame.union, [unified(some.rows) for some in stored])
        storage = Storage(spark, base)
        staged = storage.new_staging()
        rows.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(staged)
        for name in [partition_name("ingest_date", day) for some in stored for day in some.schemas]:
            if not storage.exists(f"{staged}/{name}"):
                storage.mkdirs(f"{staged}/{name}")  # a date without rows
            storage.swap_in(f"{staged}/{name}", name)
    days: dict[str, set] = {name: set() for name in types}
    for r in written:
        days[r.column_name].add(r.ingest_date)
    about = spark.createDataFrame([(name, kind, len(days[name])) for name, kind in types.items()], "column_name string, column_type string, n_dates bigint")
    if not types:
        return about.selectExpr("*", "0L AS n_values", "0L AS n_distinct")
    # -0.0 and 0.0 are one value.
    text = lambda name, kind: (F.col(f"`{name}`") + 0.0 if kind == C.DOUBLE else F.col(f"`{name}`")).cast("string")
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), text(name, kind).alias("value")) for name, kind in types.items()])
    values = read_unified(spark, base, types).select(F.inline(pairs)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    counts = values.groupBy("column_name").agg(F.sum("n").alias("n_values"), F.count("*").alias("n_distinct"))
    return about.join(counts, "column_name", "left").select(
        *about.columns, F.coalesce("n_values", F.lit(0)).alias("n_values"), F.coalesce("n_distinct", F.lit(0)).alias("n_distinct")
    )


def read_unified(spark: SparkSession, base: str, types: dict[str, str]) -> DataFrame:
    """The unified table, with `ingest_date`, file_id, row_num and the columns of `types`."""
    columns = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in types.items()]
    lineage = T._parse_datatype_string(f"ingest_date date, {LINEAGE}")
    return spark.read.schema(T.StructType([*lineage.fields, *columns])).parquet(base)
