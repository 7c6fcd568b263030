"""Cleaning and checking steps for any flat DataFrame.

The same rules as the births-sheet path, for a table that already has typed
columns (a DataFrame read from Parquet, CSV or a catalog): rename columns to
normalized names, trim text, turn blanks into nulls, drop unnamed columns,
parse integer columns leniently, render categoricals as text, require
columns and check value ranges.  Each step is one projection (or one small
aggregate for the checks), so a chain of them compiles into one stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalflow.contract import BIRTHS, Contract
from natalflow.functions.text import normalize_name, sql_strip, sql_truncate_to_long

UNNAMED_PREFIX = "unnamed"


def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _string_columns(df: DataFrame, columns=None) -> list[str]:
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return names if columns is None else [c for c in names if c in set(columns)]


def with_ingest_date(df: DataFrame, ingest_date=None) -> DataFrame:
    """Assign every row to a batch: the given ISO date (stripped), or today (UTC)
    when it is blank or absent.  A data column named ingest_date is rejected."""
    if "ingest_date" in df.columns:
        raise ValueError("the table already has a column named ingest_date")
    text = "" if ingest_date is None else str(ingest_date).strip()
    day = dt.datetime.now(dt.timezone.utc).date() if text == "" else dt.date.fromisoformat(text)
    return df.withColumn("ingest_date", F.lit(day))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name (positional, so dots and
    backticks in old names are safe).  Empty or colliding names raise a
    ValueError naming the headers."""
    names = [normalize_name(c) for c in df.columns]
    empty = [raw for raw, name in zip(df.columns, names) if name == ""]
    if empty:
        raise ValueError(f"headers without a usable name: {empty}")
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalize to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def trim_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip the full Unicode white-space set from both ends of text columns."""
    targets = set(_string_columns(df, columns))
    return df.select(*[
        F.expr(sql_strip(f"`{c}`")).alias(c) if c in targets else _col(c) for c in df.columns
    ])


def blank_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace text cells equal to '' with null."""
    targets = set(_string_columns(df, columns))
    return df.select(*[
        F.nullif(_col(c), F.lit("")).alias(c) if c in targets else _col(c) for c in df.columns
    ])


def drop_unnamed(df: DataFrame, prefix: str = UNNAMED_PREFIX) -> DataFrame:
    """Drop every column whose name starts with `prefix`, even if it holds data."""
    return df.select(*[_col(c) for c in df.columns if not c.startswith(prefix)])


def coerce_integers(df: DataFrame, columns, on_fraction: str = "auto") -> DataFrame:
    """Parse the given columns into bigint; absent columns are skipped.

    Text is trimmed and must be a plain decimal number, truncated toward zero
    ('34.0' and '1e2' are valid; 'abc', '1,5', '1d', 'inf' are null).  In a
    fractional numeric column a value with a fraction raises ValueError
    (on_fraction 'auto' or 'error') or is truncated ('truncate').  Booleans,
    dates, NaN, infinities and values beyond 64 bits become null.
    """
    if on_fraction not in ("auto", "error", "truncate"):
        raise ValueError(f"on_fraction must be auto, error or truncate, not {on_fraction!r}")
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    fractional = [c for c in present if isinstance(types[c], (T.FloatType, T.DoubleType, T.DecimalType))]
    if fractional and on_fraction in ("auto", "error"):
        checks = [
            F.count_if(_col(c).isNotNull() & ~F.isnan(_col(c).cast("double"))
                       & (_col(c) != F.floor(_col(c)))).alias(c)
            for c in fractional
        ]
        counts = df.agg(*checks).first().asDict()
        bad = [c for c in fractional if counts[c]]
        if bad:
            raise ValueError(f"fractional values in integer columns: {bad}")

    def parse(c: str) -> Column:
        t = types[c]
        if isinstance(t, T.StringType):
            return F.expr(sql_truncate_to_long(sql_strip(f"`{c}`")))
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return _col(c).cast("long")
        if isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            finite = ~F.isnan(_col(c).cast("double")) & (F.abs(_col(c).cast("double")) != float("inf"))
            return F.when(finite, _col(c).try_cast("long"))
        return F.lit(None).cast("long")

    targets = set(present)
    return df.select(*[parse(c).alias(c) if c in targets else _col(c) for c in df.columns])


def cast_categoricals(df: DataFrame, columns) -> DataFrame:
    """Render the given columns as text whatever their type; absent columns
    are skipped.  Booleans become 'True'/'False'; nulls stay null."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def render(c: str) -> Column:
        if isinstance(types[c], T.BooleanType):
            return F.when(_col(c), F.lit("True")).when(~_col(c), F.lit("False"))
        return _col(c).cast("string")

    targets = {c for c in columns if c in types}
    return df.select(*[render(c).alias(c) if c in targets else _col(c) for c in df.columns])


def require_columns(df: DataFrame, required) -> DataFrame:
    """Raise one ValueError listing every missing required column, in order."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def check_ranges(df: DataFrame, ranges, enforce: bool = True) -> DataFrame:
    """Count values outside inclusive bounds, nulls passing, in one aggregate.

    Returns (column, lo, hi, violations) for the rules whose column exists; when
    `enforce`, raises ValueError naming the first rule (in the given order)
    with a violation.
    """
    rules = [(c, lo, hi) for c, lo, hi in ranges if c in df.columns]
    spark = df.sparkSession
    schema = "column string, lo bigint, hi bigint, violations bigint"
    if not rules:
        return spark.createDataFrame([], schema)
    counts = df.agg(*[
        F.count_if(~_col(c).between(lo, hi)).alias(f"v{i}") for i, (c, lo, hi) in enumerate(rules)
    ]).first()
    result = [(c, lo, hi, int(counts[f"v{i}"])) for i, (c, lo, hi) in enumerate(rules)]
    if enforce:
        for c, lo, hi, v in result:
            if v:
                raise ValueError(f"{v} values of {c} outside {lo}..{hi}")
    return spark.createDataFrame(result, schema)


def batch_summary(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_cols and the comma-joined column names."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("long").alias("n_cols"),
        F.lit(",".join(df.columns)).alias("columns"),
    )


def clean(df: DataFrame, contract: Contract = BIRTHS, on_fraction: str = "auto") -> DataFrame:
    """The whole cleaning chain for a flat table, ending with the column check."""
    out = normalize_columns(df)
    out = blank_to_null(trim_strings(out))
    out = drop_unnamed(out)
    out = coerce_integers(out, contract.integer_columns, on_fraction)
    out = cast_categoricals(out, contract.categorical_columns)
    return require_columns(out, contract.required)
