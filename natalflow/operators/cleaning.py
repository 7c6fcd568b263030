"""Cleaning of births data rows: types, integer coercion, categorical rendering.

Cleaning behaves like reading a sheet with a spreadsheet reader and then
cleaning its columns: each column gets one type after seeing all of its
values, integer columns are parsed leniently, categoricals are rendered as
text and every text is trimmed with the full Unicode white-space set, empty
text becoming null.  Here a column's type is decided by one aggregate of 0/1 flags per
scope (a file, or a whole batch) and then applied by a join on that scope;
every other step is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalflow.contract import BIRTHS, Contract
from natalflow.functions import cells as C
from natalflow.operators.sheets import ROW_KEY, BirthsSheets, broadcast_within, contract_cells, needed_cells

FLAG_NAMES = ("values", "nulls", "bools", "dates", "numbers", "fractions")


def rendered_columns(contract: Contract = BIRTHS) -> tuple[str, ...]:
    """Columns rendered as text by their inferred type."""
    others = tuple(
        c
        for c in contract.columns
        if c not in contract.integer_columns
        and c not in contract.categorical_columns
        and c != "fecha_nacimiento"
    )
    return contract.categorical_columns + others


def typed_columns(contract: Contract = BIRTHS) -> tuple[str, ...]:
    """Contract columns whose inferred type matters to the cleaning."""
    return contract.integer_columns + rendered_columns(contract)


def with_value_classes(rows: DataFrame, columns: tuple[str, ...], contract: Contract = BIRTHS) -> DataFrame:
    """Add `k_<name>`: the value class of each column's cell, null when the
    row's file lacks the column.  Computed once per cell, in a projection.

    `rows` says which columns a file has by their positions or, as
    `needed_cells` returns it, by the bits of `present`."""
    bits = {name: 1 << i for i, name in enumerate(contract.columns)}
    has = (lambda n: f"present & {bits[n]} != 0") if "present" in rows.columns else (lambda n: f"pos_{n} >= 0")
    return rows.select(
        "*",
        *[
            F.expr(f"CASE WHEN {has(name)} THEN {C.sql_value_class('c_' + name)} END").alias(f"k_{name}")
            for name in columns
        ],
    )


def type_flag_sums(rows: DataFrame, keys: list[str], columns: tuple[str, ...]) -> list[Column]:
    """Aggregate expressions summing each column's type flags from the
    `k_<name>` value classes (see with_value_classes); rows whose file lacks
    the column are not counted for it."""
    aggs = []
    for name in columns:
        for flag, expr in C.class_flags(f"k_{name}").items():
            aggs.append(F.sum(expr).cast("long").alias(f"{name}__{flag}"))
    return aggs


def type_columns(columns: tuple[str, ...]) -> list[Column]:
    """Turn flag sums into one `t_<name>` type column per contract column."""
    return [
        C.inferred_type(*[f"{name}__{flag}" for flag in FLAG_NAMES]).alias(f"t_{name}")
        for name in columns
    ]


def clean_values(contract: Contract = BIRTHS) -> list[Column]:
    """The cleaned contract columns from `c_<name>` cells and `t_<name>` types."""
    out = []
    rendered = rendered_columns(contract)
    for name in contract.columns:
        cell = f"c_{name}"
        if name in contract.integer_columns:
            out.append(C.to_integer(cell).alias(name))
        elif name == "fecha_nacimiento":
            out.append(C.to_timestamp(cell).alias(name))
        elif name in rendered:
            out.append(C.render_as_string(cell, f"t_{name}").alias(name))
    return out


def record_id(contract: Contract = BIRTHS) -> Column:
    """Record number: the first non-null of the record-number columns as integers."""
    return F.coalesce(*[C.to_integer(f"c_{name}") for name in contract.record_id_columns])


def clean_births_rows(sheets: BirthsSheets, with_record_id: bool = False) -> DataFrame:
    """Every births sheet cleaned on its own, nothing rejected.

    Types are decided per file, so a row's values never depend on other files.
    Sheets whose names collide are left out.
    """
    contract = sheets.contract
    typed = needed_cells(sheets.usable_data(copies=False), contract=contract).join(
        broadcast_within(file_types(sheets), sheets.n_files), "file_id"
    )
    extra = [record_id(contract).alias("record_id")] if with_record_id else []
    return typed.select("ingest_date", "file_id", "row_num", *clean_values(contract), *extra)


def file_types(sheets: BirthsSheets) -> DataFrame:
    """Per usable births sheet, the type of every column that is rendered as text.

    Copies of rows change none of the tests that decide a type, so they stay in
    and no row is shuffled."""
    rendered = rendered_columns(sheets.contract)
    classes = with_value_classes(contract_cells(sheets.usable_data(), sheets.contract), rendered)
    sums = classes.groupBy("file_id").agg(*type_flag_sums(classes, ["file_id"], rendered))
    return sums.select("file_id", *type_columns(rendered))


def integer_values(sheets: BirthsSheets) -> DataFrame:
    """The four integer columns of every usable births sheet, parsed leniently."""
    contract = sheets.contract
    rows = needed_cells(sheets.usable_data(copies=False), contract=contract)
    return rows.select(*ROW_KEY, *[C.to_integer(f"c_{name}").alias(name) for name in contract.integer_columns])
