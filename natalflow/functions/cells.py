"""Expressions over one decoded cell, a struct<kind string, text string>.

Cell kinds: 's' text, 'n' number (shortest decimal text), 'b' boolean
('true'/'false'), 'd' date cell ('YYYY-MM-DDTHH:MM:SS'), 'e' error.  A null
struct is a missing cell.  Every function takes the cell as a SQL expression
(usually a column name such as 'c_ano') and returns a Column built from one
SQL string: built-in functions only, so a whole row of them compiles into
one generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalflow.functions.text import (
    WHITESPACE_SQL,
    sql_is_null_token,
    sql_is_number,
    sql_is_plain_integer,
    sql_double_text,
    sql_is_whole,
    sql_literal,
    sql_strip,
    sql_truncate_to_long,
)

# Type names the inference gives a column.
BIGINT, DOUBLE, BOOLEAN, TIMESTAMP, STRING = (
    "bigint",
    "double",
    "boolean",
    "timestamp_ntz",
    "string",
)

DATE_CELL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Value classes of a cell, computed once per cell and then only compared.
MISSING, BOOL_VALUE, DATE_VALUE, WHOLE_NUMBER, FRACTION_NUMBER, OTHER_TEXT = range(6)


# ------------------------------------------------------------------ SQL text


def sql_missing(c: str) -> str:
    """Missing cell, error cell, or a text equal to a null token (untrimmed)."""
    return f"({c} IS NULL OR {c}.text IS NULL OR {c}.kind = 'e' OR {sql_is_null_token(c + '.text')})"


def sql_numeric(c: str) -> str:
    """A number cell, or a text cell that is exactly (untrimmed) a number."""
    return f"({c}.kind = 'n' OR ({c}.kind = 's' AND {sql_is_number(c + '.text')}))"


def sql_value_class(c: str) -> str:
    t = f"{c}.text"
    return (
        f"CASE WHEN {sql_missing(c)} THEN {MISSING} "
        f"WHEN {c}.kind = 'b' THEN {BOOL_VALUE} "
        f"WHEN {c}.kind = 'd' THEN {DATE_VALUE} "
        f"WHEN {sql_is_plain_integer(t)} THEN {WHOLE_NUMBER} "
        f"WHEN {sql_numeric(c)} THEN if({sql_is_whole(t)}, {WHOLE_NUMBER}, {FRACTION_NUMBER}) "
        f"ELSE {OTHER_TEXT} END"
    )


def sql_to_integer(c: str) -> str:
    t = f"{c}.text"
    stripped = f"btrim({t}, {WHITESPACE_SQL})"
    return (
        f"CASE WHEN {c}.kind NOT IN ('n', 's') THEN CAST(NULL AS BIGINT) "
        f"WHEN {sql_is_plain_integer(t)} THEN try_cast({t} AS BIGINT) "
        f"WHEN {sql_missing(c)} OR ({c}.kind = 'n' AND NOT {sql_is_whole(t)}) THEN NULL "
        f"ELSE {sql_truncate_to_long(stripped)} END"
    )


def _sql_python_bool(c: str) -> str:
    return f"(CASE WHEN {c}.text = 'true' THEN 'True' ELSE 'False' END)"


def sql_render(c: str, column_type: str) -> str:
    return f"nullif({sql_render_or_blank(c, column_type)}, '')"


def sql_render_or_blank(c: str, column_type: str) -> str:
    """As `sql_render`, but a text without visible characters may stay as ''."""
    t = f"{c}.text"
    as_string = (
        f"CASE WHEN {c}.kind = 's' THEN {sql_strip(t)} "
        f"WHEN {c}.kind = 'b' THEN {_sql_python_bool(c)} "
        f"WHEN {c}.kind = 'd' THEN replace({t}, 'T', ' ') ELSE {t} END"
    )
    return (
        f"CASE WHEN {sql_missing(c)} THEN CAST(NULL AS STRING) "
        f"WHEN {column_type} = '{BIGINT}' THEN CAST({sql_truncate_to_long(t)} AS STRING) "
        f"WHEN {column_type} = '{DOUBLE}' THEN {sql_double_text(t)} "
        f"WHEN {column_type} = '{BOOLEAN}' THEN {_sql_python_bool(c)} "
        f"WHEN {column_type} = '{TIMESTAMP}' THEN replace({t}, 'T', ' ') "
        f"ELSE {as_string} END"
    )


# ------------------------------------------------------------------ Columns


def kind(cell: str) -> Column:
    return F.expr(f"{cell}.kind")


def text(cell: str) -> Column:
    return F.expr(f"{cell}.text")


def is_missing(cell: str) -> Column:
    return F.expr(sql_missing(cell))


def has_value(cell: str) -> Column:
    return F.expr(f"NOT {sql_missing(cell)}")


def is_date_value(cell: str) -> Column:
    return F.expr(f"(NOT {sql_missing(cell)} AND {cell}.kind = 'd')")


def is_fraction_number_cell(cell: str) -> Column:
    """A number cell (kind 'n') whose value is not whole."""
    return F.expr(f"(NOT {sql_missing(cell)} AND {cell}.kind = 'n' AND NOT {sql_is_whole(cell + '.text')})")


def is_fraction_value_trimmed(cell: str) -> Column:
    """A number cell that is not whole, or a text cell that, trimmed, is a
    number that is not whole."""
    t = f"{cell}.text"
    trimmed = sql_strip(t)
    return F.expr(
        f"(NOT {sql_missing(cell)} AND (({cell}.kind = 'n' AND NOT {sql_is_whole(t)}) OR "
        f"({cell}.kind = 's' AND {sql_is_number(trimmed)} AND NOT {sql_is_whole(trimmed)})))"
    )


def nonempty_row(cells: str) -> Column:
    """A row is non-empty when some cell is present with non-empty text."""
    return F.expr(f"exists({cells}, x -> x IS NOT NULL AND x.text IS NOT NULL AND x.text <> '')")


def value_class(cell: str) -> Column:
    """One small code per cell: missing, boolean, date, whole number,
    fractional number or other text (see the constants above)."""
    return F.expr(sql_value_class(cell))


def class_flags(cls: str) -> dict[str, Column]:
    """0/1 indicators, from a value-class column, whose sums decide a type."""
    return {
        "values": F.expr(f"CAST({cls} <> {MISSING} AS INT)"),
        "nulls": F.expr(f"CAST({cls} = {MISSING} AS INT)"),
        "bools": F.expr(f"CAST({cls} = {BOOL_VALUE} AS INT)"),
        "dates": F.expr(f"CAST({cls} = {DATE_VALUE} AS INT)"),
        "numbers": F.expr(f"CAST({cls} IN ({WHOLE_NUMBER}, {FRACTION_NUMBER}) AS INT)"),
        "fractions": F.expr(f"CAST({cls} = {FRACTION_NUMBER} AS INT)"),
    }


def inferred_type(values: str, nulls: str, bools: str, dates: str, numbers: str, fractions: str) -> Column:
    """The single type of a column from its summed type flags.

    No values: double.  All booleans: boolean.  All date cells: timestamp.
    All numeric: bigint when all whole and no row is null, else double.
    Anything else: string.
    """
    return F.expr(
        f"CASE WHEN {values} = 0 THEN '{DOUBLE}' "
        f"WHEN {bools} = {values} THEN '{BOOLEAN}' "
        f"WHEN {dates} = {values} THEN '{TIMESTAMP}' "
        f"WHEN {numbers} = {values} THEN "
        f"CASE WHEN {fractions} = 0 AND {nulls} = 0 THEN '{BIGINT}' ELSE '{DOUBLE}' END "
        f"ELSE '{STRING}' END"
    )


def to_integer(cell: str) -> Column:
    """Lenient 64-bit integer of a cell, null when it has no integer meaning.

    Number cells give their value when whole; text cells are trimmed and must
    be exactly a decimal number, truncated toward zero.  Booleans, dates,
    errors, null tokens, fractions in number cells and out-of-range values
    give null.
    """
    return F.expr(sql_to_integer(cell))


def to_timestamp(cell: str) -> Column:
    """Timestamp of a date cell; texts are never parsed as dates."""
    return F.expr(
        f"CASE WHEN NOT {sql_missing(cell)} AND {cell}.kind = 'd' "
        f"THEN to_timestamp_ntz({cell}.text, {sql_literal(DATE_CELL_FORMAT)}) END"
    )


def render_as_string(cell: str, column_type: str) -> Column:
    """Render a cell as text under the type inferred for its column.

    bigint: the integer ('3'); double: shortest decimal with a fraction digit
    ('3.0'); boolean: 'True'/'False'; timestamp: 'YYYY-MM-DD HH:MM:SS';
    string: trimmed text, a number cell's own text, a boolean as 'True'/'False'.
    Empty results become null.  `column_type` is a SQL expression (a column
    name or a quoted type name).
    """
    return F.expr(sql_render(cell, column_type))


def trimmed_text(cell: str) -> Column:
    """Text of a cell with the full white-space set stripped."""
    return F.expr(sql_strip(f"{cell}.text"))
