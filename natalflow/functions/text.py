"""Text rules shared by the cleaning steps: white space, null tokens, numbers, names.

Everything here is either a Spark Column expression (runs in the JVM, inside
whole-stage code generation) or a small pure-Python helper applied to column
*names* or to a reduced set of distinct values.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The white-space characters Python's str.strip() removes (str.isspace()):
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  Spark's trim() only removes U+0020.
WHITESPACE = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts a spreadsheet reader turns into missing values (exact match,
# case-sensitive, before any trimming).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number, optionally signed, with an optional exponent.  The
# end is the very end of the text, not the place before a last line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"

# A whole number written plainly, as nearly all numbers of a sheet are.
PLAIN_INTEGER = r"^[+-]?[0-9]+(?![\s\S])"


def sql_literal(value: str) -> str:
    """A Spark SQL string literal for `value` (quotes, backslashes and
    non-ASCII characters escaped)."""
    out = []
    for ch in value:
        if ch in ("'", "\\"):
            out.append("\\" + ch)
        elif ord(ch) < 0x20 or ord(ch) > 0x7E:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


WHITESPACE_SQL = sql_literal(WHITESPACE)
NULL_TOKENS_SQL = ", ".join(sql_literal(t) for t in NULL_TOKENS)
NUMBER_PATTERN_SQL = sql_literal(NUMBER_PATTERN)
PLAIN_INTEGER_SQL = sql_literal(PLAIN_INTEGER)

# The helpers below build Spark SQL expression text over an input expression
# (usually a column name).  Building one SQL string and parsing it once in the
# JVM is far cheaper on the driver than composing the same expression from
# many Column objects, and compiles to the same plan.


def sql_strip(text: str) -> str:
    """Remove every character of WHITESPACE from both ends of a string.

    A text between two visible ASCII characters is returned as it is, which spares most texts
    the search through the set.
    """
    visible = f"ascii({text}) BETWEEN 33 AND 126 AND ascii(right({text}, 1)) BETWEEN 33 AND 126"
    return f"(CASE WHEN {visible} THEN {text} ELSE btrim({text}, {WHITESPACE_SQL}) END)"


def sql_is_null_token(text: str) -> str:
    return f"({text} IN ({NULL_TOKENS_SQL}))"


def sql_is_number(text: str) -> str:
    return f"({text} RLIKE {NUMBER_PATTERN_SQL})"


def sql_is_plain_integer(text: str) -> str:
    return f"({text} RLIKE {PLAIN_INTEGER_SQL})"


def _sql_scientific(text: str) -> tuple[str, str]:
    """Of a number text with an exponent: its digits from the first that isn't 0 on, and how many
    of them (or, with zeros added, how many in all) stand before the point.

    An exponent of ten digits or more is cut to nine, which is still beyond any text's length.
    """
    digits = f"regexp_replace({text}, '^[^1-9eE]*|[.]|[eE].*', '')"
    decimals = f"length(regexp_extract({text}, '[.]([0-9]*)', 1))"
    exponent = f"CAST(regexp_replace({text}, '^.*[eE]([+-]?)0*([0-9]{{0,9}}).*', '$10$2') AS INT)"
    return digits, f"(length({digits}) - {decimals} + {exponent})"


def sql_is_whole(text: str) -> str:
    """A number text without fractional part: no digit but 0 is left behind its point."""
    digits, before_point = _sql_scientific(text)
    return (
        f"(CASE WHEN {text} RLIKE '[eE]' THEN length(rtrim('0', {digits})) <= greatest({before_point}, 0) "
        f"ELSE {text} NOT RLIKE '[.][0-9]*[1-9]' END)"
    )


def sql_truncate_to_long(text: str) -> str:
    """A number text truncated toward zero into a bigint; null on overflow and for other texts.

    Digits are moved as text and never rounded.  Twenty digits are always too many for a bigint.
    """
    digits, before_point = _sql_scientific(text)
    moved = f"rpad({digits}, least(greatest({before_point}, 0), 20), '0')"
    return (
        f"(CASE WHEN {sql_is_plain_integer(text)} THEN try_cast({text} AS BIGINT) "
        f"WHEN NOT {sql_is_number(text)} THEN NULL "
        f"WHEN {text} RLIKE '[eE]' THEN try_cast(concat(if({text} LIKE '-%', '-0', '0'), {moved}) AS BIGINT) "
        f"ELSE try_cast(regexp_replace({text}, '^([+-]?)([0-9]*).*', '$10$2') AS BIGINT) END)"
    )


def sql_double_text(text: str) -> str:
    """A number text as the shortest decimal of its double, with at least one
    fraction digit and, up to 25 digits before the point, without an exponent."""
    x = f"try_cast({text} AS double)"
    plain = f"coalesce(CAST(try_cast({x} AS decimal(38,12)) AS STRING), CAST({x} AS STRING))"
    small = f"CAST(try_cast({x} AS decimal(38,37)) AS STRING)"
    return (
        f"(CASE WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS STRING) "
        f"ELSE regexp_replace(if(abs({x}) < 1, {small}, {plain}), '([.][0-9]+?)0+(?![0-9])', '$1') END)"
    )


def strip_ws(col: Column | str) -> Column:
    """Remove every character of WHITESPACE from both ends of a string."""
    if isinstance(col, str):
        return F.expr(sql_strip(col))
    return F.btrim(col, F.lit(WHITESPACE))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant a UTC calendar day starts, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


# ---------------------------------------------------------------- names

_WS_RUN = re.compile(r"\s+")
_NAME_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789")


def normalize_name(raw: str) -> str:
    """The words of a header in plain lower-case letters and digits, joined by `_`.

    White space and `_` part words.  Accents and all other characters go, and
    so do capitals that only the decomposition brings out, such as the `N` of
    the numero sign.  The result may be empty; applying it twice changes nothing.
    """
    folded = unicodedata.normalize("NFKD", str(raw).lower())
    spaced = (" " if c == "_" or c.isspace() else c for c in folded)
    return "_".join("".join(c for c in spaced if c == " " or c in _NAME_CHARACTERS).split())


@F.pandas_udf(T.StringType())
def normalize_name_udf(raw: pd.Series) -> pd.Series:
    """Vectorised normalize_name, for header texts (one per column per file)."""
    return raw.map(lambda v: None if v is None else normalize_name(v))


def match_key(value: str) -> str:
    """Comparison key for place names: upper-case, no accents, single spaces."""
    s = unicodedata.normalize("NFKD", str(value).upper())
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return " ".join(_WS_RUN.split(s.strip()))


@F.pandas_udf(T.StringType())
def match_key_udf(values: pd.Series) -> pd.Series:
    """Vectorised match_key; apply it to distinct values, not to every row."""
    return values.map(lambda v: None if v is None else match_key(v))


def strip_accents_upper(value: str) -> str:
    """Upper-case text with combining marks removed after NFKD."""
    s = unicodedata.normalize("NFKD", str(value).upper())
    return "".join(ch for ch in s if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents_upper_udf(values: pd.Series) -> pd.Series:
    """Vectorised strip_accents_upper; apply it to distinct values."""
    return values.map(lambda v: None if v is None else strip_accents_upper(v))
