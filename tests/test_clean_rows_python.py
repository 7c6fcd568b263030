"""clean_births_rows against the same rules written in plain Python, row by row."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from natalflow import jobs
from natalflow.contract import BIRTHS
from natalflow.functions.text import NULL_TOKENS, NUMBER_PATTERN, WHITESPACE

NUMBER = re.compile(NUMBER_PATTERN)
LONG = (-(2**63), 2**63 - 1)


def missing(c):
    return c is None or c["text"] is None or c["kind"] == "e" or c["text"] in NULL_TOKENS


def numeric(c):
    return c["kind"] == "n" or (c["kind"] == "s" and NUMBER.fullmatch(c["text"]) is not None)


def whole(text):
    try:
        return Decimal(text) % 1 == 0
    except InvalidOperation:
        return False


def to_long(text):
    if NUMBER.fullmatch(text) is None:
        return None
    v = int(Decimal(text))
    return v if LONG[0] <= v <= LONG[1] else None


def to_integer(c):
    if missing(c):
        return None
    if c["kind"] == "n":
        return to_long(c["text"]) if whole(c["text"]) else None
    if c["kind"] == "s":
        return to_long(c["text"].strip(WHITESPACE))
    return None


def infer(cells):
    values = [c for c in cells if not missing(c)]
    nulls = len(cells) - len(values)
    if not values:
        return "double"
    if all(c["kind"] == "b" for c in values):
        return "boolean"
    if all(c["kind"] == "d" for c in values):
        return "timestamp_ntz"
    if all(numeric(c) for c in values):
        return "bigint" if nulls == 0 and all(whole(c["text"]) for c in values) else "double"
    return "string"


def render(c, t):
    if missing(c):
        return None
    text = c["text"]
    if t == "bigint":
        v = to_long(text.strip(WHITESPACE))
        out = None if v is None else str(v)
    elif t == "double":
        out = str(float(text.strip(WHITESPACE)))
    elif t == "boolean":
        out = "True" if text == "true" else "False"
    elif t == "timestamp_ntz":
        out = text.replace("T", " ")
    elif c["kind"] == "s":
        out = text.strip(WHITESPACE)
    elif c["kind"] == "b":
        out = "True" if text == "true" else "False"
    elif c["kind"] == "d":
        out = text.replace("T", " ")
    else:
        out = text
    return out or None


def test_clean_rows_match_python_rules(spark, sf001, sheets_py):
    rendered = BIRTHS.categorical_columns + ("municipio_residencia",)
    expected = {}
    for fid, (names, data) in sheets_py.items():
        if len(set(names)) < len(names):
            continue
        pos = {n: i for i, n in enumerate(names)}

        def cell(cells, name):
            i = pos.get(name)
            return cells[i] if i is not None and i < len(cells) else None

        types = {name: infer([cell(cells, name) for _, cells in data]) for name in rendered if name in pos}
        for n, cells in data:
            row = {}
            for name in BIRTHS.columns:
                c = cell(cells, name)
                if name in BIRTHS.integer_columns:
                    row[name] = to_integer(c)
                elif name == "fecha_nacimiento":
                    ok = c is not None and not missing(c) and c["kind"] == "d"
                    row[name] = dt.datetime.strptime(c["text"], "%Y-%m-%dT%H:%M:%S") if ok else None
                else:
                    row[name] = render(c, types[name]) if name in types else None
            expected[(fid, n)] = row
    got = {(r["file_id"], r["row_num"]): {k: r[k] for k in BIRTHS.columns}
           for r in jobs.clean_births_rows(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    diffs = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not diffs, diffs[:3]
