"""Per-column text reports against a plain-Python reading of the raw rows."""

from __future__ import annotations

from collections import Counter

from natalflow import jobs
from natalflow.functions.text import NULL_TOKENS, WHITESPACE


def _text_cells(sheets_py):
    for fid, (names, data) in sheets_py.items():
        for n, cells in data:
            for i, name in enumerate(names):
                c = cells[i] if i < len(cells) else None
                if c is not None and c["kind"] == "s":
                    yield fid, n, name, c["text"]


def test_null_tokens_and_blanks(spark, sf001, sheets_py):
    tokens = Counter((name, t) for _, _, name, t in _text_cells(sheets_py) if t in NULL_TOKENS)
    got = {(r["column_name"], r["token"]): r["n"] for r in jobs.null_token_counts(spark, sf001).collect()}
    assert got == dict(tokens)
    blanks = Counter(name for _, _, name, t in _text_cells(sheets_py)
                     if t not in NULL_TOKENS and t.strip(WHITESPACE) == "")
    got = {r["column_name"]: r["n_blank"] for r in jobs.blank_to_null(spark, sf001).collect()}
    assert got == dict(blanks)


def test_unusual_whitespace(spark, sf001, sheets_py):
    odd = WHITESPACE.replace(" ", "")
    n, only = Counter(), Counter()
    for _, _, name, t in _text_cells(sheets_py):
        if t in NULL_TOKENS or t == "":
            continue
        if t[0] in odd or t[-1] in odd:
            n[name] += 1
        if t.strip(WHITESPACE) == "":
            only[name] += 1
    expected = {k: (n[k], only[k]) for k in set(n) | set(only)}
    got = {r["column_name"]: (r["n"], r["n_only_space"]) for r in jobs.unusual_whitespace_values(spark, sf001).collect()}
    assert got == expected


def test_unnamed_columns(spark, sf001, sheets_py):
    expected = {}
    for fid, (names, data) in sheets_py.items():
        for i, name in enumerate(names):
            if name.startswith("unnamed"):
                held = sum(
                    1 for _, cells in data
                    if i < len(cells) and cells[i] is not None and cells[i]["text"] is not None
                    and cells[i]["kind"] != "e" and cells[i]["text"] not in NULL_TOKENS
                )
                expected[(fid, name)] = (i + 1, held)
    got = {(r["file_id"], r["column_name"]): (r["position"], r["non_null"])
           for r in jobs.drop_unnamed_columns(spark, sf001).collect()}
    assert got == expected
