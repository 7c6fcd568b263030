"""Batch outcomes and silver rows against the batch rules written in plain Python."""

from __future__ import annotations

from collections import defaultdict

from natalflow import jobs
from natalflow.contract import BIRTHS
from natalflow.operators.batches import Batches
from natalflow.operators.sheets import BirthsSheets
from natalflow.session import read_table
from test_clean_rows_python import infer, missing, numeric, render, to_integer, whole


def test_refine_matches_python_rules(spark, sf001, sheets_py):
    raw = read_table(spark, sf001, "raw_zone").collect()
    workbooks = defaultdict(list)
    for r in raw:
        name = r["file_name"]
        if r["marker"] and name.lower().endswith(".xlsx") and not name.startswith("~$"):
            workbooks[r["ingest_date"]].append(r["file_id"])
    typed = BIRTHS.integer_columns + BIRTHS.categorical_columns + ("municipio_residencia",)
    outcomes, silver, violations, categorical, inferred = {}, {}, {}, {}, {}
    for day, files in workbooks.items():
        present = [f for f in files if f in sheets_py]
        usable = [f for f in present if len(set(sheets_py[f][0])) == len(sheets_py[f][0])]

        def cell(fid, cells, name):
            names = sheets_py[fid][0]
            i = names.index(name) if name in names else None
            return cells[i] if i is not None and i < len(cells) else None

        columns = {name: [cell(f, cells, name) for f in usable for _, cells in sheets_py[f][1]
                          if name in sheets_py[f][0]] for name in typed}
        types = {name: infer(cells) for name, cells in columns.items()}
        fraction = any(
            all(numeric(c) for c in columns[name] if not missing(c))
            and any(not missing(c) and numeric(c) and not whole(c["text"]) for c in columns[name])
            for name in BIRTHS.integer_columns
        )

        def count_outside(name, lo, hi):
            return sum(v is not None and not lo <= v <= hi for v in map(to_integer, columns[name]))

        def violates(name, lo, hi):
            return count_outside(name, lo, hi) > 0

        for name, lo, hi in BIRTHS.ranges:
            violations[(day, name)] = count_outside(name, lo, hi)
        every = {name for f in usable for name in sheets_py[f][0]}
        for name in every:
            col = [cell(f, cells, name) for f in usable if name in sheets_py[f][0] for _, cells in sheets_py[f][1]]
            inferred[(day, name)] = (infer(col), sum(not missing(c) for c in col))
        for f in usable:
            for n, cells in sheets_py[f][1]:
                categorical[(f, n)] = {
                    name: render(cell(f, cells, name), types[name])
                    if name in sheets_py[f][0] and cell(f, cells, name) is not None else None
                    for name in BIRTHS.categorical_columns
                }

        if len(present) < len(files):
            reason = "missing_sheet"
        elif len(usable) < len(present):
            reason = "name_collision"
        elif any(any(req not in sheets_py[f][0] for req in BIRTHS.required) for f in usable):
            reason = "missing_columns"
        elif fraction:
            reason = "fraction_in_integer"
        elif violates("edad_madre", 10, 60):
            reason = "edad_madre_range"
        elif violates("ano", 2000, 2035):
            reason = "ano_range"
        else:
            reason = None
        n_rows = sum(len(sheets_py[f][1]) for f in usable) if reason is None else 0
        outcomes[day] = (reason is None, reason, len(files), n_rows)
        if reason is None:
            for f in usable:
                for n, cells in sheets_py[f][1]:
                    row = {}
                    for name in BIRTHS.columns:
                        c = cell(f, cells, name) if name in sheets_py[f][0] else None
                        if name in BIRTHS.integer_columns:
                            row[name] = to_integer(c)
                        elif name in types and name != "fecha_nacimiento":
                            row[name] = render(c, types[name]) if c is not None else None
                    silver[(f, n)] = row
    got_out = {r["ingest_date"]: (r["passed"], r["reason"], r["n_files"], r["n_rows"])
               for r in jobs.batch_outcomes(spark, sf001).collect()}
    assert got_out == outcomes
    got_v = {(r["ingest_date"], r["column_name"]): r["violations"]
             for r in jobs.check_value_ranges(spark, sf001).collect()}
    assert got_v == violations
    got_t = {(r["ingest_date"], r["column_name"]): (r["inferred_type"], r["n_values"])
             for r in jobs.infer_column_types(spark, sf001).collect()}
    assert got_t == inferred
    got_c = {(r["file_id"], r["row_num"]): {k: r[k] for k in BIRTHS.categorical_columns}
             for r in jobs.cast_categorical_columns(spark, sf001).collect()}
    assert got_c == categorical
    names = [c for c in BIRTHS.columns if c != "fecha_nacimiento"]
    got = {(r["file_id"], r["row_num"]): {k: r[k] for k in names}
           for r in Batches(BirthsSheets(read_table(spark, sf001, "sheet_rows")),
                            read_table(spark, sf001, "raw_zone")).silver().collect()}
    assert got.keys() == silver.keys()
    diffs = [(k, got[k], silver[k]) for k in silver if got[k] != silver[k]]
    assert not diffs, diffs[:3]
