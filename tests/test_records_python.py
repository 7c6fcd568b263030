"""Record views against plain Python over the cleaned, committed rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from natalflow import jobs
from natalflow.contract import BIRTHS
from natalflow.session import read_table
from test_clean_rows_python import infer, missing, render, to_integer


def _versions(spark, folder, sheets_py):
    committed = {r["file_id"] for r in read_table(spark, folder, "raw_zone").collect() if r["marker"]}
    rendered = BIRTHS.categorical_columns + ("municipio_residencia",)
    out = defaultdict(list)
    for fid, (names, data) in sheets_py.items():
        if fid not in committed or len(set(names)) < len(names):
            continue
        pos = {n: i for i, n in enumerate(names)}

        def cell(cells, name):
            i = pos.get(name)
            return cells[i] if i is not None and i < len(cells) else None

        types = {n: infer([cell(c, n) for _, c in data]) for n in rendered if n in pos}
        for row_num, cells in data:
            rec = next((v for v in (to_integer(cell(cells, n)) for n in BIRTHS.record_id_columns)
                        if v is not None), None)
            if rec is None:
                continue
            row = {}
            for name in BIRTHS.columns:
                c = cell(cells, name)
                if name in BIRTHS.integer_columns:
                    row[name] = to_integer(c)
                elif name == "fecha_nacimiento":
                    ok = c is not None and not missing(c) and c["kind"] == "d"
                    row[name] = dt.datetime.strptime(c["text"], "%Y-%m-%dT%H:%M:%S") if ok else None
                else:
                    row[name] = render(c, types[name]) if name in types and c is not None else None
            out[rec].append(((fid, row_num), row))
    return out


def test_record_views_match_python(spark, sf001, sheets_py):
    dates = {r["file_id"]: r["ingest_date"] for r in read_table(spark, sf001, "raw_zone").collect()}
    versions = {
        rec: sorted(((dates[f], f, n), row) for (f, n), row in vs)
        for rec, vs in _versions(spark, sf001, sheets_py).items()
    }
    snapshot = {rec: vs[-1] for rec, vs in versions.items()}
    got = {r["record_id"]: ((r["ingest_date"], r["file_id"], r["row_num"]),
                            {k: r[k] for k in ("edad_madre", "ano", "sexo", "edad_padre")})
           for r in jobs.births_current_snapshot(spark, sf001).collect()}
    assert got == {rec: (key, {k: row[k] for k in ("edad_madre", "ano", "sexo", "edad_padre")})
                   for rec, (key, row) in snapshot.items()}

    tracked = ("edad_madre", "edad_padre", "ano", "sexo")
    history = set()
    for rec, vs in versions.items():
        kept = []
        for key, row in vs:
            values = tuple(row[k] for k in tracked)
            if not kept or kept[-1][1] != values:
                kept.append((key[0], values))
        for i, (start, values) in enumerate(kept):
            end = kept[i + 1][0] if i + 1 < len(kept) else None
            history.add((rec, start, end, end is None, *values))
    got_h = {(r["record_id"], r["valid_from"], r["valid_to"], r["is_current"],
              r["edad_madre"], r["edad_padre"], r["ano"], r["sexo"])
             for r in jobs.record_history_versions(spark, sf001).collect()}
    assert got_h == history

    corrections = {}
    for rec, vs in versions.items():
        changed = sorted(c for c in BIRTHS.columns if len({row[c] for _, row in vs}) > 1)
        if len(vs) >= 2 and changed:
            corrections[rec] = (len(vs), changed)
    got_c = {r["record_id"]: (r["n_versions"], r["changed"]) for r in jobs.record_corrections(spark, sf001).collect()}
    assert got_c == corrections
