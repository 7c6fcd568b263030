"""Builders of small sheet_rows and raw_zone tables for tests.

All rows are made up for the tests: invented births with the header
spellings and dirty values the cleaning must handle.
"""

from __future__ import annotations

import datetime as dt

SHEET_ROWS_DDL = (
    "file_id bigint, ingest_date date, sheet_name string, row_num bigint, "
    "cells array<struct<kind: string, text: string>>"
)
RAW_ZONE_DDL = (
    "file_id bigint, ingest_date date, file_name string, modification_time timestamp, "
    "length bigint, marker boolean"
)

CONTRACT_HEADER = [
    "Consecutivo", "AÑO", "Periodo de reporte", "SEXO", "Fecha Nacimiento", "Edad Madre",
    "Municipio Residencia", "Edad Padre", "Nivel Educativo Madre", "Nivel Educativo Padre",
    "Profesión Certificador",
]


def s(text):
    return {"kind": "s", "text": text}


def n(text):
    return {"kind": "n", "text": text}


def d(text):
    return {"kind": "d", "text": text}


def b(text):
    return {"kind": "b", "text": text}


def e(text):
    return {"kind": "e", "text": text}


def birth(record, year=2024, period=3, sex="FEMENINO", date="2024-03-05T00:00:00", mother=25,
          town="SAN AURORA", father=30, edu_m="PRIMARIA", edu_f="PRIMARIA", prof="MEDICO"):
    """A data row in CONTRACT_HEADER order; plain Python values become cells."""
    def cell(v):
        if v is None or isinstance(v, dict):
            return v
        if isinstance(v, bool):
            return b("true" if v else "false")
        if isinstance(v, (int, float)):
            return n(str(v))
        return s(v)
    return [cell(record), cell(year), cell(period), cell(sex), d(date) if isinstance(date, str) else cell(date),
            cell(mother), cell(town), cell(father), cell(edu_m), cell(edu_f), cell(prof)]


def sheet(file_id, ingest_date, header, rows, sheet_name="Nacimientos"):
    """sheet_rows tuples for one sheet: header in row 1, then the data rows."""
    day = dt.date.fromisoformat(ingest_date)
    out = [(file_id, day, sheet_name, 1, [s(h) if isinstance(h, str) else h for h in header])]
    for i, r in enumerate(rows, start=2):
        out.append((file_id, day, sheet_name, i, r))
    return out


def raw_entry(file_id, ingest_date, name=None, marker=True):
    day = dt.date.fromisoformat(ingest_date)
    return (file_id, day, name or f"f{file_id}.xlsx", dt.datetime(2024, 1, 1), 100, marker)


def frames(spark, sheet_rows, raw_rows):
    return (
        spark.createDataFrame(sheet_rows, SHEET_ROWS_DDL),
        spark.createDataFrame(raw_rows, RAW_ZONE_DDL),
    )
