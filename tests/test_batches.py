"""Batch judgement: contract rules, their order, and per-date independence."""

from __future__ import annotations

from helpers import CONTRACT_HEADER, birth, frames, n, raw_entry, s, sheet
from natalflow.operators.batches import Batches
from natalflow.operators.sheets import BirthsSheets


def _outcome(spark, data, header=CONTRACT_HEADER, extra_sheets=(), raw_extra=()):
    rows = sheet(1, "2024-01-02", header, data)
    for x in extra_sheets:
        rows += x
    sr, raw = frames(spark, rows, [raw_entry(1, "2024-01-02"), *raw_extra])
    out = Batches(BirthsSheets(sr), raw).outcomes().collect()
    return {r["ingest_date"].isoformat(): (r["passed"], r["reason"], r["n_rows"]) for r in out}


def test_bounds_are_inclusive_and_nulls_pass(spark):
    data = [birth(1, mother=10), birth(2, mother=60), birth(3, mother=None), birth(4, mother="abc"),
            birth(5, year=2000), birth(6, year=2035), birth(7, year=None), birth(8, father=999)]
    assert _outcome(spark, data)["2024-01-02"] == (True, None, 8)


def test_out_of_range_values_reject(spark):
    assert _outcome(spark, [birth(1, mother=9)])["2024-01-02"][1] == "edad_madre_range"
    assert _outcome(spark, [birth(1, mother=61)])["2024-01-02"][1] == "edad_madre_range"
    assert _outcome(spark, [birth(1, year=1999)])["2024-01-02"][1] == "ano_range"
    assert _outcome(spark, [birth(1, year=2036)])["2024-01-02"][1] == "ano_range"
    both = _outcome(spark, [birth(1, year=2036, mother=61)])["2024-01-02"]
    assert both == (False, "edad_madre_range", 0)


def test_missing_columns_and_header_only(spark):
    header = [h for h in CONTRACT_HEADER if h not in ("SEXO", "Edad Padre")]
    assert _outcome(spark, [], header=header)["2024-01-02"][1] == "missing_columns"
    assert _outcome(spark, [])["2024-01-02"] == (True, None, 0)


def test_fraction_in_numeric_column_rejects_but_text_truncates(spark):
    assert _outcome(spark, [birth(1, mother=n("34.5"))])["2024-01-02"][1] == "fraction_in_integer"
    ok = _outcome(spark, [birth(1, mother=s("34.5")), birth(2, mother=s("x"))])["2024-01-02"]
    assert ok == (True, None, 2)


def test_missing_sheet_and_collision(spark):
    raw_extra = [raw_entry(2, "2024-01-02")]  # committed workbook without a births sheet
    resumen = sheet(2, "2024-01-02", ["Indicador"], [[s("x")]], sheet_name="Resumen")
    got = _outcome(spark, [birth(1)], extra_sheets=[resumen], raw_extra=raw_extra)
    assert got["2024-01-02"][1] == "missing_sheet"
    header = CONTRACT_HEADER + ["ANO"]
    assert _outcome(spark, [birth(1) + [n("1")]], header=header)["2024-01-02"][1] == "name_collision"


def test_dates_are_judged_independently(spark):
    good = sheet(1, "2024-01-02", CONTRACT_HEADER, [birth(1)])
    bad = sheet(2, "2024-02-02", CONTRACT_HEADER, [birth(2, mother=99)])
    uncommitted = sheet(3, "2024-03-02", CONTRACT_HEADER, [birth(3)])
    sr, raw = frames(spark, good + bad + uncommitted, [
        raw_entry(1, "2024-01-02"), raw_entry(2, "2024-02-02"), raw_entry(3, "2024-03-02", marker=False),
        raw_entry(4, "2024-01-02", name="notas.txt"),
    ])
    batches = Batches(BirthsSheets(sr), raw)
    out = {r["ingest_date"].isoformat(): r["passed"] for r in batches.outcomes().collect()}
    assert out == {"2024-01-02": True, "2024-02-02": False}
    silver = batches.silver().collect()
    assert [(r["file_id"], r["row_num"]) for r in silver] == [(1, 2)]
