"""Reports on births sheets, checked by hand on a few rows that are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import CONTRACT_HEADER, birth, frames, n, raw_entry, s, sheet
from natalflow.operators import reports
from natalflow.operators.batches import Batches
from natalflow.operators.sheets import BirthsSheets
from natalflow.plans import refine, warehouse

GOOD, BAD = "2024-05-01", "2024-05-02"


@pytest.fixture(scope="module")
def batches(spark):
    """A passing date with two files and a rejected one; one row of the first file is stored twice."""
    first = [[*birth(1, town=" San Aurora "), s("a ")], [*birth(1, town=" San Aurora "), s(" ")], [*birth(2, father=s("34.5 "), date="2023-06-05T00:00:00"), n("7")]]
    second = [[n("3"), *birth(3, sex=None)[1:]], birth(s("x"), father=n("30"))]
    third = [[*birth(4, mother=9, year=1999, father=n("30.5"))]]
    rows = sheet(1, GOOD, [*CONTRACT_HEADER, "Nota"], first) + sheet(2, GOOD, CONTRACT_HEADER, second) + sheet(3, BAD, CONTRACT_HEADER[1:], [third[0][1:]])
    sheet_rows, raw_zone = frames(spark, rows + rows[1:2], [raw_entry(1, GOOD), raw_entry(2, GOOD), raw_entry(3, BAD)])
    return Batches(BirthsSheets(sheet_rows), raw_zone)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_single_values(batches):
    sheets = batches.sheets
    assert rows_of(reports.fraction_values_in_integer_columns(sheets)) == [(1, 4, "edad_padre", "s", "34.5 "), (3, 2, "edad_padre", "n", "30.5")]
    assert rows_of(reports.out_of_range_rows(sheets)) == [(3, dt.date(2024, 5, 2), 2, "ano", 1999), (3, dt.date(2024, 5, 2), 2, "edad_madre", 9)]
    assert rows_of(reports.late_reported_births(sheets)) == [(1, 4, dt.date(2024, 5, 1), dt.date(2023, 6, 5), 331)]
    trimmed = {(r.file_id, r.row_num, r.column_name): r.value for r in reports.trim_text_cells(sheets).collect()}
    assert trimmed[1, 2, "municipio_residencia"] == "San Aurora" and trimmed[1, 3, "nota"] == "" and trimmed[2, 3, "consecutivo"] == "x"
    assert (2, 2, "sexo") not in trimmed and len(trimmed) == 6 * 5 - 1 + 4


def test_profiles(batches, spark):
    sheets = batches.sheets
    nulls = {(str(r.ingest_date), r.column_name): (r.n_rows, r.n_null) for r in reports.null_profile_by_batch(sheets).collect()}
    assert len(nulls) == 20 and nulls[GOOD, "sexo"] == (5, 1) and nulls[BAD, "edad_padre"] == (1, 1) and nulls[GOOD, "ano"] == (5, 0)
    twice = reports.duplicate_birth_records(sheets).collect()
    assert [(r.municipio_residencia, r.n_rows, r.n_files) for r in twice] == [("San Aurora", 2, 1)]
    labels = spark.createDataFrame([("AÑO", "ano"), ("Otro", None)], "raw_header string, canonical string")
    coverage = {r.raw_header: (r.n_files, r.labeled) for r in reports.header_label_coverage(sheets, labels).collect()}
    assert coverage["AÑO"] == (3, True) and coverage["Nota"] == (1, False) and "Otro" not in coverage


def test_batches_side_by_side(batches):
    conflicts = {r.column_name: r.types for r in reports.column_type_conflicts(batches).collect()}
    assert conflicts == dict.fromkeys(("consecutivo", "edad_padre"), ["bigint", "string"])
    drift = {str(r.ingest_date): (r.n_columns, r.added, r.removed) for r in reports.schema_drift_by_batch(batches).collect()}
    assert drift == {GOOD: (12, [], []), BAD: (10, [], ["consecutivo", "nota"])}
    (summary,) = reports.batch_summary(batches).collect()
    assert (str(summary.ingest_date), summary.n_rows, summary.n_cols) == (GOOD, 5, 12) and summary.columns.endswith("profesion_certificador,nota")
    matches = {r.file_id: (r.decoded, r.published, r.matches) for r in reports.file_reconciliation(batches, batches_raw(batches)).collect()}
    assert matches == {1: (3, 3, True), 2: (2, 2, True), 3: (1, 0, False)}


def batches_raw(batches):
    return batches.workbooks.selectExpr("file_id", "ingest_date", "true as marker")


def test_refining_reports_columns_and_a_reload_empties_a_date(spark, scratch):
    sheet_rows, raw_zone = frames(spark, sheet(1, GOOD, [*CONTRACT_HEADER, "Nota"], [birth(1)]), [raw_entry(1, GOOD)])
    report = refine.refine_batch(spark, sheet_rows, raw_zone, scratch, GOOD)
    day = dt.date.fromisoformat(GOOD)
    assert report.published == {day: 1} and report.columns[day][0] == "consecutivo" and report.columns[day][-1] == "nota"
    silver = refine.read_silver(spark, scratch, with_extras=True)
    table = "births_reload_" + scratch[-6:].replace("_", "0").replace("-", "0")
    assert warehouse.load_catalog_table(spark, silver, table, f"{scratch}/warehouse", [day]).count() == 1
    assert warehouse.load_catalog_table(spark, silver.limit(0), table, f"{scratch}/warehouse", [day]).count() == 0
