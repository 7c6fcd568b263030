"""Steps whose work must not outgrow their input.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from helpers import CONTRACT_HEADER, SHEET_ROWS_DDL, birth, frames, raw_entry, sheet
from natalflow import jobs
from natalflow.operators.sheets import BirthsSheets, copied_keys
from natalflow.plans import recovery
from natalflow.session import work_root


def test_only_copied_rows_are_shuffled(spark):
    rows = sheet(1, "2024-05-01", CONTRACT_HEADER, [birth(i) for i in range(5)])
    for copies in (0, 2):
        sheets = BirthsSheets(spark.createDataFrame(rows + rows[2:4] * copies, SHEET_ROWS_DDL))
        assert sorted(r.row_num for r in sheets.rows.collect()) == [1, 2, 3, 4, 5, 6]
        plan = sheets.rows._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan


def test_copies_are_found_in_blocks_of_rows(spark):
    numbers = [*range(1, 300), -1, None]
    rows = [(f, dt.date(2024, 5, 1), n) for f in (1, 2) for n in numbers] + [(1, dt.date(2024, 5, 1), n) for n in (64, 64, 299, -1, None)]
    found = copied_keys(spark.createDataFrame(rows, "file_id bigint, ingest_date date, row_num bigint"))
    assert sorted((r.file_id, r.row_num or 0) for r in found.collect()) == [(1, -1), (1, 0), (1, 64), (1, 299)]


def test_sheets_are_profiled_once_for_all_steps(spark, scratch):
    made = lambda: {name for name in os.listdir(work_root(spark)) if name.startswith("file-profiles-")}
    good, bad = (sheet(i, f"2024-05-0{i}", CONTRACT_HEADER, [birth(107), birth(2, mother=age)]) for i, age in ((1, 25), (2, 99)))
    sheet_rows, raw_zone = frames(spark, good + bad, [raw_entry(1, "2024-05-01"), raw_entry(2, "2024-05-02")])
    labels = spark.createDataFrame([], "raw_header string, canonical string")
    before = made()
    recovery.recover_rejected(spark, sheet_rows, raw_zone, labels, f"{scratch}/silver", f"{scratch}/quarantine")
    assert len(made() - before) == 1
    for name, table in (("sheet_rows", sheet_rows), ("raw_zone", raw_zone)):
        table.write.parquet(f"{scratch}/{name}.parquet")
    before = made()
    found = jobs.erase_births_on_request(spark, scratch, "record_id = 107").collect()
    assert [(r.n_before, r.n_erased, r.n_after) for r in found] == [(2, 1, 1)] and len(made() - before) == 1
