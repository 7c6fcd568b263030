"""Requests end on their own, each with its reason; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from helpers import CONTRACT_HEADER, birth, frames, raw_entry, sheet
from natalflow.plans import landing, refine
from natalflow.plans.requests import run_all_requests


def test_every_request_is_reported(spark, scratch):
    good, bad, none = "2024-05-01", "2024-05-02", "2024-05-03"
    rows = sheet(1, good, CONTRACT_HEADER, [birth(1)]) + sheet(2, bad, CONTRACT_HEADER, [birth(2, mother=99)])
    sheet_rows, raw_zone = frames(spark, rows, [raw_entry(1, good), raw_entry(2, bad), raw_entry(3, none, marker=False)])
    at = dt.datetime(2024, 5, 3, 12)
    asked = [
        (1, "land", good, "/in/a/"), (2, "land", "2024/05/01", "/in/a/"), (3, "land", good, "/in/none/"), (4, "land", good, None), (5, "land", good, "/in/"),
        (6, "refine", f" {good}\n", None), (7, "refine", bad, None), (8, "refine", None, None), (9, "refine", good, None), (10, "refine", "x", None), (11, "other", good, None),
    ]
    requests = spark.createDataFrame([(*a, at) for a in asked + asked[:1]], "request_id long, job string, ingest_date_text string, source_prefix string, requested_at timestamp")
    files = spark.createDataFrame([(1, "/in/a/x.xlsx", at, b"x"), (2, "/in/a/f1.xlsx", at, b"y")], "file_id long, path string, modification_time timestamp, content binary")
    report = run_all_requests(spark, requests, files, raw_zone, sheet_rows, scratch).collect()
    assert {r.request_id: (r.outcome, r.reason, r.n_files) for r in report} == {
        1: ("landed", None, 1), 2: ("failed", "invalid_date", 0), 3: ("failed", "source_missing", 0), 4: ("failed", "source_missing", 0), 5: ("skipped", None, 0),
        6: ("published", None, 1), 7: ("failed", "edad_madre_range", 0), 8: ("failed", "raw_missing", 0), 9: ("published", None, 1), 10: ("failed", "invalid_date", 0),
    }
    assert len(report) == 10
    assert [r.file_name for r in landing.read_raw(spark, f"{scratch}/raw").collect()] == ["x.xlsx"]
    assert [r.file_id for r in refine.read_silver(spark, f"{scratch}/silver").collect()] == [1]
