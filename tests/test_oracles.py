"""Queries compared with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from natalflow import jobs
from natalflow.operators import raw, reports

TABLES = ("sheet_rows", "raw_zone", "source_files", "run_requests", "municipalities", "header_labels")

CASES = {
    "resolve_ingest_dates": raw.RESOLVE_INGEST_DATES_SQL,
    "source_file_manifest": raw.SOURCE_FILE_MANIFEST_SQL,
    "pending_source_files": raw.PENDING_SOURCE_FILES_SQL,
    "skipped_changed_sources": raw.SKIPPED_CHANGED_SOURCES_SQL,
    "read_raw_partition": raw.READ_RAW_PARTITION_SQL,
    "raw_zone_inventory": raw.RAW_ZONE_INVENTORY_SQL,
    "uncommitted_raw_files": raw.UNCOMMITTED_RAW_FILES_SQL,
    "late_modified_raw_files": raw.LATE_MODIFIED_RAW_FILES_SQL,
    "repeated_run_requests": raw.REPEATED_RUN_REQUESTS_SQL,
    "sheet_header_layouts": reports.SHEET_HEADER_LAYOUTS_SQL,
    "normalize_header_names": reports.NORMALIZE_HEADER_NAMES_SQL,
    "row_shape_report": reports.ROW_SHAPE_REPORT_SQL,
    "births_rows_per_batch": reports.BIRTHS_ROWS_PER_BATCH_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = _rows(con.sql(CASES[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == expected
