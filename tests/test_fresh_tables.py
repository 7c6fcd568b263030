"""Jobs see tables as they are now, not as an earlier job of the session saw them."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from natalflow import jobs


def test_rows_that_another_process_adds_are_seen(spark, sf0001, scratch):
    rows = pq.read_table(os.path.join(sf0001, "sheet_rows.parquet"))
    ids = sorted(set(rows["file_id"].to_pylist()))
    some = pa.array([i in ids[: len(ids) // 2] for i in rows["file_id"].to_pylist()])
    for path in glob.glob(os.path.join(sf0001, "*.parquet")):
        if "sheet_rows" not in path:
            shutil.copy(path, scratch)
    pq.write_table(rows.filter(some), os.path.join(scratch, "sheet_rows.parquet"))
    before = jobs.clean_births_rows(spark, scratch).count()
    pq.write_table(rows, os.path.join(scratch, "sheet_rows.parquet"))
    after = jobs.clean_births_rows(spark, scratch).count()
    assert before < after == jobs.clean_births_rows(spark, sf0001).count()
