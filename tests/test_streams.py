"""Streaming jobs: results equal the batch jobs, and restarts do no double work."""

from __future__ import annotations

import os

import numpy as np
from helpers import CONTRACT_HEADER, SHEET_ROWS_DDL, birth, frames, n, raw_entry, sheet
from natalflow import jobs
from natalflow.session import read_table
from natalflow.streaming import streams


def test_stream_refine_equals_backfill(spark, sf0001):
    streamed = sorted(jobs.stream_refine_committed_batches(spark, sf0001).collect())
    batch = sorted(
        tuple(r) for r in jobs.refine_all_batches(spark, sf0001)
        .select("ingest_date", "file_id", "row_num", "ano", "edad_madre", "sexo").collect()
    )
    assert [tuple(r) for r in streamed] == batch


def test_landing_stream_restart_lands_nothing_twice(spark, sf0001, scratch):
    raw_zone = read_table(spark, sf0001, "raw_zone")
    first = streams.stream_land_arriving_files(spark, sf0001, raw_zone, scratch).collect()
    again = streams.stream_land_arriving_files(spark, sf0001, raw_zone, scratch).collect()
    assert sorted(first) == sorted(again)
    landed_files = [f for _, _, files in os.walk(os.path.join(scratch, "raw")) for f in files
                    if f.endswith(".parquet") and "_staging" not in f]
    assert len(landed_files) >= 1
    rows = spark.read.parquet(os.path.join(scratch, "raw")).count()
    assert rows == len(first)


def test_weekly_windows_count_each_row_once(spark, sf0001):
    got = {r["window_start"]: r["rows"] for r in jobs.stream_weekly_births_windows(spark, sf0001).collect()}
    shapes = jobs.row_shape_report(spark, sf0001)
    layouts = jobs.sheet_header_layouts(spark, sf0001)
    expected = {}
    for r in shapes.join(layouts, "file_id").collect():
        d = r["ingest_date"]
        monday = d.fromordinal(d.toordinal() - d.weekday())
        expected[monday] = expected.get(monday, 0) + r["data_rows"]
    assert got == {k: v for k, v in expected.items() if v > 0}


def test_alerts_stream_equals_batch_judgement(spark, sf0001):
    streamed = sorted((r["file_id"], tuple(r["rules"])) for r in
                      jobs.stream_file_validation_alerts(spark, sf0001).collect())
    rows = read_table(spark, sf0001, "sheet_rows").dropDuplicates(["file_id", "sheet_name", "row_num"])
    batch = sorted((r["file_id"], tuple(r["rules"])) for r in streams.file_alerts(rows).collect())
    assert streamed == batch


def test_municipality_counts_stream_equals_batch(spark, sf0001):
    streamed = {r["muni_code"]: r["births"] for r in jobs.stream_municipality_running_counts(spark, sf0001).collect()}
    from natalflow.operators import gold
    from natalflow.operators.cleaning import clean_births_rows
    from natalflow.operators.sheets import BirthsSheets

    clean = clean_births_rows(BirthsSheets(read_table(spark, sf0001, "sheet_rows")))
    per = clean.groupBy("municipio_residencia").count()
    coded = gold.with_codes(per, read_table(spark, sf0001, "municipalities"))
    batch = {}
    for r in coded.collect():
        batch[r["muni_code"]] = batch.get(r["muni_code"], 0) + r["count"]
    assert streamed == batch


def test_weekly_windows_grow_over_micro_batches(spark, scratch):
    """Rows that come late, again, or after a restart; all of them are made up for the test."""
    rows = sheet(1, "2024-05-01", ["ano"], [[n("1")], [None], [n("2")], [], []]) + sheet(2, "2024-05-05", ["ano"], [[n("1")], []]) + sheet(3, "2024-05-06", ["ano"], [[]])
    parts = [rows[4:7], rows[:3] + rows[:1], rows[3:6] + rows[7:]]
    for part in parts:
        spark.createDataFrame(part, SHEET_ROWS_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        if part is not parts[0]:
            stream = spark.readStream.schema(SHEET_ROWS_DDL).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/rows")
            got = streams.weekly_births_windows(stream, f"{scratch}/work").collect()
    assert [(str(r.window_start), r.rows, r.files) for r in got] == [("2024-04-29", 4, 2)]


def test_runs_of_row_numbers():
    assert streams.merged_runs(np.array([5, 1, 2, 5, 9]), [], []) == ([1, 5, 9], [2, 5, 9])
    assert streams.merged_runs(np.array([3, 4, 20]), [1, 5, 10], [2, 8, 12]) == ([1, 10, 20], [8, 12, 20])


def test_tables_of_many_files_are_streamed(spark, scratch):
    """A table may be a folder of files.  The births are made up for the test."""
    def refined(name, mother):
        rows, raw = frames(spark, sheet(1, "2024-05-01", CONTRACT_HEADER, [birth(1), birth(2, mother=mother)]), [raw_entry(1, "2024-05-01")])
        rows.repartition(2).write.parquet(f"{scratch}/{name}/sheet_rows.parquet")
        raw.write.parquet(f"{scratch}/{name}/raw_zone.parquet")
        return jobs.stream_refine_committed_batches(spark, f"{scratch}/{name}").collect()

    assert sorted((r.file_id, r.row_num, r.edad_madre) for r in refined("good", 31)) == [(1, 2, 25), (1, 3, 31)]
    assert [r.rows for r in jobs.stream_weekly_births_windows(spark, f"{scratch}/good").collect()] == [2]
    assert refined("rejected", 99) == []  # nothing was ever published
