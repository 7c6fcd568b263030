"""Publishing and landing on a real file system: staging, markers, re-runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import CONTRACT_HEADER, birth, frames, raw_entry, sheet
from natalflow.plans import landing, refine
from natalflow.plans.storage import MARKER


def _tables(spark, mother=25, extra_dates=()):
    rows = sheet(1, "2024-01-02", CONTRACT_HEADER, [birth(1, mother=mother), birth(2)])
    raw = [raw_entry(1, "2024-01-02")]
    for i, day in enumerate(extra_dates, start=10):
        rows += sheet(i, day, CONTRACT_HEADER, [birth(i)])
        raw.append(raw_entry(i, day))
    return frames(spark, rows, raw)


def test_publish_replaces_only_its_date(spark, scratch):
    base = os.path.join(scratch, "silver")
    sr, raw = _tables(spark, extra_dates=["2024-02-02"])
    refine.refine_all_batches(spark, sr, raw, base)
    assert os.path.exists(os.path.join(base, "ingest_date=2024-02-02", MARKER))
    sr2, raw2 = _tables(spark)
    report = refine.refine_batch(spark, sr2, raw2, base, "2024-01-02")
    assert report.published == {dt.date(2024, 1, 2): 2}
    counts = {r["ingest_date"].isoformat(): r["n_rows"] for r in refine.published_partitions(spark, base).collect()}
    assert counts == {"2024-01-02": 2, "2024-02-02": 1}  # replaced, not doubled; other date kept


def test_rejected_batch_keeps_previous_output(spark, scratch):
    base = os.path.join(scratch, "silver")
    sr, raw = _tables(spark)
    refine.refine_batch(spark, sr, raw, base, "2024-01-02")
    bad_sr, bad_raw = _tables(spark, mother=99)
    with pytest.raises(refine.BatchRejected) as err:
        refine.refine_batch(spark, bad_sr, bad_raw, base, "2024-01-02")
    assert err.value.rule == "edad_madre_range"
    assert os.path.exists(os.path.join(base, "ingest_date=2024-01-02", MARKER))
    assert refine.read_silver(spark, base, "2024-01-02").count() == 2


def test_not_found_and_header_only(spark, scratch):
    base = os.path.join(scratch, "silver")
    sr, raw = _tables(spark)
    with pytest.raises(FileNotFoundError):
        refine.refine_batch(spark, sr, raw, base, "2030-01-01")
    header_only, raw_h = frames(spark, sheet(5, "2024-05-05", CONTRACT_HEADER, []), [raw_entry(5, "2024-05-05")])
    refine.refine_batch(spark, header_only, raw_h, base, "2024-05-05")
    part = os.path.join(base, "ingest_date=2024-05-05")
    assert os.path.exists(os.path.join(part, MARKER))
    assert refine.read_silver(spark, base, "2024-05-05").count() == 0


REQUESTS_DDL = (
    "request_id bigint, job string, ingest_date_text string, source_prefix string, "
    "requested_at timestamp, requested_by string"
)
SOURCES_DDL = "file_id bigint, path string, file_name string, modification_time timestamp, length bigint, content binary"


def test_landing_is_idempotent_and_skips_committed_names(spark, scratch):
    base = os.path.join(scratch, "raw")
    at = dt.datetime(2024, 3, 1, 10)
    # Made-up landing requests and drop-folder files.
    requests = spark.createDataFrame([
        (1, "land", " 2024-03-01\n", "/drop/a/", at, "test"),
        (1, "land", " 2024-03-01\n", "/drop/a/", at, "test"),
        (2, "land", "2024-03-01", "/drop/", at + dt.timedelta(hours=1), "test"),
        (3, "land", "01-03-2024", "/drop/a/", at, "test"),
        (4, "land", "2024-03-01", "/empty/", at, "test"),
    ], REQUESTS_DDL)
    sources = spark.createDataFrame([
        (10, "/drop/a/x.xlsx", "x.xlsx", at, 3, b"abc"),
        (11, "/drop/a/reenvio/x.xlsx", "x.xlsx", at + dt.timedelta(minutes=5), 4, b"abcd"),
        (12, "/drop/a/old.xlsx", "old.xlsx", at, 1, b"z"),
        (13, "/drop/b/y.xlsx", "y.xlsx", at, 2, b"yy"),
    ], SOURCES_DDL)
    raw_zone = spark.createDataFrame([raw_entry(99, "2024-03-01", name="old.xlsx")],
                                     "file_id bigint, ingest_date date, file_name string, "
                                     "modification_time timestamp, length bigint, marker boolean")
    plan = landing.land_requested_files(spark, requests, sources, raw_zone, base)
    landed = sorted((r["request_id"], r["file_name"], r["length"]) for r in landing.read_raw(spark, base).collect())
    assert landed == [(1, "x.xlsx", 4), (2, "y.xlsx", 2)]
    failed = sorted((r["request_id"], r["reason"]) for r in plan.failed.collect())
    assert failed == [(3, "invalid_date"), (4, "source_missing")]
    assert os.path.exists(os.path.join(base, "ingest_date=2024-03-01", MARKER))
    again = landing.land_requested_files(spark, requests, sources, raw_zone, base)
    assert again.landed.count() == 0
    assert landing.read_raw(spark, base).count() == 2


def test_interrupted_partition_is_landed_afresh(spark, scratch):
    base = os.path.join(scratch, "raw")
    at = dt.datetime(2024, 3, 1, 10)
    # Made-up request and file; a half-written partition without its marker.
    requests = spark.createDataFrame([(1, "land", "2024-03-01", "/drop/a/", at, "test")], REQUESTS_DDL)
    sources = spark.createDataFrame([(10, "/drop/a/x.xlsx", "x.xlsx", at, 3, b"abc")], SOURCES_DDL)
    raw_zone = spark.createDataFrame([], "file_id bigint, ingest_date date, file_name string, "
                                         "modification_time timestamp, length bigint, marker boolean")
    partial = os.path.join(base, "ingest_date=2024-03-01")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000-partial.parquet"), "wb") as fh:
        fh.write(b"not parquet: cut off by a crash")
    landing.land_requested_files(spark, requests, sources, raw_zone, base)
    assert os.path.exists(os.path.join(partial, MARKER))
    assert "part-00000-partial.parquet" not in os.listdir(partial)
    assert [(r["file_name"], r["length"]) for r in landing.read_raw(spark, base).collect()] == [("x.xlsx", 3)]


def test_a_stopped_landing_is_completed_once(spark, scratch):
    """A run that stopped after its first date lands the rest when it is replayed, and only that."""
    import datetime as dt

    from natalflow.plans.landing import LandingPlan, read_raw, write_landed
    from natalflow.plans.storage import Storage

    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    when = dt.datetime(2024, 1, 1)
    rows = [(i, day, i, f"f{i}.xlsx", when) for i, day in enumerate(days)]
    schema = "request_id long, ingest_date date, file_id long, file_name string, modification_time timestamp"
    plan = LandingPlan(spark.createDataFrame(rows, schema), spark.createDataFrame([], "request_id long, reason string"))
    sources = spark.createDataFrame([(0, bytearray(b"a")), (1, bytearray(b"b"))], "file_id long, content binary")
    first = LandingPlan(plan.landed.where("file_id = 0"), plan.failed)
    assert write_landed(spark, first, sources, scratch, tag="batch-0") == days[:1]
    assert write_landed(spark, plan, sources, scratch, tag="batch-0") == days[1:]
    assert write_landed(spark, plan, sources, scratch, tag="batch-0") == []
    storage = Storage(spark, scratch)
    storage.fs.delete(storage._Path(f"{scratch}/ingest_date=2024-01-03/_landed-batch-0"), False)
    assert write_landed(spark, plan, sources, scratch, tag="batch-0") == days[1:]
    assert sorted(r.file_name for r in read_raw(spark, scratch).collect()) == ["f0.xlsx", "f1.xlsx"]
