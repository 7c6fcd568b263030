"""Batches merged into the table of records, in any order and again; all reports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from natalflow.plans import record_table

VERSIONS = "record_id long, ingest_date date, file_id long, row_num long, edad_madre long, edad_padre long, ano long, sexo string"
DAYS = [dt.date(2024, 5, d) for d in range(1, 6)]


def history(reports):
    """Versions by record, equal ones in a row merged into the first."""
    out = []
    for record in {r[0] for r in reports}:
        starts = []
        for r in sorted((r for r in reports if r[0] == record), key=lambda r: r[1:4]):
            if not starts or starts[-1][4:] != r[4:]:
                starts.append(r)
        for r, after in zip(starts, [*starts[1:], None]):
            out.append((record, r[1], after and after[1], after is None, *r[4:]))
    return sorted(out, key=str)


def test_merges_in_any_order_give_one_history(spark, scratch):
    rng = random.Random(2)
    reports = [(rng.randint(1, 12), day, i, n, rng.choice([20, 21, None]), None, 2024, "F") for i, day in enumerate(DAYS) for n in range(8)]
    table = spark.createDataFrame(reports, VERSIONS)
    order = [DAYS[3], DAYS[0], DAYS[3], DAYS[4], DAYS[1], DAYS[2]]
    for day in order:
        record_table.merge_batches(spark, table.where(table.ingest_date == day), [day], scratch, slices=4)
    assert sorted(map(tuple, record_table.record_history(spark, scratch).collect()), key=str) == history(reports)
    last = {r[0]: r for r in sorted(reports, key=lambda r: r[1:4])}
    assert {r.record_id: (r.file_id, r.row_num) for r in record_table.current_snapshot(spark, scratch).collect()} == {k: r[2:4] for k, r in last.items()}


def test_a_batch_replaces_only_slices_that_hold_its_records(spark, scratch):
    reports = [(n, DAYS[0], 1, n, 20, 30, 2024, "F") for n in range(40)]
    assert len(record_table.merge_batches(spark, spark.createDataFrame(reports, VERSIONS), DAYS[:1], scratch, slices=8)) == 8
    one = spark.createDataFrame([(7, DAYS[1], 2, 1, 21, 30, 2024, "F")], VERSIONS)
    touched = record_table.merge_batches(spark, one, DAYS[1:2], scratch, slices=8)
    assert len(touched) == 1 and record_table.read_records(spark, scratch).count() == 41
    assert record_table.merge_batches(spark, one.limit(0), DAYS[1:2], scratch, slices=8) == touched  # the batch is withdrawn
    assert sorted(map(tuple, record_table.record_history(spark, scratch).collect()), key=str) == history(reports)
    assert record_table.merge_batches(spark, one.limit(0), DAYS[2:3], scratch, slices=8) == []
