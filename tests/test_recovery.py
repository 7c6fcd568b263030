"""Recovery of rejected dates; all rows are made up for the tests."""

from __future__ import annotations

from helpers import CONTRACT_HEADER, birth, frames, n, raw_entry, sheet
from natalflow.plans import recovery, refine

GOOD, MIXED, LOST = "2024-05-01", "2024-05-02", "2024-05-03"


def test_bad_files_and_rows_are_set_aside(spark, scratch):
    odd_header = ["Edad de la mamá" if h == "Edad Madre" else h for h in CONTRACT_HEADER]
    rows = (
        sheet(1, GOOD, CONTRACT_HEADER, [birth(1)])
        + sheet(2, MIXED, odd_header, [birth(2), birth(3, mother=61), birth(4, mother=None), birth(5, year=1999), birth(6, father=n("34.5"))])
        + sheet(3, MIXED, ["Otro", *CONTRACT_HEADER[2:]], [birth(7)])
        + sheet(4, MIXED, CONTRACT_HEADER, [birth(8)], sheet_name="Otra")
        + sheet(5, MIXED, [*CONTRACT_HEADER, "ano"], [[*birth(9), None]])
        + sheet(6, LOST, CONTRACT_HEADER, [birth(10, mother=9)])
    )
    sheet_rows, raw_zone = frames(spark, rows, [raw_entry(i, d) for i, d in enumerate((GOOD, MIXED, MIXED, MIXED, MIXED, LOST), 1)])
    labels = spark.createDataFrame([("Edad de la mamá", "edad_madre"), ("Otro", None)], "raw_header string, canonical string")
    silver, quarantine = f"{scratch}/silver", f"{scratch}/quarantine"
    refine.refine_all_batches(spark, sheet_rows, raw_zone, silver)
    for _ in range(2):
        dates = recovery.recover_rejected(spark, sheet_rows, raw_zone, labels, silver, quarantine)
        assert [str(d) for d in dates] == [MIXED]
        assert sorted((r.file_id, r.row_num, r.edad_madre) for r in refine.read_silver(spark, silver).collect()) == [(1, 2, 25), (2, 2, 25), (2, 4, None)]
        aside = sorted(((r.file_id, r.row_num or 0, r.rule) for r in recovery.read_quarantine(spark, quarantine).collect()))
        assert aside == [
            (2, 3, "edad_madre_range"), (2, 5, "ano_range"), (2, 6, "fraction_in_integer"), (3, 0, "missing_columns"),
            (4, 0, "missing_sheet"), (5, 0, "name_collision"), (6, 2, "edad_madre_range"),
        ]
