"""Drift, silent hospitals and overlapping workbooks against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from helpers import CONTRACT_HEADER, birth, frames, raw_entry, sheet
from natalflow import jobs
from natalflow.operators import monitoring
from natalflow.operators.batches import Batches
from natalflow.operators.sheets import BirthsSheets


def test_drift_is_half_the_sum_of_differences(spark, sf001):
    silver = jobs._silver(spark, sf001).select("ingest_date", *monitoring.COMPARED).cache()
    got = {(r.ingest_date, r.column_name): r for r in monitoring.value_drift(silver).collect()}
    by_date = defaultdict(list)
    for r in silver.collect():
        by_date[r.ingest_date].append(r)
    assert len(got) == len(by_date) * len(monitoring.COMPARED) > 0
    for column in monitoring.COMPARED:
        earlier = Counter()
        for day in sorted(by_date):
            now, r = Counter(row[column] for row in by_date[day]), got[day, column]
            assert (r.n_rows, r.unseen_rows) == (now.total(), sum(n for v, n in now.items() if v not in earlier))
            if earlier:
                drift = sum(abs(now[v] / now.total() - earlier[v] / earlier.total()) for v in now | earlier) / 2
                assert r.drift == pytest.approx(drift)
            else:
                assert r.drift is None
            earlier += now


def test_equal_and_disjoint_values(spark):
    row = lambda day, sex: (dt.date(2024, 5, day), sex)
    rows = [row(1, "F"), row(1, "M"), row(1, None), *[row(2, s) for s in ("F", "M", None) * 3], row(3, "f"), row(3, "f "), row(3, "m")]
    got = monitoring.value_drift(spark.createDataFrame(rows, "ingest_date date, sexo string"), ("sexo",)).orderBy("ingest_date").collect()
    assert [(r.drift, r.unseen_rows) for r in got] == [(None, 3), (0.0, 0), (1.0, 3)]


def test_hospitals_are_followed_through_silent_months(spark):
    good, bad = [birth(1), birth(2)], [birth(3, mother=99)]
    files = [  # id, date, name, rows
        (1, "2023-11-05", "nac_abc_1.xlsx", good), (2, "2023-11-05", "nac_ABC.xlsx", good), (3, "2024-02-01", "nac_Abc_2.XLSX", bad),
        (4, "2024-01-09", "nac_x y.xlsx", good), (5, "2024-01-09", "nac__3.xlsx", good), (6, "2024-01-09", "notas.xlsx", []),
        (7, "2024-06-01", "nac_abc_late.txt", good),
    ]
    rows = [r for i, day, _, births in files for r in sheet(i, day, CONTRACT_HEADER, births)]
    sheet_rows, raw_zone = frames(spark, rows, [raw_entry(i, day, name) for i, day, name, _ in files])
    report = lambda raw: monitoring.hospital_completeness(Batches(BirthsSheets(sheet_rows), raw), raw)
    got = {(r.hospital, r.month.isoformat()[:7]): tuple(r[2:]) for r in report(raw_zone).collect()}
    none = (0, 0, 0)
    assert got == {
        ("ABC", "2023-11"): (2, 2, 4, 0), ("ABC", "2023-12"): (*none, 1), ("ABC", "2024-01"): (*none, 2), ("ABC", "2024-02"): (1, 0, 0, 0),
        ("X Y", "2023-11"): (*none, 1), ("X Y", "2023-12"): (*none, 2), ("X Y", "2024-01"): (1, 1, 2, 0), ("X Y", "2024-02"): (*none, 1),
        (None, "2023-11"): (*none, 1), (None, "2023-12"): (*none, 2), (None, "2024-01"): (2, 2, 2, 0), (None, "2024-02"): (*none, 1),
    }
    assert report(raw_zone.limit(0)).count() == 0


def test_overlaps_are_those_of_all_pairs(spark):
    records = {1: [1, 2, 3, 3, None], 2: [3, 2, 1], 3: [3, 9], 4: [10], 5: [], 6: [1, 2, 3]}  # file 6 isn't committed
    rows = [r for i, ids in records.items() for r in sheet(i, "2024-05-01", CONTRACT_HEADER, [birth(n) for n in ids])]
    sheet_rows, raw_zone = frames(spark, rows + rows[:3], [raw_entry(i, "2024-05-01", marker=i != 6) for i in records])
    got = {tuple(r) for r in monitoring.overlapping_workbooks(BirthsSheets(sheet_rows), raw_zone).collect()}
    sets = {i: set(ids) - {None} for i, ids in records.items() if i != 6}
    want = {(a, b, len(x), len(x) / len(sets[a]), len(x) / len(sets[b])) for a, b in combinations(sets, 2) if (x := sets[a] & sets[b])}
    assert got == want and len(want) == 3
