"""All dates in one table; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from natalflow.plans import unified
from natalflow.plans.refine import publish_partition
from pyspark.sql import functions as F

DAYS = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)]


def plain(x: float) -> str:
    text = f"{Decimal(repr(x)):f}"
    return "0" if x == 0 else text.rstrip("0").rstrip(".") if "." in text else text


def test_numbers_become_plain_text(spark):
    numbers = [0.0, -0.0, 1.0, -2500.5, 1e7, 1.25e-7, -3.1e22, 123456789.125, 0.001, 9.5e-4, 100.0, 1e100, 12345678.0, -0.5]
    got = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", unified.plain_text(F.col("x"), "double").alias("text")).collect()
    assert [r.text for r in got if abs(r.x) < 1e17] == [plain(r.x) for r in got if abs(r.x) < 1e17]
    # Some Java versions print more digits of large numbers than are needed; the value is the same.
    assert all(float(r.text) == r.x and "E" not in r.text for r in got)


def test_dates_meet_in_common_types(spark, scratch):
    day = lambda *values: spark.sql("SELECT 1L AS file_id, * FROM VALUES " + values[0])
    first = day("(2L, 3100L, true, TIMESTAMP_NTZ'2024-03-05 00:00:00', CAST(NULL AS DOUBLE), 7L), (3L, 10L, false, NULL, NULL, 7L) t(row_num, weight, twin, born, note, ` a.b`)")
    second = day("(2L, 2500.5D, 'no', 'unknown', 'x') t(row_num, weight, twin, born, note)")
    third = day("(2L, 3100D, CAST(NULL AS DOUBLE), 'Unknown', 'x') t(row_num, weight, twin, born, note)")
    silver, base = scratch + "/silver", scratch + "/unified"
    for when, rows in zip(DAYS, (first, second, third)):
        publish_partition(rows, silver, when)
    for _ in range(2):  # writing again changes nothing
        got = {r.column_name: tuple(r[1:]) for r in unified.unify(spark, silver, base).collect()}
        assert got == {
            "weight": ("double", 3, 4, 3), "twin": ("string", 3, 3, 3), "born": ("string", 3, 3, 3), "note": ("string", 3, 2, 1), " a.b": ("bigint", 1, 2, 1),
        }
        table = unified.read_unified(spark, base, {name: kind for name, (kind, *_) in got.items()})
        rows = sorted(map(tuple, table.select("ingest_date", "row_num", "weight", "twin", "born", "note").collect()))
        assert rows == [
            (DAYS[0], 2, 3100.0, "True", "2024-03-05T00:00:00", None), (DAYS[0], 3, 10.0, "False", None, None),
            (DAYS[1], 2, 2500.5, "no", "unknown", "x"), (DAYS[2], 2, 3100.0, None, "Unknown", "x"),
        ]


def test_nothing_published_gives_no_columns(spark, scratch):
    assert unified.unify(spark, scratch + "/none", scratch + "/unified").count() == 0
