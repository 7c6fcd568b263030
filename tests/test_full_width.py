"""Silver with all columns: every date in its own types, replaced on its own; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from helpers import CONTRACT_HEADER, b, birth, e, frames, n, raw_entry, s, sheet
from natalflow.plans import full_width
from natalflow.plans.refine import publish_partition

ONE, TWO, BAD = "2024-05-01", "2024-05-02", "2024-05-03"


def tables(spark, weight):
    """Two dates whose extra columns differ in type, and one that the contract rejects."""
    header = [*CONTRACT_HEADER, "Peso (g)", "Gemelar", "", "!"]
    first = [[*birth(1, sex=" F "), weight, b("true"), s("lost"), s("x")], [*birth(2, mother=s("abc")), n("3100"), e("#N/A"), None, s(" ")]]
    second = [[*birth(3), s("2500.5"), s("no"), None, None], [*birth(4), s("NA"), b("false"), None, None]]
    rows = sheet(1, ONE, header, first) + sheet(2, TWO, header, second) + sheet(3, BAD, header, [[*birth(5, mother=99)]])
    return frames(spark, rows + rows[1:2], [raw_entry(1, ONE), raw_entry(2, TWO), raw_entry(3, BAD)])


def test_dates_keep_their_columns_in_their_own_types(spark, scratch):
    full_width.publish_full_width(spark, *tables(spark, n("2900")), scratch)
    got = {(str(r.ingest_date), r.column_name): (r.column_type, r.n_rows, r.n_values) for r in full_width.written_columns(spark, scratch).collect()}
    assert {day for day, _ in got} == {ONE, TWO}
    assert got[ONE, "peso_g"] == ("bigint", 2, 2) and got[TWO, "peso_g"] == ("double", 2, 1)
    assert got[ONE, "gemelar"] == ("boolean", 2, 1) and got[TWO, "gemelar"] == ("string", 2, 2)
    assert got[ONE, "edad_madre"] == ("bigint", 2, 1) and got[ONE, ""] == ("string", 2, 1)
    assert got[ONE, "fecha_nacimiento"] == ("timestamp_ntz", 2, 2) and got[ONE, "consecutivo"] == ("bigint", 2, 2)
    assert not [name for _, name in got if name.startswith("unnamed")]
    first, second = (full_width.read_full_width(spark, scratch, day).orderBy("row_num").collect() for day in (ONE, TWO))
    assert [(r.sexo, r.peso_g, r.gemelar, r.fecha_nacimiento) for r in first] == [("F", 2900, True, dt.datetime(2024, 3, 5)), ("FEMENINO", 3100, None, dt.datetime(2024, 3, 5))]
    assert [(r.peso_g, r.gemelar) for r in second] == [(2500.5, "no"), (None, "False")]


def test_publishing_again_replaces_one_date(spark, scratch):
    full_width.publish_full_width(spark, *tables(spark, n("2900")), scratch)
    sheet_rows, raw_zone = tables(spark, s("heavy"))
    full_width.publish_full_width(spark, sheet_rows, raw_zone.where("file_id = 1"), scratch)
    kinds = {str(r.ingest_date): (r.column_type, r.n_rows) for r in full_width.written_columns(spark, scratch).where("column_name = 'peso_g'").collect()}
    assert kinds == {ONE: ("string", 2), TWO: ("double", 2)}


def test_dates_are_read_together_unless_types_differ(spark, scratch):
    full_width.publish_full_width(spark, *tables(spark, n("2900")), scratch)
    assert [len(some.schemas) for some in full_width.stored_dates(spark, scratch)] == [1, 1]
    days = [dt.date(2024, 6, d) for d in (1, 2, 3)]
    for day in days:
        publish_partition(spark.range(day.day).selectExpr("id AS file_id", "id AS row_num", f"id AS only_{day.day}"), f"{scratch}/same", day)
    (together,) = full_width.stored_dates(spark, f"{scratch}/same")
    assert sorted(together.schemas) == days and together.rows.count() == 6


def test_many_different_columns_take_several_passes():
    schema = lambda day, *names: full_width.DateSchema(dt.date(2024, 6, day), tuple((name, "string", "string") for name in names))
    dates = [schema(1, "a", "b"), schema(2, "b", "c"), schema(3, "d"), schema(4, "e", "f", "g", "h")]
    assert full_width.passes(dates, 3) == [dates[:2], dates[2:3], dates[3:]]
