"""Reports on published births against the same rules in plain Python, over the silver rows of the smallest tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from natalflow.functions.text import match_key, strip_accents_upper
from natalflow.operators import forecast, neonatal, release
from natalflow.operators.batches import Batches
from natalflow.operators.sheets import BirthsSheets
from natalflow.plans import star_schema
from natalflow.session import read_table, saved

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.fixture(scope="module")
def births(spark, sf0001):
    """Silver as a table and as rows, and the municipalities with their codes and departments by match key."""
    silver = saved(Batches(BirthsSheets(read_table(spark, sf0001, "sheet_rows")), read_table(spark, sf0001, "raw_zone")).silver())
    municipalities = read_table(spark, sf0001, "municipalities")
    places = {match_key(m.muni_name): (m.muni_code, m.department) for m in municipalities.collect()}
    return silver, silver.collect(), municipalities, lambda r: places.get(match_key(r.municipio_residencia or ""), (None, None))


def test_releases_have_ten_births_each(births):
    silver, rows, municipalities, place = births
    bands = [(int(b[:2]), int(b[3:]), b) for b in ("10-14", "15-19", "20-24", "25-29", "30-34", "35-39", "40-44", "45-49", "50-60")]
    left, want = [], set()
    for r in rows:
        band = next((b for lo, hi, b in bands if r.edad_madre is not None and lo <= r.edad_madre <= hi), "unknown")
        left.append((r.ano, r.sexo and r.sexo.upper(), place(r)[0], r.edad_madre, place(r)[1], band))
    for level, told in enumerate(((0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 5), (0,)), 1):
        group = lambda r: tuple(v if i in told else None for i, v in enumerate(r))
        sizes = Counter(map(group, left))
        want |= {(level, *g, n) for g, n in sizes.items() if n >= 10}
        left = [r for r in left if sizes[group(r)] < 10]
    cells = release.assign_levels(silver, municipalities)
    assert {tuple(r) for r in release.released_groups(cells).collect()} == want
    assert release.withheld_births(cells) == len(left)


def test_expected_births_follow_the_delays(births, spark):
    number = lambda d: d.year * 12 + d.month
    counts = Counter()
    for r in births[1]:
        if r.fecha_nacimiento is not None and r.fecha_nacimiento.date() <= r.ingest_date:
            counts[number(r.fecha_nacimiento), number(r.ingest_date) - number(r.fecha_nacimiento)] += 1
    latest, longest = max(m + d for m, d in counts), max(d for _, d in counts)
    upto = lambda d, age: sum(n for (m, delay), n in counts.items() if delay <= d and latest - m >= age)
    factor = {d: upto(d, d) / upto(d - 1, d) if upto(d - 1, d) else 1 for d in range(1, longest + 1)}
    got = {number(r.month): (r.reported, r.expected) for r in forecast.expected_births(births[0]).collect()}
    assert got.keys() == {m for m, _ in counts}
    for month, (reported, expected) in got.items():
        want = reported = sum(n for (m, _), n in counts.items() if m == month)
        for d in range(latest - month + 1, longest + 1):
            want *= factor[d]
        assert got[month][0] == reported and expected == pytest.approx(want)


def test_a_worked_example_of_delays(spark):
    """May is complete after a month's delay: 4 births became 6.  So June's 2 are expected to become 3."""
    rows = [("2024-05-10", "2024-05-20", 4), ("2024-05-10", "2024-06-20", 2), ("2024-06-10", "2024-06-20", 2), ("2024-06-10", "2024-06-01", 5)]
    silver = spark.createDataFrame(rows, "b string, i string, n int").selectExpr("cast(b as timestamp_ntz) as fecha_nacimiento", "cast(i as date) as ingest_date", "explode(sequence(1, n)) as k")
    assert sorted((r.month.month, r.reported, r.expected) for r in forecast.expected_births(silver).collect()) == [(5, 6, 6.0), (6, 2, 3.0)]
    assert forecast.expected_births(silver.limit(0)).count() == 0


def test_risk_shares(births):
    silver, rows, municipalities, place = births
    want = defaultdict(lambda: [0] * 5)
    for r in rows:
        first = lambda *names: next((Decimal(r.extras[n]) for n in names if NUMBER.fullmatch(r.extras.get(n) or "")), None)
        weight, weeks = first("peso_gramos", "pesogramos"), first("semanas_de_gestacion", "semanas_gestacion", "no_semanas")
        for i, counted in enumerate((True, weight is not None, weight is not None and weight < 2500, weeks is not None, weeks is not None and weeks < 37)):
            want[r.ano, place(r)[1]][i] += counted
    got = {(r.ano, r.department): r for r in neonatal.risk_indicators(silver, municipalities).collect()}
    assert {k: [r.births, r.weighed, r.low_weight, r.timed, r.preterm] for k, r in got.items()} == want
    for r in got.values():
        assert r.low_weight_share == (r.low_weight / r.weighed if r.weighed else None)
        assert r.preterm_share == (r.preterm / r.timed if r.timed else None)


def test_keys_stay_through_later_loads(births, spark, scratch):
    silver, rows, municipalities, place = births
    some = sorted({r.ingest_date for r in rows})[::2]
    star_schema.load_star_schema(spark, silver.where(silver.ingest_date.isin(some)), municipalities, scratch)
    before = {(r.file_id, r.row_num): r for r in star_schema.read_births(spark, scratch).collect()}
    star_schema.load_star_schema(spark, silver, municipalities, scratch)
    after = star_schema.read_births(spark, scratch).collect()
    got = {(r.file_id, r.row_num): r for r in after}
    assert len(after) == len(got) == len(rows) and all(got[k] == r for k, r in before.items())
    for r in rows:
        fact = got[r.file_id, r.row_num]
        assert (fact.muni_code, fact.profession, fact.birth_date) == (
            place(r)[0], r.profesion_certificador and strip_accents_upper(r.profesion_certificador), r.fecha_nacimiento and r.fecha_nacimiento.date(),
        )
    for name, (key, value, _) in star_schema.DIMENSIONS.items():
        table = star_schema.read_dimension(spark, scratch, name).collect()
        assert len({r[key] for r in table}) == len({r[value] for r in table}) == len(table)
    assert {m.muni_code for m in municipalities.collect()} <= {r.muni_code for r in star_schema.read_dimension(spark, scratch, "municipality").collect()}
