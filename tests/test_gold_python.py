"""Gold reports against plain Python over the silver rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from natalflow.functions.text import match_key
from natalflow.operators import gold
from natalflow.operators.batches import Batches
from natalflow.operators.sheets import BirthsSheets
from natalflow.session import read_table


@pytest.fixture(scope="module")
def silver_rows(spark, sf001):
    silver = Batches(BirthsSheets(read_table(spark, sf001, "sheet_rows")),
                     read_table(spark, sf001, "raw_zone")).silver().cache()
    return silver, silver.collect()


def test_sex_year_and_age_bands(spark, silver_rows):
    silver, rows = silver_rows
    per = Counter((r["ano"], r["sexo"].upper() if r["sexo"] else None) for r in rows)
    totals = Counter(r["ano"] for r in rows)
    got = {(r["ano"], r["sex"]): (r["births"], r["share"]) for r in gold.births_by_sex_year(silver).collect()}
    assert got.keys() == per.keys()
    for k, n in per.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / totals[k[0]])

    def band(age):
        if age is None:
            return "unknown"
        if 50 <= age <= 60:
            return "50-60"
        lo = age - age % 5
        return f"{lo}-{lo + 4}" if 10 <= age < 50 else "unknown"

    bands = Counter((r["ano"], band(r["edad_madre"])) for r in rows)
    assert {(r["ano"], r["band"]): r["births"] for r in gold.mother_age_bands(silver).collect()} == dict(bands)


def test_reporting_lag(spark, silver_rows):
    silver, rows = silver_rows

    def band(r):
        if r["fecha_nacimiento"] is None:
            return "unknown"
        lag = (r["ingest_date"] - r["fecha_nacimiento"].date()).days
        if lag < 0:
            return "<0"
        for label, lo, hi in (("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365)):
            if lo <= lag <= hi:
                return label
        return ">365"

    expected = Counter((r["ano"], band(r)) for r in rows)
    assert {(r["ano"], r["band"]): r["births"] for r in gold.reporting_lag(silver).collect()} == dict(expected)


def test_top_municipalities_with_ties(spark, sf001, silver_rows):
    silver, rows = silver_rows
    munis = read_table(spark, sf001, "municipalities").collect()
    by_key = {}
    for m in sorted(munis, key=lambda m: m["muni_code"]):
        by_key.setdefault(match_key(m["muni_name"]), m["muni_code"])
    counts = defaultdict(Counter)
    for r in rows:
        code = by_key.get(match_key(r["municipio_residencia"])) if r["municipio_residencia"] else None
        if code is not None and r["ano"] is not None:
            counts[r["ano"]][code] += 1
    expected = set()
    for ano, c in counts.items():
        levels = sorted(set(c.values()), reverse=True)
        for code, n in c.items():
            rank = levels.index(n) + 1
            if rank <= 5:
                expected.add((ano, code, n, rank))
    got = {(r["ano"], r["muni_code"], r["births"], r["rank"])
           for r in gold.top_municipalities_per_year(silver, read_table(spark, sf001, "municipalities")).collect()}
    assert got == expected


def test_municipality_department_profession_education(spark, sf001, silver_rows):
    import unicodedata

    silver, rows = silver_rows
    munis_df = read_table(spark, sf001, "municipalities")
    by_key = {}
    for m in sorted(munis_df.collect(), key=lambda m: m["muni_code"]):
        by_key.setdefault(match_key(m["muni_name"]), (m["muni_code"], m["department"]))

    def code_dept(spelling):
        return by_key.get(match_key(spelling), (None, None)) if spelling else (None, None)

    month = Counter((code_dept(r["municipio_residencia"])[0], r["ano"], r["periodo_de_reporte"]) for r in rows)
    got = {(r["muni_code"], r["ano"], r["periodo_de_reporte"]): r["births"]
           for r in gold.births_by_municipality_month(silver, munis_df).collect()}
    assert got == dict(month)

    dept_births, dept_codes = Counter(), defaultdict(set)
    for r in rows:
        code, dept = code_dept(r["municipio_residencia"])
        dept_births[(dept, r["ano"])] += 1
        if code is not None:
            dept_codes[(dept, r["ano"])].add(code)
    got = {(r["department"], r["ano"]): (r["births"], r["municipalities"])
           for r in gold.department_births(silver, munis_df).collect()}
    assert got == {k: (n, len(dept_codes[k])) for k, n in dept_births.items()}

    def profession(p):
        if p is None:
            return None
        s = unicodedata.normalize("NFKD", p.upper())
        return "".join(ch for ch in s if not unicodedata.combining(ch))

    prof = Counter((r["ano"], profession(r["profesion_certificador"])) for r in rows)
    totals = Counter(r["ano"] for r in rows)
    got = {(r["ano"], r["profession"]): (r["births"], r["share"])
           for r in gold.certifier_profession_share(silver).collect()}
    assert got.keys() == prof.keys()
    for k, n in prof.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / totals[k[0]])

    edu = Counter(
        (r["nivel_educativo_madre"].upper() if r["nivel_educativo_madre"] else None,
         r["nivel_educativo_padre"].upper() if r["nivel_educativo_padre"] else None)
        for r in rows
    )
    got = {(r["mother_level"], r["father_level"]): r["births"]
           for r in gold.parent_education_crosstab(silver).collect()}
    assert got == dict(edu)
