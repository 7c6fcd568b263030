"""Queries without reference SQL, checked against brute-force Python on the
collected inputs (small tables) or against exact statistics."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from natalflow import jobs
from natalflow.operators import gold
from natalflow.operators.batches import Batches
from natalflow.operators.cleaning import clean_births_rows
from natalflow.operators.sheets import BirthsSheets
from natalflow.session import read_table


@pytest.fixture(scope="module")
def sheets(spark, sf001):
    return BirthsSheets(read_table(spark, sf001, "sheet_rows"))


@pytest.fixture(scope="module")
def silver(spark, sf001, sheets):
    return Batches(sheets, read_table(spark, sf001, "raw_zone")).silver().cache()


def test_sample_is_exact_size_and_from_silver(spark, silver):
    sample = gold.sample_per_batch(silver, k=20, seed=7).collect()
    sizes = Counter(r["ingest_date"] for r in sample)
    totals = {r["ingest_date"]: r["n"] for r in silver.groupBy("ingest_date").agg(F.count("*").alias("n")).collect()}
    assert sizes == {d: min(20, n) for d, n in totals.items()}
    keys = {(r["ingest_date"], r["file_id"], r["row_num"]) for r in silver.collect()}
    picked = [(r["ingest_date"], r["file_id"], r["row_num"]) for r in sample]
    assert len(set(picked)) == len(picked) and set(picked) <= keys


def test_quantiles_within_one_percent_of_rank(spark, silver):
    ages = defaultdict(list)
    for r in silver.where("ano IS NOT NULL AND edad_madre IS NOT NULL").collect():
        ages[r["ano"]].append(r["edad_madre"])
    for r in gold.approx_mother_age_quantiles(silver).collect():
        values = sorted(ages[r["ano"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_frequent_spellings_thresholds(spark, sheets):
    clean = clean_births_rows(sheets)
    counts = Counter(r[0] for r in clean.select("municipio_residencia").collect() if r[0] is not None)
    total = sum(counts.values())
    got = {r["municipio"]: r["approx_count"] for r in gold.frequent_spellings(clean).collect()}
    for spelling, c in counts.items():
        if c >= 0.01 * total:
            assert spelling in got
        if c < 0.005 * total:
            assert spelling not in got
    for spelling, c in got.items():
        assert abs(c - counts[spelling]) <= 0.005 * total


def test_approx_distinct_within_bounds(spark, sf001, sheets):
    clean = clean_births_rows(sheets)
    exact = defaultdict(set)
    for r in clean.select("ingest_date", "municipio_residencia").collect():
        if r[1] is not None:
            exact[r[0]].add(r[1])
    got = jobs.approx_distinct_municipalities_by_batch(spark, sf001).collect()
    for r in got:
        true = len(exact[r["ingest_date"]])
        assert abs(r["spellings"] - true) <= (1 if true < 20 else 0.05 * true)


def test_parent_age_gap_and_trend_match_python(spark, silver):
    gaps = defaultdict(list)
    rows = silver.collect()
    for r in rows:
        if r["edad_madre"] is not None and r["edad_padre"] is not None:
            gaps[r["ano"]].append(r["edad_padre"] - r["edad_madre"])
    for r in gold.parent_age_gap(silver).collect():
        values = sorted(gaps[r["ano"]])
        assert r["pairs"] == len(values)
        assert r["mean_gap"] == pytest.approx(sum(values) / len(values))
        assert r["median_gap"] == values[(len(values) - 1) // 2]
    per = Counter((r["ano"], r["periodo_de_reporte"]) for r in rows
                  if r["ano"] is not None and r["periodo_de_reporte"] is not None)
    for r in gold.monthly_trend(silver).collect():
        assert r["births"] == per[(r["ano"], r["periodo_de_reporte"])]
        assert r["ytd"] == sum(c for (a, p), c in per.items() if a == r["ano"] and p <= r["periodo_de_reporte"])
