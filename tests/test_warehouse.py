"""Loading into a warehouse table; all rows are made up for the tests."""

from __future__ import annotations

import os

from natalflow.plans import refine, warehouse


def test_a_date_is_loaded_by_one_task(spark, scratch):
    rows = spark.range(400).selectExpr("date_add(DATE'2024-05-01', CAST(id % 4 AS INT)) AS ingest_date", "id AS file_id", "id AS row_num")
    silver = rows.selectExpr("*", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in refine.SILVER_SCHEMA if f.name not in rows.columns])
    loaded = warehouse.load_catalog_table(spark, silver.repartition(5), f"loaded_{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/table")
    assert sorted(r.n_rows for r in loaded.collect()) == [100] * 4
    for day in range(1, 5):
        assert len([f for f in os.listdir(f"{scratch}/table/ingest_date=2024-05-0{day}") if f.endswith(".parquet")]) == 1
