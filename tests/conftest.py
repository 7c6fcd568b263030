"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and odd).
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import SparkSession

from natalflow.functions.text import normalize_name
from natalflow.session import read_table


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("natalflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="natalflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="natalflow-test-")


@pytest.fixture(scope="session")
def sheets_py(spark, sf001):
    """{file_id: (header names, [(row_num, cells)])} for births sheets, data rows only."""
    rows = read_table(spark, sf001, "sheet_rows").where("sheet_name = 'Nacimientos'").collect()
    by_file = defaultdict(dict)
    for r in rows:
        by_file[r["file_id"]][r["row_num"]] = r["cells"]
    out = {}
    for fid, rows_by_num in by_file.items():
        header = rows_by_num.get(1) or []
        texts = []
        for i, c in enumerate(header):
            texts.append(f"Unnamed: {i}" if c is None or not c["text"] else c["text"])
        raw = []
        for i, t in enumerate(texts):
            seen = texts[:i].count(t)
            raw.append(t if seen == 0 else f"{t}.{seen}")
        names = [normalize_name(h) for h in raw]
        nonempty = [n for n, cells in rows_by_num.items()
                    if n > 1 and any(c is not None and c["text"] for c in cells)]
        last = max(nonempty, default=1)
        data = [(n, rows_by_num[n]) for n in sorted(rows_by_num) if 1 < n <= last]
        out[fid] = (names, data)
    return out
