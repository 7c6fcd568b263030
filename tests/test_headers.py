"""Header classifier: contract-named headers and held-out steward labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from natalflow.contract import BIRTHS
from natalflow.functions.text import normalize_name
from natalflow.operators.headers import classify_headers
from natalflow.operators.sheets import BirthsSheets
from natalflow.session import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_contract_named_headers_are_predicted(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    sheets = BirthsSheets(read_table(spark, folder, "sheet_rows"))
    rows = classify_headers(sheets, read_table(spark, folder, "header_labels")).collect()
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    relevant = [r for r in rows if normalize_name(r["raw_header"]) in BIRTHS.columns]
    correct = [r for r in relevant if r["predicted"] == normalize_name(r["raw_header"])]
    assert len(correct) >= 0.9 * len(relevant)


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "header_labels")
    held = F.abs(F.xxhash64("raw_header")) % 3 == 0
    train, test = labels.where(~held), labels.where(held)
    sheets = BirthsSheets(read_table(spark, folder, "sheet_rows"))
    predicted = {r["raw_header"]: r["predicted"] for r in classify_headers(sheets, train).collect()}
    truth = {r["raw_header"]: r["canonical"] for r in test.collect() if r["raw_header"] in predicted}
    assert truth, "no held-out label occurs in the sheets"
    right = sum(predicted[h] == c for h, c in truth.items())
    assert right >= 0.75 * len(truth), (right, len(truth))
