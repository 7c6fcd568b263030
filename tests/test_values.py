"""Cell values: trimming, null tokens, integer coercion, rendering, inference."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import CONTRACT_HEADER, birth, frames, n, s, sheet, raw_entry
from natalflow.functions import cells as C
from natalflow.functions.text import WHITESPACE
from natalflow.operators import reports
from natalflow.operators.batches import Batches
from natalflow.operators.cleaning import clean_births_rows
from natalflow.operators.sheets import BirthsSheets

CELL_DDL = "cell struct<kind: string, text: string>"


def _eval(spark, cells, expr):
    df = spark.createDataFrame([(c,) for c in cells], CELL_DDL)
    return [r[0] for r in df.select(expr).collect()]


def test_trim_uses_full_whitespace_set(spark):
    texts = [" a  b ", "\tBogotá ", " \n", "​", WHITESPACE + "x" + WHITESPACE]
    got = _eval(spark, [s(t) for t in texts], C.trimmed_text("cell"))
    assert got == ["a  b", "Bogotá", "", "\u200b", "x"]


def test_null_tokens_are_exact_and_untrimmed(spark):
    cells = [s("NA"), s(" NA "), s(""), s("None"), s("none"), {"kind": "e", "text": "#REF!"}, None]
    assert _eval(spark, cells, C.is_missing("cell")) == [True, False, True, True, False, True, True]


def test_integer_coercion(spark):
    cells = [s("34"), s(" 34 "), s("34.0"), s("1e2"), s("+7"), s("abc"), s("1,5"), s("1d"),
             s("-34.5"), s("34.5"), s("inf"), s("99999999999999999999"), n("34.5"), n("12"),
             {"kind": "b", "text": "true"}, {"kind": "d", "text": "2024-01-01T00:00:00"}, s("NA")]
    got = _eval(spark, cells, C.to_integer("cell"))
    assert got == [34, 34, 34, 100, 7, None, None, None, -34, 34, None, None, None, 12,
                   None, None, None]


def test_render_by_type(spark):
    cells = [n("1"), n("1"), {"kind": "b", "text": "true"}, s("  x "), n("3.5"), None, s("   ")]
    types = ["'bigint'", "'double'", "'boolean'", "'string'", "'string'", "'string'", "'string'"]
    got = []
    for cell, t in zip(cells, types):
        got += _eval(spark, [cell], C.render_as_string("cell", t))
    assert got == ["1", "1.0", "True", "x", "3.5", None, None]


def _infer(spark, values):
    """Types of one column 'edad_madre' over data rows holding `values`."""
    header = ["Edad Madre"]
    rows = sheet(1, "2024-01-02", header, [[v] for v in values])
    sr, raw = frames(spark, rows, [raw_entry(1, "2024-01-02")])
    out = reports.infer_column_types(Batches(BirthsSheets(sr), raw)).collect()
    return {r["column_name"]: (r["inferred_type"], r["n_values"]) for r in out}["edad_madre"]


def test_inference_rules(spark):
    assert _infer(spark, [s("007"), s("12")]) == ("bigint", 2)
    assert _infer(spark, [s(""), n("1")]) == ("double", 1)
    assert _infer(spark, [n("1"), s("")]) == ("bigint", 1)  # a trailing blank row is dropped
    assert _infer(spark, [n("1"), s("x")]) == ("string", 2)
    assert _infer(spark, [s(""), None]) == ("double", 0)
    assert _infer(spark, [n("1.5"), n("2")]) == ("double", 2)
    assert _infer(spark, [s(" 34 "), n("2")]) == ("string", 2)
    assert _infer(spark, [{"kind": "b", "text": "true"}]) == ("boolean", 1)


def test_clean_rows_keep_row_count_and_trim(spark):
    data = [birth(1, sex=" FEMENINO "), birth(2, sex="MASCULINO\t"), [None] * 11,
            birth(3, sex="\u00a0FEMENINO"), birth(4, sex="   ")]
    rows = sheet(5, "2024-01-02", CONTRACT_HEADER, data + [[], []])
    sr, _ = frames(spark, rows, [])
    clean = clean_births_rows(BirthsSheets(sr)).orderBy("row_num").collect()
    assert [r["sexo"] for r in clean] == ["FEMENINO", "MASCULINO", None, "FEMENINO", None]
    assert [r["row_num"] for r in clean] == [2, 3, 4, 5, 6]  # interior empty row kept, trailing dropped


def test_partition_count_does_not_change_results(spark):
    data = [birth(i, mother=10 + i % 50) for i in range(60)]
    rows = sheet(9, "2024-01-02", CONTRACT_HEADER, data)
    sr, _ = frames(spark, rows, [])
    a = sorted(clean_births_rows(BirthsSheets(sr)).collect())
    b = sorted(clean_births_rows(BirthsSheets(sr.repartition(7, F.col("row_num")))).collect())
    assert a == b
