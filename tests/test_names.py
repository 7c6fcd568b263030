"""Header name rules and header layouts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import frames, s, sheet
from natalflow.functions.text import normalize_name
from natalflow.operators import reports
from natalflow.operators.sheets import BirthsSheets

EXAMPLES = {
    " AÑO ": "ano",
    "Período de \n Reporte": "periodo_de_reporte",
    "Peso-Gramos": "pesogramos",
    "Peso - Gramos": "peso_gramos",
    "Nº Hijos": "no_hijos",
    "N° Hijos": "n_hijos",
    "№": "o",
    "Straße": "strae",
    "__a__b__": "a_b",
    "1er Control": "1er_control",
    "Unnamed: 3": "unnamed_3",
    "SEXO.1": "sexo1",
    "Municipio Residencia": "municipio_residencia",
    "???": "",
}


def test_examples():
    for raw, expected in EXAMPLES.items():
        assert normalize_name(raw) == expected, raw


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_idempotent_and_alphabet(raw):
    once = normalize_name(raw)
    assert normalize_name(once) == once
    assert all(c in "abcdefghijklmnopqrstuvwxyz0123456789_" for c in once)
    assert not once.startswith("_") and not once.endswith("_")


def test_layout_placeholders_suffixes_and_collisions(spark):
    header = ["SEXO", None, "SEXO", {"kind": "s", "text": ""}, "Año", "ANO", "Edad Madre"]
    rows = sheet(1, "2024-01-02", header, [[s("x")] * 7])
    sr, _ = frames(spark, rows, [])
    sheets = BirthsSheets(sr)
    layout = reports.sheet_header_layouts(sheets).collect()[0]
    assert layout["columns"] == ["sexo", "unnamed_1", "sexo1", "unnamed_3", "ano", "ano", "edad_madre"]
    assert layout["n_columns"] == 7
    coll = reports.header_collisions(sheets).collect()
    assert [(r["clean_name"], r["positions"]) for r in coll] == [("ano", [5, 6])]
    raw = {r["raw_header"] for r in reports.normalize_header_names(sheets).collect()}
    assert {"SEXO", "SEXO.1", "Unnamed: 1", "Unnamed: 3"} <= raw


def test_missing_required_columns_in_contract_order(spark):
    header = ["Edad Padre", "AÑO", "Periodo de reporte", "Fecha Nacimiento", "Edad Madre",
              "Municipio Residencia", "Extra"]
    sr, _ = frames(spark, sheet(7, "2024-01-02", header, []), [])
    missing = reports.require_contract_columns(BirthsSheets(sr)).collect()
    assert missing[0]["missing"] == ["sexo"]
