"""The flat-table cleaning chain on a deliberately dirtied copy of `orders`.

The dirty values are made up for the test from each order key k: years
written as text or as 'sin dato', periods with a '.0' suffix, sexes padded
with tabs and no-break spaces, blank ages, 'SIN INFORMACIÓN' for unknown
fathers, and an unnamed column holding data.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from natalflow.contract import BIRTHS
from natalflow.operators import tables
from natalflow.session import read_table


def dirty_orders(spark, folder):
    k = F.col("o_orderkey")
    d = F.col("o_orderdate")
    sex = (
        F.when(k % 4 == 0, F.lit(" FEMENINO "))
        .when(k % 4 == 1, F.lit("MASCULINO\t"))
        .when(k % 4 == 2, F.lit("\u00a0FEMENINO"))
        .otherwise(F.lit("   "))
    )
    return read_table(spark, folder, "orders").select(
        k.alias("ID Registro"),
        F.when(k % 17 == 0, F.lit("sin dato")).otherwise((F.year(d) + 8).cast("string")).alias(" AÑO "),
        F.concat(F.quarter(d).cast("string"), F.when(k % 5 == 0, F.lit(".0")).otherwise(F.lit(""))).alias(
            "Período de Reporte"),
        sex.alias("SEXO"),
        F.expr("o_orderdate + INTERVAL 8 YEARS").alias("Fecha Nacimiento"),
        F.when(k % 13 == 0, F.lit("")).otherwise((10 + k % 51).cast("string")).alias("Edad (Madre)"),
        F.when(k % 11 == 0, F.lit("SIN INFORMACIÓN")).otherwise((15 + k % 70).cast("string")).alias("Edad Padre"),
        F.concat(F.lit(" MUNICIPIO "), (F.col("o_custkey") % 25).cast("string")).alias("Municipio Residencia"),
        F.col("o_orderpriority").alias("Nivel Educativo Madre"),
        (k % 9).alias("Nivel Educativo Padre"),
        F.col("o_orderstatus").alias("Profesión Certificador"),
        F.lit("x").alias("Unnamed: 11"),
    )


EXPECTED = {
    "sf0.001": dict(rows=1500, null_ano=89, sum_periodo=3681, null_sexo=375, femenino=750,
                    null_madre=116, sum_madre=48210, null_padre=137, outside_18_45=622),
    "sf0.01": dict(rows=15000, null_ano=883, sum_periodo=36681, null_sexo=3750, femenino=7500,
                   null_madre=1154, sum_madre=484539, null_padre=1364, outside_18_45=6246),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_clean_dirty_orders(spark, data_root, scale):
    clean = tables.clean(dirty_orders(spark, os.path.join(data_root, scale)), BIRTHS)
    assert clean.columns == [
        "id_registro", "ano", "periodo_de_reporte", "sexo", "fecha_nacimiento", "edad_madre",
        "edad_padre", "municipio_residencia", "nivel_educativo_madre", "nivel_educativo_padre",
        "profesion_certificador",
    ]
    got = clean.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("ano").isNull()).alias("null_ano"),
        F.sum("periodo_de_reporte").alias("sum_periodo"),
        F.count_if(F.col("sexo").isNull()).alias("null_sexo"),
        F.count_if(F.col("sexo") == "FEMENINO").alias("femenino"),
        F.count_if(F.col("edad_madre").isNull()).alias("null_madre"),
        F.sum("edad_madre").alias("sum_madre"),
        F.count_if(F.col("edad_padre").isNull()).alias("null_padre"),
    ).first().asDict()
    expected = EXPECTED[scale]
    strict = tables.check_ranges(clean, [("edad_madre", 18, 45)], enforce=False).first()
    got["outside_18_45"] = strict["violations"]
    assert got == expected
    contract = {r["column"]: r["violations"] for r in tables.check_ranges(clean, BIRTHS.ranges).collect()}
    assert contract == {"edad_madre": 0, "ano": 0}
    assert dict(clean.dtypes)["nivel_educativo_padre"] == "string"
    summary = tables.batch_summary(clean).first()
    assert (summary["n_rows"], summary["n_cols"]) == (expected["rows"], 11)


def test_names_that_collide_or_vanish_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`Año` int, `ANO` int")
    with pytest.raises(ValueError, match="both normalize"):
        tables.normalize_columns(df)
    with pytest.raises(ValueError, match="usable name"):
        tables.normalize_columns(spark.createDataFrame([(1,)], "`???` int"))


def test_required_and_fraction_rules(spark):
    df = spark.createDataFrame([(1.5, "34.5", True)], "edad_madre double, edad_padre string, sexo boolean")
    with pytest.raises(ValueError, match="fractional"):
        tables.coerce_integers(df, ["edad_madre"])
    out = tables.coerce_integers(df, ["edad_madre", "edad_padre"], on_fraction="truncate").first()
    assert (out["edad_madre"], out["edad_padre"]) == (1, 34)
    assert tables.cast_categoricals(df, ["sexo"]).first()["sexo"] == "True"
    with pytest.raises(ValueError, match="sexo, edad_padre|ano"):
        tables.require_columns(df.drop("sexo", "edad_padre"), ["sexo", "edad_padre"])
    stamped = tables.with_ingest_date(df, " 2024-01-02\n")
    assert str(stamped.first()["ingest_date"]) == "2024-01-02"
