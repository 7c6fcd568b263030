"""The gold layer: every gold report built from silver and written as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.operators import gold

# Gold tables and how each is computed from (silver, municipalities).
GOLD_TABLES = {
    "births_by_municipality_month": lambda s, m: gold.births_by_municipality_month(s, m),
    "births_by_sex_year": lambda s, m: gold.births_by_sex_year(s),
    "mother_age_bands": lambda s, m: gold.mother_age_bands(s),
    "parent_education_crosstab": lambda s, m: gold.parent_education_crosstab(s),
    "certifier_profession_share": lambda s, m: gold.certifier_profession_share(s),
    "department_births": lambda s, m: gold.department_births(s, m),
    "monthly_trend": lambda s, m: gold.monthly_trend(s),
    "top_municipalities_per_year": lambda s, m: gold.top_municipalities_per_year(s, m),
    "parent_age_gap": lambda s, m: gold.parent_age_gap(s),
    "reporting_lag": lambda s, m: gold.reporting_lag(s),
}


def build_gold_layer(spark: SparkSession, silver: DataFrame, municipalities: DataFrame,
                     gold_base: str) -> DataFrame:
    """Write each gold table to `<gold_base>/<name>` and report its rows.

    Silver is read once and kept in memory for the ten aggregations; each
    table is small (one row per report key).
    """
    silver = silver.persist()
    written = []
    for name, build in GOLD_TABLES.items():
        path = f"{gold_base}/{name}"
        build(silver, municipalities).write.mode("overwrite").parquet(path)
        written.append((name, path))
    silver.unpersist()
    parts = [
        spark.read.parquet(path).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(path).alias("path")
        )
        for name, path in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
