"""Gold reports over published silver rows, and municipality matching.

Every report first reduces the rows with a partially-aggregated `groupBy`
on the report keys plus the raw municipality spelling, and only then maps
spellings to codes or profession names to their accent-free form.  The
Python text helpers therefore see distinct values only, and a hot
municipality or year costs one combine per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalflow.functions.text import match_key_udf, strip_accents_upper_udf
from natalflow.session import bounded_broadcast, saved

BANDS_AGE = (
    ("10-14", 10, 14),
    ("15-19", 15, 19),
    ("20-24", 20, 24),
    ("25-29", 25, 29),
    ("30-34", 30, 34),
    ("35-39", 35, 39),
    ("40-44", 40, 44),
    ("45-49", 45, 49),
    ("50-60", 50, 60),
)

# Reporting-lag bands in days between birth and ingest date.
BANDS_LAG = (
    ("0-30", 0, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181-365", 181, 365),
)


# ------------------------------------------------------------------ municipalities


def municipality_keys(municipalities: DataFrame) -> DataFrame:
    """Reference list keyed by the match key of its names: key, muni_code, department."""
    keyed = municipalities.select(
        match_key_udf(F.col("muni_name")).alias("key"), "muni_code", "department"
    )
    return keyed.groupBy("key").agg(
        F.min(F.struct("muni_code", "department")).alias("m")
    ).select("key", "m.muni_code", "m.department")


def spelling_codes(spellings: DataFrame, municipalities: DataFrame,
                   column: str = "municipio_residencia") -> DataFrame:
    """Map each distinct spelling in `column` to (muni_code, department) or nulls."""
    distinct = spellings.select(column).where(F.col(column).isNotNull()).distinct()
    keyed = distinct.select(column, match_key_udf(F.col(column)).alias("key"))
    ref = bounded_broadcast(municipality_keys(municipalities))
    return keyed.join(ref, "key", "left").select(column, "muni_code", "department")


def with_codes(counts: DataFrame, municipalities: DataFrame,
               column: str = "municipio_residencia") -> DataFrame:
    """Attach muni_code and department to a table already reduced by spelling."""
    codes = spelling_codes(counts, municipalities, column)
    return counts.join(codes, column, "left")


def municipality_standardization(clean: DataFrame, municipalities: DataFrame) -> DataFrame:
    counts = clean.where(F.col("municipio_residencia").isNotNull()).groupBy(
        "municipio_residencia"
    ).agg(F.count("*").alias("n_rows"))
    return with_codes(counts, municipalities).select(
        F.col("municipio_residencia").alias("municipio"), "muni_code", "n_rows"
    )


# ------------------------------------------------------------------ gold


def births_by_municipality_month(silver: DataFrame, municipalities: DataFrame) -> DataFrame:
    counts = silver.groupBy("municipio_residencia", "ano", "periodo_de_reporte").agg(
        F.count("*").alias("births")
    )
    return (
        with_codes(counts, municipalities)
        .groupBy("muni_code", "ano", "periodo_de_reporte")
        .agg(F.sum("births").cast("long").alias("births"))
    )


def _share(births: Column, by: str) -> Column:
    return births / F.sum(births).over(Window.partitionBy(by))


def births_by_sex_year(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("ano", F.upper("sexo").alias("sex")).agg(F.count("*").alias("births"))
    return counts.withColumn("share", _share(F.col("births"), "ano"))


def _band(value: Column, bands, unknown: str = "unknown") -> Column:
    expr = F.lit(unknown)
    for label, lo, hi in reversed(bands):
        expr = F.when(value.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def mother_age_bands(silver: DataFrame) -> DataFrame:
    return silver.groupBy("ano", _band(F.col("edad_madre"), BANDS_AGE).alias("band")).agg(
        F.count("*").alias("births")
    )


def parent_education_crosstab(silver: DataFrame) -> DataFrame:
    return silver.groupBy(
        F.upper("nivel_educativo_madre").alias("mother_level"),
        F.upper("nivel_educativo_padre").alias("father_level"),
    ).agg(F.count("*").alias("births"))


def certifier_profession_share(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("ano", "profesion_certificador").agg(F.count("*").alias("births"))
    names = counts.select("profesion_certificador").where(
        F.col("profesion_certificador").isNotNull()
    ).distinct().select(
        "profesion_certificador",
        strip_accents_upper_udf(F.col("profesion_certificador")).alias("profession"),
    )
    merged = (
        counts.join(names, "profesion_certificador", "left")
        .groupBy("ano", "profession")
        .agg(F.sum("births").cast("long").alias("births"))
    )
    return merged.withColumn("share", _share(F.col("births"), "ano"))


def department_births(silver: DataFrame, municipalities: DataFrame) -> DataFrame:
    counts = silver.groupBy("municipio_residencia", "ano").agg(F.count("*").alias("births"))
    return (
        with_codes(counts, municipalities)
        .groupBy("department", "ano")
        .agg(
            F.sum("births").cast("long").alias("births"),
            F.countDistinct("muni_code").alias("municipalities"),
        )
    )


def monthly_trend(silver: DataFrame) -> DataFrame:
    counts = (
        silver.where(F.col("ano").isNotNull() & F.col("periodo_de_reporte").isNotNull())
        .groupBy("ano", "periodo_de_reporte")
        .agg(F.count("*").alias("births"))
    )
    ytd = Window.partitionBy("ano").orderBy("periodo_de_reporte").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("ytd", F.sum("births").over(ytd).cast("long"))


def top_municipalities_per_year(silver: DataFrame, municipalities: DataFrame,
                                top: int = 5) -> DataFrame:
    counts = silver.where(F.col("ano").isNotNull()).groupBy("municipio_residencia", "ano").agg(
        F.count("*").alias("births")
    )
    per_code = (
        with_codes(counts, municipalities)
        .where(F.col("muni_code").isNotNull())
        .groupBy("ano", "muni_code")
        .agg(F.sum("births").cast("long").alias("births"))
    )
    rank = F.dense_rank().over(Window.partitionBy("ano").orderBy(F.desc("births")))
    return per_code.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def lower_median_from_counts(counts: DataFrame, group: str, value: str, n: str) -> DataFrame:
    """Exact lower median per group from a (group, value, n) frequency table.

    The table has one row per distinct value, so the window below sorts
    distinct values, never the raw rows of a large group.
    """
    order = Window.partitionBy(group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = Window.partitionBy(group)
    ranked = counts.withColumn("cum", F.sum(n).over(order)).withColumn(
        "total", F.sum(n).over(total)
    )
    return ranked.where(F.col("cum") >= F.ceil(F.col("total") / 2)).groupBy(group).agg(
        F.min(value).alias("median")
    )


def parent_age_gap(silver: DataFrame) -> DataFrame:
    pairs = silver.where(F.col("edad_madre").isNotNull() & F.col("edad_padre").isNotNull())
    gaps = pairs.groupBy("ano", (F.col("edad_padre") - F.col("edad_madre")).alias("gap")).agg(
        F.count("*").alias("n")
    )
    stats = gaps.groupBy("ano").agg(
        F.sum("n").cast("long").alias("pairs"),
        (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("mean_gap"),
    )
    median = lower_median_from_counts(gaps, "ano", "gap", "n").withColumnRenamed(
        "median", "median_gap"
    )
    return stats.join(median, "ano").select("ano", "pairs", "mean_gap", "median_gap")


def reporting_lag(silver: DataFrame) -> DataFrame:
    lag = F.datediff(F.col("ingest_date"), F.to_date("fecha_nacimiento"))
    band = (
        F.when(lag.isNull(), F.lit("unknown"))
        .when(lag < 0, F.lit("<0"))
        .otherwise(_band(lag, BANDS_LAG, unknown=">365"))
    )
    return silver.groupBy("ano", band.alias("band")).agg(F.count("*").alias("births"))


# ------------------------------------------------------------------ approximate


def approx_distinct_municipalities(clean: DataFrame, municipalities: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    per_spelling = clean.groupBy("ingest_date", "municipio_residencia").agg(F.count("*").alias("n"))
    coded = with_codes(per_spelling, municipalities)
    return coded.groupBy("ingest_date").agg(
        F.approx_count_distinct("municipio_residencia", rsd).alias("spellings"),
        F.approx_count_distinct("muni_code", rsd).alias("codes"),
    )


def approx_mother_age_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = silver.where(F.col("ano").isNotNull() & F.col("edad_madre").isNotNull())
    q = F.percentile_approx("edad_madre", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("ano").agg(F.count("*").alias("n"), q.alias("q")).select(
        "ano",
        "n",
        F.col("q")[0].cast("long").alias("p25"),
        F.col("q")[1].cast("long").alias("p50"),
        F.col("q")[2].cast("long").alias("p75"),
    )


def frequent_spellings(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Spellings holding at least `min_share` of all non-null rows, with counts.

    Counts are exact (a partially-aggregated count per spelling); the total
    is one number summed from that reduced table.
    """
    counts = (
        clean.where(F.col("municipio_residencia").isNotNull())
        .groupBy("municipio_residencia")
        .agg(F.count("*").alias("approx_count"))
        .transform(saved)
    )
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.where(F.col("approx_count") >= F.lit(min_share * total)).select(
        F.col("municipio_residencia").alias("municipio"), "approx_count"
    )


def sample_per_batch(silver: DataFrame, k: int = 20, seed: int | None = None,
                     salt_buckets: int = 64) -> DataFrame:
    """Uniform sample of min(k, rows) rows per ingest date, without replacement.

    Every row draws a random key; the k smallest keys per date win.  The
    top-k is taken first within (date, salt) sub-groups and then among the
    at most k * salt_buckets survivors per date, so a date holding a large
    share of all rows is never sorted in one task.
    """
    keyed = silver.select(
        "ingest_date",
        "file_id",
        "row_num",
        F.rand(seed).alias("r"),
        (F.abs(F.xxhash64("file_id", "row_num")) % salt_buckets).alias("salt"),
    )
    local = Window.partitionBy("ingest_date", "salt").orderBy("r")
    survivors = keyed.withColumn("i", F.row_number().over(local)).where(F.col("i") <= k)
    final = Window.partitionBy("ingest_date").orderBy("r")
    return (
        survivors.withColumn("j", F.row_number().over(final))
        .where(F.col("j") <= k)
        .select("ingest_date", "file_id", "row_num")
    )
