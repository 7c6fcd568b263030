"""Published births as a star schema: a fact table and its municipality, profession and calendar dimensions.

Dimensions are tables that only grow.  A value gets its key when it first appears and keeps it
through every later load.  Null is a value like any other, so no fact lacks a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalflow.functions.text import strip_accents_upper_udf
from natalflow.operators.gold import spelling_codes
from natalflow.plans.storage import Storage, partition_name
from natalflow.session import saved

#: Each dimension's table, the name of its key, and its natural value.
DIMENSIONS = {
    "municipality": ("municipality_key", "muni_code", "string"),
    "profession": ("profession_key", "profession", "string"),
    "calendar": ("date_key", "birth_date", "date"),
}


def read_dimension(spark: SparkSession, base: str, name: str) -> DataFrame:
    key, value, kind = DIMENSIONS[name]
    schema = f"{key} long, {value} {kind}"
    folder = Storage(spark, base).path(name)
    return spark.read.schema(schema).parquet(folder) if Storage(spark, base).exists(folder) else spark.createDataFrame([], schema)


def extend_dimension(spark: SparkSession, base: str, name: str, values: DataFrame) -> DataFrame:
    """Add the `values` (one column) that the dimension lacks, with keys above all that it has; return it.

    New values are written before they are read again, so each has one key for good.
    """
    key, value, _ = DIMENSIONS[name]
    known = read_dimension(spark, base, name)
    new = values.distinct().join(known, values[value].eqNullSafe(known[value]), "left_anti")
    first = (known.agg(F.max(key)).first()[0] or 0) + 1
    keyed = saved(new.select((F.monotonically_increasing_id() + first).alias(key), value), f"new-{name}")
    if not keyed.isEmpty():
        keyed.write.mode("append").parquet(Storage(spark, base).path(name))
    return read_dimension(spark, base, name)


def load_star_schema(spark: SparkSession, silver: DataFrame, municipalities: DataFrame, base: str) -> None:
    """Load silver rows: their facts replace those of the same ingest dates, and other dates stay.

    Rows carry their natural values to the dimensions; spellings are matched once each.
    """
    codes = spelling_codes(silver, municipalities).select("municipio_residencia", "muni_code")
    spelled = silver.select("profesion_certificador").where("profesion_certificador IS NOT NULL").distinct()
    professions = spelled.select("profesion_certificador", strip_accents_upper_udf("profesion_certificador").alias("profession"))
    rows = saved(
        silver.join(codes, "municipio_residencia", "left").join(professions, "profesion_certificador", "left")
        .select("ingest_date", "file_id", "row_num", "muni_code", "profession", F.to_date("fecha_nacimiento").alias("birth_date")),
        "facts",
    )
    facts = rows
    for name, (key, value, _) in DIMENSIONS.items():
        values = rows.select(value)
        if name == "municipality":
            values = values.union(municipalities.select(value))
        dimension = extend_dimension(spark, base, name, values).withColumnRenamed(value, "natural")
        facts = facts.join(dimension, F.col(value).eqNullSafe(F.col("natural"))).drop("natural", value)
    storage = Storage(spark, f"{base}/births")
    staged = storage.new_staging()
    facts.write.partitionBy("ingest_date").parquet(staged)
    for day in [r["ingest_date"] for r in rows.select("ingest_date").distinct().collect()]:
        part = partition_name("ingest_date", day)
        storage.swap_in(f"{staged}/{part}", part)


def read_births(spark: SparkSession, base: str) -> DataFrame:
    """Every fact with its keys and the values that the dimensions give for them."""
    keys = ", ".join(f"{key} long" for key, _, _ in DIMENSIONS.values())
    facts = spark.read.schema(f"file_id long, row_num long, {keys}, ingest_date date").parquet(f"{base}/births")
    for name, (key, _, _) in DIMENSIONS.items():
        facts = facts.join(read_dimension(spark, base, name), key)
    return facts.select("file_id", "row_num", *[c for key, value, _ in DIMENSIONS.values() for c in (key, value)])
