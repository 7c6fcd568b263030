"""Open data: births released in as much detail as keeps every released group large enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalflow.operators.gold import BANDS_AGE, _band, with_codes
from natalflow.session import saved

#: Births that must share the released details.
LEAST_BIRTHS = 10
#: What a group is described by, from the finest level to the coarsest.
LEVELS = (
    ("ano", "sex", "muni_code", "edad_madre"),
    ("ano", "sex", "department", "band"),
    ("ano", "sex", "band"),
    ("ano",),
)
DETAILS = ("ano", "sex", "muni_code", "edad_madre", "department", "band")


def assign_levels(silver: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Counts of births by all details, with the level at which they are released, or null if they are withheld.

    At each level only births that no finer level has released are counted, so none is in two
    groups.  Births are first counted by their finest details; the levels work on these counts.
    """
    spelled = silver.groupBy("ano", F.upper("sexo").alias("sex"), "municipio_residencia", "edad_madre").agg(F.count("*").alias("n"))
    cells = (
        with_codes(spelled, municipalities)
        .withColumn("band", _band(F.col("edad_madre"), BANDS_AGE))
        .groupBy(*DETAILS).agg(F.sum("n").alias("births"))
        .withColumn("level", F.lit(None).cast("int"))
    )
    for level, keys in enumerate(LEVELS, 1):
        waiting = F.sum(F.when(F.col("level").isNull(), F.col("births"))).over(Window.partitionBy(*keys))
        cells = cells.withColumn("level", F.coalesce("level", F.when(waiting >= LEAST_BIRTHS, level)))
    return saved(cells, "release-levels")


def released_groups(cells: DataFrame) -> DataFrame:
    """One row per released group; details that its level doesn't tell are null."""
    groups = None
    for level, keys in enumerate(LEVELS, 1):
        told = [F.col(c) if c in keys else F.lit(None).cast(cells.schema[c].dataType).alias(c) for c in DETAILS]
        own = cells.where(F.col("level") == level).groupBy(*keys).agg(F.sum("births").cast("long").alias("births"))
        own = own.select(F.lit(level).alias("level"), *told, "births")
        groups = own if groups is None else groups.unionByName(own)
    return groups


def withheld_births(cells: DataFrame) -> int:
    """How many births are in no released group."""
    return cells.where("level IS NULL").agg(F.coalesce(F.sum("births"), F.lit(0))).first()[0]
