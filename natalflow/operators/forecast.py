"""How many births a month will have once its late reports are in."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalflow.operators.sheets import broadcast_within
from natalflow.session import saved


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def delay_factors(counts: DataFrame, latest: int, longest: int) -> dict[int, float]:
    """By how much reports with a delay of d months raise what had been reported before, for d from 1 to `longest`.

    Every month that is at least d months old counts, by all of its births.  `counts` has the
    births by month number and delay.
    """
    months = counts.select("month").distinct()
    delays = months.select("month", F.explode(F.sequence(F.lit(0), F.least(F.lit(latest) - F.col("month"), F.lit(longest)))).alias("delay"))
    filled = delays.join(counts, ["month", "delay"], "left").fillna(0, ["n"])
    so_far = F.sum("n").over(Window.partitionBy("month").orderBy("delay"))
    sums = filled.withColumn("so_far", so_far).groupBy("delay").agg(F.sum("so_far").alias("now"), F.sum(F.col("so_far") - F.col("n")).alias("before"))
    found = {r["delay"]: r["now"] / r["before"] if r["before"] else 1.0 for r in sums.where("delay > 0").collect()}
    return {d: found.get(d, 1.0) for d in range(1, longest + 1)}


def expected_births(silver: DataFrame) -> DataFrame:
    """Reported and expected births per month: month (its first day), reported, expected.

    A month is raised by the factor of every delay that its reports haven't had time for.  Births
    without a date or reported before their date don't count.
    """
    born = F.to_date("fecha_nacimiento")
    rows = silver.where(born <= F.col("ingest_date")).select(_month_number(born).alias("month"), _month_number(F.col("ingest_date")).alias("reported"))
    counts = saved(rows.groupBy("month", (F.col("reported") - F.col("month")).alias("delay")).agg(F.count("*").alias("n")), "reporting-delays")
    latest, longest = counts.agg(F.max(F.col("month") + F.col("delay")), F.max("delay")).first()
    if latest is None:
        return silver.sparkSession.createDataFrame([], "month date, reported long, expected double")
    factors = delay_factors(counts, latest, longest)
    raised = [(age, math.prod((factors[d] for d in range(age + 1, longest + 1)), start=1.0)) for age in range(longest + 1)]
    ratios = broadcast_within(silver.sparkSession.createDataFrame(raised, "age int, ratio double"), len(raised))
    months = counts.groupBy("month").agg(F.sum("n").alias("reported")).withColumn("age", F.lit(latest) - F.col("month"))
    return months.join(ratios, "age", "left").select(
        F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1)).alias("month"),
        "reported",
        (F.col("reported") * F.coalesce("ratio", F.lit(1.0))).alias("expected"),
    )
