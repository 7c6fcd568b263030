"""Low birth weight and preterm births, from columns that hospitals add to the contract's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalflow.functions.text import sql_is_number, sql_truncate_to_long
from natalflow.operators.gold import with_codes

#: Names that the columns go by, the first with a number counting, and the value from which a birth is not at risk.
WEIGHT_GRAMS = ("peso_gramos", "pesogramos"), 2500
WEEKS = ("semanas_de_gestacion", "semanas_gestacion", "no_semanas"), 37


def _measured(names: tuple[str, ...]) -> str:
    """The text of the first of the extra columns `names` that holds a number."""
    return "coalesce(" + ", ".join(f"CASE WHEN {sql_is_number(f'extras.{name}')} THEN extras.{name} END" for name in names) + ")"


def _below(text: str, bound: int) -> Column:
    """Whether a number text is less than a positive whole `bound`, judged by its digits, so fractions are exact."""
    whole = sql_truncate_to_long(text)
    return F.expr(f"coalesce({whole} < {bound}, {text} LIKE '-%')")


def risk_indicators(silver: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per year and department: births, those weighed and under weight, those timed and preterm, and the shares.

    `silver` must have its `extras`.  A share is null where nothing was measured.
    """
    measured = silver.select(
        "ano", "municipio_residencia", F.expr(_measured(WEIGHT_GRAMS[0])).alias("weight"), F.expr(_measured(WEEKS[0])).alias("weeks")
    )
    counts = measured.groupBy("ano", "municipio_residencia").agg(
        F.count("*").alias("births"),
        F.count("weight").alias("weighed"), F.count_if(_below("weight", WEIGHT_GRAMS[1])).alias("low_weight"),
        F.count("weeks").alias("timed"), F.count_if(_below("weeks", WEEKS[1])).alias("preterm"),
    )
    totals = with_codes(counts, municipalities).groupBy("ano", "department").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("births", "weighed", "low_weight", "timed", "preterm")]
    )
    return totals.withColumns({
        "low_weight_share": F.try_divide("low_weight", "weighed"),
        "preterm_share": F.try_divide("preterm", "timed"),
    })
