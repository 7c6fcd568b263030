"""What arrives over time: values that drift, hospitals that fall silent, workbooks that repeat others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalflow.operators.batches import Batches
from natalflow.operators.cleaning import record_id
from natalflow.operators.sheets import BirthsSheets, broadcast_within, contract_cells
from natalflow.session import bounded_broadcast, saved

#: Columns with values that recur from batch to batch.
COMPARED = (
    "sexo", "edad_madre", "municipio_residencia", "edad_padre",
    "nivel_educativo_madre", "nivel_educativo_padre", "profesion_certificador",
)


def value_drift(silver: DataFrame, columns: tuple[str, ...] = COMPARED) -> DataFrame:
    """Per date and column, how far its values are from those of all earlier dates.

    `drift` is the total variation distance between the shares of the values, null being a value:
    0 for equal shares, 1 if no value is common, null for the first date.  `unseen_rows` are rows
    whose value no earlier date has.

    Both distributions add up to 1, so what some values gained is what others lost, and the gains
    alone, found among the date's own values, give the distance.  Rows are counted per value before
    anything else; the windows run over those counts.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = silver.select("ingest_date", F.inline(pairs)).groupBy("ingest_date", "column_name", "value").agg(F.count("*").alias("n"))
    before = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = counts.withColumn("n_before", F.coalesce(F.sum("n").over(before.partitionBy("column_name", "value")), F.lit(0)))
    # One row per date and column: few enough for one task per column.
    totals = counts.groupBy("ingest_date", "column_name").agg(F.sum("n").alias("n_rows"))
    totals = totals.withColumn("rows_before", F.sum("n_rows").over(before.partitionBy("column_name")))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    gain = F.greatest(exact("n") * exact("rows_before") - exact("n_before") * exact("n_rows"), F.lit(0).cast("decimal(38,0)"))
    gains = seen.join(totals, ["ingest_date", "column_name"]).groupBy("ingest_date", "column_name", "n_rows", "rows_before").agg(
        F.sum(gain).cast("double").alias("gained"), F.sum(F.when(F.col("n_before") == 0, F.col("n")).otherwise(0)).alias("unseen_rows")
    )
    whole = (exact("n_rows") * exact("rows_before")).cast("double")
    return gains.select("ingest_date", "column_name", "n_rows", F.when(F.col("rows_before") > 0, F.col("gained") / whole).alias("drift"), "unseen_rows")


def hospital_completeness(batches: Batches, raw_zone: DataFrame) -> DataFrame:
    """Per hospital and month: its workbooks, those published, their births, and for how long it has been silent.

    The hospital is the second part of a workbook's name (`nac_ABC_202401.xlsx`), case aside; names
    without one make a group of their own.  Every hospital has a row for each month between the
    first and the last workbook of any.
    """
    part = F.regexp_extract("file_name", r"^[^_]*_([^_.]*)", 1)
    names = raw_zone.select("file_id", F.upper(F.nullif(part, F.lit(""))).alias("hospital")).dropDuplicates(["file_id"])
    judged = saved(batches.judged(), "judged")
    births = batches.silver(passing=judged.where("passed")).groupBy("file_id").agg(F.count("*").alias("births"))
    files = batches.workbooks.join(names, "file_id").join(judged.select("ingest_date", "passed"), "ingest_date").join(births, "file_id", "left")
    # Months are counted from year 0; the driver learns the first and the last.
    month = F.year("ingest_date") * 12 + F.month("ingest_date") - 1
    sent = saved(files.groupBy("hospital", month.alias("month")).agg(
        F.count("*").alias("n_files"), F.count_if("passed").alias("n_published"), F.coalesce(F.sum("births"), F.lit(0)).alias("births")
    ), "hospital-months")
    first, last = sent.agg(F.coalesce(F.min("month"), F.lit(0)), F.coalesce(F.max("month"), F.lit(0))).first()
    every = sent.select("hospital").distinct().withColumn("month", F.explode(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))))
    both = every.alias("e").join(sent.alias("s"), F.expr("e.hospital <=> s.hospital AND e.month = s.month"), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_files", "n_published", "births")]
    so_far = Window.partitionBy("hospital").orderBy("month")
    heard = F.coalesce(F.max(F.when(F.col("n_files") > 0, F.col("month"))).over(so_far), F.lit(first) - 1)
    return both.select("e.hospital", "e.month", *counts).select(
        "hospital", F.expr("make_date(month div 12, month % 12 + 1, 1)").alias("month"), "n_files", "n_published", "births",
        (F.col("month") - heard).cast("long").alias("months_silent"),
    )


def overlapping_workbooks(sheets: BirthsSheets, raw_zone: DataFrame) -> DataFrame:
    """Pairs of committed files that report some of the same births, by record number.

    Births that the same files report are counted together first, so a large workbook that was sent
    again makes one row and not one for each birth.  A pair's shares are those of each file's births.
    """
    committed = bounded_broadcast(raw_zone.where("marker").select("file_id").distinct())
    cells = contract_cells(sheets.usable_data(), sheets.contract)
    births = cells.select("file_id", record_id(sheets.contract).alias("record_id")).where("record_id is not null")
    births = births.join(committed, "file_id", "left_semi")
    holders = births.groupBy("record_id").agg(F.sort_array(F.collect_set("file_id")).alias("files"))
    groups = saved(holders.groupBy("files").agg(F.count("*").alias("n")), "shared-births")
    sizes = groups.select(F.explode("files").alias("file_id"), "n").groupBy("file_id").agg(F.sum("n").alias("size"))
    others = groups.where(F.size("files") > 1).select("files", "n", F.posexplode("files").alias("at", "file_id"))
    pairs = others.select("file_id", "n", F.explode(F.expr("slice(files, at + 2, size(files))")).alias("other_file_id"))
    shared = pairs.groupBy("file_id", "other_file_id").agg(F.sum("n").alias("shared"))
    own, other = (broadcast_within(sizes.toDF(key, size), sheets.n_files) for key, size in (("file_id", "own"), ("other_file_id", "other")))
    return shared.join(own, "file_id").join(other, "other_file_id").select(
        "file_id", "other_file_id", "shared", (F.col("shared") / F.col("own")).alias("share_of_file"), (F.col("shared") / F.col("other")).alias("share_of_other")
    )
