"""Batches: the committed workbooks of one ingest date, judged and refined together.

A batch passes when every committed workbook has the births sheet, no sheet
has colliding or missing columns, no integer column inferred numeric holds a
fraction and no value breaks a contract range.  All dates are judged at once
by aggregates grouped by ingest_date, so a backfill over every date is a
single distributed job rather than a loop of per-date jobs; each date still
passes or fails on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalflow.contract import REJECT_REASONS
from natalflow.functions import cells as C
from natalflow.operators.cleaning import (
    FLAG_NAMES,
    clean_values,
    record_id,
    type_flag_sums,
    typed_columns,
    with_value_classes,
)
from natalflow.operators.sheets import ROW_KEY, BirthsSheets, broadcast_within, needed_cells
from natalflow.session import bounded_broadcast, saved

SILVER_COLUMNS = (
    "ingest_date",
    "file_id",
    "row_num",
    "ano",
    "periodo_de_reporte",
    "sexo",
    "fecha_nacimiento",
    "edad_madre",
    "municipio_residencia",
    "edad_padre",
    "nivel_educativo_madre",
    "nivel_educativo_padre",
    "profesion_certificador",
)


def is_workbook_name(name: Column) -> Column:
    """A workbook: name ends in '.xlsx' (any case) and is not a '~$' lock file."""
    return F.lower(name).endswith(".xlsx") & ~name.startswith("~$")


def committed_workbooks(raw_zone: DataFrame, ingest_date=None) -> DataFrame:
    """Raw files with a completion marker that are workbooks: file_id, ingest_date.

    `ingest_date` restricts them to one date (a value) or to a set of dates
    (a DataFrame with an ingest_date column).
    """
    raw = raw_zone.where(F.col("marker") & is_workbook_name(F.col("file_name")))
    if isinstance(ingest_date, DataFrame):
        dates = bounded_broadcast(ingest_date.select("ingest_date").distinct())
        raw = raw.join(dates, "ingest_date", "left_semi")
    elif ingest_date is not None:
        raw = raw.where(F.col("ingest_date") == F.lit(str(ingest_date)).cast("date"))
    return raw.select("file_id", "ingest_date").dropDuplicates(["file_id"])


class Batches:
    """Per-date judgement and refinement of the committed births workbooks."""

    def __init__(self, sheets: BirthsSheets, raw_zone: DataFrame, ingest_date=None):
        self.sheets = sheets
        self.contract = sheets.contract
        self.workbooks = committed_workbooks(raw_zone, ingest_date).transform(saved)
        self.n_workbooks = self.workbooks.count()
        self.ingest_date = ingest_date
        self.committed_dates = raw_zone.where("marker").select("ingest_date").distinct()
        # Layouts of committed workbooks whose names do not collide (a
        # colliding sheet rejects its batch and has no usable columns).
        self.layouts = sheets.layouts.where(~F.col("collision")).drop("ingest_date").join(
            broadcast_within(self.workbooks, self.n_workbooks), "file_id"
        )

    # ------------------------------------------------------------ facts

    def file_facts(self) -> DataFrame:
        """Per date: workbook count and the file-level reject flags."""
        lay = self.sheets.layouts.select(
            "file_id", F.lit(True).alias("has_sheet"), "collision", "missing"
        )
        return (
            self.workbooks.join(broadcast_within(lay, self.sheets.n_files), "file_id", "left")
            .groupBy("ingest_date")
            .agg(
                F.count("*").alias("n_files"),
                F.max(F.col("has_sheet").isNull()).alias("missing_sheet"),
                F.max(F.coalesce(F.col("collision"), F.lit(False))).alias("name_collision"),
                F.max(F.coalesce(F.size("missing") > 0, F.lit(False))).alias("missing_columns"),
            )
        )

    def cells(self, *others: Column, colliding: bool = False) -> DataFrame:
        """Data rows of committed births sheets, each once, as `needed_cells` has them.

        Sheets whose names collide are left out unless they are asked for.
        """
        layouts = self.layouts
        if colliding:
            layouts = self.sheets.layouts.drop("ingest_date").join(self.workbooks, "file_id")
        rows = self.sheets.rows
        if self.ingest_date is not None and not isinstance(self.ingest_date, DataFrame):
            rows = rows.where(F.col("ingest_date") == F.lit(str(self.ingest_date)).cast("date"))
        rows = rows.drop("ingest_date")
        data = rows.join(
            broadcast_within(layouts, self.n_workbooks), "file_id"
        ).where((F.col("row_num") > 1) & (F.col("row_num") <= F.col("last_row")))
        return needed_cells(data, *others, contract=self.contract)

    def value_facts(self, keys: tuple[str, ...] = ("ingest_date",), cells: DataFrame | None = None) -> DataFrame:
        """Per key (a date, or a date and file): data rows, flag sums (for
        types) and range violations.  `cells` may be given if they are stored already."""
        columns = typed_columns(self.contract)
        rows = with_value_classes(self.cells() if cells is None else cells, columns, self.contract).select(
            *ROW_KEY,
            *[F.col(f"k_{c}") for c in columns],
            *[C.to_integer(f"c_{name}").alias(f"v_{name}") for name, _lo, _hi in self.contract.ranges],
        )
        violations = [
            F.count_if(~F.col(f"v_{name}").between(lo, hi)).alias(f"{name}__violations")
            for name, lo, hi in self.contract.ranges
        ]
        return rows.groupBy(*keys).agg(
            F.count("*").alias("n_data_rows"),
            *type_flag_sums(rows, list(keys), columns),
            *violations,
        )

    def judged(self, cells: DataFrame | None = None) -> DataFrame:
        """One row per date: reject flags, types and counts (small, per date)."""
        facts = self.file_facts().join(self.value_facts(cells=cells), "ingest_date", "left")
        return judgement(facts, self.contract, ["ingest_date"])

    # ------------------------------------------------------------ outputs

    def outcomes(self) -> DataFrame:
        """ingest_date, passed, reason, n_files, n_rows (0 when rejected)."""
        return self.judged().select(
            "ingest_date",
            "passed",
            "reason",
            "n_files",
            F.when(F.col("passed"), F.col("n_data_rows")).otherwise(F.lit(0)).alias("n_rows"),
        )

    def silver(self, with_record_id: bool = False, passing: DataFrame | None = None) -> DataFrame:
        """Cleaned rows of every passing date, with batch-wide types.

        `passing` (ingest_date and t_<column> types of the passing dates) may
        be given when the judgement was already collected.
        """
        if passing is None:
            passing = self.judged().where(F.col("passed")).select(
                "ingest_date", *[f"t_{c}" for c in typed_columns(self.contract)]
            )
        rows = self.cells(extra_values().alias("extras")).join(broadcast_within(passing, self.n_workbooks), "ingest_date")
        extra = [record_id(self.contract).alias("record_id")] if with_record_id else []
        return rows.select("ingest_date", "file_id", "row_num", *clean_values(self.contract), *extra, "extras")

    def range_checks(self) -> DataFrame:
        """Two rows per date: each range rule and its violation count."""
        judged = self.judged()
        parts = [
            judged.select(
                "ingest_date",
                F.lit(name).alias("column_name"),
                F.lit(lo).cast("long").alias("lo"),
                F.lit(hi).cast("long").alias("hi"),
                F.col(f"{name}__violations").cast("long").alias("violations"),
            )
            for name, lo, hi in self.contract.ranges
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def extra_values() -> Column:
    """Map of the row's extra (non-contract) columns to their trimmed text;
    null and blank values are left out.  Each cell is looked up and read once."""
    value = C.sql_render_or_blank("x.cell", f"'{C.STRING}'")
    return F.expr(
        "map_from_entries(filter(transform(transform(extras, x -> named_struct('name', x.name, 'cell', get(cells, x.pos))), "
        f"x -> named_struct('key', x.name, 'value', {value})), e -> e.value <> ''))"
    )


def judgement(facts: DataFrame, contract, keys: list[str]) -> DataFrame:
    """Reason, types and counts from a table of batch facts.

    `facts` holds, per key: n_files; the booleans missing_sheet,
    name_collision and missing_columns; n_data_rows; `<column>__<flag>` type
    flag sums and `<column>__violations` counts (nulls read as zero).
    """
    columns = typed_columns(contract)
    zero = F.lit(0)
    fraction = F.lit(False)
    for name in contract.integer_columns:
        numeric = F.coalesce(F.col(f"{name}__numbers"), zero) == F.coalesce(F.col(f"{name}__values"), zero)
        has_fraction = F.coalesce(F.col(f"{name}__fractions"), zero) > 0
        fraction = fraction | (numeric & has_fraction)
    flags = {
        "missing_sheet": F.coalesce(F.col("missing_sheet"), F.lit(False)),
        "name_collision": F.coalesce(F.col("name_collision"), F.lit(False)),
        "missing_columns": F.coalesce(F.col("missing_columns"), F.lit(False)),
        "fraction_in_integer": fraction,
    }
    for name, _lo, _hi in contract.ranges:
        flags[f"{name}_range"] = F.coalesce(F.col(f"{name}__violations"), zero) > 0
    reason = F.lit(None).cast("string")
    for rule in reversed(REJECT_REASONS):
        reason = F.when(flags[rule], F.lit(rule)).otherwise(reason)
    filled = {
        f"{name}__{flag}": f"coalesce({name}__{flag}, 0)"
        for name in columns
        for flag in FLAG_NAMES
    }
    types = [
        C.inferred_type(*[filled[f"{name}__{flag}"] for flag in FLAG_NAMES]).alias(f"t_{name}")
        for name in columns
    ]
    return facts.select(
        *keys,
        reason.alias("reason"),
        "n_files",
        F.coalesce(F.col("n_data_rows"), zero).alias("n_data_rows"),
        *types,
        *[F.coalesce(F.col(f"{n}__violations"), zero).alias(f"{n}__violations")
          for n, _lo, _hi in contract.ranges],
    ).withColumn("passed", F.col("reason").isNull())
