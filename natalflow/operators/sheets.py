"""The births sheet model: deduplicated rows, per-file header layouts, data rows.

`sheet_rows` holds one row per decoded sheet row: file_id, ingest_date,
sheet_name, row_num and cells (array<struct<kind, text>>).  Row 1 of a sheet is
its header.  Everything downstream works on two tables built here:

* `births_rows` - rows of the sheet named exactly 'Nacimientos'; a file read
  twice yields identical copies, which `without_copies` removes;
* `file_layouts` - one row per births sheet: its column names in position
  order, the last non-empty row, collision and missing-column facts and the
  0-based position of every contract column.

The layouts table is small (one row per workbook), so data rows pick up
their column positions with a size-checked broadcast join and every cell is
then read with `get(cells, position)`, a narrow projection with no shuffle.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalflow.contract import BIRTHS, BIRTHS_SHEET, Contract
from natalflow.functions import cells as C
from natalflow.functions.text import normalize_name_udf
from natalflow.session import BROADCAST_MAX_ROWS, bounded_broadcast, saved

UNNAMED_PREFIX = "unnamed"

# A row of the births sheet.  All rows of a file share one ingest_date, so
# keeping it in the key changes nothing but lets a filter on the date reach
# the scan of a one-batch job.
ROW_KEY = ["file_id", "ingest_date", "row_num"]


#: Keys of copied rows that are broadcast at most, at about 100 bytes each; beyond, the join is shuffled.
MAX_COPIED_KEYS = 1_000_000


def copied_keys(rows: DataFrame) -> DataFrame:
    """The keys of rows that are there more than once.

    Each block of 64 neighbouring rows is first counted as one group, with a bit for every row seen.
    Blocks with as many rows as bits hold no copy, so single rows are only counted in the few others.
    """
    own = [k for k in ROW_KEY if k != "row_num"]
    blocks = rows.groupBy(*own, F.expr("shiftright(row_num, 6)").alias("block")).agg(
        F.count("*").alias("n"), F.expr("bit_or(shiftleft(1L, CAST(pmod(row_num, 64) AS INT)))").alias("seen")
    )
    doubtful = saved(blocks.where("NOT bit_count(seen) <=> n").select(*[F.col(k).alias(f"block_{k}") for k in own], "block"), "copied-blocks")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"block_{k}")) for k in own])
    inside = same & F.expr("shiftright(row_num, 6) <=> block")
    return rows.select(*ROW_KEY).join(bounded_broadcast(doubtful, MAX_COPIED_KEYS), inside, "left_semi").groupBy(*ROW_KEY).count().where("count > 1")


def without_copies(rows: DataFrame) -> DataFrame:
    """Each births row once, whatever copies a file read twice has left.

    Copies are found by the numbers that identify a row.  Only rows that have some are shuffled and
    sorted with their cells; all others stay where they are.
    """
    keys = copied_keys(rows)
    keys = saved(keys.select(*[F.col(k).alias(f"copied_{k}") for k in ROW_KEY]), "copied-keys")
    n = keys.count()
    if n == 0:
        return rows
    keys = F.broadcast(keys) if n <= MAX_COPIED_KEYS else keys
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"copied_{k}")) for k in ROW_KEY])
    copied = saved(rows.join(keys, same, "left_semi").dropDuplicates(ROW_KEY), "copied-rows")
    return rows.join(keys, same, "left_anti").unionByName(copied)


def births_rows(sheet_rows: DataFrame, sheet: str = BIRTHS_SHEET) -> DataFrame:
    """Rows of the births sheet as stored, copies included (see `without_copies`)."""
    return sheet_rows.where(F.col("sheet_name") == F.lit(sheet)).select(*ROW_KEY, "cells")


def row_is_nonempty(cells: str) -> Column:
    """A row is non-empty when some cell is present with non-empty text."""
    return C.nonempty_row(cells)


def _file_profiles(sheet_rows: DataFrame, sheet: str) -> DataFrame:
    """Per births sheet: its header cells and its last non-empty data row.

    Copies of a row are identical, so neither part needs deduplication.  The
    last row is a numeric hash aggregate over the scan; only the header rows
    (row 1, one per file) go through the aggregate that carries cell arrays.
    """
    rows = sheet_rows.where(F.col("sheet_name") == F.lit(sheet))
    extent = rows.groupBy("file_id").agg(
        F.max("ingest_date").alias("ingest_date"),
        F.coalesce(
            F.max(F.when((F.col("row_num") > 1) & row_is_nonempty("cells"), F.col("row_num"))),
            F.lit(1),
        ).alias("last_row"),
    )
    headers = rows.where(F.col("row_num") == 1).groupBy("file_id").agg(
        F.first("cells").alias("header")
    )
    return extent.join(headers, "file_id", "left")


def header_cells(profiles: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """One row per header position: raw header text after placeholders and
    repeat suffixes, and its normalized name.  With `labels` (raw_header,
    canonical), a header that is listed there takes the name given to it.

    A missing or empty header cell at 1-based position p is 'Unnamed: {p-1}';
    a text seen again at a later position becomes 'X.1', then 'X.2'.
    """
    exploded = profiles.select(
        "file_id", F.posexplode_outer("header").alias("pos0", "cell")
    ).where(F.col("pos0").isNotNull())
    base = F.expr(
        "CASE WHEN cell IS NULL OR cell.text IS NULL OR cell.text = '' "
        "THEN concat('Unnamed: ', CAST(pos0 AS STRING)) ELSE cell.text END"
    )
    repeat = Window.partitionBy("file_id", "base").orderBy("pos0")
    named = (
        exploded.withColumn("base", base)
        .withColumn("seen", F.row_number().over(repeat) - 1)
        .withColumn(
            "raw_header",
            F.when(F.col("seen") == 0, F.col("base")).otherwise(
                F.concat(F.col("base"), F.lit("."), F.col("seen").cast("string"))
            ),
        )
        .withColumn("clean_name", normalize_name_udf(F.col("raw_header")))
        .select("file_id", (F.col("pos0") + 1).alias("position"), "raw_header", "clean_name")
    )
    if labels is None:
        return named
    given = labels.where("canonical IS NOT NULL").groupBy("raw_header").agg(F.min("canonical").alias("canonical"))
    return named.join(bounded_broadcast(given), "raw_header", "left").select(
        "file_id", "position", "raw_header", F.coalesce("canonical", "clean_name").alias("clean_name")
    )


def file_layouts(profiles: DataFrame, contract: Contract = BIRTHS, labels: DataFrame | None = None) -> DataFrame:
    """One row per births sheet with its layout and contract facts.

    Columns: file_id, ingest_date, last_row, n_columns, raw_columns, columns,
    collision (some name at two positions), missing (required columns absent,
    in contract order) and pos_<name> (0-based, -1 when absent) for every
    contract and record-number column.
    """
    names = header_cells(profiles, labels).groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "raw_header", "clean_name"))).alias("h")
    )
    layout = profiles.join(names, "file_id", "left").select(
        "file_id",
        "ingest_date",
        "last_row",
        F.coalesce(F.col("h.raw_header"), F.array().cast("array<string>")).alias("raw_columns"),
        F.coalesce(F.col("h.clean_name"), F.array().cast("array<string>")).alias("columns"),
    )
    missing = F.filter(
        F.array(*[F.lit(c) for c in contract.required]),
        lambda name: ~F.array_contains(F.col("columns"), name),
    )
    known = ", ".join(f"'{c}'" for c in contract.columns + ("ingest_date", "file_id", "row_num"))
    # Extra columns: named, outside the contract, not 'unnamed...'; their
    # 0-based positions travel with them so rows can pick their cells.
    extras = F.expr(
        "filter(transform(columns, (c, i) -> named_struct('name', c, 'pos', i)), "
        f"x -> NOT startswith(x.name, '{UNNAMED_PREFIX}') AND NOT array_contains(array({known}), x.name))"
    )
    layout = layout.select(
        "*",
        F.size("columns").alias("n_columns"),
        (F.size(F.array_distinct("columns")) < F.size("columns")).alias("collision"),
        missing.alias("missing"),
        extras.alias("extras"),
        *[
            (F.array_position("columns", F.lit(name)) - 1).cast("int").alias(f"pos_{name}")
            for name in contract.columns + contract.record_id_columns
        ],
    )
    return layout


def cell_at(position: Column) -> Column:
    """The cell at a 0-based position of the row, null when absent or short."""
    return F.when(position >= 0, F.get(F.col("cells"), position))


def broadcast_within(df: DataFrame, bound_rows: int) -> DataFrame:
    """Broadcast `df` when a known bound on its rows is small enough."""
    return F.broadcast(df) if bound_rows <= BROADCAST_MAX_ROWS else df


def data_rows(births: DataFrame, layouts: DataFrame, n_layouts: int) -> DataFrame:
    """Data rows (after the header, without trailing empty rows) with their
    file's layout columns attached.  `n_layouts` bounds the layouts table."""
    lay = broadcast_within(layouts.drop("ingest_date"), n_layouts)
    return births.join(lay, "file_id").where(
        (F.col("row_num") > 1) & (F.col("row_num") <= F.col("last_row"))
    )


def contract_cells(rows: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """Add one `c_<name>` cell column per contract and record-number column."""
    return rows.select(
        "*",
        *[
            cell_at(F.col(f"pos_{name}")).alias(f"c_{name}")
            for name in contract.columns + contract.record_id_columns
        ],
    )


def needed_cells(rows: DataFrame, *others: Column, contract: Contract = BIRTHS) -> DataFrame:
    """The data rows with their contract and record-number cells, and `others`.

    The rows are dealt out evenly with the needed cells alone, in parts of bounded size, before any
    value is read.  `present` has a bit for each of these columns that the row's file has.
    """
    names = contract.columns + contract.record_id_columns
    present = " + ".join(f"if(pos_{name} >= 0, {1 << i}, 0)" for i, name in enumerate(names))
    cells = contract_cells(rows, contract)
    return cells.select(*ROW_KEY, F.expr(present).alias("present"), *[f"c_{name}" for name in names], *others).hint("rebalance", *ROW_KEY)


def long_cells(rows: DataFrame) -> DataFrame:
    """One row per data row and header position: column_name, position, cell.

    Exploding the header positions (not the cells) gives short rows their
    missing trailing cells as nulls.
    """
    return rows.select(
        "file_id",
        "ingest_date",
        "row_num",
        "cells",
        F.posexplode("columns").alias("pos0", "column_name"),
    ).select(
        "file_id",
        "ingest_date",
        "row_num",
        "column_name",
        (F.col("pos0") + 1).alias("position"),
        F.get(F.col("cells"), F.col("pos0")).alias("cell"),
    )


class BirthsSheets:
    """Births rows and layouts of one sheet_rows table, built once per job.

    The layouts, one row per workbook, are written to the work folder: every
    join of data rows reads them, and the next job makes its own.
    """

    def __init__(self, sheet_rows: DataFrame, contract: Contract = BIRTHS):
        self.contract = contract
        self.sheet_rows = sheet_rows
        self.stored_rows = births_rows(sheet_rows)
        self.profiles = saved(_file_profiles(sheet_rows, BIRTHS_SHEET), "file-profiles")
        self.layouts = file_layouts(self.profiles, contract).transform(saved)
        self.n_files = self.layouts.count()

    @classmethod
    def of(cls, sheets: DataFrame | BirthsSheets) -> BirthsSheets:
        """The sheets of a sheet_rows table; those that were built already are taken as they are."""
        return sheets if isinstance(sheets, BirthsSheets) else cls(sheets)

    def labelled(self, labels: DataFrame) -> BirthsSheets:
        """The same sheets with the names that `labels` gives to headers; no row is read again for it."""
        other = copy(self)
        other.layouts = file_layouts(self.profiles, self.contract, labels).transform(saved)
        return other

    @cached_property
    def rows(self) -> DataFrame:
        """Births rows, each once."""
        return without_copies(self.stored_rows)

    def data(self, layouts: DataFrame | None = None) -> DataFrame:
        """Data rows joined to `layouts` (by default every births sheet)."""
        lay = self.layouts if layouts is None else layouts
        return data_rows(self.rows, lay, self.n_files)

    def usable_data(self, copies: bool = True) -> DataFrame:
        """Data rows of sheets whose names do not collide, with or without copies."""
        return data_rows(self.stored_rows if copies else self.rows, self.layouts.where(~F.col("collision")), self.n_files)
