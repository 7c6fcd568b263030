"""Reports over births sheets: layouts, row shapes, header and value profiles.

Each function takes the sheet model (and raw zone where batches matter) and
returns a DataFrame; per-row work is column expressions and every grouping
is a partially-aggregated `groupBy`, so hot files or dates cost one combine
per task rather than one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalflow.functions import cells as C
from natalflow.functions.text import NULL_TOKENS, WHITESPACE
from natalflow.operators.batches import Batches
from natalflow.operators.cleaning import (
    clean_births_rows,
    clean_values,
    file_types,
    integer_values,
)
from natalflow.session import bounded_broadcast, saved
from natalflow.operators.sheets import (
    UNNAMED_PREFIX,
    BirthsSheets,
    broadcast_within,
    contract_cells,
    long_cells,
    needed_cells,
    row_is_nonempty,
)


def _java_char_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


WS_CLASS = _java_char_class(WHITESPACE)
WS_NOT_SPACE_CLASS = _java_char_class(WHITESPACE.replace(" ", ""))


# ------------------------------------------------------------------ headers


def sheet_header_layouts(sheets: BirthsSheets) -> DataFrame:
    return sheets.layouts.select(
        "file_id", "ingest_date", F.col("n_columns").cast("int").alias("n_columns"), "columns"
    )


def raw_headers(sheets: BirthsSheets) -> DataFrame:
    """One row per births sheet and header position: raw_header, clean_name."""
    return sheets.layouts.select(
        "file_id",
        F.posexplode(F.arrays_zip("raw_columns", "columns")).alias("pos0", "h"),
    ).select(
        "file_id",
        (F.col("pos0") + 1).alias("position"),
        F.col("h.raw_columns").alias("raw_header"),
        F.col("h.columns").alias("clean_name"),
    )


def normalize_header_names(sheets: BirthsSheets) -> DataFrame:
    return raw_headers(sheets).select("raw_header", "clean_name").dropDuplicates(["raw_header"])


def header_collisions(sheets: BirthsSheets) -> DataFrame:
    return (
        raw_headers(sheets)
        .groupBy("file_id", "clean_name")
        .agg(F.sort_array(F.collect_list(F.col("position").cast("int"))).alias("positions"))
        .where(F.size("positions") > 1)
    )


def require_contract_columns(sheets: BirthsSheets) -> DataFrame:
    return sheets.layouts.where(F.size("missing") > 0).select("file_id", "ingest_date", "missing")


def header_label_coverage(sheets: BirthsSheets, header_labels: DataFrame) -> DataFrame:
    labels = header_labels.select("raw_header", F.lit(True).alias("labeled")).dropDuplicates(
        ["raw_header"]
    )
    used = raw_headers(sheets).groupBy("raw_header").agg(
        F.countDistinct("file_id").alias("n_files")
    )
    return used.join(bounded_broadcast(labels), "raw_header", "left").select(
        "raw_header", "n_files", F.coalesce(F.col("labeled"), F.lit(False)).alias("labeled")
    )


# ------------------------------------------------------------------ shapes


def row_shape_report(sheets: BirthsSheets) -> DataFrame:
    """Per births sheet: kept data rows, kept empty rows, dropped trailing rows,
    short rows (kept, non-empty, fewer cells than header columns)."""
    lay = broadcast_within(
        sheets.layouts.select("file_id", "last_row", "n_columns"), sheets.n_files
    )
    rows = sheets.rows.where(F.col("row_num") > 1).join(lay, "file_id")
    kept = F.col("row_num") <= F.col("last_row")
    nonempty = row_is_nonempty("cells")
    counts = rows.groupBy("file_id").agg(
        F.count_if(kept).alias("data_rows"),
        F.count_if(kept & ~nonempty).alias("empty_rows"),
        F.count_if(~kept).alias("trailing_dropped"),
        F.count_if(kept & nonempty & (F.size("cells") < F.col("n_columns"))).alias("short_rows"),
    )
    zero = F.lit(0).cast("long")
    return (
        sheets.layouts.select("file_id")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            *[F.coalesce(F.col(c), zero).alias(c)
              for c in ("data_rows", "empty_rows", "trailing_dropped", "short_rows")],
        )
    )


def births_rows_per_batch(sheets: BirthsSheets, raw_zone: DataFrame) -> DataFrame:
    shapes = row_shape_report(sheets).select("file_id", "data_rows")
    per_date = (
        raw_zone.select("file_id", "ingest_date")
        .join(broadcast_within(shapes, sheets.n_files), "file_id", "left")
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("n_files"),
            F.count("data_rows").alias("n_sheets"),
            F.coalesce(F.sum("data_rows"), F.lit(0)).cast("long").alias("n_rows"),
        )
    )
    per_date = per_date.transform(saved)  # one row per ingest date
    total = per_date.agg(F.sum("n_rows")).first()[0] or 0
    share = F.col("n_rows") / F.lit(total) if total else F.lit(0.0)
    return per_date.withColumn("share", share.cast("double"))


# ------------------------------------------------------------------ text cells


def _text_cells(sheets: BirthsSheets) -> DataFrame:
    """Data-row text cells (kind 's') with their normalized column names."""
    return long_cells(sheets.data()).where(C.kind("cell") == "s")


def trim_text_cells(sheets: BirthsSheets) -> DataFrame:
    cells = _text_cells(sheets).where(C.has_value("cell"))
    return cells.select(
        "file_id", "row_num", "column_name", C.trimmed_text("cell").alias("value")
    )


def blank_to_null(sheets: BirthsSheets) -> DataFrame:
    return (
        trim_text_cells(sheets)
        .where(F.col("value") == "")
        .groupBy("column_name")
        .agg(F.count("*").alias("n_blank"))
    )


def null_token_counts(sheets: BirthsSheets) -> DataFrame:
    text = C.text("cell")
    return (
        _text_cells(sheets)
        .where(text.isin(*NULL_TOKENS))
        .groupBy("column_name", text.alias("token"))
        .agg(F.count("*").alias("n"))
    )


def unusual_whitespace_values(sheets: BirthsSheets) -> DataFrame:
    text = C.text("cell")
    cells = _text_cells(sheets).where(C.has_value("cell"))
    edge = text.rlike(f"^{WS_NOT_SPACE_CLASS}") | text.rlike(f"{WS_NOT_SPACE_CLASS}$")
    only = text.rlike(f"^{WS_CLASS}+$")
    return (
        cells.groupBy("column_name")
        .agg(F.count_if(edge).alias("n"), F.count_if(only).alias("n_only_space"))
        .where((F.col("n") > 0) | (F.col("n_only_space") > 0))
    )


def drop_unnamed_columns(sheets: BirthsSheets) -> DataFrame:
    """Columns named 'unnamed...' and how many data rows hold a value there."""
    lay = sheets.layouts.select(
        "file_id",
        F.expr(
            "filter(transform(columns, (c, i) -> named_struct('name', c, 'p', i)), "
            f"x -> startswith(x.name, '{UNNAMED_PREFIX}'))"
        ).alias("unnamed"),
        "last_row",
    ).where(F.size("unnamed") > 0)
    unnamed = lay.select("file_id", F.explode("unnamed").alias("u")).select(
        "file_id", F.col("u.p").alias("pos0"), F.col("u.name").alias("column_name")
    )
    rows = sheets.rows.join(
        broadcast_within(lay.select("file_id", "unnamed", "last_row"), sheets.n_files), "file_id"
    ).where((F.col("row_num") > 1) & (F.col("row_num") <= F.col("last_row")))
    values = rows.select("file_id", F.explode("unnamed").alias("u"), "cells").select(
        "file_id",
        F.col("u.p").alias("pos0"),
        C.has_value("get(cells, u.p)").alias("has"),
    ).groupBy("file_id", "pos0").agg(F.count_if("has").alias("non_null"))
    return unnamed.join(values, ["file_id", "pos0"], "left").select(
        "file_id",
        "column_name",
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
    )


# ------------------------------------------------------------------ values


def coerce_integer_columns(sheets: BirthsSheets) -> DataFrame:
    return integer_values(sheets).drop("ingest_date")


def fraction_values_in_integer_columns(sheets: BirthsSheets) -> DataFrame:
    contract = sheets.contract
    rows = contract_cells(sheets.data(), contract)
    stacked = rows.select(
        "file_id",
        "row_num",
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("column_name"), F.col(f"c_{n}").alias("cell"))
                for n in contract.integer_columns
            ])
        ).alias("v"),
    ).select("file_id", "row_num", "v.column_name", "v.cell")
    return stacked.where(C.is_fraction_value_trimmed("cell")).select(
        "file_id", "row_num", "column_name", C.kind("cell").alias("kind"), C.text("cell").alias("text")
    )


def out_of_range_rows(sheets: BirthsSheets) -> DataFrame:
    contract = sheets.contract
    values = integer_values(sheets)
    parts = [
        values.where(~F.col(name).between(lo, hi)).select(
            "file_id", "ingest_date", "row_num", F.lit(name).alias("column_name"),
            F.col(name).alias("value"),
        )
        for name, lo, hi in contract.ranges
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cast_categorical_columns(batches: Batches) -> DataFrame:
    """Categoricals of committed rows, rendered by their batch-wide types."""
    contract = batches.contract
    types = batches.judged().select(
        "ingest_date", *[f"t_{c}" for c in contract.categorical_columns]
    )
    rows = batches.cells(colliding=True).join(broadcast_within(types, batches.n_workbooks), "ingest_date", "left")
    return rows.select(
        "file_id",
        "row_num",
        *[C.render_as_string(f"c_{c}", f"t_{c}").alias(c)
          for c in contract.categorical_columns],
    )


# ------------------------------------------------------------------ types


def _committed_long_cells(batches: Batches) -> DataFrame:
    rows = batches.sheets.rows.drop("ingest_date").join(
        broadcast_within(batches.layouts, batches.n_workbooks), "file_id"
    ).where((F.col("row_num") > 1) & (F.col("row_num") <= F.col("last_row")))
    return long_cells(rows)


def _long_type_sums(cells: DataFrame, columns: DataFrame, keys: list[str]) -> DataFrame:
    """Inferred type and value count per key, for every key in `columns`
    (a column with no data rows has no values and so is a double)."""
    classed = cells.select(*keys, C.value_class("cell").alias("cls"))
    flags = C.class_flags("cls")
    sums = classed.groupBy(*keys).agg(
        *[F.sum(expr).cast("long").alias(name) for name, expr in flags.items()]
    )
    names = ("values", "nulls", "bools", "dates", "numbers", "fractions")
    return columns.select(*keys).distinct().join(sums, keys, "left").select(
        *keys,
        C.inferred_type(*[f"coalesce({n}, 0)" for n in names]).alias("inferred_type"),
        F.coalesce(F.col("values"), F.lit(0)).cast("long").alias("n_values"),
    )


def _committed_columns(batches: Batches) -> DataFrame:
    """(ingest_date, file_id, column_name) of every committed usable sheet."""
    return batches.layouts.select("ingest_date", "file_id", F.explode("columns").alias("column_name"))


def infer_column_types(batches: Batches) -> DataFrame:
    """Per batch and column, the single type the cleaning gives it."""
    return _long_type_sums(
        _committed_long_cells(batches), _committed_columns(batches), ["ingest_date", "column_name"]
    )


def column_type_conflicts(batches: Batches) -> DataFrame:
    per_file = _long_type_sums(
        _committed_long_cells(batches), _committed_columns(batches),
        ["ingest_date", "file_id", "column_name"],
    )
    return (
        per_file.groupBy("ingest_date", "column_name")
        .agg(
            F.sort_array(F.collect_set("inferred_type")).alias("types"),
            F.count("*").alias("n_files"),
        )
        .where(F.size("types") > 1)
    )


def null_profile_by_batch(sheets: BirthsSheets) -> DataFrame:
    contract = sheets.contract
    clean = clean_births_rows(sheets)
    agg = clean.groupBy("ingest_date").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in contract.columns],
    )
    return agg.select(
        "ingest_date",
        "n_rows",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null"))
                for c in contract.columns
            ])
        ).alias("p"),
    ).select("ingest_date", "p.column_name", "n_rows", F.col("p.n_null").cast("long").alias("n_null"))


def duplicate_birth_records(sheets: BirthsSheets) -> DataFrame:
    """Cleaned rows identical in all ten contract columns, reported once per group.

    The birth date is compared as text: a date cell as its timestamp, a text
    date as its trimmed text.  Groups are formed with null equal to null.
    """
    contract = sheets.contract
    typed = needed_cells(sheets.usable_data(copies=False), contract=contract).join(
        broadcast_within(file_types(sheets), sheets.n_files), "file_id"
    )
    fecha_text = C.render_as_string("c_fecha_nacimiento", f"'{C.STRING}'")
    cleaned = typed.select(
        "file_id",
        *[
            fecha_text.alias(name) if name == "fecha_nacimiento" else col
            for name, col in zip(contract.columns, clean_values(contract))
        ],
    )
    return (
        cleaned.groupBy(*contract.columns)
        .agg(F.count("*").alias("n_rows"), F.countDistinct("file_id").alias("n_files"))
        .where(F.col("n_rows") >= 2)
    )


def late_reported_births(sheets: BirthsSheets, min_days: int = 180) -> DataFrame:
    rows = contract_cells(sheets.data(), sheets.contract)
    cell = "c_fecha_nacimiento"
    birth = F.to_date(C.to_timestamp(cell))
    return (
        rows.where(C.is_date_value(cell))
        .select("file_id", "row_num", "ingest_date", birth.alias("birth_date"))
        .withColumn("days_late", F.datediff("ingest_date", "birth_date").cast("int"))
        .where(F.col("days_late") > min_days)
    )


def schema_drift_by_batch(batches: Batches) -> DataFrame:
    """Column-set changes between consecutive committed batches."""
    names = batches.sheets.layouts.select("file_id", "columns").join(
        broadcast_within(batches.workbooks, batches.n_workbooks), "file_id"
    )
    per_date = (
        names.select("ingest_date", F.explode("columns").alias("c"))
        .where(~F.col("c").startswith(UNNAMED_PREFIX))
        .groupBy("ingest_date")
        .agg(F.sort_array(F.collect_set("c")).alias("cols"))
    )
    dated = batches.committed_dates.join(per_date, "ingest_date", "left")
    dated = dated.withColumn("cols", F.coalesce("cols", F.array().cast("array<string>")))
    # One row per ingest date: ordering all dates in one window is cheap.
    order = Window.orderBy("ingest_date")
    prev = F.lag("cols").over(order)
    empty = F.array().cast("array<string>")
    return dated.select(
        "ingest_date",
        F.size("cols").cast("int").alias("n_columns"),
        F.when(prev.isNull(), empty).otherwise(F.sort_array(F.array_except("cols", prev))).alias("added"),
        F.when(prev.isNull(), empty).otherwise(F.sort_array(F.array_except(prev, "cols"))).alias("removed"),
    )


def batch_columns(batches: Batches) -> DataFrame:
    """Per date, the data columns of its usable sheets in order of first appearance (files by
    ascending file_id, then position), unnamed ones dropped: ingest_date, cols."""
    names = batches.layouts.select(
        "ingest_date", "file_id", F.posexplode("columns").alias("pos0", "name")
    ).where(
        ~F.col("name").startswith(UNNAMED_PREFIX)
        & ~F.col("name").isin("ingest_date", "file_id", "row_num")
    )
    first_seen = names.groupBy("ingest_date", "name").agg(
        F.min(F.struct("file_id", "pos0")).alias("first")
    )
    return first_seen.groupBy("ingest_date").agg(
        F.sort_array(F.collect_list(F.struct("first", "name"))).alias("cols")
    ).select("ingest_date", F.col("cols.name").alias("cols"))


def batch_summary(batches: Batches) -> DataFrame:
    """Per passing batch: rows published, and its columns (see `batch_columns`)."""
    passed = batches.outcomes().where(F.col("passed")).select("ingest_date", "n_rows")
    return passed.join(batch_columns(batches), "ingest_date", "left").select(
        "ingest_date",
        "n_rows",
        F.coalesce(F.size("cols"), F.lit(0)).cast("long").alias("n_cols"),
        F.coalesce(F.array_join("cols", ","), F.lit("")).alias("columns"),
    )


def batch_volume_anomalies(batches: Batches, history: int = 8, threshold: float = 3.0,
                           min_history: int = 3) -> DataFrame:
    """Flag committed batches whose data-row volume departs from earlier ones.

    The expectation for a date is the mean of the data rows of up to
    `history` earlier committed dates, the spread their standard deviation.
    A date is an anomaly when it lies more than `threshold` spreads away
    (with at least `min_history` earlier dates), or when it has no rows
    although earlier dates had some.
    """
    volumes = batches.value_facts().select("ingest_date", F.col("n_data_rows").alias("n_rows"))
    dated = batches.committed_dates.join(volumes, "ingest_date", "left")
    dated = dated.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
    # One row per ingest date: ordering all dates in one window is cheap.
    prior = Window.orderBy("ingest_date").rowsBetween(-history, -1)
    out = dated.select(
        "ingest_date",
        "n_rows",
        F.avg("n_rows").over(prior).alias("expected"),
        F.stddev_samp("n_rows").over(prior).alias("spread"),
        F.count("n_rows").over(prior).alias("n_prior"),
    )
    z = (F.col("n_rows") - F.col("expected")) / F.nullif(F.col("spread"), F.lit(0.0))
    anomaly = (F.col("n_prior") >= min_history) & (
        (F.abs(z) > threshold) | ((F.col("n_rows") == 0) & (F.col("expected") > 0))
    )
    return out.select(
        "ingest_date", "n_rows", "expected", "spread", z.alias("z_score"),
        F.coalesce(anomaly, F.lit(False)).alias("anomaly"),
    )


def file_reconciliation(batches: Batches, raw_zone: DataFrame) -> DataFrame:
    """Per committed raw file: data rows decoded from its births sheet against
    rows it contributes to the published silver table."""
    sheets = batches.sheets
    decoded = row_shape_report(sheets).select("file_id", F.col("data_rows").alias("decoded"))
    published = batches.silver().groupBy("file_id").agg(F.count("*").alias("published"))
    files = raw_zone.where(F.col("marker")).select("file_id", "ingest_date").dropDuplicates(["file_id"])
    zero = F.lit(0).cast("long")
    return (
        files.join(broadcast_within(decoded, sheets.n_files), "file_id", "left")
        .join(published, "file_id", "left")
        .select(
            "file_id",
            "ingest_date",
            F.coalesce("decoded", zero).alias("decoded"),
            F.coalesce("published", zero).alias("published"),
        )
        .withColumn("matches", F.col("decoded") == F.col("published"))
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what some reports return, over the input tables
# registered as views under their own names.  The name rule is spelled out
# with DuckDB string functions; compatibility letters that NFKD expands
# (ordinal indicators, numero sign) are listed explicitly.


def _sql_normalize(x: str) -> str:
    ws = WHITESPACE
    folded = (
        f"strip_accents(replace(replace(replace(lower(trim({x}, '{ws}')), 'º', 'o'), 'ª', 'a'), '№', 'o'))"
    )
    return (
        f"trim(regexp_replace(regexp_replace(regexp_replace({folded}, '[{ws}]+', '_', 'g'), "
        f"'[^a-z0-9_]', '', 'g'), '_+', '_', 'g'), '_')"
    )


_SQL_RAW_HEADERS = """
b AS (SELECT DISTINCT ON (file_id) file_id, ingest_date, cells
      FROM sheet_rows WHERE sheet_name = 'Nacimientos' AND row_num = 1),
t AS (SELECT file_id, ingest_date,
             list_transform(cells, lambda c, i: CASE WHEN c IS NULL OR c.text IS NULL OR c.text = ''
                                                     THEN 'Unnamed: ' || (i - 1) ELSE c.text END) AS texts
      FROM b),
r AS (SELECT file_id, ingest_date,
             list_transform(texts, lambda x, i:
               CASE WHEN len(list_filter(texts[1:i-1], lambda y: y = x)) = 0 THEN x
                    ELSE x || '.' || len(list_filter(texts[1:i-1], lambda y: y = x)) END) AS raw
      FROM t)
"""

SHEET_HEADER_LAYOUTS_SQL = f"""
WITH {_SQL_RAW_HEADERS}
SELECT file_id, ingest_date, CAST(len(raw) AS INTEGER) AS n_columns,
       list_transform(raw, lambda h: {_sql_normalize('h')}) AS columns
FROM r
"""

NORMALIZE_HEADER_NAMES_SQL = f"""
WITH {_SQL_RAW_HEADERS}, u AS (SELECT DISTINCT unnest(raw) AS raw_header FROM r)
SELECT raw_header, {_sql_normalize('raw_header')} AS clean_name FROM u
"""

_SQL_DATA_ROWS = """
d AS (SELECT DISTINCT ON (file_id, row_num) file_id, ingest_date, row_num, cells
      FROM sheet_rows WHERE sheet_name = 'Nacimientos'),
h AS (SELECT file_id, len(cells) AS n_columns FROM d WHERE row_num = 1),
e AS (SELECT file_id, row_num, len(cells) AS n_cells,
             len(list_filter(cells, lambda c: c IS NOT NULL AND c.text IS NOT NULL AND c.text <> '')) > 0
               AS nonempty
      FROM d WHERE row_num > 1),
l AS (SELECT file_id, coalesce(max(row_num) FILTER (WHERE row_num > 1 AND nonempty), 1) AS last_row
      FROM d LEFT JOIN e USING (file_id, row_num) GROUP BY file_id)
"""

ROW_SHAPE_REPORT_SQL = f"""
WITH {_SQL_DATA_ROWS}
SELECT l.file_id,
       CAST(count(e.row_num) FILTER (WHERE e.row_num <= l.last_row) AS BIGINT) AS data_rows,
       CAST(count(e.row_num) FILTER (WHERE e.row_num <= l.last_row AND NOT e.nonempty) AS BIGINT) AS empty_rows,
       CAST(count(e.row_num) FILTER (WHERE e.row_num > l.last_row) AS BIGINT) AS trailing_dropped,
       CAST(count(e.row_num) FILTER (WHERE e.row_num <= l.last_row AND e.nonempty
                                     AND e.n_cells < coalesce(h.n_columns, 0)) AS BIGINT) AS short_rows
FROM l LEFT JOIN e USING (file_id) LEFT JOIN h USING (file_id)
GROUP BY l.file_id
"""

BIRTHS_ROWS_PER_BATCH_SQL = f"""
WITH {_SQL_DATA_ROWS},
s AS (SELECT l.file_id, count(e.row_num) FILTER (WHERE e.row_num <= l.last_row) AS data_rows
      FROM l LEFT JOIN e USING (file_id) GROUP BY l.file_id),
p AS (SELECT z.ingest_date, CAST(count(*) AS BIGINT) AS n_files, CAST(count(s.file_id) AS BIGINT) AS n_sheets,
             CAST(coalesce(sum(s.data_rows), 0) AS BIGINT) AS n_rows
      FROM raw_zone z LEFT JOIN s USING (file_id) GROUP BY z.ingest_date)
SELECT ingest_date, n_files, n_sheets, n_rows,
       coalesce(n_rows / nullif(sum(n_rows) OVER (), 0), 0.0) AS share
FROM p
"""
