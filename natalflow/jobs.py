"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet`: sheet_rows (decoded
workbook rows), raw_zone (catalog of landed files), source_files (files in
the drop folders, with bytes), run_requests, municipalities and
header_labels.  Jobs that publish (refine, land, warehouse load, streams)
write under the session's shared work folder (`spark.checkpoint.dir`) and
return what they published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalflow.contract import BIRTHS, BIRTHS_SHEET
from natalflow.operators import forecast, gold, headers, monitoring, neonatal, raw, records, release, reports
from natalflow.operators.batches import Batches
from natalflow.operators.cleaning import clean_births_rows as _clean_births_rows
from natalflow.operators.sheets import BirthsSheets
from natalflow.plans import daily, erasure, from_sources, full_width, gold_layer, landing, record_table, recovery, refine, requests, star_schema, unified, warehouse
from natalflow.sources import workbook
from natalflow.streaming import streams
from natalflow.session import configure, new_work_dir, read_table, work_root

DEFAULT_BATCH_DATE = "2024-01-02"


def _sheets(spark: SparkSession, data_dir: str) -> BirthsSheets:
    configure(spark)
    return BirthsSheets(read_table(spark, data_dir, "sheet_rows"))


def _batches(spark: SparkSession, data_dir: str, ingest_date=None) -> Batches:
    sheets = _sheets(spark, data_dir)
    return Batches(sheets, read_table(spark, data_dir, "raw_zone"), ingest_date)


# ------------------------------------------------------------------ headers and shapes


def sheet_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each births sheet's normalized column names in position order."""
    return reports.sheet_header_layouts(_sheets(spark, data_dir))


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw header text of the births sheets with its normalized name."""
    return reports.normalize_header_names(_sheets(spark, data_dir))


def header_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets where different headers normalize to the same name."""
    return reports.header_collisions(_sheets(spark, data_dir))


def require_contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets missing required contract columns, listed in contract order."""
    return reports.require_contract_columns(_sheets(spark, data_dir))


def header_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw header spellings, how many files use them and whether they are labeled."""
    return reports.header_label_coverage(
        _sheets(spark, data_dir), read_table(spark, data_dir, "header_labels")
    )


def row_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: kept, empty, trailing and short data rows."""
    return reports.row_shape_report(_sheets(spark, data_dir))


def births_rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, births sheets and data rows per ingest date, with each date's share."""
    return reports.births_rows_per_batch(
        _sheets(spark, data_dir), read_table(spark, data_dir, "raw_zone")
    )


def drop_unnamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns dropped for an 'unnamed' name, with how much data they held."""
    return reports.drop_unnamed_columns(_sheets(spark, data_dir))


# ------------------------------------------------------------------ values


def trim_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text value stripped with the full Unicode white-space set."""
    return reports.trim_text_cells(_sheets(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, text values that become null because they are blank."""
    return reports.blank_to_null(_sheets(spark, data_dir))


def null_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column and token, text cells read as null tokens."""
    return reports.null_token_counts(_sheets(spark, data_dir))


def unusual_whitespace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, values with white space an ASCII trim would miss."""
    return reports.unusual_whitespace_values(_sheets(spark, data_dir))


def coerce_integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, period and both parents' ages parsed into bigint."""
    return reports.coerce_integer_columns(_sheets(spark, data_dir))


def fraction_values_in_integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional numbers found in the integer columns."""
    return reports.fraction_values_in_integer_columns(_sheets(spark, data_dir))


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose mother's age or year breaks the contract range."""
    return reports.out_of_range_rows(_sheets(spark, data_dir))


def cast_categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four categoricals rendered as text by their batch-wide type."""
    return reports.cast_categorical_columns(_batches(spark, data_dir))


def clean_births_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every births sheet cleaned on its own, nothing rejected."""
    return _clean_births_rows(_sheets(spark, data_dir))


def null_profile_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and contract column, how many cleaned values are null."""
    return reports.null_profile_by_batch(_sheets(spark, data_dir))


def duplicate_birth_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births reported more than once: rows equal in all contract columns."""
    return reports.duplicate_birth_records(_sheets(spark, data_dir))


def late_reported_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births reported more than 180 days after the birth date."""
    return reports.late_reported_births(_sheets(spark, data_dir))


# ------------------------------------------------------------------ types and batches


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and column, the single inferred type and its value count."""
    return reports.infer_column_types(_batches(spark, data_dir))


def column_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose per-file type differs inside one batch."""
    return reports.column_type_conflicts(_batches(spark, data_dir))


def schema_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added and removed from one committed batch to the next."""
    return reports.schema_drift_by_batch(_batches(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, values outside the contract ranges."""
    return _batches(spark, data_dir).range_checks()


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed ingest date: passes or the first rule that rejects it."""
    return _batches(spark, data_dir).outcomes()


# ------------------------------------------------------------------ refine and publish


def _silver_base(spark: SparkSession) -> str:
    return new_work_dir(spark, "silver")


def refine_batch(spark: SparkSession, data_dir: str, ingest_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Refine one ingest date into a silver partition; no rows when rejected."""
    configure(spark)
    base = _silver_base(spark)
    try:
        refine.refine_batch(
            spark, read_table(spark, data_dir, "sheet_rows"),
            read_table(spark, data_dir, "raw_zone"), base, ingest_date,
        )
    except refine.BatchRejected:
        return spark.createDataFrame([], refine.SILVER_SCHEMA)
    return refine.read_silver(spark, base, ingest_date)


def refine_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every committed date; the published silver rows read back."""
    configure(spark)
    base = _silver_base(spark)
    refine.refine_all_batches(
        spark, read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "raw_zone"), base
    )
    return refine.read_silver(spark, base)


def publish_silver_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then list each published partition with its rows and marker."""
    configure(spark)
    base = _silver_base(spark)
    refine.refine_all_batches(
        spark, read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "raw_zone"), base
    )
    return refine.published_partitions(spark, base)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passing batch: published rows, column count and column names."""
    return reports.batch_summary(_batches(spark, data_dir))


# ------------------------------------------------------------------ gold


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows refine_all_batches publishes, computed without writing them."""
    return _batches(spark, data_dir).silver()


def _municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipalities")


def municipality_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality spelling with its matched code and row count."""
    clean = _clean_births_rows(_sheets(spark, data_dir))
    return gold.municipality_standardization(clean, _municipalities(spark, data_dir))


def gold_births_by_municipality_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published births per municipality code, year and reporting period."""
    return gold.births_by_municipality_month(_silver(spark, data_dir), _municipalities(spark, data_dir))


def gold_births_by_sex_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published births per year and sex, with the share of the year."""
    return gold.births_by_sex_year(_silver(spark, data_dir))


def gold_mother_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published births per year and five-year band of the mother's age."""
    return gold.mother_age_bands(_silver(spark, data_dir))


def gold_parent_education_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published births by mother's and father's education level."""
    return gold.parent_education_crosstab(_silver(spark, data_dir))


def gold_certifier_profession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, certifying professions and their share of births."""
    return gold.certifier_profession_share(_silver(spark, data_dir))


def gold_department_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published births per department and year, with matched municipalities."""
    return gold.department_births(_silver(spark, data_dir), _municipalities(spark, data_dir))


def gold_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births per year and period with the running total inside the year."""
    return gold.monthly_trend(_silver(spark, data_dir))


def gold_top_municipalities_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five municipalities by births each year, ties included."""
    return gold.top_municipalities_per_year(_silver(spark, data_dir), _municipalities(spark, data_dir))


def gold_parent_age_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: pairs, mean and lower median of father's minus mother's age."""
    return gold.parent_age_gap(_silver(spark, data_dir))


def gold_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published births per year by band of days from birth to ingest."""
    return gold.reporting_lag(_silver(spark, data_dir))


def approx_distinct_municipalities_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, estimated distinct municipality spellings and matched codes."""
    clean = _clean_births_rows(_sheets(spark, data_dir))
    return gold.approx_distinct_municipalities(clean, _municipalities(spark, data_dir))


def approx_mother_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, approximate quartiles of the mother's age."""
    return gold.approx_mother_age_quantiles(_silver(spark, data_dir))


def approx_frequent_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality spellings making up at least one percent of rows."""
    return gold.frequent_spellings(_clean_births_rows(_sheets(spark, data_dir)))


def review_sample_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform random sample of up to 20 published rows per batch."""
    return gold.sample_per_batch(_silver(spark, data_dir))


# ------------------------------------------------------------------ raw zone and requests


def resolve_ingest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run request's date text resolved to the batch date it assigns."""
    configure(spark)
    return raw.resolve_ingest_dates(read_table(spark, data_dir, "run_requests")).select(
        "request_id", "job", "ingest_date", "valid"
    )


def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source file's name, byte count, hash and modification time."""
    configure(spark)
    return raw.source_manifest(read_table(spark, data_dir, "source_files"))


def pending_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing request, the source files with no committed copy yet."""
    configure(spark)
    return raw.pending_source_files(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "raw_zone"),
    )


def skipped_changed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources the skip rule ignores although they differ from the landed copy."""
    configure(spark)
    return raw.skipped_changed_sources(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "raw_zone"),
    )


def read_raw_partition(spark: SparkSession, data_dir: str, ingest_date: str = DEFAULT_BATCH_DATE,
                       file_name: str | None = None) -> DataFrame:
    """Committed raw files of one date; not-found error when none match."""
    configure(spark)
    return raw.read_raw_partition(read_table(spark, data_dir, "raw_zone"), ingest_date, file_name)


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest date: files, committed files, bytes and workbooks."""
    configure(spark)
    return raw.raw_zone_inventory(read_table(spark, data_dir, "raw_zone"))


def uncommitted_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files left without a completion marker by an interrupted landing."""
    configure(spark)
    return raw.uncommitted_raw_files(read_table(spark, data_dir, "raw_zone"))


def late_modified_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed raw files modified after the end of their ingest date."""
    configure(spark)
    return raw.late_modified_raw_files(read_table(spark, data_dir, "raw_zone"))


def repeated_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that would run the same job for the same batch again."""
    configure(spark)
    return raw.repeated_run_requests(read_table(spark, data_dir, "run_requests"))


def land_requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every request's files into a dated raw zone; the landed files."""
    configure(spark)
    raw_base = new_work_dir(spark, "raw")
    landing.land_requested_files(
        spark,
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "raw_zone"),
        raw_base,
    )
    return landing.read_raw(spark, raw_base).select(
        "request_id", "ingest_date", "file_name", "length", "sha256"
    )


def scheduled_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the requests, then refine each requested date once if committed."""
    configure(spark)
    return daily.scheduled_daily_run(
        spark,
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "raw_zone"),
        read_table(spark, data_dir, "sheet_rows"),
        new_work_dir(spark, "daily"),
    )


# ------------------------------------------------------------------ records


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.record_versions(_sheets(spark, data_dir), read_table(spark, data_dir, "raw_zone"))


def _record_table(spark: SparkSession, data_dir: str, versions: DataFrame | None = None) -> str:
    """A fresh table of records with every committed batch merged into it."""
    base = new_work_dir(spark, "records")
    dates = [r[0] for r in read_table(spark, data_dir, "raw_zone").where("marker").select("ingest_date").distinct().collect()]
    record_table.merge_batches(spark, _versions(spark, data_dir) if versions is None else versions, dates, base)
    return base


def births_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record number: its latest committed report."""
    return record_table.current_snapshot(spark, _record_table(spark, data_dir))


def record_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity history of each record's tracked values across batches."""
    return record_table.record_history(spark, _record_table(spark, data_dir))


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose contract values changed between reports."""
    return records.corrections(_versions(spark, data_dir), BIRTHS.columns)


def link_repeated_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows describing the same birth, linked transitively."""
    sheets = _sheets(spark, data_dir)
    work_root(spark)
    return records.link_repeated_births(_clean_births_rows(sheets, with_record_id=True))


# ------------------------------------------------------------------ workbooks


def decode_births_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present cell of each source workbook's births sheet."""
    configure(spark)
    return workbook.decode_cells(read_table(spark, data_dir, "source_files"), BIRTHS_SHEET)


def workbook_sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheets declared in every readable source workbook, with row counts."""
    configure(spark)
    return workbook.workbook_sheet_catalog(read_table(spark, data_dir, "source_files"))


def unreadable_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files that cannot be refined, with the reason."""
    configure(spark)
    return workbook.unreadable_source_files(read_table(spark, data_dir, "source_files"), BIRTHS_SHEET)


# ------------------------------------------------------------------ streams


def stream_land_arriving_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land source files as they arrive, each into its arrival date's raw partition."""
    configure(spark)
    return streams.stream_land_arriving_files(
        spark, data_dir, read_table(spark, data_dir, "raw_zone"), new_work_dir(spark, "stream-land")
    )


def stream_refine_committed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-refine and republish a date whenever one of its raw files is committed."""
    configure(spark)
    return streams.stream_refine_committed_batches(
        spark, data_dir, read_table(spark, data_dir, "sheet_rows"), new_work_dir(spark, "stream-refine")
    )


def stream_file_validation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert per arriving births file that would make its batch fail."""
    configure(spark)
    return streams.stream_file_validation_alerts(spark, data_dir, new_work_dir(spark, "stream-alerts"))


def stream_weekly_births_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running births row counts per weekly ingest window."""
    configure(spark)
    return streams.stream_weekly_births_windows(spark, data_dir, new_work_dir(spark, "stream-weekly"))


def stream_municipality_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running births counts per municipality code as rows arrive."""
    configure(spark)
    return streams.stream_municipality_running_counts(
        spark, data_dir, _municipalities(spark, data_dir), new_work_dir(spark, "stream-munis")
    )


# ------------------------------------------------------------------ headers, volume, layers


def header_mapping_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed contract column for raw headers without a steward label."""
    return headers.classify_headers(_sheets(spark, data_dir), read_table(spark, data_dir, "header_labels"))


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed batches whose births volume departs from earlier batches."""
    return reports.batch_volume_anomalies(_batches(spark, data_dir))


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write every gold table from silver; rows per table."""
    return gold_layer.build_gold_layer(
        spark, _silver(spark, data_dir), _municipalities(spark, data_dir), new_work_dir(spark, "gold")
    )


def load_silver_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, then load the published partitions into a warehouse table."""
    configure(spark)
    base = _silver_base(spark)
    report = refine.refine_all_batches(
        spark, read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "raw_zone"), base
    )
    location = new_work_dir(spark, "warehouse")
    table = "births_silver_" + location.rsplit("-", 1)[-1]
    silver = refine.read_silver(spark, base, with_extras=True)
    return warehouse.load_catalog_table(spark, silver, table, location, report.passed_dates)


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed raw file: decoded data rows against published silver rows."""
    batches = _batches(spark, data_dir)
    return reports.file_reconciliation(batches, read_table(spark, data_dir, "raw_zone"))


def refine_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land requested source files, decode their births sheets and judge each landed date."""
    configure(spark)
    return from_sources.refine_landed_files(
        spark,
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "raw_zone"),
        new_work_dir(spark, "from-sources"),
    )


def publish_full_width_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every passing date with all its columns; per column its type and values as written."""
    configure(spark)
    base = _silver_base(spark)
    full_width.publish_full_width(
        spark, read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "raw_zone"), base
    )
    return full_width.written_columns(spark, base)


def recover_rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish what is left of rejected dates once bad files and rows are set aside; the rows published."""
    configure(spark)
    base = _silver_base(spark)
    dates = recovery.recover_rejected(
        spark, read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "raw_zone"),
        read_table(spark, data_dir, "header_labels"), base, new_work_dir(spark, "quarantine"),
    )
    return refine.read_silver(spark, base) if dates else spark.createDataFrame([], refine.SILVER_SCHEMA).drop("extras")


def stream_decode_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode workbooks into sheet rows as they land in the raw zone."""
    configure(spark)
    work = new_work_dir(spark, "stream-decode")
    streams.decode_landed_files(streams.table_stream(spark, data_dir, "landed_files"), work)
    return streams.decoded_rows(spark, work)


def run_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every landing and refining request; how each ended, and why if it failed."""
    configure(spark)
    return requests.run_all_requests(
        spark, read_table(spark, data_dir, "run_requests"), read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "raw_zone"), read_table(spark, data_dir, "sheet_rows"), new_work_dir(spark, "requests"),
    )


def warehouse_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load published births as facts with three dimensions; the facts read through them."""
    base = new_work_dir(spark, "star")
    star_schema.load_star_schema(spark, _silver(spark, data_dir), _municipalities(spark, data_dir), base)
    return star_schema.read_births(spark, base)


def anonymized_births_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of at least ten births, in as much detail as that allows."""
    return release.released_groups(release.assign_levels(_silver(spark, data_dir), _municipalities(spark, data_dir)))


def nowcast_births_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported births per month and how many are expected once late reports are in."""
    return forecast.expected_births(_silver(spark, data_dir))


def neonatal_risk_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of low birth weight and of preterm births per year and department."""
    return neonatal.risk_indicators(_silver(spark, data_dir), _municipalities(spark, data_dir))


def value_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published date and column, how far its values are from those of earlier dates."""
    return monitoring.value_drift(_silver(spark, data_dir))


def hospital_reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital and month: workbooks sent and published, births, and months of silence."""
    return monitoring.hospital_completeness(_batches(spark, data_dir), read_table(spark, data_dir, "raw_zone"))


def overlapping_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of workbooks that report some of the same births."""
    return monitoring.overlapping_workbooks(_sheets(spark, data_dir), read_table(spark, data_dir, "raw_zone"))


def unify_full_width_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every passing date with all its columns, then all dates as one table; its columns."""
    configure(spark)
    base = _silver_base(spark)
    full_width.publish_full_width(
        spark, read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "raw_zone"), base
    )
    return unified.unify(spark, base, new_work_dir(spark, "unified"))


def erase_births_on_request(spark: SparkSession, data_dir: str, requested: str) -> DataFrame:
    """Publish everything, then erase the births that the SQL condition `requested` finds in the current snapshot."""
    sheets, raw_zone, base = _sheets(spark, data_dir), read_table(spark, data_dir, "raw_zone"), _silver_base(spark)
    refine.refine_all_batches(spark, sheets, raw_zone, base)
    table = _record_table(spark, data_dir, records.record_versions(sheets, raw_zone))
    return erasure.erase_births(spark, record_table.current_snapshot(spark, table).where(requested), sheets, base, table)
