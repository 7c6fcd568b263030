"""Raw zone and run requests: dates, manifests, pending files, inventories.

Matching a landing request to its files ("path starts with source_prefix")
is done as an equi-join: each path is cut at the few distinct prefix lengths
the requests use, and those cuts are joined to the prefixes.  No pair of
request and file is ever compared outside its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalflow.functions.text import WHITESPACE, strip_ws, utc_date, utc_midnight
from natalflow.operators.batches import is_workbook_name

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def file_name_of(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def resolve_ingest_dates(run_requests: DataFrame) -> DataFrame:
    """request_id, job, source_prefix, requested_at, ingest_date, valid.

    The date text is stripped; null or empty means the UTC date of
    requested_at.  Otherwise it must be an ISO date that exists.
    """
    req = run_requests.dropDuplicates(["request_id"])
    text = strip_ws(F.col("ingest_date_text"))
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    exact = F.when(
        text.rlike(ISO_DATE) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed
    )
    date = F.when(text.isNull() | (text == ""), utc_date(F.col("requested_at"))).otherwise(exact)
    return req.select(
        "request_id",
        "job",
        "source_prefix",
        "requested_at",
        date.alias("ingest_date"),
    ).withColumn("valid", F.col("ingest_date").isNotNull())


def source_manifest(source_files: DataFrame) -> DataFrame:
    """Each source file as it would be stored: name, bytes, hash and time."""
    return source_files.select(
        "file_id",
        file_name_of(F.col("path")).alias("file_name"),
        "modification_time",
        F.octet_length("content").cast("long").alias("length"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def files_of_requests(requests: DataFrame, source_files: DataFrame) -> DataFrame:
    """Pairs (request, source file) where the file's path starts with the
    request's source_prefix, as an equi-join on cut paths."""
    reqs = requests.where(F.col("source_prefix").isNotNull())
    lengths = sorted(
        r[0] for r in reqs.select(F.length("source_prefix").alias("n")).distinct().collect()
        if r[0] is not None
    )
    cut_list = [F.substring("path", 1, n) for n in lengths] or [F.lit(None).cast("string")]
    cuts = source_files.select("*", F.explode(F.array(*cut_list)).alias("cut")).dropDuplicates(
        ["file_id", "cut"]
    )
    return reqs.join(cuts, reqs["source_prefix"] == cuts["cut"]).drop("cut")


def committed_names(raw_zone: DataFrame) -> DataFrame:
    """(ingest_date, file_name) of every raw file committed with its marker."""
    return raw_zone.where(F.col("marker")).select("ingest_date", "file_name").distinct()


def land_requests(run_requests: DataFrame) -> DataFrame:
    return resolve_ingest_dates(run_requests).where(F.col("job") == "land")


def pending_source_files(run_requests: DataFrame, source_files: DataFrame,
                         raw_zone: DataFrame) -> DataFrame:
    reqs = land_requests(run_requests).where(F.col("valid"))
    files = files_of_requests(reqs, source_files.select("file_id", "path")).select(
        "request_id", "file_id", "ingest_date", file_name_of(F.col("path")).alias("file_name")
    )
    return files.join(committed_names(raw_zone), ["ingest_date", "file_name"], "left_anti").select(
        "request_id", "file_id", "ingest_date", "file_name"
    )


def skipped_changed_sources(run_requests: DataFrame, source_files: DataFrame,
                            raw_zone: DataFrame) -> DataFrame:
    reqs = land_requests(run_requests).where(F.col("valid"))
    files = files_of_requests(
        reqs, source_files.select("file_id", "path", "modification_time", "content")
    ).select(
        "request_id",
        "file_id",
        "ingest_date",
        file_name_of(F.col("path")).alias("file_name"),
        F.octet_length("content").cast("long").alias("source_length"),
        F.col("modification_time").alias("source_time"),
    )
    landed = raw_zone.where(F.col("marker")).select(
        "ingest_date",
        "file_name",
        F.col("length").alias("landed_length"),
        F.col("modification_time").alias("landed_time"),
    )
    joined = files.join(landed, ["ingest_date", "file_name"])
    changed = (F.col("source_length") != F.col("landed_length")) | (
        F.col("source_time") != F.col("landed_time")
    )
    return joined.where(changed).select(
        "request_id", "file_id", "ingest_date", "file_name", "source_length", "landed_length"
    )


def read_raw_partition(raw_zone: DataFrame, ingest_date, file_name: str | None = None) -> DataFrame:
    """Committed raw rows of one date (and optionally one name).

    Raises FileNotFoundError naming the date and file when nothing matches.
    """
    rows = raw_zone.where(
        (F.col("ingest_date") == F.lit(str(ingest_date)).cast("date")) & F.col("marker")
    )
    if file_name is not None:
        rows = rows.where(F.col("file_name") == F.lit(file_name))
    if rows.isEmpty():
        what = f"file {file_name!r}" if file_name is not None else "any committed file"
        raise FileNotFoundError(f"raw partition ingest_date={ingest_date} has no {what}")
    return rows


def raw_zone_inventory(raw_zone: DataFrame) -> DataFrame:
    return raw_zone.groupBy("ingest_date").agg(
        F.count("*").alias("n_files"),
        F.count_if("marker").alias("n_committed"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(is_workbook_name(F.col("file_name"))).alias("n_workbooks"),
    )


def uncommitted_raw_files(raw_zone: DataFrame) -> DataFrame:
    return raw_zone.where(~F.col("marker")).select(
        "file_id", "ingest_date", "file_name", "modification_time"
    )


def late_modified_raw_files(raw_zone: DataFrame) -> DataFrame:
    day_end = utc_midnight(F.date_add("ingest_date", 1))
    seconds = F.unix_seconds("modification_time") - F.unix_seconds(day_end)
    return raw_zone.where(F.col("marker") & (F.col("modification_time") >= day_end)).select(
        "file_id",
        "ingest_date",
        "file_name",
        F.floor(seconds / 86400).cast("long").alias("days_late"),
    )


def repeated_run_requests(run_requests: DataFrame) -> DataFrame:
    valid = resolve_ingest_dates(run_requests).where(F.col("valid"))
    return (
        valid.groupBy("job", "ingest_date", "source_prefix")
        .agg(F.count("*").alias("n_requests"), F.min("request_id").alias("first_request_id"))
        .where(F.col("n_requests") > 1)
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the queries above return, over the input
# tables registered as views under their own names (session time zone UTC).

_SQL_WS = WHITESPACE

RESOLVE_INGEST_DATES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM run_requests),
t AS (SELECT request_id, job, requested_at, trim(ingest_date_text, '{_SQL_WS}') AS txt FROM r),
d AS (
  SELECT request_id, job,
    CASE WHEN txt IS NULL OR txt = '' THEN CAST(requested_at AS DATE)
         WHEN regexp_matches(txt, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(txt AS DATE)
    END AS ingest_date
  FROM t)
SELECT request_id, job, ingest_date, ingest_date IS NOT NULL AS valid FROM d
"""

SOURCE_FILE_MANIFEST_SQL = """
SELECT file_id, regexp_extract(path, '([^/]*)$', 1) AS file_name, modification_time,
       CAST(octet_length(content) AS BIGINT) AS length, sha256(content) AS sha256
FROM source_files
"""

PENDING_SOURCE_FILES_SQL = f"""
WITH req AS (SELECT * FROM ({RESOLVE_INGEST_DATES_SQL}) v
             JOIN (SELECT DISTINCT request_id, source_prefix FROM run_requests) p USING (request_id)
             WHERE job = 'land' AND valid),
f AS (SELECT file_id, path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM source_files)
SELECT req.request_id, f.file_id, req.ingest_date, f.file_name
FROM req JOIN f ON starts_with(f.path, req.source_prefix)
WHERE NOT EXISTS (SELECT 1 FROM raw_zone z
                  WHERE z.marker AND z.ingest_date = req.ingest_date AND z.file_name = f.file_name)
"""

SKIPPED_CHANGED_SOURCES_SQL = f"""
WITH req AS (SELECT * FROM ({RESOLVE_INGEST_DATES_SQL}) v
             JOIN (SELECT DISTINCT request_id, source_prefix FROM run_requests) p USING (request_id)
             WHERE job = 'land' AND valid),
f AS (SELECT file_id, path, modification_time, CAST(octet_length(content) AS BIGINT) AS source_length,
             regexp_extract(path, '([^/]*)$', 1) AS file_name FROM source_files)
SELECT req.request_id, f.file_id, req.ingest_date, f.file_name, f.source_length, z.length AS landed_length
FROM req JOIN f ON starts_with(f.path, req.source_prefix)
JOIN raw_zone z ON z.marker AND z.ingest_date = req.ingest_date AND z.file_name = f.file_name
WHERE f.source_length <> z.length OR f.modification_time <> z.modification_time
"""

READ_RAW_PARTITION_SQL = """
SELECT * FROM raw_zone WHERE ingest_date = DATE '2024-01-02' AND marker
"""

RAW_ZONE_INVENTORY_SQL = """
SELECT ingest_date,
       CAST(count(*) AS BIGINT) AS n_files,
       CAST(count(*) FILTER (WHERE marker) AS BIGINT) AS n_committed,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE lower(file_name) LIKE '%.xlsx'
                              AND NOT starts_with(file_name, '~$')) AS BIGINT) AS n_workbooks
FROM raw_zone GROUP BY ingest_date
"""

UNCOMMITTED_RAW_FILES_SQL = """
SELECT file_id, ingest_date, file_name, modification_time FROM raw_zone WHERE NOT marker
"""

LATE_MODIFIED_RAW_FILES_SQL = """
SELECT file_id, ingest_date, file_name,
       CAST(floor((epoch(modification_time) - epoch(CAST(ingest_date + 1 AS TIMESTAMP))) / 86400)
            AS BIGINT) AS days_late
FROM raw_zone
WHERE marker AND epoch(modification_time) >= epoch(CAST(ingest_date + 1 AS TIMESTAMP))
"""

REPEATED_RUN_REQUESTS_SQL = f"""
WITH v AS (SELECT * FROM ({RESOLVE_INGEST_DATES_SQL}) d
           JOIN (SELECT DISTINCT request_id, source_prefix FROM run_requests) p USING (request_id)
           WHERE valid)
SELECT job, ingest_date, source_prefix, CAST(count(*) AS BIGINT) AS n_requests,
       min(request_id) AS first_request_id
FROM v GROUP BY job, ingest_date, source_prefix HAVING count(*) > 1
"""
