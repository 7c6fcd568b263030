"""Record numbers that a published table must not hold, kept in a folder of that table.

Whatever publishes into the table leaves their rows out, so a birth that was erased once doesn't
come back with a later or repeated batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalflow.plans.storage import Storage
from natalflow.session import bounded_broadcast

#: Readers of the table pass over folders that begin with `_`.
FOLDER = "_erased/record_ids"


def excluded(spark: SparkSession, base: str) -> DataFrame | None:
    """The record numbers kept out of the table at `base`; None if there never were any."""
    storage = Storage(spark, base)
    if not storage.exists(storage.path(FOLDER)):
        return None
    return spark.read.schema("record_id bigint").parquet(storage.path(FOLDER))


def exclude(spark: SparkSession, record_ids: DataFrame, base: str) -> None:
    """Keep the births of `record_ids` out of the table at `base` from now on; nulls and known ones are passed over."""
    new, known = record_ids.select("record_id").where("record_id IS NOT NULL").distinct(), excluded(spark, base)
    if known is not None:
        new = new.join(known, "record_id", "left_anti")
    new.write.mode("append").parquet(Storage(spark, base).path(FOLDER))


def without_excluded(rows: DataFrame, base: str) -> DataFrame:
    """`rows` but for those of excluded births; rows without a record number stay."""
    known = excluded(rows.sparkSession, base)
    if known is None:
        return rows
    if "record_id" not in rows.columns:
        raise ValueError(f"births were erased from {base}: rows for it need their record_id")
    return rows.join(bounded_broadcast(known), "record_id", "left_anti").select(*rows.columns)
