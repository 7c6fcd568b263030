"""Session-level helpers: table loading, shared work folders and join sizing."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it is known to hold at most this many rows.
# The broadcast sides are per-file tables (a few hundred bytes per workbook:
# positions and header names) and per-date tables, so the bound keeps a
# broadcast within some tens of megabytes; beyond it the join is shuffled
# and adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 200_000

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesced shuffle partitions are never smaller than this; the default
    # (1 MB) folds small shuffles into one or two tasks even though the
    # per-row work after them (cell parsing, cleaning) is CPU-bound.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.session.timeZone": "UTC",
    # The JVM never compiles methods beyond 8,000 bytes of code.  Wide cell projections exceed
    # that as one method and run several times faster when they are split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC dates, adaptive execution)."""
    for key, value in _SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    It is the session's `spark.checkpoint.dir`, which a cluster points at
    shared storage.  A session that runs in one process (`local`) may name
    none and gets a fresh folder; on a cluster that is an error, as executors
    don't see each other's temporary folders.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="natalflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared work root."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, purpose: str = "table") -> DataFrame:
    """`df` written as Parquet to a fresh folder under the work root, and read back.

    Later steps read the files: nothing is computed again when an executor is lost, nothing
    stays in memory, and a later call on changed tables starts afresh.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it holds at most `max_rows` rows.

    The count is one cheap job over an already reduced table (one row per file
    or per date).  Above the bound the plain DataFrame is returned and Spark
    shuffles both sides.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
