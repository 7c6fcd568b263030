"""File-system steps around Spark writes: staging, partition swap, markers.

These are metadata operations done by the Spark driver through the Hadoop
FileSystem API of the session (so they work on any file system Spark can
write to); no data passes through the driver.  Nothing here deletes data:
a replaced partition is moved aside into `<base>/_replaced/`, which readers
of `<base>` ignore like every folder whose name starts with '_'.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"
STAGING = "_staging"
REPLACED = "_replaced"


class Storage:
    """Thin helper over the session's Hadoop FileSystem for one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(self.base).getFileSystem(conf)

    def path(self, *parts: str) -> str:
        return "/".join([self.base, *parts])

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self.fs.getFileStatus(self._Path(path)).isDirectory())

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> None:
        parent = self._Path(dst).getParent()
        if parent is not None and not self.fs.exists(parent):
            self.fs.mkdirs(parent)
        if not self.fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def touch_marker(self, folder: str) -> None:
        marker = self._Path(f"{folder}/{MARKER}")
        if not self.fs.exists(marker):
            self.fs.create(marker, True).close()

    def has_marker(self, folder: str) -> bool:
        return self.exists(f"{folder}/{MARKER}")

    def list_dirs(self, prefix: str = "") -> list[str]:
        """Names of the sub-folders of the base whose name starts with prefix."""
        if not self.exists(self.base):
            return []
        out = []
        for status in self.fs.listStatus(self._Path(self.base)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                out.append(name)
        return sorted(out)

    def new_staging(self) -> str:
        return self.path(STAGING, uuid.uuid4().hex)

    def swap_in(self, staged: str, target_name: str) -> None:
        """Make `staged` the folder `<base>/<target_name>`.

        An existing folder is first moved aside; if the swap fails it is moved
        back, so readers keep the previous data and its marker.
        """
        target = self.path(target_name)
        aside = None
        if self.exists(target):
            aside = self.path(REPLACED, f"{target_name}-{uuid.uuid4().hex}")
            self.rename(target, aside)
        try:
            self.rename(staged, target)
        except Exception:
            if aside is not None:
                self.rename(aside, target)
            raise
        self.touch_marker(target)


def partition_name(column: str, value) -> str:
    return f"{column}={value}"
