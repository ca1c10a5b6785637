"""A Parquet table kept as numbered snapshots, for upserts without a table format.

Plain Parquet folders cannot be updated in place safely: rewriting a folder
that a job is reading breaks it, and a crash half-way loses data.  This table
keeps each state as a new snapshot folder ``v=<n>`` under its root and treats
a snapshot as committed only once Spark has written its ``_SUCCESS`` marker,
which happens after all of its files are in place.  Readers take the highest
committed snapshot; a snapshot left behind by a failed write is ignored, and
the next commit takes a higher number.  Nothing is ever deleted here; old
snapshots are left for the storage's retention policy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """Numbered snapshots of one table under ``root`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _folders(self) -> list[tuple[int, bool]]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(m.group(1)), done))
        return sorted(found)

    def latest_version(self) -> int | None:
        committed = [v for v, done in self._folders() if done]
        return committed[-1] if committed else None

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def read(self) -> DataFrame | None:
        """The latest committed snapshot, or None before the first commit."""
        v = self.latest_version()
        return None if v is None else self.spark.read.parquet(self.path_of(v))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and return its number."""
        folders = self._folders()
        version = (folders[-1][0] + 1) if folders else 1
        df.write.mode("errorifexists").parquet(self.path_of(version))
        return version
