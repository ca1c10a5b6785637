"""Where jobs may put the files they write.

Jobs that write tables (exports, quarantines, upsert targets, streaming
checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the session; only a
local-mode session without it gets a private temporary folder, so that tests
and single-machine runs work without extra set-up.  A cluster session without
the setting is refused rather than silently writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "folder on shared storage that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tallyframe-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back.

    This cuts the lineage: an executor lost later costs no recomputation of
    what came before, and Spark knows the true size of the table it joins.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
