"""Writing results: text folders, Parquet tables and split (clean/rejected) tables.

Writes never replace an existing path: a text export or table goes to a new
folder and Spark refuses a folder that already exists.  A split write puts
the clean rows and the set-aside rows of one pass in sibling folders of one
table, so the input is read once for both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_text(lines: DataFrame, path: str) -> str:
    """Write a one-string-column DataFrame as a text folder, one line per row."""
    if len(lines.columns) != 1:
        raise ValueError("a text folder holds exactly one string column")
    lines.write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a Parquet table to a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass(frozen=True)
class Split:
    """A table written in parts by a status column: its folder and schema."""

    path: str
    schema: T.StructType


def write_split(df: DataFrame, path: str, status_col: str = "status") -> Split:
    """Write rows into one sub-folder per value of ``status_col`` in one pass."""
    write_table(df, path, partition_by=[status_col])
    return Split(path, df.schema)


def read_split(spark: SparkSession, split: Split, status: str, columns: list[str],
               status_col: str = "status") -> DataFrame:
    """Read back one part of a split table with the given columns.

    The table is read with the schema it was written with, so a part (or a
    whole table) without rows reads as an empty DataFrame.
    """
    whole = spark.read.schema(split.schema).parquet(split.path)
    return whole.where(whole[status_col] == status).select(*columns)
