"""Reading CSV files directly, with a fixed schema bound by position.

For CSV files on storage (rather than lines already held in a table), Spark's
own CSV reader splits large files across tasks.  Columns bind by position to
the schema given, the header line is skipped, and nothing is inferred.

Typed reading treats ``"`` as the quote character; named reading treats it
as an ordinary character, so quoted values keep their quotes.  Empty string
fields, quoted or bare, read as '' rather than null.  Malformed lines (bad
numbers, wrong field counts) fail the read; numeric fields left empty read as
null and are rejected too, so a bad file never passes silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strings_not_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna("", subset=strings) if strings else df


def _reject_null_numbers(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    numbers = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    if not numbers:
        return df
    bad = F.lit(False)
    for n in numbers:
        bad = bad | F.col(n).isNull()
    message = F.concat(F.lit(f"empty number in a CSV line under {path}"))
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Typed CSV rows: header skipped, ``"`` quoting, fixed schema, strict."""
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    df = (
        spark.read.schema(st)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("emptyValue", "")
        .csv(path)
    )
    return _reject_null_numbers(_strings_not_null(df, st), st, path)


def read_csv_named(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """String fields bound to ``names`` by position; quotes are ordinary text.

    A line with fewer or more fields fails the job.
    """
    st = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = (
        spark.read.schema(st)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _strings_not_null(df, st)
