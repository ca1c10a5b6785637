"""DataFrames from small local values: a list of records, or a key/value map.

These are for genuinely small inputs held by the caller (a product list, a
discount map).  A map becomes a two-column DataFrame so it can be joined; its
keys are unique by construction.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_values(spark: SparkSession, values: Iterable[Any], schema: T.StructType | str) -> DataFrame:
    """One row per element; a bare value becomes a one-field row."""
    rows = [v if isinstance(v, (tuple, list, dict)) else (v,) for v in values]
    return spark.createDataFrame(rows, schema)


def from_mapping(spark: SparkSession, mapping: Mapping[Any, Any], key: str, value: str,
                 key_type: str = "string", value_type: str = "double") -> DataFrame:
    """One row per map entry: (key, value)."""
    return spark.createDataFrame(list(mapping.items()), f"{key} {key_type}, {value} {value_type}")
