"""Hooks that run caller-supplied Python functions over a DataFrame.

Catalyst cannot see inside a Python function, so the built-in jobs use Column
expressions; these hooks exist for logic a caller brings.  Every hook moves
rows to Python in Arrow record batches (``mapInArrow``), never one row per
call across the JVM boundary, and keeps nulls exact (Arrow nulls become
``None`` and back).  Two kinds of caller function are accepted:

* row functions, taking and returning plain dicts (simple to write);
* batch functions, taking and returning ``pyarrow.RecordBatch`` objects
  (vectorized, for the hot path).

The reducer hook folds within each task first, so little more than one partial
row per key and task crosses the shuffle.  The final fold reads rows sorted by
key and holds one accumulator at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.dataset as pads
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Functions defined here travel to the Python workers by value, so workers do
# not need this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Row = dict[str, Any]

# Keys a task folds before the shuffle; beyond them it passes its partial rows on and starts anew.
HELD_KEYS = 50_000


def _schema(schema: T.StructType | str) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def _batch(rows: list[Row], arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)


def map_rows(df: DataFrame, fn: Callable[[Row], Row], schema: T.StructType | str) -> DataFrame:
    """One row in, one row out: apply ``fn`` to every row as a dict."""
    out = _schema(schema)
    arrow_schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield _batch([fn(r) for r in b.to_pylist()], arrow_schema)

    return df.mapInArrow(run, out)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: T.StructType | str) -> DataFrame:
    """Vectorized one-row-in, one-row-out: ``fn`` maps a record batch to one of equal length."""
    out = _schema(schema)
    arrow_schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            result = fn(b)
            if result.num_rows != b.num_rows:
                raise ValueError("a row function must return exactly one row per input row")
            yield result.select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(run, out)


def filter_rows(df: DataFrame, predicate: Callable[[Row], bool | None]) -> DataFrame:
    """Keep the rows ``predicate`` accepts; a None answer drops the row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            mask = pa.array([predicate(r) is True for r in b.to_pylist()], type=pa.bool_())
            yield b.filter(mask)

    return df.mapInArrow(run, df.schema)


def filter_batches(df: DataFrame, predicate: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Vectorized filter: ``predicate`` gives a boolean array; null drops the row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(predicate(b), null_selection_behavior="drop")

    return df.mapInArrow(run, df.schema)


def flat_map_rows(df: DataFrame, fn: Callable[[Row], Iterable[Row]], schema: T.StructType | str) -> DataFrame:
    """One row in, zero or more rows out."""
    out = _schema(schema)
    arrow_schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            produced = [o for r in b.to_pylist() for o in fn(r)]
            yield _batch(produced, arrow_schema)

    return df.mapInArrow(run, out)


def flat_map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType | str) -> DataFrame:
    """Vectorized one-row-in, many-rows-out: ``fn`` maps a record batch to one of any length."""
    out = _schema(schema)
    arrow_schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield fn(b).select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(run, out)


def reduce_by_key(df: DataFrame, key: str, fn: Callable[[Row, Row], Row],
                  num_partitions: int | None = None) -> DataFrame:
    """Fold each key's rows pairwise with ``fn`` (associative and commutative).

    Rows are folded within each task first, then the partial rows are
    shuffled and sorted by key and folded one key at a time, so memory does
    not grow with the number of keys.  A key with one row is returned as it
    is, untouched by ``fn``.  Input and output share ``df``'s schema.
    """
    arrow_schema = to_arrow_schema(df.schema)

    def fold_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[Any, Row] = {}
        for b in batches:
            for r in b.to_pylist():
                k = r[key]
                acc[k] = fn(acc[k], r) if k in acc else r
            if len(acc) > HELD_KEYS:
                yield _batch(list(acc.values()), arrow_schema)
                acc = {}
        if acc:
            yield _batch(list(acc.values()), arrow_schema)

    def fold_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, acc = None, None
        for b in batches:
            done = []
            for r in b.to_pylist():
                if acc is not None and r[key] == current:
                    acc = fn(acc, r)
                else:
                    if acc is not None:
                        done.append(acc)
                    current, acc = r[key], r
            yield _batch(done, arrow_schema)
        if acc is not None:
            yield _batch([acc], arrow_schema)

    partial = df.mapInArrow(fold_some, df.schema)
    shuffled = partial.repartition(num_partitions, key) if num_partitions else partial.repartition(key)
    return shuffled.sortWithinPartitions(key).mapInArrow(fold_sorted, df.schema)


def read_side_table(path: str) -> pa.Table:
    """A Parquet folder on shared storage, read whole inside a task."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pads.dataset(path, format="parquet").to_table()


def map_with_side_input(
    df: DataFrame,
    load: Callable[[], Any],
    fn: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: T.StructType | str,
) -> DataFrame:
    """Vectorized map whose function also reads side data loaded once per task.

    ``load`` is called in each task before its first batch; what it returns
    is given to ``fn`` with every batch of that task.
    """
    out = _schema(schema)
    arrow_schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = load()
        for b in batches:
            yield fn(data, b).select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(run, out)
