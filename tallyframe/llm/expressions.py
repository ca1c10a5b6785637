"""Column expressions shared by the operators that stay in Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, _CAPITALS, _SMALL)


def words(text: Column, between: str = r"[ \t-\r]+") -> Column:
    """The non-empty pieces of ``text`` around runs matching ``between`` (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def word_runs(of: Column, size: int) -> Column:
    """A 64-bit hash for every run of ``size`` consecutive words, by its first word's place."""
    runs = F.transform(F.sequence(F.lit(0), F.size(of) - size),
                       lambda i: F.xxhash64(*(F.get(of, i + k) for k in range(size))))
    return F.when(F.size(of) >= size, runs).otherwise(F.array().cast("array<bigint>"))
