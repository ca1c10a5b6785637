"""Aggregation building blocks that hold up on skewed keys.

Everything here is a plain ``groupBy().agg()`` or a bounded sort, so Spark
runs a partial aggregate before the shuffle: a customer holding a third of
all rows sends one partial row per task, not its rows, across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_row_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                     lowest: bool = False) -> DataFrame:
    """One row per key: the row greatest (or least) by ``order``, then ``payload``.

    Uses ``max``/``min`` over a struct, which compares field by field with
    nulls lowest, so ties are broken by the payload columns and the answer does
    not depend on row order or partitioning.  The aggregate is partial, so a
    hot key costs no more than any other.
    """
    fields = [*order, *[c for c in payload if c not in order]]
    pick = F.min if lowest else F.max
    best = pick(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition; the rank is numbered after the
    limit, over those n rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rule_counts(df: DataFrame, rules: dict[str, Column], name_col: str = "rule",
                count_col: str = "row_count") -> DataFrame:
    """Count rows breaking each rule, one output row per rule, zeros included.

    All rules are counted in a single pass over the input; the one-row result
    is then unpivoted, so every rule appears even when nothing breaks it.
    """
    sums = df.agg(*[
        F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias(f"r{i}")
        for i, cond in enumerate(rules.values())
    ])
    pairs = F.array(*[
        F.struct(F.lit(name).alias(name_col), F.col(f"r{i}").alias(count_col))
        for i, name in enumerate(rules)
    ])
    return sums.select(F.inline(pairs))


def with_previous_month(monthly: DataFrame, keys: list[str], month: str, value: str,
                        previous: str) -> DataFrame:
    """Add each (keys, month) row's ``value`` from the calendar month before.

    Every row is emitted twice, once for its own month and once, as the
    previous value, for the following month; one grouping then pairs them.
    This reads ``monthly`` once (a self-join would compute it twice) and
    keeps only rows of months that exist.  A missing previous month gives
    null.
    """
    others = [c for c in monthly.columns if c not in keys and c != month]
    own = F.struct(
        F.col(month).alias("_m"), F.lit(True).alias("_here"),
        *[F.col(c).alias(c) for c in others], F.lit(None).cast(monthly.schema[value].dataType).alias("_prev"),
    )
    shifted = F.struct(
        F.add_months(F.col(month), 1).alias("_m"), F.lit(False).alias("_here"),
        *[F.lit(None).cast(monthly.schema[c].dataType).alias(c) for c in others], F.col(value).alias("_prev"),
    )
    both = monthly.select(*keys, F.explode(F.array(own, shifted)).alias("_x"))
    paired = both.groupBy(*keys, F.col("_x._m").alias(month)).agg(
        F.max("_x._here").alias("_here"),
        *[F.max(f"_x.{c}").alias(c) for c in others],
        F.max("_x._prev").alias(previous),
    )
    return paired.where(F.col("_here")).drop("_here")
