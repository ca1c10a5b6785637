"""Joins against lookup lists, and strict lookups that fail on a missing key.

The lists (vendors, discounts, fitted lines) are usually small next to the
order lines, but their size is a property of the data, not a promise.  No join
here carries a hint: Spark broadcasts a list whose size in bytes allows it and
otherwise shuffles, where adaptive execution can split a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

class LookupListError(ValueError):
    """A lookup list is not a proper map: a key is repeated, null or missing."""


def check_unique_key(lookup: DataFrame, key: str, what: str,
                     required: list[str] | None = None) -> None:
    """Fail, naming a key, if ``key`` repeats or it or a required column is null.

    Runs one aggregation over the lookup and brings back at most one row.
    """
    required = required or []
    null_cond = F.lit(False)
    for c in [key, *required]:
        null_cond = null_cond | F.col(c).isNull()
    bad = (
        lookup.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.max(null_cond.cast("int")).alias("has_null"))
        .where((F.col("n") > 1) | (F.col("has_null") == 1) | F.col(key).isNull())
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        if row[key] is None:
            raise LookupListError(f"{what}: a row has a null {key}")
        if row["n"] > 1:
            raise LookupListError(f"{what}: {key} {row[key]!r} occurs {row['n']} times")
        raise LookupListError(f"{what}: {key} {row[key]!r} has a null value")


def strict_lookup(facts: DataFrame, lookup: DataFrame, key: str, what: str) -> DataFrame:
    """Attach each fact row's lookup values; a key with no entry fails the job.

    The lookup must be a proper map (checked first, naming an offending key).
    The check for a missing key is a filter right after the left join, so it
    runs for every fact row whatever columns and rows are used later.
    """
    check_unique_key(lookup, key, what, required=[c for c in lookup.columns if c != key])
    joined = facts.join(lookup.withColumn("_found", F.lit(True)), on=key, how="left")
    missing = F.raise_error(F.concat(F.lit(f"{what}: no entry for {key} "), F.coalesce(F.col(key), F.lit("null"))))
    return joined.where(F.when(F.col("_found").isNull(), missing.cast("boolean")).otherwise(F.lit(True))).drop("_found")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join where a null key matches a null key (null groups are real groups)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])
