"""Merges into stored tables: customer totals upsert and incremental product summary.

Both keep their target as a ``VersionedTable``: each run reads the latest
committed snapshot, computes the new state with ordinary DataFrame
operations, and commits it as the next snapshot.  A run that fails before its
commit leaves the committed state untouched, so running it again neither
loses nor double-counts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import ntz_literal, order_value
from tallyframe.plans.sales import product_summary
from tallyframe.session import fresh_dir, written
from tallyframe.sources.tables import read_table
from tallyframe.sources.versioned import VersionedTable

SUMMARY_COLUMNS = ["customer", "total_value"]


def fresh_customer_totals(orders: DataFrame) -> DataFrame:
    """Total order value per non-null customer text."""
    return (
        orders.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.sum(order_value()).alias("total_value"))
    )


def merge_customer_totals(orders: DataFrame, current: DataFrame) -> DataFrame:
    """The summary after replacing every freshly totalled customer's rows.

    Rows of customers without a fresh total stay as they are, repeats
    included; each freshly totalled customer has exactly one row.  Merging
    the same orders again gives the same table.
    """
    fresh = written(fresh_customer_totals(orders), "fresh_totals")
    kept = current.select(*SUMMARY_COLUMNS).join(fresh.select("customer"), "customer", how="left_anti")
    return kept.unionByName(fresh)


def customer_summary_upsert(orders: DataFrame, table: VersionedTable, initial: DataFrame | None = None) -> DataFrame:
    """Merge fresh totals into the table's latest snapshot (or ``initial``) and commit."""
    current = table.read()
    if current is None:
        if initial is None:
            raise ValueError("the summary table has no snapshot and no initial content was given")
        current = initial
    table.commit(merge_customer_totals(orders, current))
    return table.read()


def customer_summary_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = VersionedTable(spark, fresh_dir(spark, "customer_summary_upsert"))
    return customer_summary_upsert(
        read_table(spark, data_dir, "sales_orders"), table, initial=read_table(spark, data_dir, "customer_summary")
    )


CUSTOMER_SUMMARY_UPSERT_SQL = (
    "WITH f AS (SELECT customer, sum(CAST(quantity AS DOUBLE) * rate) AS total_value FROM sales_orders "
    "WHERE customer IS NOT NULL GROUP BY customer) "
    "SELECT customer, total_value FROM customer_summary WHERE customer NOT IN (SELECT customer FROM f) "
    "UNION ALL SELECT customer, total_value FROM f"
)


def incremental_product_summary(orders: DataFrame, table: VersionedTable, until: dt.datetime) -> DataFrame:
    """Fold the order lines delivered in [committed point, ``until``) into the summary.

    The snapshot stores the summary rows together with the point they cover
    (``committed_through``), so the data and its progress commit at once.
    Only the new lines are read (the delivery-time filter reaches the Parquet
    scan), summarised per product, and added to the stored counts and sums.
    Running up to the committed point again changes nothing; an earlier point
    is refused, because its lines are already counted.
    """
    previous = table.read()
    since = None
    if previous is not None:
        since = previous.agg(F.max("committed_through")).first()[0]
    if since is not None and until < since:
        raise ValueError(f"the summary already covers deliveries up to {since}; it cannot go back to {until}")
    if since is not None and until == since:
        return previous.select("product", "order_count", "total_value")
    delta = orders.where(F.col("ingested_at") < ntz_literal(until))
    if since is not None:
        delta = delta.where(F.col("ingested_at") >= ntz_literal(since))
    parts = product_summary(delta)
    if previous is not None:
        parts = previous.select("product", "order_count", "total_value").unionByName(parts)
    merged = parts.groupBy("product").agg(
        F.sum("order_count").cast("bigint").alias("order_count"), F.sum("total_value").alias("total_value")
    )
    table.commit(merged.withColumn("committed_through", ntz_literal(until)))
    return table.read().select("product", "order_count", "total_value")


def incremental_product_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs over the delivery time line: up to its midpoint, then the rest."""
    orders = read_table(spark, data_dir, "sales_orders")
    lo, hi = orders.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    table = VersionedTable(spark, fresh_dir(spark, "incremental_product_summary"))
    if lo is None:
        return incremental_product_summary(orders, table, dt.datetime(1970, 1, 1))
    incremental_product_summary(orders, table, lo + (hi - lo) / 2)
    return incremental_product_summary(orders, table, hi + dt.timedelta(microseconds=1))


INCREMENTAL_PRODUCT_SUMMARY_SQL = (
    "SELECT product, count(*) AS order_count, sum(CAST(quantity AS DOUBLE) * rate) AS total_value "
    "FROM sales_orders GROUP BY product"
)
