"""Order-feed hygiene: current versions, corrections, rule checks and quarantine.

The order feed re-delivers lines: exact repeats, re-sends of an id with the
same business columns, and corrections with other values.  These jobs pick
the current version of each id, report ids that arrived more than once,
count rule breaks, and split the feed into clean typed rows and a quarantine.
All per-id work is a partial aggregate, so an id delivered very many times
costs no more than one delivered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import is_canonical_date, lenient_date, order_value
from tallyframe.operators.aggregates import best_row_per_key, rule_counts
from tallyframe.plans.sqlparts import ORDER_VALUE_SQL, order_day_sql
from tallyframe.session import fresh_dir, written
from tallyframe.sources.sinks import Split, read_split, write_split, write_table
from tallyframe.sources.tables import ORDER_BUSINESS_COLUMNS, ORDER_COLUMNS, read_table

# White space as Java's \s defines it.
WHITE_CHARS = " \t\n\x0b\f\r"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_orders")


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per id: the latest delivery, ties broken by the greatest business columns."""
    best = best_row_per_key(orders, ["id"], ["ingested_at"], ORDER_BUSINESS_COLUMNS)
    return best.select(*ORDER_COLUMNS)


def order_dedup_latest(orders: DataFrame, path: str) -> str:
    """Write the current row of every id as a table; the rows leave the
    aggregate hash-partitioned by id, so each file holds a disjoint id set."""
    return write_table(latest_versions(orders), path)


def order_dedup_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = order_dedup_latest(_orders(spark, data_dir), fresh_dir(spark, "order_dedup_latest"))
    return spark.read.parquet(path).select(*ORDER_COLUMNS)


ORDER_DEDUP_LATEST_SQL = (
    "SELECT id, r.customer, r.product, r.order_date, r.quantity, r.rate, r.tags, r.ingested_at FROM ("
    "SELECT id, arg_max({'customer': customer, 'product': product, 'order_date': order_date, "
    "'quantity': quantity, 'rate': rate, 'tags': tags, 'ingested_at': ingested_at}, "
    "(ingested_at, customer IS NOT NULL, customer, product IS NOT NULL, product, order_date IS NOT NULL, "
    "order_date, quantity IS NOT NULL, quantity, rate IS NOT NULL, rate, tags IS NOT NULL, tags)) AS r "
    "FROM sales_orders GROUP BY id)"
)


def order_corrections(orders: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows, distinct versions, first and last delivery.

    Rows are first grouped per (id, version), then per id, so both steps are
    partial aggregates and nulls in a version compare equal.
    """
    per_version = orders.groupBy("id", *ORDER_BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("version_count"),
            F.min("lo").alias("first_ingested_at"),
            F.max("hi").alias("last_ingested_at"),
        )
        .where(F.col("row_count") >= 2)
    )


def order_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_corrections(_orders(spark, data_dir))


ORDER_CORRECTIONS_SQL = (
    "SELECT id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count, min(lo) AS first_ingested_at, "
    "max(hi) AS last_ingested_at FROM (SELECT id, customer, product, order_date, quantity, rate, tags, "
    "count(*) AS n, min(ingested_at) AS lo, max(ingested_at) AS hi FROM sales_orders GROUP BY ALL) "
    "GROUP BY id HAVING sum(n) >= 2"
)


def order_rules() -> dict:
    """The order validation rules, each a condition a breaking row satisfies."""
    customer, date = F.col("customer"), F.col("order_date")
    trimmed = F.btrim(customer, F.lit(WHITE_CHARS))
    day = lenient_date(date)
    q, r = F.col("quantity"), F.col("rate")
    return {
        "customer_missing": customer.isNull() | (trimmed == ""),
        "customer_untrimmed": (customer != "") & (trimmed != customer),
        "date_unreadable": day.isNull(),
        "date_noncanonical": day.isNotNull() & ~F.coalesce(is_canonical_date(date), F.lit(False)),
        "quantity_invalid": q.isNull() | (q < 1),
        "rate_invalid": r.isNull() | ~(r > 0),
        "tags_missing": F.col("tags").isNull(),
    }


def order_quality_check(orders: DataFrame) -> DataFrame:
    """Rows breaking each rule, all seven rules, in one pass."""
    return rule_counts(orders, order_rules())


def order_quality_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_quality_check(_orders(spark, data_dir))


_W = r"[ \t\n\x0B\f\r]"
ORDER_QUALITY_CHECK_SQL = (
    "SELECT 'customer_missing' AS rule, count(*) FILTER (WHERE customer IS NULL OR "
    f"regexp_full_match(customer, '{_W}*')) AS row_count FROM sales_orders "
    "UNION ALL SELECT 'customer_untrimmed', count(*) FILTER (WHERE customer <> '' AND "
    f"regexp_matches(customer, '^{_W}|{_W}$')) FROM sales_orders "
    f"UNION ALL SELECT 'date_unreadable', count(*) FILTER (WHERE {order_day_sql()} IS NULL) FROM sales_orders "
    f"UNION ALL SELECT 'date_noncanonical', count(*) FILTER (WHERE {order_day_sql()} IS NOT NULL AND NOT "
    "regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')) FROM sales_orders "
    "UNION ALL SELECT 'quantity_invalid', count(*) FILTER (WHERE quantity IS NULL OR quantity < 1) FROM sales_orders "
    "UNION ALL SELECT 'rate_invalid', count(*) FILTER (WHERE rate IS NULL OR NOT rate > 0) FROM sales_orders "
    "UNION ALL SELECT 'tags_missing', count(*) FILTER (WHERE tags IS NULL) FROM sales_orders"
)

CLEAN_COLUMNS = ["id", "customer", "product", "order_day", "quantity", "rate", "tags", "ingested_at", "order_value"]
QUARANTINE_COLUMNS = [*ORDER_COLUMNS, "reason"]


def quarantine_reason():
    """The first failing check, in the order: order date, quantity, rate."""
    return (
        F.when(F.col("order_day").isNull(), F.lit("order_date unreadable"))
        .when(F.col("quantity").isNull(), F.lit("quantity missing"))
        .when(F.col("rate").isNull(), F.lit("rate missing"))
    )


def order_quarantine_split(orders: DataFrame, path: str) -> Split:
    """Write clean typed rows and quarantined rows (with a reason) in one pass.

    Both parts live under ``path``: ``status=clean`` and
    ``status=quarantine``; together they hold every input row exactly once.
    """
    staged = orders.withColumn("order_day", lenient_date("order_date")).withColumn("reason", quarantine_reason())
    out = staged.select(
        *ORDER_COLUMNS, "order_day", "reason",
        F.when(F.col("reason").isNull(), order_value()).alias("order_value"),
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"),
    )
    return write_split(out, path)


def quarantined_orders(spark: SparkSession, split: Split) -> DataFrame:
    """The quarantined rows of a split written by ``order_quarantine_split``, with reasons."""
    return read_split(spark, split, "quarantine", QUARANTINE_COLUMNS)


def order_quarantine_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = order_quarantine_split(_orders(spark, data_dir), fresh_dir(spark, "order_quarantine_split"))
    return read_split(spark, split, "clean", CLEAN_COLUMNS)


ORDER_QUARANTINE_SPLIT_SQL = (
    f"SELECT id, customer, product, d AS order_day, quantity, rate, tags, ingested_at, "
    f"{ORDER_VALUE_SQL} AS order_value FROM (SELECT *, {order_day_sql()} AS d FROM sales_orders) "
    f"WHERE d IS NOT NULL AND quantity IS NOT NULL AND rate IS NOT NULL"
)


def order_version_history(orders: DataFrame) -> DataFrame:
    """Every distinct delivered version of each order id, with its delivery span.

    A version is a distinct combination of the business columns (nulls
    equal).  Per version: deliveries, first and last delivery time, and
    whether it is the id's current version (the one ``order_dedup_latest``
    keeps).  Versions are formed by a partial aggregate; the current version
    of each id is found by a second aggregate over the versions and joined
    back on id, so no window ever holds an id's deliveries.
    """
    versions = written(orders.groupBy("id", *ORDER_BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ), "order_versions")
    current = best_row_per_key(versions, ["id"], ["last_ingested_at"], ORDER_BUSINESS_COLUMNS).select(
        "id", F.struct(*ORDER_BUSINESS_COLUMNS).alias("_current")
    )
    flagged = versions.join(current, "id").withColumn(
        "is_current", F.struct(*ORDER_BUSINESS_COLUMNS).eqNullSafe(F.col("_current"))
    )
    return flagged.select(
        "id", *ORDER_BUSINESS_COLUMNS, "deliveries", "first_ingested_at", "last_ingested_at", "is_current"
    )


def order_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_version_history(_orders(spark, data_dir))


ORDER_VERSION_HISTORY_SQL = (
    "WITH v AS (SELECT id, customer, product, order_date, quantity, rate, tags, count(*) AS deliveries, "
    "min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at FROM sales_orders GROUP BY ALL), "
    "c AS (SELECT id, arg_max({'customer': customer, 'product': product, 'order_date': order_date, "
    "'quantity': quantity, 'rate': rate, 'tags': tags}, (ingested_at, customer IS NOT NULL, customer, "
    "product IS NOT NULL, product, order_date IS NOT NULL, order_date, quantity IS NOT NULL, quantity, "
    "rate IS NOT NULL, rate, tags IS NOT NULL, tags)) AS r FROM sales_orders GROUP BY id) "
    "SELECT v.id, v.customer, v.product, v.order_date, v.quantity, v.rate, v.tags, v.deliveries, "
    "v.first_ingested_at, v.last_ingested_at, (v.customer IS NOT DISTINCT FROM c.r.customer AND "
    "v.product IS NOT DISTINCT FROM c.r.product AND v.order_date IS NOT DISTINCT FROM c.r.order_date AND "
    "v.quantity IS NOT DISTINCT FROM c.r.quantity AND v.rate IS NOT DISTINCT FROM c.r.rate AND "
    "v.tags IS NOT DISTINCT FROM c.r.tags) AS is_current FROM v JOIN c ON v.id = c.id"
)
