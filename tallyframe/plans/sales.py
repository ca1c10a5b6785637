"""Sales-order jobs: order values, tags, periods, totals and per-key summaries.

Each job comes in two layers: a transform from DataFrames to a DataFrame
(reusable on any source of order lines), and a ``*_job(spark, data_dir)``
entry point that loads the stored tables and runs it.  A ``*_SQL`` constant
beside a job states its result in DuckDB SQL over the same tables; the tests
compare the two.

Every aggregate here is a ``groupBy().agg()`` with a partial aggregate before
the shuffle, so a customer or product holding a large share of the rows does
not overload one task.  Lookup lists are broadcast only behind a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import (
    lenient_date,
    net_value,
    order_value,
    split_tags,
)
from tallyframe.operators.aggregates import top_n, with_previous_month
from tallyframe.operators.joins import check_unique_key, strict_lookup
from tallyframe.plans.sqlparts import ORDER_VALUE_SQL, order_day_sql, tag_list_sql
from tallyframe.session import checkpoint_root
from tallyframe.sources.tables import ORDER_COLUMNS, read_table

DEFAULT_PERIOD = (dt.date(2019, 11, 1), dt.date(2019, 11, 11))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_orders")


def _in_period(day, start: dt.date, end: dt.date):
    return (day >= F.lit(start)) & (day < F.lit(end))


# --- per-row derivations -----------------------------------------------------

def order_values(orders: DataFrame) -> DataFrame:
    """Every order line with its value, quantity x rate, appended."""
    return orders.select(*ORDER_COLUMNS, order_value().alias("order_value"))


def order_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_values(_orders(spark, data_dir))


ORDER_VALUES_SQL = f"SELECT *, {ORDER_VALUE_SQL} AS order_value FROM sales_orders"


def parsed_order_dates(orders: DataFrame) -> DataFrame:
    """Each line's order date read leniently into a calendar day."""
    return orders.select("id", "order_date", lenient_date("order_date").alias("order_day"))


def parsed_order_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_order_dates(_orders(spark, data_dir))


PARSED_ORDER_DATES_SQL = f"SELECT id, order_date, {order_day_sql()} AS order_day FROM sales_orders"


def tag_split_arrays(orders: DataFrame) -> DataFrame:
    """Each line's tags as an array, empty pieces kept."""
    return orders.select("id", split_tags("tags").alias("tag_list"))


def tag_split_arrays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_split_arrays(_orders(spark, data_dir))


TAG_SPLIT_ARRAYS_SQL = f"SELECT id, {tag_list_sql()} AS tag_list FROM sales_orders"


def customer_tags(orders: DataFrame) -> DataFrame:
    """One (customer, tag) row per tag piece of every order line."""
    return orders.select("customer", F.explode(split_tags("tags")).alias("tag"))


def customer_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_tags(_orders(spark, data_dir))


CUSTOMER_TAGS_SQL = f"SELECT customer, unnest({tag_list_sql()}) AS tag FROM sales_orders"


# --- date periods ------------------------------------------------------------

def orders_in_period(orders: DataFrame, start: dt.date = DEFAULT_PERIOD[0],
                     end: dt.date = DEFAULT_PERIOD[1]) -> DataFrame:
    """Order lines whose leniently read date d has start <= d < end, with values."""
    return order_values(orders.where(_in_period(lenient_date("order_date"), start, end)))


def orders_in_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_in_period(_orders(spark, data_dir))


ORDERS_IN_PERIOD_SQL = (
    f"SELECT *, {ORDER_VALUE_SQL} AS order_value FROM sales_orders "
    f"WHERE {order_day_sql()} >= DATE '2019-11-01' AND {order_day_sql()} < DATE '2019-11-11'"
)


def order_count_in_period(orders: DataFrame, start: dt.date = DEFAULT_PERIOD[0],
                          end: dt.date = DEFAULT_PERIOD[1]) -> DataFrame:
    """Number of order lines dated in [start, end)."""
    day = lenient_date("order_date")
    return orders.agg(F.count_if(_in_period(day, start, end)).cast("bigint").alias("order_count"))


def order_count_in_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_count_in_period(_orders(spark, data_dir))


ORDER_COUNT_IN_PERIOD_SQL = (
    f"SELECT count(*) AS order_count FROM sales_orders "
    f"WHERE {order_day_sql()} >= DATE '2019-11-01' AND {order_day_sql()} < DATE '2019-11-11'"
)


def period_product_summary(orders: DataFrame, start: dt.date = DEFAULT_PERIOD[0],
                           end: dt.date = DEFAULT_PERIOD[1]) -> DataFrame:
    """Order count and value per product over lines dated in [start, end)."""
    return product_summary(orders.where(_in_period(lenient_date("order_date"), start, end)))


def period_product_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_product_summary(_orders(spark, data_dir))


PERIOD_PRODUCT_SUMMARY_SQL = (
    f"SELECT product, count(*) AS order_count, sum({ORDER_VALUE_SQL}) AS total_value "
    f"FROM sales_orders WHERE {order_day_sql()} >= DATE '2019-11-01' "
    f"AND {order_day_sql()} < DATE '2019-11-11' GROUP BY product"
)


# --- whole-table totals --------------------------------------------------------

def global_order_count(orders: DataFrame) -> DataFrame:
    """All order lines, repeats included."""
    return orders.agg(F.count(F.lit(1)).alias("order_count"))


def global_order_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_order_count(_orders(spark, data_dir))


GLOBAL_ORDER_COUNT_SQL = "SELECT count(*) AS order_count FROM sales_orders"


def order_totals(orders: DataFrame) -> DataFrame:
    """Total quantity, total value and mean quantity in one aggregate pass."""
    q = F.col("quantity")
    total_q = F.sum(q.cast("bigint"))
    return orders.agg(
        total_q.alias("total_quantity"),
        F.sum(order_value()).alias("total_value"),
        F.try_divide(total_q.cast("double"), F.count(q)).alias("avg_quantity"),
    )


def order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(_orders(spark, data_dir))


ORDER_TOTALS_SQL = (
    f"SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity, sum({ORDER_VALUE_SQL}) AS total_value, "
    f"CAST(sum(quantity) AS DOUBLE) / NULLIF(count(quantity), 0) AS avg_quantity FROM sales_orders"
)


# --- per-product, per-customer and per-day summaries -------------------------

def product_summary(orders: DataFrame) -> DataFrame:
    """Order lines and their total value per product."""
    return orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(order_value()).alias("total_value")
    )


def product_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_summary(_orders(spark, data_dir))


PRODUCT_SUMMARY_SQL = (
    f"SELECT product, count(*) AS order_count, sum({ORDER_VALUE_SQL}) AS total_value "
    f"FROM sales_orders GROUP BY product"
)


def product_avg_order_value(orders: DataFrame) -> DataFrame:
    """Plain mean of the non-null order values per product."""
    return orders.groupBy("product").agg(F.avg(order_value()).alias("avg_order_value"))


def product_avg_order_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_avg_order_value(_orders(spark, data_dir))


PRODUCT_AVG_ORDER_VALUE_SQL = (
    f"SELECT product, avg({ORDER_VALUE_SQL}) AS avg_order_value FROM sales_orders GROUP BY product"
)


def customer_product_totals(orders: DataFrame) -> DataFrame:
    """Lines, items and value per (customer, product)."""
    return orders.groupBy("customer", "product").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("item_count"),
        F.sum(order_value()).alias("total_value"),
    )


def customer_product_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_product_totals(_orders(spark, data_dir))


CUSTOMER_PRODUCT_TOTALS_SQL = (
    f"SELECT customer, product, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS item_count, "
    f"sum({ORDER_VALUE_SQL}) AS total_value FROM sales_orders GROUP BY customer, product"
)


def customer_first_last_order(orders: DataFrame) -> DataFrame:
    """First and last order day and line count per customer."""
    day = lenient_date("order_date")
    return orders.groupBy("customer").agg(
        F.count(F.lit(1)).alias("order_count"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )


def customer_first_last_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_first_last_order(_orders(spark, data_dir))


CUSTOMER_FIRST_LAST_ORDER_SQL = (
    f"SELECT customer, count(*) AS order_count, min({order_day_sql()}) AS first_day, "
    f"max({order_day_sql()}) AS last_day FROM sales_orders GROUP BY customer"
)


def customer_value_share(orders: DataFrame) -> DataFrame:
    """Each customer's order value and its share of all order value.

    The per-customer totals are computed once and checkpointed (to the
    session's checkpoint folder); the grand total is then summed from that
    small table, so the order lines are scanned and shuffled only once.
    """
    checkpoint_root(orders.sparkSession)
    per_customer = orders.groupBy("customer").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(order_value()).alias("total_value")
    ).checkpoint()
    grand = per_customer.select(F.sum("total_value")).scalar()
    share = F.when(grand != 0, F.col("total_value") / grand)
    return per_customer.withColumn("value_share", share)


def customer_value_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_share(_orders(spark, data_dir))


CUSTOMER_VALUE_SHARE_SQL = (
    f"WITH c AS (SELECT customer, count(*) AS order_count, sum({ORDER_VALUE_SQL}) AS total_value "
    f"FROM sales_orders GROUP BY customer), g AS (SELECT sum({ORDER_VALUE_SQL}) AS t FROM sales_orders) "
    f"SELECT customer, order_count, total_value, "
    f"CASE WHEN g.t <> 0 THEN total_value / g.t END AS value_share FROM c, g"
)


def daily_product_sales(orders: DataFrame) -> DataFrame:
    """Lines, items and value per (order day, product); unreadable dates form the null day."""
    return orders.groupBy(lenient_date("order_date").alias("order_day"), "product").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("item_count"),
        F.sum(order_value()).alias("total_value"),
    )


def daily_product_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_product_sales(_orders(spark, data_dir))


DAILY_PRODUCT_SALES_SQL = (
    f"SELECT {order_day_sql()} AS order_day, product, count(*) AS order_count, "
    f"CAST(sum(quantity) AS BIGINT) AS item_count, sum({ORDER_VALUE_SQL}) AS total_value "
    f"FROM sales_orders GROUP BY ALL"
)


def monthly_customer_value(orders: DataFrame) -> DataFrame:
    """Lines and value per (customer, month of the order day); undated lines left out.

    Undated lines are removed after the aggregate (they form one null-month
    group per customer), so the date is computed once per line.
    """
    return (
        orders.groupBy("customer", F.trunc(lenient_date("order_date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum(order_value()).alias("total_value"))
        .where(F.col("month").isNotNull())
    )


def monthly_customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_customer_value(_orders(spark, data_dir))


MONTHLY_CUSTOMER_VALUE_SQL = (
    f"SELECT customer, CAST(date_trunc('month', {order_day_sql()}) AS DATE) AS month, "
    f"count(*) AS order_count, sum({ORDER_VALUE_SQL}) AS total_value FROM sales_orders "
    f"WHERE {order_day_sql()} IS NOT NULL GROUP BY ALL"
)


def late_order_arrivals(orders: DataFrame, min_days: int = 2) -> DataFrame:
    """Lines delivered at least ``min_days`` whole days after their order day.

    Whole days from midnight of the order day to the delivery time, rounded
    down, equal the calendar-day difference between the delivery date and the
    order day, so ``datediff`` gives it exactly.
    """
    with_day = orders.select("id", "ingested_at", lenient_date("order_date").alias("order_day"))
    delay = F.datediff(F.col("ingested_at").cast("date"), F.col("order_day"))
    return (
        with_day.where(F.col("order_day").isNotNull())
        .select("id", "order_day", "ingested_at", delay.cast("int").alias("delay_days"))
        .where(F.col("delay_days") >= min_days)
    )


def late_order_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_order_arrivals(_orders(spark, data_dir))


LATE_ORDER_ARRIVALS_SQL = (
    f"SELECT id, order_day, ingested_at, delay_days FROM (SELECT id, ingested_at, "
    f"{order_day_sql()} AS order_day, CAST(CAST(ingested_at AS DATE) - {order_day_sql()} AS INTEGER) "
    f"AS delay_days FROM sales_orders) WHERE order_day IS NOT NULL AND delay_days >= 2"
)


# --- tags ---------------------------------------------------------------------

def tag_order_counts(orders: DataFrame) -> DataFrame:
    """Pieces and value per tag; a tag listed twice on a line counts twice."""
    pieces = orders.select(F.explode(split_tags("tags")).alias("tag"), order_value().alias("v"))
    return pieces.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"), F.sum("v").alias("total_value"))


def tag_order_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_order_counts(_orders(spark, data_dir))


TAG_ORDER_COUNTS_SQL = (
    f"SELECT tag, count(*) AS tag_count, sum(v) AS total_value FROM (SELECT unnest({tag_list_sql()}) AS tag, "
    f"{ORDER_VALUE_SQL} AS v FROM sales_orders) GROUP BY tag"
)


def tag_pair_counts(orders: DataFrame) -> DataFrame:
    """Lines holding each unordered pair of different tags (tag_a < tag_b).

    Lines are first collapsed to their sorted set of distinct tags and counted
    per set (a partial aggregate, so common sets cost one row per task); only
    then are the pairs of each distinct set emitted, weighted by its count.
    The pairs of a set are the answer itself, so nothing is emitted that the
    result does not need.
    """
    sets = (
        orders.select(F.array_sort(F.array_distinct(split_tags("tags"))).alias("t"))
        .where(F.size("t") >= 2)
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("t") - 1),
        lambda i: F.transform(
            F.slice("t", i + 1, F.size("t") - i),
            lambda b: F.struct(F.element_at("t", i).alias("tag_a"), b.alias("tag_b")),
        ),
    ))
    return (
        sets.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.sum("n").cast("bigint").alias("order_count"))
    )


def tag_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_pair_counts(_orders(spark, data_dir))


TAG_PAIR_COUNTS_SQL = (
    f"WITH t AS (SELECT row_number() OVER () AS rid, list_distinct({tag_list_sql()}) AS tl FROM sales_orders), "
    f"p AS (SELECT rid, unnest(tl) AS tag FROM t) "
    f"SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS order_count FROM p a JOIN p b "
    f"ON a.rid = b.rid AND a.tag < b.tag GROUP BY ALL"
)


# --- vendors ------------------------------------------------------------------

def vendor_product_counts(vendors: DataFrame) -> DataFrame:
    """Rows per vendor text in the vendor list, repeats included."""
    return vendors.groupBy("vendor").agg(F.count(F.lit(1)).alias("product_count"))


def vendor_product_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_product_counts(read_table(spark, data_dir, "product_vendor"))


VENDOR_PRODUCT_COUNTS_SQL = "SELECT vendor, count(*) AS product_count FROM product_vendor GROUP BY vendor"


def vendor_item_counts(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Ordered quantity per vendor over every (order line, vendor row) pair.

    A pair's quantity is its order line's, so the sum over a vendor's pairs
    is the sum, over the vendor's rows, of each product's total quantity.
    Order lines are therefore summed per product first (a partial aggregate,
    skew-proof), and only that one-row-per-product table meets the vendor
    list, broadcast when small.
    """
    per_product = orders.groupBy("product").agg(F.sum(F.col("quantity").cast("bigint")).alias("q"))
    pairs = per_product.join(vendors.select("product", "vendor"), "product")
    return pairs.groupBy("vendor").agg(F.sum("q").alias("item_count"))


def vendor_item_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_item_counts(_orders(spark, data_dir), read_table(spark, data_dir, "product_vendor"))


VENDOR_ITEM_COUNTS_SQL = (
    "SELECT v.vendor, CAST(sum(o.quantity) AS BIGINT) AS item_count "
    "FROM sales_orders o JOIN product_vendor v ON o.product = v.product GROUP BY v.vendor"
)


def orders_without_vendor(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Products the vendor join drops, with the lines and items lost.

    Order lines are summed per product first (partial aggregate), so the
    anti-join only sees one row per product.
    """
    per_product = orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(F.col("quantity").cast("bigint")).alias("item_count")
    )
    return per_product.join(vendors.select("product").distinct(), "product", how="left_anti")


def orders_without_vendor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_without_vendor(_orders(spark, data_dir), read_table(spark, data_dir, "product_vendor"))


ORDERS_WITHOUT_VENDOR_SQL = (
    "SELECT product, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS item_count "
    "FROM sales_orders WHERE product NOT IN (SELECT product FROM product_vendor) GROUP BY product"
)


def multi_vendor_products(vendors: DataFrame) -> DataFrame:
    """Products listed with two or more distinct vendor texts."""
    return (
        vendors.groupBy("product")
        .agg(F.count_distinct("vendor").alias("vendor_count"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("vendor_count") >= 2)
    )


def multi_vendor_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_vendor_products(read_table(spark, data_dir, "product_vendor"))


MULTI_VENDOR_PRODUCTS_SQL = (
    "SELECT product, count(DISTINCT vendor) AS vendor_count, count(*) AS row_count "
    "FROM product_vendor GROUP BY product HAVING count(DISTINCT vendor) >= 2"
)


# --- discounts ----------------------------------------------------------------

def discount_lookup_build(discounts: DataFrame) -> DataFrame:
    """The product-to-discount map, after checking no product repeats or is null."""
    check_unique_key(discounts, "product", "product discount list", required=["discount"])
    return discounts.select("product", "discount")


def discount_lookup_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_lookup_build(read_table(spark, data_dir, "product_discounts"))


DISCOUNT_LOOKUP_BUILD_SQL = "SELECT product, discount FROM product_discounts"


def with_discount(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Order lines with their product's discount; a miss or repeat fails the job."""
    return strict_lookup(orders, discounts.select("product", "discount"), "product", "product discount list")


def order_net_values(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Each line's value after its product's discount."""
    return with_discount(orders, discounts).select("id", net_value().alias("net_value"))


def order_net_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_net_values(_orders(spark, data_dir), read_table(spark, data_dir, "product_discounts"))


ORDER_NET_VALUES_SQL = (
    f"SELECT o.id, {ORDER_VALUE_SQL} * (1 - d.discount) AS net_value "
    f"FROM sales_orders o JOIN product_discounts d ON o.product = d.product"
)


def _per_product_values(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per product: lines, gross value and net value after its discount.

    The discount is constant within a product, so the net value of its lines
    is (1 - discount) x their gross value.  Summing per product first means
    the discount lookup (and its miss and repeat checks) runs on one row per
    product instead of one per order line.
    """
    per_product = orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(order_value()).alias("gross_value")
    )
    looked_up = with_discount(per_product, discounts)
    net = (F.lit(1.0) - F.col("discount")) * F.col("gross_value")
    return looked_up.select("product", "order_count", "gross_value", net.alias("net_value"))


def discount_impact_by_product(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Gross value, net value and the discount given, per product."""
    summary = _per_product_values(orders, discounts)
    return summary.withColumn("discount_given", F.col("gross_value") - F.col("net_value"))


def discount_impact_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_impact_by_product(_orders(spark, data_dir), read_table(spark, data_dir, "product_discounts"))


DISCOUNT_IMPACT_BY_PRODUCT_SQL = (
    f"SELECT product, order_count, gross_value, net_value, gross_value - net_value AS discount_given FROM ("
    f"SELECT o.product, count(*) AS order_count, sum({ORDER_VALUE_SQL}) AS gross_value, "
    f"sum({ORDER_VALUE_SQL} * (1 - d.discount)) AS net_value "
    f"FROM sales_orders o JOIN product_discounts d ON o.product = d.product GROUP BY o.product)"
)


def vendor_net_revenue(orders: DataFrame, vendors: DataFrame, discounts: DataFrame) -> DataFrame:
    """Discounted value per vendor over every (order line, vendor row) pair.

    Lines are summed per product and valued with the product's discount
    first (so a product without a discount fails the job even when no vendor
    lists it); the per-product rows are then paired with the vendor rows and
    summed per vendor.
    """
    per_product = _per_product_values(orders, discounts)
    pairs = per_product.join(vendors.select("product", "vendor"), "product")
    return pairs.groupBy("vendor").agg(
        F.sum("order_count").cast("bigint").alias("order_count"), F.sum("net_value").alias("net_value")
    )


def vendor_net_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_net_revenue(
        _orders(spark, data_dir),
        read_table(spark, data_dir, "product_vendor"),
        read_table(spark, data_dir, "product_discounts"),
    )


VENDOR_NET_REVENUE_SQL = (
    f"SELECT v.vendor, count(*) AS order_count, sum({ORDER_VALUE_SQL} * (1 - d.discount)) AS net_value "
    f"FROM sales_orders o JOIN product_discounts d ON o.product = d.product "
    f"JOIN product_vendor v ON o.product = v.product GROUP BY v.vendor"
)


# --- rankings and samples -------------------------------------------------------

def top_customers_by_value(orders: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the greatest order value; ties by name."""
    totals = (
        orders.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.sum(order_value()).alias("total_value"))
        .where(F.col("total_value").isNotNull())
    )
    ranked = top_n(totals, n, [F.col("total_value").desc(), F.col("customer").asc()])
    return ranked.select("rank", "customer", "total_value")


def top_customers_by_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_value(_orders(spark, data_dir))


TOP_CUSTOMERS_BY_VALUE_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_value DESC, customer) AS INTEGER) AS rank, customer, "
    f"total_value FROM (SELECT customer, sum({ORDER_VALUE_SQL}) AS total_value FROM sales_orders "
    f"WHERE customer IS NOT NULL GROUP BY customer HAVING total_value IS NOT NULL) "
    f"ORDER BY total_value DESC, customer LIMIT 10"
)


def top_products_by_value(orders: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the greatest order value; ties by name."""
    totals = (
        orders.groupBy("product").agg(F.sum(order_value()).alias("total_value"))
        .where(F.col("total_value").isNotNull())
    )
    ranked = top_n(totals, n, [F.col("total_value").desc(), F.col("product").asc()])
    return ranked.select("rank", "product", "total_value")


def top_products_by_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_value(_orders(spark, data_dir))


TOP_PRODUCTS_BY_VALUE_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_value DESC, product) AS INTEGER) AS rank, product, "
    f"total_value FROM (SELECT product, sum({ORDER_VALUE_SQL}) AS total_value FROM sales_orders "
    f"GROUP BY product HAVING total_value IS NOT NULL) ORDER BY total_value DESC, product LIMIT 10"
)


def first_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable first n order lines, ordered by every column, nulls first."""
    order = ["id", "ingested_at", "customer", "product", "order_date", "quantity", "rate", "tags"]
    return orders.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n).select(*ORDER_COLUMNS)


def first_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_orders(_orders(spark, data_dir))


FIRST_ORDERS_SQL = (
    "SELECT id, customer, product, order_date, quantity, rate, tags, ingested_at FROM sales_orders "
    "ORDER BY id NULLS FIRST, ingested_at NULLS FIRST, customer NULLS FIRST, product NULLS FIRST, "
    "order_date NULLS FIRST, quantity NULLS FIRST, rate NULLS FIRST, tags NULLS FIRST LIMIT 10"
)


def product_monthly_trend(orders: DataFrame) -> DataFrame:
    """Lines and value per product and month, with the change from the month before.

    The month is that of the leniently read order day (undated lines are
    left out after the aggregate, so the date is computed once per line).
    The previous calendar month's value comes from the same monthly table in
    one more grouping, not a self-join; a product without lines in the
    previous month has a null change.
    """
    monthly = (
        orders.groupBy("product", F.trunc(lenient_date("order_date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum(order_value()).alias("total_value"))
        .where(F.col("month").isNotNull())
    )
    paired = with_previous_month(monthly, ["product"], "month", "total_value", "previous_value")
    return paired.select(
        "product", "month", "order_count", "total_value", "previous_value",
        (F.col("total_value") - F.col("previous_value")).alias("value_change"),
    )


def product_monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_monthly_trend(_orders(spark, data_dir))


PRODUCT_MONTHLY_TREND_SQL = (
    f"WITH m AS (SELECT product, CAST(date_trunc('month', {order_day_sql()}) AS DATE) AS month, count(*) AS "
    f"order_count, sum({ORDER_VALUE_SQL}) AS total_value FROM sales_orders WHERE {order_day_sql()} IS NOT NULL "
    f"GROUP BY ALL) SELECT m.product, m.month, m.order_count, m.total_value, p.total_value AS previous_value, "
    f"m.total_value - p.total_value AS value_change FROM m LEFT JOIN m p ON m.product = p.product "
    f"AND m.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)"
)


def customer_reorder_gaps(orders: DataFrame) -> DataFrame:
    """Per customer: ordering days, median and longest gap between consecutive ones.

    Lines are first reduced to distinct (customer, order day) pairs, so the
    window that finds each day's predecessor runs over a customer's distinct
    days (bounded by the calendar), never over its lines.  Undated lines and
    null customers are left out; a customer with one ordering day has null
    gaps.  The median interpolates between the two middle gaps.
    """
    days = (
        orders.select("customer", lenient_date("order_date").alias("day"))
        .where(F.col("customer").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    previous = F.lag("day").over(Window.partitionBy("customer").orderBy("day"))
    gaps = days.withColumn("gap", F.datediff(F.col("day"), previous))
    return gaps.groupBy("customer").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.percentile(F.col("gap"), F.lit(0.5)).alias("median_gap_days"),
        F.max("gap").alias("longest_gap_days"),
    )


def customer_reorder_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_reorder_gaps(_orders(spark, data_dir))


CUSTOMER_REORDER_GAPS_SQL = (
    f"WITH d AS (SELECT DISTINCT customer, {order_day_sql()} AS day FROM sales_orders "
    f"WHERE customer IS NOT NULL AND {order_day_sql()} IS NOT NULL), "
    f"g AS (SELECT customer, day, day - lag(day) OVER (PARTITION BY customer ORDER BY day) AS gap FROM d) "
    f"SELECT customer, count(*) AS order_days, min(day) AS first_day, max(day) AS last_day, "
    f"quantile_cont(gap, 0.5) AS median_gap_days, max(gap) AS longest_gap_days FROM g GROUP BY customer"
)


_FOUR_DIGIT_YEAR = r"^[ \t\n\x0b\f\r]*[0-9]{4}/"


def repeat_customer_rate(orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Per month of first order: customers won, and those ordering again within ``within_days``.

    Only a later order day counts as ordering again, so repeated lines and
    further orders on the first day do not.  Null customers are left out, and
    so are lines whose date does not start with a four-digit year: read leniently,
    ``19/12/2024`` would make its customer one won in the first century.
    """
    days = (
        orders.where(F.col("order_date").rlike(_FOUR_DIGIT_YEAR)).select("customer", lenient_date("order_date").alias("day"))
        .where(F.col("customer").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    by_day = Window.partitionBy("customer").orderBy("day")
    first = days.select("day", F.row_number().over(by_day).alias("n"), F.lead("day").over(by_day).alias("next")).where("n = 1")
    repeats = F.count_if(F.datediff("next", "day") <= within_days)
    return first.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        repeats.alias("repeat_count"),
        (repeats / F.count(F.lit(1))).alias("repeat_share"),
    )


def repeat_customer_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customer_rate(_orders(spark, data_dir))


REPEAT_CUSTOMER_RATE_SQL = (
    f"WITH d AS (SELECT customer, {order_day_sql()} AS day FROM sales_orders "
    f"WHERE customer IS NOT NULL AND regexp_matches(order_date, '{_FOUR_DIGIT_YEAR}') AND {order_day_sql()} IS NOT NULL), "
    f"f AS (SELECT customer, min(day) AS first_day FROM d GROUP BY customer), "
    f"r AS (SELECT first_day, bool_or(day > first_day AND day - first_day <= 30) AS again "
    f"FROM d JOIN f USING (customer) GROUP BY customer, first_day) "
    f"SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, count(*) AS customer_count, "
    f"count(*) FILTER (WHERE again) AS repeat_count, "
    f"count(*) FILTER (WHERE again) / count(*) AS repeat_share FROM r GROUP BY 1"
)


def vendor_discount_exposure(orders: DataFrame, vendors: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per vendor: gross value of its products' order lines, the discount given, and its share.

    Pairs every order line with every vendor row of its product, as the
    vendor join does.  Lines are valued per product first (gross, and net
    after the product's discount, which must exist), then summed per vendor;
    discount_share is discount_given / gross_value, null when there is no
    positive gross value.
    """
    per_product = _per_product_values(orders, discounts)
    pairs = per_product.join(vendors.select("product", "vendor"), "product")
    summed = pairs.groupBy("vendor").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("gross_value").alias("gross_value"),
        F.sum("net_value").alias("net_value"),
    )
    given = F.col("gross_value") - F.col("net_value")
    return summed.select(
        "vendor", "order_count", "gross_value", given.alias("discount_given"),
        F.when(F.col("gross_value") > 0, given / F.col("gross_value")).alias("discount_share"),
    )


def vendor_discount_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_discount_exposure(
        _orders(spark, data_dir),
        read_table(spark, data_dir, "product_vendor"),
        read_table(spark, data_dir, "product_discounts"),
    )


VENDOR_DISCOUNT_EXPOSURE_SQL = (
    f"WITH p AS (SELECT o.product, count(*) AS n, sum({ORDER_VALUE_SQL}) AS gross, "
    f"sum({ORDER_VALUE_SQL} * (1 - d.discount)) AS net FROM sales_orders o JOIN product_discounts d "
    f"ON o.product = d.product GROUP BY o.product), v AS (SELECT vendor, CAST(sum(n) AS BIGINT) AS order_count, "
    f"sum(gross) AS gross_value, sum(net) AS net_value FROM p JOIN product_vendor pv ON p.product = pv.product "
    f"GROUP BY vendor) SELECT vendor, order_count, gross_value, gross_value - net_value AS discount_given, "
    f"CASE WHEN gross_value > 0 THEN (gross_value - net_value) / gross_value END AS discount_share FROM v"
)
