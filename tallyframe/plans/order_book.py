"""Jobs over the current state of the order book: one row per order id.

The feed delivers an order again when it is corrected or re-sent.  These jobs
count each id by its current version and build on that: the order fact table,
how much a month still changed after its books closed, what moved sales from
month to month, the demand forecast, and orders entered twice.  Only the outlier
report looks at every delivered line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import net_value, order_day, order_value
from tallyframe.operators.aggregates import best_row_per_key
from tallyframe.operators.joins import strict_lookup
from tallyframe.plans.files import CSV_SCAN_NAMED_SQL, VENDORS_FOLDER, csv_scan_named
from tallyframe.plans.quality import latest_versions, quarantine_reason
from tallyframe.plans.sqlparts import CURRENT_ORDERS_SQL, VERSION_KEY_SQL, four_digit_day_sql
from tallyframe.session import fresh_dir, written
from tallyframe.sources.tables import ORDER_BUSINESS_COLUMNS, read_table
from tallyframe.sources.versioned import VersionedTable


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_orders")


# --- order facts -------------------------------------------------------------------

FACT_COLUMNS = ["id", "customer", "product", "order_day", "quantity", "rate", "gross_value", "net_value", "vendors"]


def order_facts_build(orders: DataFrame, discounts: DataFrame, vendors: DataFrame, table: VersionedTable) -> DataFrame:
    """Write one row per order with its day, values and suppliers, and return the facts.

    An order whose current version has no readable day, quantity or rate is
    written to the same snapshot with a ``reason`` instead of values (see
    ``quarantined_orders``).  Everything is derived from the whole feed and
    committed at once, so a rerun replaces the table and adds no order twice.
    A product without a discount fails the job before anything is committed.
    """
    current = written(latest_versions(orders).withColumn("order_day", order_day("order_date")).withColumn("reason", quarantine_reason()),
                      "current_orders")
    priced = strict_lookup(current.where("reason is null"), discounts.select("product", "discount"), "product", "product_discounts")
    suppliers = vendors.groupBy("product").agg(F.sort_array(F.collect_set("vendor")).alias("vendors"))
    facts = (priced.join(suppliers, "product", "left")
             .withColumn("gross_value", order_value()).withColumn("net_value", net_value())
             .withColumn("vendors", F.coalesce("vendors", F.array().cast("array<string>")))
             .select(*FACT_COLUMNS, "reason", "order_date"))
    aside = current.where("reason is not null")
    table.commit(facts.unionByName(aside.select("id", "customer", "product", "order_day", "quantity", "rate", "reason", "order_date"),
                                   allowMissingColumns=True))
    return table.read().where("reason is null").select(*FACT_COLUMNS)


def quarantined_orders(table: VersionedTable) -> DataFrame:
    """The orders of the latest snapshot that could not become facts, with the reason."""
    return table.read().where("reason is not null").select("id", "customer", "product", "order_date", "quantity", "rate", "reason")


def order_facts_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_facts_build(_orders(spark, data_dir), read_table(spark, data_dir, "product_discounts"),
                             read_table(spark, data_dir, "product_vendor"), VersionedTable(spark, fresh_dir(spark, "order_facts")))


ORDER_FACTS_BUILD_SQL = (
    f"WITH c AS (SELECT *, {four_digit_day_sql()} AS order_day FROM ({CURRENT_ORDERS_SQL})), "
    "v AS (SELECT product, list_sort(list(DISTINCT vendor)) AS vendors FROM product_vendor GROUP BY product) "
    "SELECT id, customer, c.product, order_day, quantity, rate, CAST(quantity AS DOUBLE) * rate AS gross_value, "
    "CAST(quantity AS DOUBLE) * rate * (1 - discount) AS net_value, coalesce(vendors, []) AS vendors "
    "FROM c JOIN product_discounts d ON c.product = d.product LEFT JOIN v ON c.product = v.product "
    "WHERE order_day IS NOT NULL AND quantity IS NOT NULL AND rate IS NOT NULL"
)


# --- changes after the books closed --------------------------------------------------

def month_close_restatement(orders: DataFrame, grace_days: int = 5) -> DataFrame:
    """Orders and value of each month as known when its books closed, and as known now.

    A month closes ``grace_days`` after its end, always at midnight.  So of an
    id's deliveries on one day only the last can ever be the version known at a
    close, and the feed is first reduced to those.  Such a version counts at its
    month's close if it came before the close and the id's next one did not: one
    look at the following row decides it, without joining orders to months.
    """
    daily = best_row_per_key(orders.withColumn("arrived_on", F.to_date("ingested_at")), ["id", "arrived_on"], ["ingested_at"], ORDER_BUSINESS_COLUMNS)
    replaced_on = F.lead("arrived_on").over(Window.partitionBy("id").orderBy("arrived_on"))
    versions = (daily.withColumn("replaced_on", replaced_on).withColumn("month", F.trunc(order_day("order_date"), "month"))
                .where(F.col("month").isNotNull()).withColumn("value", order_value()))
    close = F.date_add(F.add_months("month", 1), grace_days)
    final = F.col("replaced_on").isNull()
    closed = (F.col("arrived_on") < close) & (final | (F.col("replaced_on") >= close))
    return versions.groupBy("month").agg(
        F.count_if(closed).alias("closed_orders"), F.sum(F.when(closed, F.col("value"))).alias("closed_value"),
        F.count_if(final).alias("final_orders"), F.sum(F.when(final, F.col("value"))).alias("final_value"),
    ).where("closed_orders > 0 or final_orders > 0")


def month_close_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_close_restatement(_orders(spark, data_dir))


_MONTH_SQL = f"CAST(date_trunc('month', {four_digit_day_sql()}) AS DATE)"
_LINE_VALUE_SQL = "CAST(quantity AS DOUBLE) * rate"
MONTH_CLOSE_RESTATEMENT_SQL = (
    f"WITH o AS (SELECT *, {_MONTH_SQL} AS month, {_LINE_VALUE_SQL} AS value FROM sales_orders), "
    "m AS (SELECT DISTINCT month, CAST(month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS close FROM o WHERE month IS NOT NULL), "
    # An id can only count in months that one of its versions names.
    "a AS (SELECT DISTINCT id, m.month, close FROM o JOIN m USING (month)), "
    f"k AS (SELECT a.month, a.id, arg_max({{'month': o.month, 'value': o.value}}, {VERSION_KEY_SQL}) AS r "
    "FROM a JOIN o ON a.id = o.id AND o.ingested_at < a.close GROUP BY a.month, a.id), "
    "c AS (SELECT month, count(*) AS closed_orders, sum(r.value) AS closed_value FROM k WHERE r.month = month GROUP BY month), "
    "f AS (SELECT month, count(*) AS final_orders, sum(value) AS final_value "
    f"FROM (SELECT {_MONTH_SQL} AS month, {_LINE_VALUE_SQL} AS value FROM ({CURRENT_ORDERS_SQL})) WHERE month IS NOT NULL GROUP BY month) "
    "SELECT month, coalesce(closed_orders, 0), closed_value, coalesce(final_orders, 0), final_value FROM c FULL JOIN f USING (month)"
)


# --- forecast and drivers ------------------------------------------------------------

def product_demand_forecast(orders: DataFrame, smoothing: float = 0.3) -> DataFrame:
    """Items each product will sell in the month after the last one with orders, by exponential smoothing.

    The final level is a weighted sum of the monthly items: each month weighs
    ``smoothing`` times (1 - ``smoothing``) for every month since, and the first
    month, from which the level starts, has the rest.  Months without orders add
    nothing, so they need no rows.  Orders dated after their delivery drop out.
    """
    dated = latest_versions(orders).select("product", "quantity", "ingested_at", order_day("order_date").alias("day")).where(
        F.col("day").isNotNull() & F.col("quantity").isNotNull() & (F.col("day") <= F.to_date("ingested_at")))
    monthly = written(dated.groupBy("product", F.trunc("day", "month").alias("month")).agg(F.sum("quantity").alias("items")), "monthly_items")
    last = monthly.agg(F.max("month")).first()[0]

    def left(month: Column) -> Column:
        return F.pow(F.lit(1 - smoothing), F.round(F.months_between(F.lit(last).cast("date"), month)))

    first = F.min(F.struct("month", "items"))
    level = F.sum(smoothing * left(F.col("month")) * F.col("items")) + (1 - smoothing) * left(first["month"]) * first["items"]
    return monthly.groupBy("product").agg(level.alias("forecast_items")).select(
        "product", F.add_months(F.lit(last).cast("date"), 1).alias("forecast_month"), "forecast_items")


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_demand_forecast(_orders(spark, data_dir))


PRODUCT_DEMAND_FORECAST_SQL = (
    f"WITH o AS (SELECT product, {_MONTH_SQL} AS month, quantity FROM ({CURRENT_ORDERS_SQL}) "
    f"WHERE quantity IS NOT NULL AND {four_digit_day_sql()} <= CAST(ingested_at AS DATE)), "
    "i AS (SELECT product, month, sum(quantity) AS items FROM o GROUP BY ALL), "
    "h AS (SELECT product, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month "
    "FROM i GROUP BY product) "
    "SELECT product, CAST((SELECT max(month) FROM o) + INTERVAL 1 MONTH AS DATE) AS forecast_month, "
    "list_reduce(list(CAST(coalesce(items, 0) AS DOUBLE) ORDER BY month), lambda level, x: 0.3 * x + 0.7 * level) AS forecast_items "
    "FROM h LEFT JOIN i USING (product, month) GROUP BY product"
)


def sales_change_drivers(orders: DataFrame) -> DataFrame:
    """Each month's change in sales, split into items sold, prices, and products that came or went.

    Every product and month is listed for its own month and, as the earlier
    figures, for the next one; one grouping pairs them.  A product with items in
    both months adds its change in items at the earlier price to
    ``volume_effect`` and the rest to ``price_effect``; others count in
    ``range_effect``.
    """
    usable = latest_versions(orders).select("product", "quantity", "rate", F.trunc(order_day("order_date"), "month").alias("month")).where(
        F.col("month").isNotNull() & F.col("quantity").isNotNull() & F.col("rate").isNotNull())
    monthly = usable.groupBy("product", "month").agg(F.sum("quantity").alias("items"), F.sum(order_value()).alias("value"), F.count("*").alias("orders"))
    here = F.struct("month", "items", "value", "orders", F.lit(0).cast("long").alias("items_before"), F.lit(0.0).alias("before"))
    ahead = F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("items"), F.lit(0.0).alias("value"),
                     F.lit(0).cast("long").alias("orders"), F.col("items").alias("items_before"), F.col("value").alias("before"))
    paired = monthly.select("product", F.inline(F.array(here, ahead))).groupBy("product", "month").agg(
        *(F.sum(c).alias(c) for c in ("items", "value", "orders", "items_before", "before")))
    both = (F.col("items") > 0) & (F.col("items_before") > 0)
    volume = F.when(both, (F.col("items") - F.col("items_before")) * F.col("before") / F.col("items_before")).otherwise(0.0)
    change = F.col("value") - F.col("before")
    return paired.withColumn("volume", volume).groupBy("month").agg(
        F.sum("value").alias("total_value"), F.sum("before").alias("previous_value"), F.sum("volume").alias("volume_effect"),
        F.sum(F.when(both, change - F.col("volume")).otherwise(0.0)).alias("price_effect"),
        F.sum(F.when(both, 0.0).otherwise(change)).alias("range_effect"), F.sum("orders").alias("orders"),
    ).where("orders > 0").drop("orders")


def sales_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_change_drivers(_orders(spark, data_dir))


SALES_CHANGE_DRIVERS_SQL = (
    f"WITH o AS (SELECT *, {_MONTH_SQL} AS month, {_LINE_VALUE_SQL} AS line_value FROM ({CURRENT_ORDERS_SQL})), "
    "m AS (SELECT product, month, sum(quantity) AS items, sum(line_value) AS value FROM o "
    "WHERE month IS NOT NULL AND quantity IS NOT NULL AND rate IS NOT NULL GROUP BY product, month), "
    "p AS (SELECT coalesce(a.product, b.product) AS product, coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, "
    "coalesce(a.items, 0) AS i, coalesce(a.value, 0) AS v, coalesce(b.items, 0) AS bi, coalesce(b.value, 0) AS bv "
    "FROM m a FULL JOIN m b ON a.product = b.product AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)), "
    "e AS (SELECT *, i > 0 AND bi > 0 AS both_, CASE WHEN i > 0 AND bi > 0 THEN (i - bi) * bv / bi ELSE 0 END AS volume FROM p) "
    "SELECT month, sum(v) AS total_value, sum(bv) AS previous_value, sum(volume) AS volume_effect, "
    "sum(CASE WHEN both_ THEN v - bv - volume ELSE 0 END) AS price_effect, sum(CASE WHEN both_ THEN 0 ELSE v - bv END) AS range_effect "
    "FROM e WHERE month IN (SELECT month FROM m) GROUP BY month"
)


# --- orders entered twice --------------------------------------------------------------

def suspected_double_orders(orders: DataFrame, minutes: int = 60) -> DataFrame:
    """Chains of alike orders (customer, product, quantity), each entered within ``minutes`` of the one before.

    An order's time is its first delivery.  Numbering the chains takes one pass
    over alike orders in time order; only chains are gathered, not all orders of
    a customer.
    """
    best = F.max(F.struct("ingested_at", *ORDER_BUSINESS_COLUMNS))
    current = orders.groupBy("id").agg(best.alias("r"), F.min("ingested_at").alias("time")).select("id", "time", "r.customer", "r.product", "r.quantity", "r.rate")
    alike = ["customer", "product", "quantity"]
    in_order = Window.partitionBy(*alike).orderBy("time", "id")
    starts = F.coalesce(F.lag("time").over(in_order) + F.make_dt_interval(mins=F.lit(minutes)) < F.col("time"), F.lit(True))
    chains = (current.dropna(subset=alike).withColumn("starts", starts.cast("int")).withColumn("chain", F.sum("starts").over(in_order))
              .groupBy(*alike, "chain").agg(
                  F.min(F.struct("time", "id")).alias("first"), F.sort_array(F.collect_list("id")).alias("ids"),
                  F.sum(F.when(F.col("starts") == 0, order_value())).alias("repeat_value"))
              .where(F.size("ids") > 1))
    return chains.select(F.col("first.id").alias("first_id"), *alike, F.col("first.time").alias("first_time"),
                         F.array_remove("ids", F.col("first.id")).alias("repeat_ids"), "repeat_value")


def suspected_double_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspected_double_orders(_orders(spark, data_dir))


SUSPECTED_DOUBLE_ORDERS_SQL = (
    f"WITH c AS (SELECT *, {_LINE_VALUE_SQL} AS value FROM ({CURRENT_ORDERS_SQL}) "
    "WHERE customer IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL), "
    "g AS (SELECT *, coalesce(lag(first_ingested_at) OVER w + INTERVAL 60 MINUTE < first_ingested_at, true) AS starts FROM c "
    "WINDOW w AS (PARTITION BY customer, product, quantity ORDER BY first_ingested_at, id)), "
    "n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY customer, product, quantity ORDER BY first_ingested_at, id) AS chain FROM g) "
    "SELECT max(id) FILTER (WHERE starts) AS first_id, customer, product, quantity, min(first_ingested_at) AS first_time, "
    "list(id ORDER BY id) FILTER (WHERE NOT starts) AS repeat_ids, sum(value) FILTER (WHERE NOT starts) AS repeat_value "
    "FROM n GROUP BY customer, product, quantity, chain HAVING count(*) > 1"
)


# --- sales per supplier of the time ------------------------------------------------------

def vendor_sales_as_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and their value per vendor, each order going to the vendors its product had when it first came in.

    A landed vendor file holds for the products it lists until a later one lists
    them again.  Both these periods and the orders are joined by product and
    day, so an order meets only the lists of its own day, and a product with
    very many orders is spread over its days.
    """
    best = F.max(F.struct("ingested_at", *ORDER_BUSINESS_COLUMNS))
    current = written(orders.groupBy("id").agg(best.alias("r"), F.min("ingested_at").alias("time")).select(
        "r.product", "time", F.col("time").cast("date").alias("day"), order_value("r.quantity", "r.rate").alias("value")), "current_orders")
    last_day = F.lit(current.agg(F.max("day")).first()[0]).cast("date")

    lines = lines.where(F.col("file").startswith(VENDORS_FOLDER))
    arrivals = lines.groupBy("file").agg(F.max("arrived_at").alias("since"))
    until = F.lead("since").over(Window.partitionBy("product").orderBy("since", "file"))
    lists = csv_scan_named(lines).groupBy("file", "product").agg(F.sort_array(F.collect_set("vendor")).alias("vendors")).join(
        arrivals, "file").withColumn("until", until)
    day = F.explode(F.sequence(F.col("since").cast("date"), F.least(F.col("until").cast("date"), last_day)))
    daily = lists.where(F.col("since").cast("date") <= last_day).select("product", "since", "until", "vendors", day.alias("day"))

    credited = current.join(daily, ["product", "day"]).where("since <= time and (until is null or time < until)")
    totals = credited.groupBy("vendors").agg(F.count("*").alias("order_count"), F.sum("value").alias("total_value"))
    return totals.select(F.explode("vendors").alias("vendor"), "order_count", "total_value").groupBy("vendor").agg(
        F.sum("order_count").alias("order_count"), F.sum("total_value").alias("total_value"))


def vendor_sales_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_sales_as_of(_orders(spark, data_dir), read_table(spark, data_dir, "csv_lines"))


VENDOR_SALES_AS_OF_SQL = (
    f"WITH p AS (SELECT DISTINCT file, product, vendor, arrived_at FROM ({CSV_SCAN_NAMED_SQL}) JOIN csv_lines USING (file, line_no)), "
    f"o AS ({CURRENT_ORDERS_SQL}), l AS (SELECT DISTINCT file, product, arrived_at FROM p), "
    "b AS (SELECT id, any_value(o.product) AS product, any_value(CAST(quantity AS DOUBLE) * rate) AS value, arg_max(file, (arrived_at, file)) AS file "
    "FROM o JOIN l ON o.product = l.product AND arrived_at <= first_ingested_at GROUP BY id) "
    "SELECT vendor, count(*) AS order_count, sum(value) AS total_value FROM b JOIN p USING (file, product) GROUP BY vendor"
)


# --- unusual values ------------------------------------------------------------------------

# Products with more lines are narrowed by a sketch, whose error is one line in this many.
SKETCH_ACCURACY = 10_000


def exact_quartiles(values: DataFrame, key: str, value: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """(key, q1, q3): the values at positions ceil(n / 4) and ceil(3 n / 4) of each key's n values in order.

    A percentile sketch gives a narrow range around each position.  All values
    below the range are only counted and those inside are counted by value, so
    what is put in order is a small part of a key's values, however many it has.
    """
    margin = 3 / accuracy
    sketched = values.groupBy(key).agg(F.count(value).alias("n"), F.percentile_approx(
        value, [0.25 - margin, 0.25 + margin, 0.75 - margin, 0.75 + margin], accuracy).alias("q"))
    many = F.col("n") > accuracy

    def wanted(quartile: int, at: int) -> Column:
        return F.struct(F.lit(quartile).alias("quartile"), F.ceil(F.col("n") * quartile / 4).alias("position"),
                        F.when(many, F.get("q", F.lit(at))).otherwise(float("-inf")).alias("low"),
                        F.when(many, F.get("q", F.lit(at + 1))).otherwise(float("inf")).alias("high"))

    ranges = written(sketched.select(key, F.inline(F.array(wanted(1, 0), wanted(3, 2)))), "quartile_ranges")
    # Null stands for all values below the range and comes first.
    inside = values.join(ranges, key).where(F.col(value) <= F.col("high")).groupBy(
        key, "quartile", "position", F.when(F.col(value) >= F.col("low"), F.col(value)).alias("v")).count()
    reached = F.sum("count").over(Window.partitionBy(key, "quartile").orderBy(F.asc_nulls_first("v")))
    found = inside.withColumn("reached", reached).where("reached >= position").groupBy(key, "quartile").agg(F.min("v").alias("v"))
    return found.groupBy(key).agg(F.max(F.when(F.col("quartile") == 1, F.col("v"))).alias("q1"), F.max(F.when(F.col("quartile") == 3, F.col("v"))).alias("q3"))


def order_value_outliers(orders: DataFrame, k: float = 3.0, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Order lines whose value lies more than ``k`` quartile distances outside their product's quartiles."""
    valued = orders.select("id", "product", "quantity", "rate", order_value().alias("value")).where("value is not null")
    spread = F.col("q3") - F.col("q1")
    usual = exact_quartiles(valued.select("product", "value"), "product", "value", accuracy).select(
        "product", (F.col("q1") - k * spread).alias("usual_low"), (F.col("q3") + k * spread).alias("usual_high"))
    return valued.join(usual, "product").where("value < usual_low or value > usual_high").select(
        "id", "product", "quantity", "rate", "value", "usual_low", "usual_high")


def order_value_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_value_outliers(_orders(spark, data_dir))


ORDER_VALUE_OUTLIERS_SQL = (
    f"WITH v AS (SELECT id, product, quantity, rate, {_LINE_VALUE_SQL} AS value FROM sales_orders WHERE quantity IS NOT NULL AND rate IS NOT NULL), "
    "r AS (SELECT product, value, row_number() OVER (PARTITION BY product ORDER BY value) AS i, count(*) OVER (PARTITION BY product) AS n FROM v), "
    "q AS (SELECT product, max(value) FILTER (WHERE i = (n + 3) // 4) AS q1, max(value) FILTER (WHERE i = (3 * n + 3) // 4) AS q3 FROM r GROUP BY product) "
    "SELECT id, product, quantity, rate, value, q1 - 3 * (q3 - q1) AS usual_low, q3 + 3 * (q3 - q1) AS usual_high FROM v JOIN q USING (product) "
    "WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)"
)
