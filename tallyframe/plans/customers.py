"""Jobs about customers: one entry per customer, stored totals compared with orders, what they buy together, who is about to stop, and erasure."""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import folded_name, order_day, order_value
from tallyframe.plans.sqlparts import folded_name_sql
from tallyframe.session import fresh_dir, written
from tallyframe.sources.sinks import write_table
from tallyframe.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_orders")


# --- customer master --------------------------------------------------------------------

def customer_master_build(orders: DataFrame, path: str) -> tuple[str, str]:
    """Write the customer master and the table that maps every spelling to its entry; returns both folders.

    Texts that differ only in case and white space are spellings of one
    customer.  The entry shows the spelling that most rows use, the least one
    among equals.  Null and blank customers have no entry.
    """
    named = orders.select("id", "customer", folded_name("customer").alias("customer_key")).where("customer_key <> ''")
    mapping = write_table(named.groupBy("customer", "customer_key").agg(F.count("*").alias("row_count")), f"{path}/spellings")
    spellings = orders.sparkSession.read.parquet(mapping).groupBy("customer_key").agg(
        F.min(F.struct(-F.col("row_count"), "customer"))["customer"].alias("customer"), F.count("*").alias("spelling_count"))
    ids = named.groupBy("customer_key").agg(F.count_distinct("id").alias("order_count"))
    return write_table(spellings.join(ids, "customer_key"), f"{path}/master"), mapping


def customer_master_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    master, _ = customer_master_build(_orders(spark, data_dir), fresh_dir(spark, "customer_master"))
    return spark.read.parquet(master).select("customer_key", "customer", "spelling_count", "order_count")


CUSTOMER_MASTER_BUILD_SQL = (
    f"WITH o AS (SELECT id, customer, {folded_name_sql('customer')} AS customer_key FROM sales_orders), "
    "s AS (SELECT customer_key, customer, count(*) AS n FROM o WHERE customer_key <> '' GROUP BY ALL), "
    "i AS (SELECT customer_key, count(DISTINCT id) AS order_count FROM o GROUP BY ALL) "
    "SELECT customer_key, first(customer ORDER BY n DESC, customer) AS customer, count(*) AS spelling_count, any_value(order_count) AS order_count "
    "FROM s JOIN i USING (customer_key) GROUP BY customer_key"
)


# --- stored totals against orders ----------------------------------------------------------

def customer_summary_audit(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Stored rows and total of every customer beside the total of their orders, and how the two agree.

    Both tables are grouped together once, so customers missing on either side
    show up without an outer join.  Totals less than 1 apart match, because
    older loads stored whole numbers.
    """
    nothing = F.lit(None).cast("double")
    both = orders.select("customer", F.lit(0).alias("stored"), nothing.alias("total_value"), order_value().alias("value")).unionByName(
        summary.select("customer", F.lit(1).alias("stored"), "total_value", nothing.alias("value")))
    found = both.where("customer is not null").groupBy("customer").agg(
        F.sum("stored").alias("stored_rows"), F.count("*").alias("row_count"), F.sum("total_value").alias("stored_total"), F.sum("value").alias("order_total"))
    stored, ordered = F.col("stored_total"), F.col("order_total")
    status = (F.when(F.col("stored_rows") == 0, "not_stored").when(F.col("stored_rows") == F.col("row_count"), "no_orders")
              .when(F.col("stored_rows") > 1, "repeated")
              .when((stored.isNull() & ordered.isNull()) | (F.abs(stored - ordered) < 1), "match").otherwise("differs"))
    return found.select("customer", "stored_rows", "stored_total", "order_total", status.alias("status"))


def customer_summary_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_summary_audit(_orders(spark, data_dir), read_table(spark, data_dir, "customer_summary"))


CUSTOMER_SUMMARY_AUDIT_SQL = (
    "WITH o AS (SELECT customer, sum(CAST(quantity AS DOUBLE) * rate) AS order_total FROM sales_orders WHERE customer IS NOT NULL GROUP BY customer), "
    "s AS (SELECT customer, count(*) AS stored_rows, sum(total_value) AS stored_total FROM customer_summary WHERE customer IS NOT NULL GROUP BY customer) "
    "SELECT coalesce(o.customer, s.customer) AS customer, coalesce(stored_rows, 0) AS stored_rows, stored_total, order_total, "
    "CASE WHEN s.customer IS NULL THEN 'not_stored' WHEN o.customer IS NULL THEN 'no_orders' WHEN stored_rows > 1 THEN 'repeated' "
    "WHEN (stored_total IS NULL AND order_total IS NULL) OR abs(stored_total - order_total) < 1 THEN 'match' ELSE 'differs' END AS status "
    "FROM o FULL JOIN s ON o.customer = s.customer"
)


# --- products bought by the same customers -----------------------------------------------------

# Products are dealt into blocks; a pair of blocks is counted as one matrix of this many rows and columns.
BLOCK_PRODUCTS = 512


def _incidence(places: pa.Array, width: int) -> np.ndarray:
    """One row per customer with a 1 at each product of the block that they bought."""
    counts = np.diff(places.offsets.to_numpy())
    made = np.zeros((len(places), width), np.float32)
    made[np.repeat(np.arange(len(places)), counts), places.flatten().to_numpy()] = 1
    return made


def _common_buyers(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = None, None

        def found():
            i, j = np.nonzero(total)
            return pa.RecordBatch.from_arrays([pa.repeat(held[0], len(i)), pa.array(i, pa.int32()), pa.repeat(held[1], len(i)), pa.array(j, pa.int32()),
                                               pa.array(total[i, j])], names=["block", "place", "other_block", "other_place", "common"])

        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = np.column_stack([batch.column(i).to_numpy() for i in (0, 1)])
            edges = [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]).any(axis=1)) + 1), len(blocks)]
            for start, end in zip(edges[:-1], edges[1:]):
                pair = (pa.scalar(int(blocks[start, 0]), pa.int32()), pa.scalar(int(blocks[start, 1]), pa.int32()))
                if held != pair:
                    if held:
                        yield found()
                    held, total = pair, np.zeros((width, width), np.int64)
                for at in range(start, end, 4 * width):
                    rows = batch.slice(at, min(4 * width, end - at))
                    total += (_incidence(rows.column(2), width).T @ _incidence(rows.column(3), width)).astype(np.int64)
        if held:
            yield found()
    return count


def product_recommendations(orders: DataFrame, n: int = 5, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product the ``n`` others most similar by their buyers: common buyers over buyers of either.

    Co-occurrence is a product of the matrix of customers and products with
    itself.  It is summed in blocks of bounded size: a customer adds one row per
    pair of blocks they bought from, not one per pair of products, so a customer
    who buys everything is no burden, and every customer counts.
    """
    bought = written(orders.where("customer is not null").select("customer", "product").distinct(), "bought")
    buyers = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    blocks = max(1, -(-buyers.count() * 5 // (4 * block_products)))
    # Hashing fills blocks unevenly, so a block's surplus products open further ones.
    by_hash = F.pmod(F.xxhash64("product"), F.lit(blocks)).cast("int")
    number = F.row_number().over(Window.partitionBy("dealt").orderBy("product")) - 1
    places = written(buyers.withColumn("dealt", by_hash).withColumn("number", number).select(
        "product", "buyers", (F.col("dealt") + blocks * F.floor(F.col("number") / block_products)).cast("int").alias("block"),
        (F.col("number") % block_products).alias("place")), "product_places")

    parts = written(bought.join(places, "product").groupBy("customer", "block").agg(F.collect_list("place").alias("places")), "customer_blocks")
    others = parts.select("customer", F.col("block").alias("other_block"), F.col("places").alias("other_places"))
    pairs = parts.join(others, "customer").where("block <= other_block").select("block", "other_block", "places", "other_places")
    counted = (pairs.sortWithinPartitions("block", "other_block")
               .mapInArrow(_common_buyers(block_products), "block int, place int, other_block int, other_place int, common long")
               .groupBy("block", "place", "other_block", "other_place").agg(F.sum("common").alias("common_buyers")))

    one = places.select("block", "place", F.col("product"), F.col("buyers"))
    two = places.select(F.col("block").alias("other_block"), F.col("place").alias("other_place"), F.col("product").alias("recommended"), F.col("buyers").alias("other_buyers"))
    named = counted.join(one, ["block", "place"]).join(two, ["other_block", "other_place"])
    # Pairs within a block are counted both ways already.
    ways = F.array(F.struct("product", "recommended"), F.when(F.col("block") != F.col("other_block"), F.struct(
        F.col("recommended").alias("product"), F.col("product").alias("recommended"))))
    similarity = F.col("common_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("common_buyers"))
    both = named.select(F.explode(F.array_compact(ways)).alias("p"), "common_buyers", similarity.alias("similarity")).select("p.*", "common_buyers", "similarity")
    best = Window.partitionBy("product").orderBy(F.desc("similarity"), "recommended")
    return both.where("product <> recommended").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "product", "rank", "recommended", "common_buyers", "similarity")


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_recommendations(_orders(spark, data_dir))


PRODUCT_RECOMMENDATIONS_SQL = (
    "WITH b AS (SELECT DISTINCT customer, product FROM sales_orders WHERE customer IS NOT NULL), "
    "n AS (SELECT product, count(*) AS n FROM b GROUP BY product), "
    "c AS (SELECT x.product, y.product AS recommended, count(*) AS common_buyers FROM b x JOIN b y ON x.customer = y.customer AND x.product <> y.product GROUP BY ALL), "
    "s AS (SELECT c.*, CAST(common_buyers AS DOUBLE) / (p.n + q.n - common_buyers) AS similarity FROM c JOIN n p ON c.product = p.product JOIN n q ON c.recommended = q.product) "
    "SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY similarity DESC, recommended) AS INT) AS rank, recommended, common_buyers, similarity "
    "FROM s QUALIFY rank <= 5"
)


# --- erasure on request ------------------------------------------------------------------------

ERASED_CUSTOMERS = ("Orvanta Holdings",)
_ORDER_FILES = "landing/orders/"


def _is_listed(names: tuple[str, ...]) -> Column:
    """Whether ``customer`` is a spelling of one of the names; a null customer is not."""
    return F.coalesce(folded_name("customer").isin(*(folded_name(F.lit(n)) for n in names)), F.lit(False))


def _mentions(names: tuple[str, ...]) -> Column:
    """Whether an order file's ``line`` has one of the names as a whole field, well formed or not."""
    def plain(text: Column) -> Column:
        return folded_name(F.replace(text, F.lit('"'), F.lit("")))

    line = F.concat(F.lit(","), plain(F.col("line")), F.lit(","))
    found = [F.contains(line, F.concat(F.lit(before), plain(F.lit(n)), F.lit(after))) for n in names for before in (",", ", ") for after in (",", " ,")]
    return F.col("file").startswith(_ORDER_FILES) & functools.reduce(operator.or_, found)


def customer_erasure(orders: DataFrame, summary: DataFrame, lines: DataFrame, path: str, names: tuple[str, ...] = ERASED_CUSTOMERS) -> DataFrame:
    """Write orders, stored totals and landed lines anew under ``path`` without the named customers; returns removed and kept rows.

    Names match whatever their case, white space and, in landed lines, quotes.
    All other rows stay as they are.  Each written table is read again, and the
    job fails if a name is still in it or if rows are missing.  The old tables
    are left for the caller to retire once the new ones are in place.  ``names`` is a short list;
    a blank name is refused, since it would match every empty field.
    """
    if not names or any(not n.replace('"', "").strip() for n in names):
        raise ValueError("customers to erase need a name")
    report = []
    for name, table, gone in (("sales_orders", orders, _is_listed(names)), ("customer_summary", summary, _is_listed(names)),
                              ("csv_lines", lines, _mentions(names))):
        counts = F.count("*").alias("row_count"), F.count_if(gone).alias("listed")
        before = table.agg(*counts).first()
        after = orders.sparkSession.read.schema(table.schema).parquet(write_table(table.where(~gone), f"{path}/{name}")).agg(*counts).first()
        if after.listed or after.row_count + before.listed != before.row_count:
            raise RuntimeError(f"erasure from {name} is incomplete: {after.listed} rows left, {after.row_count} of {before.row_count} kept")
        report.append((name, before.listed, after.row_count))
    return orders.sparkSession.createDataFrame(report, "table_name string, removed_rows bigint, kept_rows bigint")


def customer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_erasure(_orders(spark, data_dir), read_table(spark, data_dir, "customer_summary"), read_table(spark, data_dir, "csv_lines"),
                            fresh_dir(spark, "customer_erasure"))


_ERASED_SQL = f"coalesce({folded_name_sql('customer')} = 'orvanta holdings', false)"
_PLAIN_LINE_SQL = "replace(line, chr(34), '')"
_ERASED_LINE_SQL = f"(file LIKE 'landing/orders/%' AND regexp_matches({folded_name_sql(_PLAIN_LINE_SQL)}, '(^|,) ?orvanta holdings ?(,|$)'))"
CUSTOMER_ERASURE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {gone}) AS removed_rows, count(*) FILTER (WHERE NOT {gone}) AS kept_rows FROM {table}"
    for table, gone in (("sales_orders", _ERASED_SQL), ("customer_summary", _ERASED_SQL), ("csv_lines", _ERASED_LINE_SQL)))


# --- customers about to stop ordering -------------------------------------------------------------

# A group of past customers counts beside this many with the average of its wider group.
_PRIOR_CUSTOMERS = 20


def _habits(end: dt.date, days: int) -> list[Column]:
    """What a customer's ``order_days`` up to ``end`` say: quarters of ``days`` since the last one, and how many there were lately."""
    known = F.filter("order_days", lambda d: d <= F.lit(end))
    since = F.floor(F.date_diff(F.lit(end), F.array_max(known)) * 4 / days)
    lately = F.size(F.filter(known, lambda d: d > F.date_sub(F.lit(end), 4 * days)))
    return [F.least(since, F.lit(16)).cast("int").alias("since"), F.floor(F.log2(lately + 1)).cast("int").alias("often")]


def customer_lapse_scores(orders: DataFrame, days: int = 90) -> DataFrame:
    """Every customer's chance of not ordering in the next ``days`` days, learned from who stopped ``days`` days ago.

    Customers are grouped by how long ago and how often they ordered, as seen
    ``days`` before the last order day.  The share of a group that has not ordered since
    is the chance for whoever has these habits now.  Small groups lean towards the
    share of all who had, or had not, ordered within ``days``.  Lines dated after
    their delivery or without a readable day do not count.  If nobody had
    ordered before the cut there is nothing to learn from and the chance is one half.
    """
    day = order_day("order_date")
    dated = orders.where("customer is not null").select("customer", day.alias("day"), "ingested_at").where("day <= cast(ingested_at as date)")
    # A set of days is bounded by the calendar, however many lines a customer has.
    held = written(dated.groupBy("customer").agg(F.collect_set("day").alias("order_days")), "order_days")
    end = held.agg(F.max(F.array_max("order_days"))).first()[0] or dt.date(1970, 1, 1)
    cut = end - dt.timedelta(days=days)

    first, last = F.array_min("order_days"), F.array_max("order_days")
    past = held.where(first <= F.lit(cut)).select((last <= F.lit(cut)).cast("int").alias("lapsed"), *_habits(cut, days))
    groups = written(past.groupBy("since", "often").agg(F.count("*").alias("n"), F.sum("lapsed").alias("lapsed")), "lapse_groups")
    recent = (F.col("since") < 4).alias("recent")
    wider = groups.groupBy(recent).agg((F.sum("lapsed") / F.sum("n")).alias("usual"))
    chance = (F.col("lapsed") + _PRIOR_CUSTOMERS * F.col("usual")) / (F.col("n") + _PRIOR_CUSTOMERS)
    learned = groups.withColumn("recent", recent).join(wider, "recent").select("since", "often", chance.alias("chance"))

    def scored(table: DataFrame, at: dt.date, score: str) -> DataFrame:
        """``table`` with the chance of its customers' habits at a day; null for those who had not ordered by then."""
        since, often = _habits(at, days)
        seen = table.withColumns({"since": since, "often": often}).withColumn("recent", recent)
        found = seen.join(F.broadcast(learned), ["since", "often"], "left").join(F.broadcast(wider), "recent", "left")
        return found.withColumn(score, F.when(first <= F.lit(at), F.coalesce("chance", "usual", F.lit(0.5)))).select(*table.columns, score)

    both = scored(scored(held, cut, "past_score"), end, "lapse_score")
    return both.select("customer", last.alias("last_order_day"), F.when(first <= F.lit(cut), last <= F.lit(cut)).alias("lapsed"), "past_score", "lapse_score")


def customer_lapse_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lapse_scores(_orders(spark, data_dir))
