"""Jobs that run a caller-supplied function, with a useful default function.

Each job accepts the caller's function; without one it runs the default
shown here, whose result equals the matching built-in job (for instance,
``order_values_udf`` with its default equals the value columns of
``order_values``).  Defaults are vectorized over Arrow batches where the
logic allows, so the default path stays fast.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import check_unique_key
from tallyframe.operators.udfs import (
    Row,
    filter_batches,
    filter_rows,
    flat_map_batches,
    flat_map_rows,
    map_batches,
    map_rows,
    map_with_side_input,
    read_side_table,
    reduce_by_key,
)
from tallyframe.plans import sales
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER_VALUE_SCHEMA = "id bigint, product string, order_value double"
CUSTOMER_TAG_SCHEMA = "customer string, tag string"
NET_VALUE_SCHEMA = "id bigint, net_value double"


# --- one row in, one row out -------------------------------------------------

def order_value_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Default row function, vectorized: id, product and quantity x rate."""
    q = pc.cast(batch.column("quantity"), pa.float64())
    value = pc.multiply(q, batch.column("rate"))
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), batch.column("product"), value], names=["id", "product", "order_value"]
    )


def order_value_row(row: Row) -> Row:
    """The same default as a plain row function."""
    q, r = row["quantity"], row["rate"]
    return {"id": row["id"], "product": row["product"],
            "order_value": None if q is None or r is None else float(q) * r}


def order_values_udf(orders: DataFrame, fn: Callable[[Row], Row] | None = None,
                     schema: str = ORDER_VALUE_SCHEMA) -> DataFrame:
    """Apply a row function to every order line (default: add the order value)."""
    if fn is None:
        return map_batches(orders.select("id", "product", "quantity", "rate"), order_value_batch, schema)
    return map_rows(orders, fn, schema)


def order_values_udf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_values_udf(read_table(spark, data_dir, "sales_orders"))


ORDER_VALUES_UDF_SQL = f"SELECT id, product, {sales.ORDER_VALUE_SQL} AS order_value FROM sales_orders"


# --- predicates ----------------------------------------------------------------

def is_physics(batch: pa.RecordBatch) -> pa.Array:
    """Default predicate, for a whole batch: subject is exactly 'Physics'."""
    return pc.equal(batch.column("subject"), "Physics")


def subject_filter_udf(score_rows: DataFrame, predicate: Callable[[Row], bool | None] | None = None) -> DataFrame:
    """Keep the score rows a predicate accepts (default: subject Physics)."""
    rows = score_rows.select("student", "subject", "class_score", "test_score")
    return filter_rows(rows, predicate) if predicate else filter_batches(rows, is_physics)


def subject_filter_udf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_filter_udf(read_table(spark, data_dir, "student_scores"))


SUBJECT_FILTER_UDF_SQL = "SELECT student, subject, class_score, test_score FROM student_scores WHERE subject = 'Physics'"


# --- one row in, many rows out -------------------------------------------------

def customer_tag_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Default many-rows function, for a whole batch: one (customer, tag) row per tag piece.

    Null tags and tags of nothing but ':' give no row; trailing ':' are dropped.
    """
    tags = batch.column("tags")
    pieces = pc.split_pattern(pc.utf8_rtrim(tags, ":"), ":")
    some = pc.fill_null(pc.invert(pc.match_substring_regex(tags, "^:+$")), False)
    pieces = pc.if_else(some, pieces, pa.scalar(None, pieces.type))
    return pa.RecordBatch.from_arrays([batch.column("customer").take(pc.list_parent_indices(pieces)), pc.list_flatten(pieces)],
                                      names=["customer", "tag"])


def customer_tags_udtf(orders: DataFrame, fn: Callable[[Row], Iterable[Row]] | None = None,
                       schema: str = CUSTOMER_TAG_SCHEMA) -> DataFrame:
    """Apply a one-to-many row function (default: customer and tag pairs)."""
    if fn is None:
        return flat_map_batches(orders.select("customer", "tags"), customer_tag_batch, schema)
    return flat_map_rows(orders, fn, schema)


def customer_tags_udtf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_tags_udtf(read_table(spark, data_dir, "sales_orders"))


CUSTOMER_TAGS_UDTF_SQL = sales.CUSTOMER_TAGS_SQL


# --- pairwise reduction ----------------------------------------------------------

def add_counts_and_values(a: Row, b: Row) -> Row:
    """Default reducer: add order counts and values, keep the product."""
    return {"product": a["product"], "order_count": a["order_count"] + b["order_count"],
            "total_value": a["total_value"] + b["total_value"]}


def product_summary_reduce(orders: DataFrame, fn: Callable[[Row, Row], Row] | None = None) -> DataFrame:
    """Fold each product's (product, 1, value) rows with a pairwise reducer.

    value is quantity x rate, or 0 when either is null.
    """
    value = F.coalesce(F.col("quantity").cast("double") * F.col("rate"), F.lit(0.0))
    start = orders.select("product", F.lit(1).cast("bigint").alias("order_count"), value.alias("total_value"))
    return reduce_by_key(start, "product", fn or add_counts_and_values)


def product_summary_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_summary_reduce(read_table(spark, data_dir, "sales_orders"))


PRODUCT_SUMMARY_REDUCE_SQL = (
    f"SELECT product, count(*) AS order_count, sum(coalesce({sales.ORDER_VALUE_SQL}, 0.0)) AS total_value "
    f"FROM sales_orders GROUP BY product"
)


# --- side input ------------------------------------------------------------------

class DiscountLookup:
    """The discount of each product, ready for whole batches of product names."""

    def __init__(self, discounts: pa.Table):
        self.products = pd.Index(discounts.column("product").to_pandas())
        self.discounts = discounts.column("discount").to_numpy()

    def of(self, products: pa.Array) -> pa.Array:
        """Discounts by product; a product without one fails the task with its name."""
        at = self.products.get_indexer(products.to_pandas())
        if (at < 0).any():
            raise KeyError(f"product discount list: no entry for product {products[int((at < 0).argmax())].as_py()!r}")
        return pa.array(self.discounts[at])


def net_values_with_discounts(lookup: DiscountLookup, batch: pa.RecordBatch) -> pa.RecordBatch:
    """id and quantity x rate x (1 - discount), the discount looked up per row."""
    gross = pc.multiply(pc.cast(batch.column("quantity"), pa.float64()), batch.column("rate"))
    net = pc.multiply(gross, pc.subtract(pa.scalar(1.0), lookup.of(batch.column("product"))))
    return pa.RecordBatch.from_arrays([batch.column("id"), net], names=["id", "net_value"])


def order_net_values_side_input(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Discounted values computed with the discount list as per-task side data.

    The list is checked to be a proper map and written once to the session's
    checkpoint folder; each task loads it and builds its lookup before its
    first batch.  A list of any length works as long as it fits in one task's
    memory; beyond that use ``order_net_values``.
    """
    check_unique_key(discounts, "product", "product discount list", required=["discount"])
    path = fresh_dir(discounts.sparkSession, "discount_list")
    discounts.select("product", "discount").write.parquet(path)
    return map_with_side_input(orders.select("id", "product", "quantity", "rate"), lambda: DiscountLookup(read_side_table(path)),
                               net_values_with_discounts, NET_VALUE_SCHEMA)


def order_net_values_side_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_net_values_side_input(read_table(spark, data_dir, "sales_orders"),
                                       read_table(spark, data_dir, "product_discounts"))


ORDER_NET_VALUES_SIDE_INPUT_SQL = sales.ORDER_NET_VALUES_SQL
