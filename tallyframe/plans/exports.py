"""Text exports: the product list and the order lines in tuple form.

Each export writes a new text folder, one line per row, split over as many
files as the data has partitions; an existing path is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import plain_double_text, tuple_line
from tallyframe.session import fresh_dir
from tallyframe.sources.sinks import write_text
from tallyframe.sources.tables import read_table


def product_list_export(products: DataFrame, path: str) -> DataFrame:
    """Write one product name per line to ``path``; return the product count."""
    write_text(products.select(F.col("product").alias("value")), path)
    return products.agg(F.count(F.lit(1)).alias("total_products"))


def product_list_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return product_list_export(products, fresh_dir(spark, "product_list_export"))


PRODUCT_LIST_EXPORT_SQL = "SELECT count(*) AS total_products FROM products"


def order_tuple_line() -> Column:
    """``(id,customer,product,order_date,quantity,rate,tags)`` with null as 'null'.

    Numbers print in plain decimal form (a rate as its shortest round-trip
    decimal, such as 12.5 or 7.0); text prints as stored, unquoted.
    """
    return tuple_line("id", "customer", "product", "order_date", "quantity", plain_double_text("rate"), "tags")


def order_text_export(orders: DataFrame, path: str) -> DataFrame:
    """Write every order line in tuple form to ``path``; return the lines."""
    lines = orders.select(order_tuple_line().alias("line"))
    write_text(lines, path)
    return lines


def order_text_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "sales_orders")
    return order_text_export(orders, fresh_dir(spark, "order_text_export"))


def _null_text_sql(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), 'null')"


ORDER_TEXT_EXPORT_SQL = (
    "SELECT '(' || " + " || ',' || ".join(
        _null_text_sql(c) for c in ["id", "customer", "product", "order_date", "quantity", "rate", "tags"]
    ) + " || ')' AS line FROM sales_orders"
)
