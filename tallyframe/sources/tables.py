"""Schemas of the stored tables and a typed Parquet loader.

Every table is read with its declared schema instead of whatever a file
happens to carry, so a job's column types never drift with the data.  Column
pruning and filters still reach the Parquet scan: Spark reads only the
columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("tags", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([T.StructField("product", T.StringType())])

PRODUCT_VENDOR = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("vendor", T.StringType()),
])

PRODUCT_DISCOUNTS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("discount", T.DoubleType()),
])

STUDENT_SCORES = T.StructType([
    T.StructField("student", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("class_score", T.DoubleType()),
    T.StructField("test_score", T.DoubleType()),
])

CUSTOMER_SUMMARY = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("total_value", T.DoubleType()),
])

CSV_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "sales_orders": SALES_ORDERS,
    "products": PRODUCTS,
    "product_vendor": PRODUCT_VENDOR,
    "product_discounts": PRODUCT_DISCOUNTS,
    "student_scores": STUDENT_SCORES,
    "customer_summary": CUSTOMER_SUMMARY,
    "csv_lines": CSV_LINES,
}

# The eight order columns in their stored order.
ORDER_COLUMNS = [f.name for f in SALES_ORDERS.fields]
# The business columns of an order line: everything but the id and delivery time.
ORDER_BUSINESS_COLUMNS = ["customer", "product", "order_date", "quantity", "rate", "tags"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
