"""Estimates with bounded error: distinct counts, quantiles, heavy hitters, samples.

All of them are mergeable aggregates (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles) or plain partial aggregates, so a
product or customer holding a large share of the rows is summarised per task
before the shuffle, and no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import order_value, total_score
from tallyframe.session import checkpoint_root
from tallyframe.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_product(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null customer texts per product."""
    return orders.groupBy("product").agg(
        F.approx_count_distinct("customer", rsd).cast("bigint").alias("distinct_customers")
    )


def approx_distinct_customers_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_product(read_table(spark, data_dir, "sales_orders"))


def _quantiles(df: DataFrame, key: str, value, names: dict[str, float], accuracy: int) -> DataFrame:
    fractions = list(names.values())
    q = F.percentile_approx(value, fractions, accuracy).alias("_q")
    return (
        df.where(value.isNotNull())
        .groupBy(key)
        .agg(q)
        .select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-line value per product.

    Each answer is one of the product's values, within n / accuracy ranks of
    the exact one.
    """
    return _quantiles(orders, "product", order_value(), {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_value_quantiles(read_table(spark, data_dir, "sales_orders"))


def approx_student_score_percentiles(scores: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of each subject's total scores."""
    return _quantiles(scores, "subject", total_score(), {"q25": 0.25, "q50": 0.5, "q75": 0.75}, accuracy)


def approx_student_score_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_student_score_percentiles(read_table(spark, data_dir, "student_scores"))


def approx_top_customers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all order lines, with their counts.

    Counts come from a partial aggregate per customer, so they are exact
    (well within any error bound).  The per-customer counts are checkpointed
    and the total row count is summed from them, so the order lines are
    scanned once.
    """
    checkpoint_root(orders.sparkSession)
    per_customer = orders.groupBy("customer").agg(F.count(F.lit(1)).alias("est_count")).checkpoint()
    total = per_customer.select(F.sum("est_count")).scalar()
    return per_customer.where(F.col("customer").isNotNull() & (F.col("est_count") >= F.lit(share) * total))


def approx_top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_customers(read_table(spark, data_dir, "sales_orders"))


APPROX_TOP_CUSTOMERS_SQL = (
    "SELECT customer, count(*) AS est_count FROM sales_orders WHERE customer IS NOT NULL GROUP BY customer "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales_orders)"
)


def sampled_order_totals(orders: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate row count, total quantity and total value from a Bernoulli sample.

    Each row is kept independently with probability ``fraction``; totals are
    scaled by 1 / fraction (the Horvitz-Thompson estimator), and the standard
    error of the value estimate is sqrt((1 - p) / p^2 * sum of sampled x^2).
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = orders.sample(withReplacement=False, fraction=fraction, seed=seed)
    v = order_value()
    p = F.lit(fraction)
    return sample.agg(
        p.alias("fraction"),
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count(F.lit(1)) / p).alias("est_row_count"),
        (F.sum(F.col("quantity").cast("double")) / p).alias("est_total_quantity"),
        (F.sum(v) / p).alias("est_total_value"),
        F.sqrt((F.lit(1.0) - p) / (p * p) * F.sum(v * v)).alias("value_std_error"),
    )


def sampled_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_order_totals(read_table(spark, data_dir, "sales_orders"))
