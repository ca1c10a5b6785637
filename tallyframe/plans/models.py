"""Models fitted on the data: customer segments and per-subject score lines.

Customer segments use MLlib's k-means, which iterates distributed passes over
the per-customer features until the centres move less than a tolerance.  The
per-subject least-squares lines are closed-form aggregates (population
covariance and variance, computed with mergeable, numerically stable
accumulators), so a fit is one partial aggregation, not a loop.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import order_value
from tallyframe.operators.joins import null_safe_join
from tallyframe.session import written
from tallyframe.sources.tables import read_table


def customer_features(orders: DataFrame) -> DataFrame:
    """Per non-null customer: order lines and total order value."""
    return (
        orders.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum(order_value()).alias("total_value"))
    )


def customer_value_kmeans(orders: DataFrame, k: int = 4, seed: int = 11, max_iter: int = 40,
                          tol: float = 1e-4) -> DataFrame:
    """Segment customers by order count and total value with k-means.

    Both features are put on a log scale (counts and values are heavily
    skewed) and standardised, then clustered.  Output: customer,
    order_count, total_value and segment, numbered 0..k-1 in increasing
    order of the segment's mean total value.
    """
    feats = customer_features(orders).withColumns({
        "f_count": F.log1p(F.col("order_count").cast("double")),
        "f_value": F.log1p(F.greatest(F.coalesce(F.col("total_value"), F.lit(0.0)), F.lit(0.0))),
    })
    if feats.limit(1).count() == 0:
        return feats.select("customer", "order_count", "total_value", F.lit(0).alias("segment"))
    assembled = VectorAssembler(inputCols=["f_count", "f_value"], outputCol="raw").transform(feats)
    assembled = assembled.persist()
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    assembled.unpersist()
    labelled = model.transform(scaled).select("customer", "order_count", "total_value", "cluster")
    # k rows, one per cluster: numbering them needs no partitioning.
    means = labelled.groupBy("cluster").agg(F.avg(F.coalesce("total_value", F.lit(0.0))).alias("m"))
    rank = F.row_number().over(Window.orderBy(F.col("m"), F.col("cluster"))) - 1
    ranked = means.select("cluster", rank.cast("int").alias("segment"))
    return labelled.join(F.broadcast(ranked), "cluster").select("customer", "order_count", "total_value", "segment")


def customer_value_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_kmeans(read_table(spark, data_dir, "sales_orders"))


def test_score_fit(scores: DataFrame) -> DataFrame:
    """Per-subject least-squares line of test score on class score.

    slope = cov(x, y) / var(x), intercept = mean(y) - slope * mean(x), and
    r2 = cov(x, y)^2 / (var(x) var(y)), the squared correlation, which equals 1 - residual SS / total SS for this
    line.  Subjects with fewer than two rows or a constant class score get no
    line; r2 is null when the test score is constant.
    """
    x, y = F.col("class_score"), F.col("test_score")
    pairs = scores.where(x.isNotNull() & y.isNotNull())
    stats = pairs.groupBy("subject").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        (F.min(x) == F.max(x)).alias("x_const"), (F.min(y) == F.max(y)).alias("y_const"),
    )
    # Divisions are guarded: a subject whose class score is constant has no
    # line and is filtered out, but the expression must not fail on it.
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    r2 = F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))
    return stats.where((F.col("row_count") >= 2) & ~F.col("x_const")).select(
        "subject", "row_count", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(~F.col("y_const"), r2).alias("r2"),
    )


def test_score_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_score_fit(read_table(spark, data_dir, "student_scores"))


_PAIRS_SQL = "SELECT * FROM student_scores WHERE class_score IS NOT NULL AND test_score IS NOT NULL"
TEST_SCORE_FIT_SQL = (
    f"SELECT subject, count(*) AS row_count, regr_slope(test_score, class_score) AS slope, "
    f"regr_intercept(test_score, class_score) AS intercept, "
    f"CASE WHEN min(test_score) = max(test_score) THEN NULL ELSE power(corr(test_score, class_score), 2) END AS r2 "
    f"FROM ({_PAIRS_SQL}) GROUP BY subject HAVING count(*) >= 2 AND min(class_score) <> max(class_score)"
)


def test_score_predictions(scores: DataFrame) -> DataFrame:
    """Each score row's predicted test score from its subject's line, and the error."""
    fit = written(test_score_fit(scores).select("subject", "slope", "intercept"), "fitted_lines")
    rows = scores.where(F.col("class_score").isNotNull())
    joined = null_safe_join(rows, fit, ["subject"])
    predicted = F.col("intercept") + F.col("slope") * F.col("class_score")
    return joined.select(
        "student", "subject", "class_score", "test_score",
        predicted.alias("predicted"), (F.col("test_score") - predicted).alias("error"),
    )


def test_score_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_score_predictions(read_table(spark, data_dir, "student_scores"))


TEST_SCORE_PREDICTIONS_SQL = (
    f"WITH f AS (SELECT subject, regr_slope(test_score, class_score) AS slope, "
    f"regr_intercept(test_score, class_score) AS intercept FROM ({_PAIRS_SQL}) GROUP BY subject "
    f"HAVING count(*) >= 2 AND min(class_score) <> max(class_score)) "
    f"SELECT s.student, s.subject, s.class_score, s.test_score, f.intercept + f.slope * s.class_score AS predicted, "
    f"s.test_score - (f.intercept + f.slope * s.class_score) AS error FROM student_scores s JOIN f "
    f"ON s.subject IS NOT DISTINCT FROM f.subject WHERE s.class_score IS NOT NULL"
)

