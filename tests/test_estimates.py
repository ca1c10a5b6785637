"""Estimates stay inside their error bounds, checked against exact answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.functions.columns import order_value, total_score
from tallyframe.plans import estimates, models
from tallyframe.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_customers_within_ten_percent(spark, data_dir):
    orders = read_table(spark, data_dir, "sales_orders")
    est = dict(tuple(r) for r in estimates.approx_distinct_customers_by_product(orders).collect())
    exact = dict(tuple(r) for r in orders.groupBy("product").agg(F.count_distinct("customer")).collect())
    assert set(est) == set(exact)
    close = sum(1 for p in exact if abs(est[p] - exact[p]) <= 0.1 * exact[p] or (exact[p] == 0 and est[p] == 0))
    assert close >= 0.95 * len(exact)


def _check_positions(values_by_key, answers, fractions):
    for key, vals in values_by_key.items():
        vals = sorted(vals)
        n = len(vals)
        for q, got in zip(fractions, answers[key]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions, f"{key}: {got} is not one of the values"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (key, q, got)


def test_order_value_quantiles_are_values_at_the_right_rank(spark, data_dir):
    orders = read_table(spark, data_dir, "sales_orders")
    got = {r[0]: tuple(r[1:]) for r in estimates.approx_order_value_quantiles(orders).collect()}
    vals = {}
    for p, v in orders.select("product", order_value().alias("v")).where("v is not null").collect():
        vals.setdefault(p, []).append(v)
    assert set(got) == set(vals)
    _check_positions(vals, got, [0.5, 0.9, 0.99])


def test_score_quartiles_are_values_at_the_right_rank(spark, data_dir):
    score_rows = read_table(spark, data_dir, "student_scores")
    got = {r[0]: tuple(r[1:]) for r in estimates.approx_student_score_percentiles(score_rows).collect()}
    vals = {}
    for s, t in score_rows.select("subject", total_score().alias("t")).where("t is not null").collect():
        vals.setdefault(s, []).append(t)
    _check_positions(vals, got, [0.25, 0.5, 0.75])


def test_heavy_hitters_bounds(spark, data_dir):
    orders = read_table(spark, data_dir, "sales_orders")
    n = orders.count()
    got = dict(tuple(r) for r in estimates.approx_top_customers(orders).collect())
    exact = dict(tuple(r) for r in orders.where("customer is not null").groupBy("customer").count().collect())
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, k in got.items():
        assert abs(k - exact[c]) <= 0.001 * n


def test_full_sample_is_exact_and_half_sample_is_close(spark, data_dir):
    orders = read_table(spark, data_dir, "sales_orders")
    exact = orders.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum(order_value())).first()
    full = estimates.sampled_order_totals(orders, fraction=1.0).first()
    assert full["est_row_count"] == exact[0] and full["value_std_error"] == 0.0
    assert math.isclose(full["est_total_value"], exact[2], rel_tol=1e-9)
    half = estimates.sampled_order_totals(orders, fraction=0.5, seed=3).first()
    assert abs(half["est_total_value"] - exact[2]) <= 5 * half["value_std_error"]


def test_kmeans_segments_every_customer_once(spark, data_dir):
    orders = read_table(spark, data_dir, "sales_orders")
    seg = models.customer_value_kmeans(orders, k=3)
    rows = seg.collect()
    customers = orders.where("customer is not null").select("customer").distinct().count()
    assert len(rows) == customers == len({r["customer"] for r in rows})
    assert {r["segment"] for r in rows} <= {0, 1, 2}
    means = seg.groupBy("segment").agg(F.avg(F.coalesce("total_value", F.lit(0.0))).alias("m")).orderBy(
        "segment").collect()
    assert [r["m"] for r in means] == sorted(r["m"] for r in means)
    # A settled k-means is a fixed point: rebuilt by hand in the same scaled
    # feature space, each customer lies nearest its own segment's mean.
    x = np.array([[math.log1p(r["order_count"]), math.log1p(max(r["total_value"] or 0.0, 0.0))] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r["segment"] for r in rows])
    centres = np.array([x[labels == s].mean(axis=0) for s in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    segment_ids = np.array(sorted(set(labels)))
    assert (segment_ids[nearest] != labels).mean() <= 0.01
