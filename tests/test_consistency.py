"""Summaries of the same lines add up to the same whole-table totals."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import sales
from tallyframe.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def orders(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "sales_orders")


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_tag_counts_match_the_tag_pairs(orders):
    pieces = sales.customer_tags(orders).count()
    assert _sum(sales.tag_order_counts(orders), "tag_count") == pieces


def test_dated_lines_split_cleanly_by_day_and_month(orders):
    daily = sales.daily_product_sales(orders).where("order_day IS NOT NULL")
    monthly = sales.monthly_customer_value(orders)
    assert _sum(daily, "order_count") == _sum(monthly, "order_count")


def test_single_pass_side_outputs_equal_the_separate_jobs(orders):
    from tallyframe.plans import files
    one = files.period_count_and_totals(orders).first()
    count = sales.order_count_in_period(orders).first()["order_count"]
    totals = sales.order_totals(orders).first()
    assert one["order_count"] == count and one["total_quantity"] == totals["total_quantity"]
    assert math.isclose(one["total_value"], totals["total_value"], rel_tol=1e-12)
    assert math.isclose(one["avg_quantity"], totals["avg_quantity"], rel_tol=1e-12)
