"""Caller-function hooks agree with the built-in jobs under any partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyframe.operators import udfs
from tallyframe.plans import custom, sales
from tallyframe.sources.tables import read_table
from tests.compare import diff


@pytest.fixture(scope="module")
def orders(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "sales_orders")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_function_equals_vectorized_default_and_builtin(spark, orders):
    builtin = sales.order_values(orders).select("id", "product", "order_value")
    assert not diff(_rows(custom.order_values_udf(orders.repartition(5))), _rows(builtin))
    by_rows = custom.order_values_udf(orders, custom.order_value_row)
    assert not diff(_rows(by_rows), _rows(builtin))


def test_predicate_hook_drops_null_answers(spark, data_root):
    score_rows = read_table(spark, os.path.join(data_root, "odd"), "student_scores")
    got = custom.subject_filter_udf(score_rows)
    want = score_rows.where("subject = 'Physics'").select("student", "subject", "class_score", "test_score")
    assert not diff(_rows(got), _rows(want))
    none_kept = custom.subject_filter_udf(score_rows, lambda r: None)
    assert none_kept.count() == 0


def test_flat_map_default_equals_customer_tags(spark, orders):
    assert not diff(_rows(custom.customer_tags_udtf(orders.repartition(3))), _rows(sales.customer_tags(orders)))


def test_reducer_matches_grouped_aggregate_and_partial_folds(spark, orders):
    for n in (1, 4, 9):
        got = _rows(custom.product_summary_reduce(orders.repartition(n)))
        want = [(p, c, v if v is not None else 0.0)
                for p, c, v in _rows(sales.product_summary(orders))]
        assert not diff(got, want)


def test_reducer_folds_more_keys_than_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(udfs, "HELD_KEYS", 100)
    rows = spark.range(0, 60_000, 1, 3).selectExpr("nullif(id % 25000, 7) AS k", "1L AS n")
    out = udfs.reduce_by_key(rows, "k", lambda a, b: {"k": a["k"], "n": a["n"] + b["n"]})
    assert sorted(_rows(out), key=str) == sorted(_rows(rows.groupBy("k").agg(F.sum("n"))), key=str)


def test_reducer_leaves_single_rows_untouched(spark):
    df = spark.createDataFrame([("a", 1, 2.0, None, None, None, None, None)],
                               "product string, quantity int, rate double, id bigint, customer string, "
                               "order_date string, tags string, ingested_at timestamp_ntz")
    calls = []
    out = custom.product_summary_reduce(df, lambda a, b: calls.append(1) or a)
    assert _rows(out) == [("a", 1, 2.0)]


def test_side_input_equals_broadcast_join(spark, orders, data_root):
    discounts = read_table(spark, os.path.join(data_root, "odd"), "product_discounts")
    got = _rows(custom.order_net_values_side_input(orders, discounts))
    assert not diff(got, _rows(sales.order_net_values(orders, discounts)))


def test_side_input_miss_names_the_product(spark, orders):
    few = spark.createDataFrame([("nothing", 0.1)], "product string, discount double")
    with pytest.raises(PySparkException, match="no entry for product"):
        custom.order_net_values_side_input(orders, few).collect()


