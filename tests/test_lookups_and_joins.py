"""Strict lookups, checked broadcasts and the vendor join rules."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tallyframe.operators.joins import LookupListError
from tallyframe.plans import sales

ORDERS = "id bigint, customer string, product string, order_date string, quantity int, rate double, " \
         "tags string, ingested_at timestamp_ntz"


def _orders(spark, rows):
    full = [(i, "c", p, "2024/01/01", q, r, "", None) for i, (p, q, r) in enumerate(rows)]
    return spark.createDataFrame(full, ORDERS)


def test_net_value_multiplies_in_order(spark):
    orders = _orders(spark, [("Mouse", 3, 10.1), ("Desk", None, 5.0)])
    discounts = spark.createDataFrame([("Mouse", 0.075), ("Desk", 0.1)], "product string, discount double")
    got = dict(sales.order_net_values(orders, discounts).collect())
    assert got == {0: 3 * 10.1 * (1 - 0.075), 1: None}


def test_lookup_miss_fails_naming_the_product(spark):
    orders = _orders(spark, [("Mouse", 1, 1.0), ("Webcam", None, None)])
    discounts = spark.createDataFrame([("Mouse", 0.05)], "product string, discount double")
    with pytest.raises(PySparkException, match="Webcam"):
        sales.order_net_values(orders, discounts).collect()


def test_repeated_lookup_key_fails_naming_it(spark):
    orders = _orders(spark, [("Mouse", 1, 1.0)])
    discounts = spark.createDataFrame([("Mouse", 0.05), ("Mouse", 0.1)], "product string, discount double")
    with pytest.raises(LookupListError, match="Mouse"):
        sales.order_net_values(orders, discounts)
    with pytest.raises(LookupListError, match="Mouse"):
        sales.discount_lookup_build(discounts)


def test_discount_impact_fails_on_products_without_a_discount(spark):
    orders = _orders(spark, [("Mouse", 1, 1.0), ("Lamp", 2, 3.0)])
    discounts = spark.createDataFrame([("Mouse", 0.05)], "product string, discount double")
    with pytest.raises(PySparkException, match="Lamp"):
        sales.discount_impact_by_product(orders, discounts).collect()


def test_vendor_join_drops_unlisted_products_and_repeats_double_vendors(spark):
    orders = _orders(spark, [("Mouse", 2, 1.0), ("Mouse", 3, 1.0), ("Lamp", 7, 1.0), ("Pad", None, 1.0)])
    vendors = spark.createDataFrame(
        [("Mouse", "Acme"), ("Mouse", '"Acme"'), ("Pad", "Acme"), ("mouse", "Other")], "product string, vendor string"
    )
    got = dict(sales.vendor_item_counts(orders, vendors).collect())
    assert got == {"Acme": 5, '"Acme"': 5}
    lost = {r["product"]: (r["order_count"], r["item_count"])
            for r in sales.orders_without_vendor(orders, vendors).collect()}
    assert lost == {"Lamp": (1, 7)}


@pytest.mark.parametrize("finish", ["collect", "count"])
def test_lookup_miss_fails_even_if_the_row_or_value_is_not_used(spark, finish):
    orders = _orders(spark, [("Mouse", 1, 1.0), ("Lamp", 2, 3.0)])
    discounts = spark.createDataFrame([("Mouse", 0.05)], "product string, discount double")
    vendors = spark.createDataFrame([("Mouse", "Acme")], "product string, vendor string")
    for result in (sales.order_net_values(orders, discounts), sales.vendor_net_revenue(orders, vendors, discounts),
                   sales.vendor_discount_exposure(orders, vendors, discounts)):
        with pytest.raises(PySparkException, match="Lamp"):
            getattr(result, finish)()


def test_top_customers_break_ties_by_name_and_skip_nulls(spark):
    rows = [(0, "b", "p", "", 1, 5.0, "", None), (1, "a", "p", "", 1, 5.0, "", None),
            (2, None, "p", "", 9, 9.0, "", None), (3, "c", "p", "", None, 1.0, "", None)]
    orders = spark.createDataFrame(rows, ORDERS)
    got = [tuple(r) for r in sales.top_customers_by_value(orders, n=5).collect()]
    assert got == [(1, "a", 5.0), (2, "b", 5.0)]


def test_order_totals_of_empty_input_is_one_row_of_nulls(spark):
    orders = spark.createDataFrame([], ORDERS)
    assert [tuple(r) for r in sales.order_totals(orders).collect()] == [(None, None, None)]


def test_order_totals_sum_past_32_bits(spark):
    orders = _orders(spark, [("a", 2_000_000_000, 1.0), ("a", 2_000_000_000, 1.0)])
    assert sales.order_totals(orders).first()["total_quantity"] == 4_000_000_000


def test_tag_pair_counts_count_each_line_once_per_pair(spark):
    rows = [(i, "c", "p", "", 1, 1.0, t, None) for i, t in
            enumerate(["a:b:a", "b:a", "a", "", "c:b:a:", None, "::"])]
    orders = spark.createDataFrame(rows, ORDERS)
    got = {(r["tag_a"], r["tag_b"]): r["order_count"] for r in sales.tag_pair_counts(orders).collect()}
    assert got == {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 1}
