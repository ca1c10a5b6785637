"""Writes: text exports, split tables, versioned snapshots, upserts, increments."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyframe.plans import exports, quality, sales, upserts
from tallyframe.sources.tables import read_table
from tallyframe.sources.versioned import VersionedTable
from tests.compare import diff


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _new_dir():
    return tempfile.mkdtemp(prefix="tallyframe-test-out-")


def test_product_list_round_trip_and_refusal(spark, odd):
    products = read_table(spark, odd, "products")
    path = _new_dir() + "/products"
    assert exports.product_list_export(products, path).first()["total_products"] == products.count()
    lines = []
    for f in glob.glob(path + "/part-*"):
        with open(f, encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    assert sorted(lines) == sorted(r["product"] for r in products.collect())
    with pytest.raises(PySparkException):
        exports.product_list_export(products, path)


def test_order_text_lines_read_back(spark, odd):
    orders = read_table(spark, odd, "sales_orders")
    path = _new_dir() + "/orders"
    lines = exports.order_text_export(orders, path)
    assert sorted(r[0] for r in spark.read.text(path).collect()) == sorted(r[0] for r in lines.collect())
    sample = spark.createDataFrame([(1, None, "p", "d", None, 1e7, None, None)], orders.schema)
    assert exports.order_text_export(sample, _new_dir() + "/x").first()[0] == "(1,null,p,d,null,10000000.0,null)"


def test_quarantine_split_covers_every_row_once(spark, odd):
    orders = read_table(spark, odd, "sales_orders")
    split = quality.order_quarantine_split(orders, _new_dir() + "/split")
    whole = spark.read.parquet(split.path)
    assert whole.count() == orders.count()
    back = whole.select(*orders.columns)
    assert not diff(_rows(back), _rows(orders))
    quarantined = quality.quarantined_orders(spark, split)
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"order_date unreadable", "quantity missing", "rate missing"}
    assert quarantined.count() + whole.where("status = 'clean'").count() == orders.count()


def test_split_tables_of_empty_input_read_back_empty(spark):
    from tallyframe.plans import files
    from tallyframe.sources.sinks import read_split
    from tallyframe.sources.tables import CSV_LINES, SALES_ORDERS
    split = quality.order_quarantine_split(spark.createDataFrame([], SALES_ORDERS), _new_dir() + "/q")
    assert read_split(spark, split, "clean", quality.CLEAN_COLUMNS).count() == 0
    scan = files.scan_landed_orders(spark.createDataFrame([], CSV_LINES), _new_dir() + "/s")
    assert read_split(spark, scan, "typed", files.TYPED_ORDER_COLUMNS).count() == 0
    assert files.set_aside_lines(spark, scan).count() == 0


def test_versioned_table_ignores_unfinished_snapshots(spark):
    root = _new_dir() + "/t"
    table = VersionedTable(spark, root)
    assert table.read() is None
    table.commit(spark.range(3))
    os.makedirs(root + "/v=00000002")  # an interrupted write: no _SUCCESS marker
    assert table.latest_version() == 1 and table.read().count() == 3
    assert table.commit(spark.range(5)) == 3
    assert table.read().count() == 5


def test_upsert_replaces_matched_customers_and_is_idempotent(spark, odd):
    orders = read_table(spark, odd, "sales_orders")
    base = read_table(spark, odd, "customer_summary")
    table = VersionedTable(spark, _new_dir() + "/summary")
    first = _rows(upserts.customer_summary_upsert(orders, table, initial=base))
    second = _rows(upserts.customer_summary_upsert(orders, table))
    assert not diff(first, second)
    fresh = {r[0] for r in orders.where("customer is not null").select("customer").distinct().collect()}
    counts = {}
    for c, _ in first:
        counts[c] = counts.get(c, 0) + 1
    assert all(counts[c] == 1 for c in fresh)
    kept = [r for r in _rows(base) if r[0] not in fresh]
    assert not diff([r for r in first if r[0] not in fresh], kept)


def test_increments_equal_one_run_even_with_a_repeated_run(spark, odd):
    orders = read_table(spark, odd, "sales_orders")
    lo, hi = orders.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    end = hi + dt.timedelta(microseconds=1)
    one = VersionedTable(spark, _new_dir() + "/one")
    whole = _rows(upserts.incremental_product_summary(orders, one, end))
    split = VersionedTable(spark, _new_dir() + "/split")
    cuts = [lo + (hi - lo) * k / 5 for k in (1, 2, 3)]
    for t in [cuts[0], cuts[1], cuts[1], cuts[2], end]:
        got = upserts.incremental_product_summary(orders, split, t)
    assert not diff(_rows(got), whole)
    assert not diff(whole, _rows(sales.product_summary(orders)))


def test_incremental_summary_never_goes_back(spark, data_root):
    orders = read_table(spark, os.path.join(data_root, "sf0.001"), "sales_orders")
    first, last = orders.selectExpr("min(ingested_at)", "max(ingested_at)").first()
    middle, end = first + (last - first) / 2, last + dt.timedelta(seconds=1)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="incremental-"))
    upserts.incremental_product_summary(orders, table, middle)
    with pytest.raises(ValueError, match="cannot go back"):
        upserts.incremental_product_summary(orders, table, first)
    upserts.incremental_product_summary(orders, table, end)
    again = upserts.incremental_product_summary(orders, table, end)
    assert again.selectExpr("sum(order_count)").first()[0] == orders.count()
