"""CSV files read directly, local collections, and record formatting."""

from __future__ import annotations

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyframe.functions.columns import record_line, tuple_line
from tallyframe.sources.collections import from_mapping, from_values
from tallyframe.sources.csv_files import read_csv_named, read_csv_typed

ORDER_SCHEMA = "id bigint, customer string, product string, order_date string, quantity int, rate double, tags string"


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tallyframe-csv-")
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_typed_csv_keeps_empty_strings_and_quoted_commas(spark):
    path = _file('ID,Customer,Product,Date,Quantity,Rate,Tags\n'
                 '1,"x,y",Mouse,2019/11/01,2,1.5,""\n'
                 '2,Bob,Desk,2019/11/02,1,2.0,\n')
    rows = sorted(tuple(r) for r in read_csv_typed(spark, path, ORDER_SCHEMA).collect())
    assert rows == [(1, "x,y", "Mouse", "2019/11/01", 2, 1.5, ""), (2, "Bob", "Desk", "2019/11/02", 1, 2.0, "")]


@pytest.mark.parametrize("bad", ["3,Bob,Desk,2019/11/02,x,2.0,", "3,Bob,Desk,2019/11/02,,2.0,", "3,Bob,Desk"])
def test_typed_csv_fails_on_malformed_lines(spark, bad):
    path = _file("ID,Customer,Product,Date,Quantity,Rate,Tags\n" + bad + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_typed(spark, path, ORDER_SCHEMA).collect()


def test_named_csv_keeps_quotes(spark):
    path = _file('Product,Vendor\nMouse,"Logitech"\nDesk,Acme \n')
    rows = sorted(tuple(r) for r in read_csv_named(spark, path, ["product", "vendor"]).collect())
    assert rows == [("Desk", "Acme "), ("Mouse", '"Logitech"')]


def test_named_csv_fails_on_a_short_line(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_named(spark, _file("Product,Vendor\nMouse,Acme\nLamp\n"), ["product", "vendor"]).collect()


def test_collections_and_maps(spark):
    products = from_values(spark, ["Mouse", "Keyboard", "Webcam"], "product string")
    assert sorted(r[0] for r in products.collect()) == ["Keyboard", "Mouse", "Webcam"]
    discounts = from_mapping(spark, {"Mouse": 0.05, "Webcam": 0.075}, "product", "discount")
    assert dict(tuple(r) for r in discounts.collect()) == {"Mouse": 0.05, "Webcam": 0.075}


def test_record_and_tuple_lines(spark):
    df = spark.createDataFrame([("Mouse", None)], "product string, vendor string")
    row = df.select(record_line("ProductVendor", ["product", "vendor"]), tuple_line("product", "vendor")).first()
    assert row[0] == "ProductVendor{product='Mouse', vendor='null'}"
    assert row[1] == "(Mouse,null)"
