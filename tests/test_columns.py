"""Column rules: lenient dates, tag splitting, report formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.columns import (
    fixed_width_line,
    lenient_date,
    plain_double_text,
    split_tags,
)


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_lenient_date_rolls_over_and_ignores_trailing_text(spark):
    cases = {
        "2019/11/1": dt.date(2019, 11, 1),
        "2019/10/32": dt.date(2019, 11, 1),
        "2018/23/05": dt.date(2019, 11, 5),
        "2019/11/05 junk": dt.date(2019, 11, 5),
        "2024/02/31": dt.date(2024, 3, 2),
        "2023/13/05": dt.date(2024, 1, 5),
        "  2024/3/7": dt.date(2024, 3, 7),
        "\t2024/03/07 10:42": dt.date(2024, 3, 7),
        "2024/03/07Z": dt.date(2024, 3, 7),
        "2024/0/0": dt.date(2023, 11, 30),
        "2019-11-05": None,
        "": None,
        None: None,
        "n/a": None,
        "0/01/01": None,
        "12345/1/1": None,
        "07/03/2024": dt.date(7, 3, 1) + dt.timedelta(days=2023),
    }
    df = _one_col(spark, list(cases)).select("v", lenient_date("v").alias("d"))
    got = {r["v"]: r["d"] for r in df.collect()}
    assert got == cases


def test_split_tags_keeps_empty_pieces(spark):
    cases = {
        "": [""],
        "a:": ["a"],
        ":a": ["", "a"],
        "a::b": ["a", "", "b"],
        "::": [],
        ":": [],
        None: None,
        "Urgent:Urgent": ["Urgent", "Urgent"],
        " a : b ": [" a ", " b "],
        "a:b:::": ["a", "b"],
    }
    df = _one_col(spark, list(cases)).select("v", split_tags("v").alias("t"))
    assert {r["v"]: r["t"] for r in df.collect()} == cases


def test_explode_of_tags_drops_null_and_only_colons(spark):
    df = _one_col(spark, [None, "::", "", "a:b"]).select(F.explode(split_tags("v")).alias("t"))
    assert sorted(r["t"] for r in df.collect()) == ["", "a", "b"]


def test_fixed_width_line_pads_and_never_cuts(spark):
    df = spark.createDataFrame(
        [("Logitech", 2), ("A vendor name longer than fifteen", 12345678901), ("Ærø", 1)], "v string, n bigint"
    )
    got = [r["l"] for r in df.select(fixed_width_line("v", "n").alias("l")).collect()]
    assert got == [
        "       Logitech           2",
        "A vendor name longer than fifteen  12345678901",
        "            Ærø           1",
    ]


def test_plain_double_text_never_uses_exponents(spark):
    values = [12.5, 7.0, 0.1, 1e7, 123456789.25, 0.0001, -0.0, 49.99]
    df = _one_col(spark, values, "double").select(plain_double_text("v").alias("t"))
    assert [r["t"] for r in df.collect()] == [
        "12.5", "7.0", "0.1", "10000000.0", "123456789.25", "0.0001", "-0.0", "49.99"
    ]


@pytest.mark.parametrize("value", [0.00012345678901234567, 1.5e-19, 1e20, -2.5e-7, 1.2345678e7, 1.7976931348623157e308, 5e-324, 12.5, 0.0])
def test_doubles_print_plainly_and_read_back_equal(spark, value):
    text = spark.createDataFrame([(value,)], "v double").select(plain_double_text("v")).first()[0]
    assert "E" not in text and float(text) == value
