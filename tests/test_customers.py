"""Customer retention, erasure and lapse scores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.columns import order_day
from tallyframe.plans import customers, sales


def test_only_a_later_day_within_the_limit_counts_as_ordering_again(spark):
    # Made-up lines for the test.
    rows = [
        ("same day only", "2024/01/05"), ("same day only", "2024/01/05 resent"),
        ("day 30", "2024/01/31"), ("day 30", "2024/03/01"),
        ("day 31", "2024/01/31"), ("day 31", "2024/03/02"),
        ("later month", "2024/02/10"), ("later month", "2024/02/11"), ("later month", "2024/09/01"),
        (None, "2024/05/01"), ("undated", "19/12/2024"), ("undated", None),
    ]
    got = sales.repeat_customer_rate(spark.createDataFrame(rows, "customer string, order_date string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (dt.date(2024, 1, 1), 3, 1, 1 / 3), (dt.date(2024, 2, 1), 1, 1, 1.0)]


def test_erasure_finds_every_spelling_and_keeps_all_other_rows(spark, tmp_path):
    # Made-up rows for the test.
    orders = spark.createDataFrame([("Acme, Ltd",), (" ACME,\t LTD ",), ("Acme, Ltd & Sons",), (None,), ("",), ("",)], "customer string")
    summary = spark.createDataFrame([("acme,  ltd", 1.0), ("Acme", 2.0)], "customer string, total_value double")
    texts = ['1,"Acme, Ltd",Desk', '1, "ACME,  Ltd" ,Desk', 'Acme, Ltd\r', "1,Acme, Ltd & Sons,Desk", "1,The Acme, Ltd,Desk", "", "1,,Desk"]
    rows = [("landing/orders/a.csv", t) for t in texts] + [("landing/vendors/a.csv", "Acme, Ltd")]
    lines = spark.createDataFrame(rows, "file string, line string")
    got = customers.customer_erasure(orders, summary, lines, str(tmp_path / "new"), ("Acme,   LTD",))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {"sales_orders": (2, 4), "customer_summary": (1, 1), "csv_lines": (3, 5)}
    kept = [r[0] for r in spark.read.parquet(str(tmp_path / "new/sales_orders")).collect()]
    assert sorted(kept, key=str) == sorted(["Acme, Ltd & Sons", None, "", ""], key=str)
    with pytest.raises(ValueError):
        customers.customer_erasure(orders, summary, lines, str(tmp_path / "other"), (' "" ',))


def test_lapse_scores_follow_habits_and_beat_the_two_group_guess(spark, data_root):
    got = customers.customer_lapse_scores_job(spark, f"{data_root}/sf0.01").collect()
    assert len({r.customer for r in got}) == len(got)
    assert all(0 <= r.lapse_score <= 1 for r in got)
    assert all((r.lapsed is None) == (r.past_score is None) for r in got)
    end = max(r.last_order_day for r in got)
    known = [r for r in got if r.lapsed is not None]
    assert all(r.lapsed == (r.last_order_day <= end - dt.timedelta(days=90)) for r in known)
    orders = spark.read.parquet(f"{data_root}/sf0.01/sales_orders.parquet").where("customer is not null").select(
        "customer", order_day("order_date").alias("day"), "ingested_at").where("day <= cast(ingested_at as date)")
    cut = end - dt.timedelta(days=90)
    recent = {r[0] for r in orders.where((F.col("day") <= F.lit(cut)) & (F.col("day") > F.lit(cut - dt.timedelta(days=90)))).select("customer").distinct().collect()}
    groups = [[r for r in known if (r.customer in recent) == side] for side in (True, False)]
    guess = sum(sum((r.lapsed - sum(x.lapsed for x in g) / len(g)) ** 2 for r in g) for g in groups if g)
    assert sum((r.lapsed - r.past_score) ** 2 for r in known) <= guess + 1e-9


def test_lapse_scores_without_a_past_are_one_half(spark):
    # Made-up lines: a first order, one dated after its delivery, one without a day.
    rows = [("new", "2024/05/01", dt.datetime(2024, 5, 2)), ("ahead", "2024/06/01", dt.datetime(2024, 5, 2)), ("undated", "n/a", dt.datetime(2024, 5, 2))]
    feed = spark.createDataFrame(rows, "customer string, order_date string, ingested_at timestamp_ntz")
    assert [tuple(r) for r in customers.customer_lapse_scores(feed).collect()] == [("new", dt.date(2024, 5, 1), None, None, 0.5)]
    assert customers.customer_lapse_scores(feed.limit(0)).count() == 0
