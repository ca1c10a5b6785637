"""Order book and customer jobs on small made-up rows: corrections, reruns, hot keys, and each rule by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallyframe.plans import customers, files, order_book, scores
from tallyframe.sources.tables import CSV_LINES, PRODUCT_DISCOUNTS, PRODUCT_VENDOR, SALES_ORDERS, STUDENT_SCORES
from tallyframe.sources.versioned import VersionedTable


def at(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


# Made-up deliveries: a correction, a re-send, a correction to an unreadable date, a two-digit year.
FEED = [
    (1, "Acme", "Desk", "2024/01/10", 2, 10.0, None, at("2024-01-10")),
    (1, "Acme", "Lamp", "2024/01/10", 3, 10.0, None, at("2024-02-20")),
    (2, "Bob", "Desk", "2024/01/31", 1, 5.0, None, at("2024-02-05", 23)),
    (2, "Bob", "Desk", "2024/01/31", 1, 5.0, None, at("2024-02-06")),
    (3, "Cy", "Desk", "2024/01/02", 1, 7.0, None, at("2024-02-06")),
    (4, "Di", "Desk", "2024/01/03", 1, 8.0, None, at("2024-01-03")),
    (4, "Di", "Desk", "n/a", 1, 8.0, None, at("2024-01-04")),
    (5, "Ed", "Desk", "24/01/03", 1, 8.0, None, at("2024-01-04")),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, SALES_ORDERS)


def test_order_facts_survive_a_rerun_and_name_a_missing_discount(spark, feed, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "facts"))
    discounts = spark.createDataFrame([("Desk", 0.5), ("Lamp", 0.1)], PRODUCT_DISCOUNTS)
    vendors = spark.createDataFrame([("Lamp", "b"), ("Lamp", "a"), ("Lamp", "b")], PRODUCT_VENDOR)
    order_book.order_facts_build(feed.limit(0), discounts, vendors, table)
    for _ in range(2):
        facts = rows_by(order_book.order_facts_build(feed, discounts, vendors, table), "id")
    assert sorted(facts) == [1, 2, 3] and table.read().count() == 5
    assert (facts[1]["product"], facts[1]["gross_value"], facts[1]["net_value"], facts[1]["vendors"]) == ("Lamp", 30.0, 27.0, ["a", "b"])
    assert facts[2]["vendors"] == []
    assert {r["id"]: r["reason"] for r in order_book.quarantined_orders(table).collect()} == {4: "order_date unreadable", 5: "order_date unreadable"}
    before = table.latest_version()
    with pytest.raises(Exception, match="Lamp"):
        order_book.order_facts_build(feed, discounts.where("product <> 'Lamp'"), vendors, table)
    assert table.latest_version() == before


def test_a_month_keeps_what_was_known_at_its_close(feed):
    january, = order_book.month_close_restatement(feed).collect()
    # Closed on 6 February: order 1 with its first value, order 2, but not order 3, which came at that very midnight.
    assert tuple(january) == (dt.date(2024, 1, 1), 2, 25.0, 3, 42.0)


def test_demand_level_equals_smoothing_month_by_month(spark):
    rng = random.Random(3)
    items = {"Desk": {m: rng.randrange(50) for m in (1, 2, 5, 9)}, "Lamp": {4: 7}, "Pen": {12: 3, 2: -1}}
    rows = [(100 * k + m, "x", p, f"2024/{m}/1", q, None, None, at("2025-01-01")) for k, (p, held) in enumerate(items.items()) for m, q in held.items()]
    rows.append((999, "x", "Pen", "2025/02/01", 50, None, None, at("2025-01-01")))
    got = rows_by(order_book.product_demand_forecast(spark.createDataFrame(rows, SALES_ORDERS), 0.4), "product")
    for product, held in items.items():
        level = held[min(held)]
        for month in range(min(held) + 1, 13):
            level = 0.4 * held.get(month, 0) + 0.6 * level
        assert got[product]["forecast_items"] == pytest.approx(level) and got[product]["forecast_month"] == dt.date(2025, 1, 1)


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_quartiles_are_exact_for_small_and_hot_products(spark, accuracy):
    rng = random.Random(accuracy)
    values = [("hot", float(rng.choice([rng.randrange(9), rng.gauss(0, 100)]))) for _ in range(5_000)]
    values += [(f"p{n}", float(v)) for n in range(1, 9) for v in range(n)]
    got = rows_by(order_book.exact_quartiles(spark.createDataFrame(values, "k string, v double").repartition(7), "k", "v", accuracy), "k")
    for key in {k for k, _ in values}:
        held = sorted(v for k, v in values if k == key)
        n = len(held)
        assert (got[key]["q1"], got[key]["q3"]) == (held[-(-n // 4) - 1], held[-(-3 * n // 4) - 1])


def test_recommendations_with_a_customer_who_buys_everything(spark):
    rng = random.Random(6)
    products = [f"p{i}" for i in range(40)]
    bought = {"all": set(products), "none": {"p0"}} | {f"c{i}": set(rng.sample(products, rng.randrange(1, 6))) for i in range(60)}
    rows = [(1, c, p, None, None, None, None, at("2024-01-01")) for c, ps in bought.items() for p in ps for _ in range(2)]
    rows.append((1, None, "p1", None, None, None, None, at("2024-01-01")))
    want = set()
    for p in products:
        buyers = {q: {c for c, held in bought.items() if q in held} for q in products}
        best = sorted((-len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q]), q) for q in products if q != p and buyers[p] & buyers[q])
        want |= {(p, rank, q, len(buyers[p] & buyers[q]), -s) for rank, (s, q) in enumerate(best[:5], 1)}
    for size in (512, 8):
        got = customers.product_recommendations(spark.createDataFrame(rows, SALES_ORDERS), block_products=size).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_spellings_map_to_the_entry_most_rows_use(spark, tmp_path):
    names = ["Acme  Ltd", "acme ltd", "acme ltd", " ACME\tLTD ", "\n", None, "", "Été", "ÉTÉ"]
    rows = [(i // 2, n, "p", None, None, None, None, at("2024-01-01")) for i, n in enumerate(names)]
    master, mapping = customers.customer_master_build(spark.createDataFrame(rows, SALES_ORDERS), str(tmp_path))
    assert {tuple(r) for r in spark.read.parquet(master).select("customer_key", "customer", "spelling_count", "order_count").collect()} == {
        ("acme ltd", "acme ltd", 3, 2), ("été", "ÉTÉ", 2, 2)}
    assert {r["customer"]: r["customer_key"] for r in spark.read.parquet(mapping).collect()}[" ACME\tLTD "] == "acme ltd"


def test_double_orders_form_chains(spark):
    times = {1: 0, 2: 60, 3: 120, 4: 181, 5: 30, 6: 500, 7: 505}
    rows = [(i, "x", "p" if i != 5 else "q", None, 1, float(i), None, at("2024-01-01") + dt.timedelta(minutes=m)) for i, m in times.items()]
    rows.append((2, "x", "p", None, 1, 20.0, None, at("2024-03-01")))
    got = rows_by(order_book.suspected_double_orders(spark.createDataFrame(rows, SALES_ORDERS)), "first_id")
    assert {i: (r["repeat_ids"], r["repeat_value"]) for i, r in got.items()} == {1: ([2, 3], 23.0), 6: ([7], 7.0)}


def test_vendor_lists_change_also_around_an_empty_file(spark):
    def listed(name, day, *lines):
        return [(f"landing/vendors/{name}", i, line, at(day)) for i, line in enumerate(["Product,Vendor", *lines], 1)]
    lines = listed("b", "2024-01-01", "Desk,A", "Lamp,B\r") + listed("a", "2024-01-02", "", "short") + listed("c", "2024-01-03", "Lamp,B", "Lamp,B,x")
    got = {(r["file"][-1], r["previous_file"][-1], r["product"], r["vendor"], r["change"])
           for r in files.vendor_list_changes(spark.createDataFrame(lines, CSV_LINES)).collect()}
    assert got == {("a", "b", "Desk", "A", "dropped"), ("a", "b", "Lamp", "B", "dropped"), ("c", "a", "Lamp", "B", "added")}


def test_report_cards_keep_students_without_a_known_subject(spark, tmp_path):
    rows = [("Ann", " math\t", 0.5, 1.0), ("Ann", "Math", 0.5, 2.0), ("Ann", "ART", None, 1.0), ("Ann", "Music", 0.0, 1.0), ("Bo", "Chess", 1.0, 1.0), ("Bo", None, 1.0, 1.0)]
    cards = rows_by(scores.student_report_cards(spark.createDataFrame(rows, STUDENT_SCORES), str(tmp_path / "aside")), "student")
    assert (cards["Ann"]["math"], cards["Ann"]["art"], cards["Ann"]["subject_count"], cards["Ann"]["avg_best"]) == (2.5, None, 2, 1.75)
    assert (cards["Bo"]["subject_count"], cards["Bo"]["avg_best"]) == (0, None)
    assert spark.read.parquet(str(tmp_path / "aside")).count() == 2


def test_orders_go_to_the_vendors_listed_when_they_first_came_in(spark):
    # Made-up vendor files: the second is corrected by a third of the same time, the fourth lists another product only.
    def file(name, arrived, *pairs):
        return [(f"landing/vendors/{name}", i + 1, line, arrived) for i, line in enumerate(["Product,Vendor", *pairs])]

    lines = [*file("a", at("2024-01-05", 12), "Desk,Old", "Desk,Old", "Desk,Both", "Lamp"), *file("b", at("2024-02-01"), "Desk,Wrong"),
             *file("c", at("2024-02-01"), "Desk,New\r", "Desk,Both"), *file("d", at("2024-03-01"), "Lamp,Other")]
    orders = [(1, "x", "Desk", None, 1, 1.0, None, at("2024-01-05", 11)),                      # before any list
              (2, "x", "Desk", None, 1, 2.0, None, at("2024-01-05", 12)), (2, "x", "Desk", None, 1, 4.0, None, at("2024-02-20")),
              (3, "x", "Desk", None, 1, 8.0, None, at("2024-02-01")), (4, "x", "Desk", None, None, 16.0, None, at("2024-03-02")),
              (5, "x", "Lamp", None, None, 1.0, None, at("2024-03-02")), (6, "x", "Sofa", None, 1, 1.0, None, at("2024-03-02"))]
    got = order_book.vendor_sales_as_of(spark.createDataFrame(orders, SALES_ORDERS), spark.createDataFrame(lines, CSV_LINES))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {"Old": (1, 4.0), "Both": (3, 12.0), "New": (2, 8.0), "Other": (1, None)}
    assert order_book.vendor_sales_as_of(spark.createDataFrame([], SALES_ORDERS), spark.createDataFrame(lines, CSV_LINES)).count() == 0
