"""Streaming jobs: results after stops and restarts equal the batch answers."""

from __future__ import annotations

import datetime as dt
import tempfile


from pyspark.sql import functions as F

from tallyframe.plans import quality, sales
from tallyframe.sources.tables import SALES_ORDERS
from tallyframe.sources.versioned import VersionedTable
from tallyframe.streaming import jobs
from tests.compare import diff

T0 = dt.datetime(2024, 1, 1)

# Made-up order lines for the test: repeats, a re-send, a correction, nulls.
ROWS = [
    (1, "Acme", "Mouse", "2024/01/01", 2, 10.0, "Urgent:Gift", T0),
    (1, "Acme", "Mouse", "2024/01/01", 2, 10.0, "Urgent:Gift", T0),
    (2, "Bob", "Desk", "2023/12/20", 1, 99.5, "", T0 + dt.timedelta(hours=1)),
    (3, None, "Desk", "n/a", None, 5.0, None, T0 + dt.timedelta(hours=2)),
    (1, "Acme", "Mouse", "2024/01/01", 3, 10.0, "Urgent", T0 + dt.timedelta(days=1)),
    (4, "Cy", "Lamp", " 2024/1/2", 4, 2.5, "Gift::", T0 + dt.timedelta(days=2)),
    (2, "Bob", "Desk", "2023/12/20", 1, 99.5, "", T0 + dt.timedelta(days=3)),
    (5, "Acme", "Lamp", "2024/02/31", 1, None, ":", T0 + dt.timedelta(days=40)),
]


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, SALES_ORDERS).coalesce(1).write.parquet(f"{folder}/{name}")


def _run_in_parts(spark, start, parts=(ROWS[:3], ROWS[3:6], ROWS[6:])):
    """Land each part as a file, running (and restarting) after each."""
    root = tempfile.mkdtemp(prefix="tallyframe-stream-test-")
    feed = root + "/feed"
    for i, part in enumerate(parts):
        _land(spark, feed, part, f"part-{i}")
        start(jobs.order_stream(spark, feed + "/*"), root).awaitTermination()
    return root


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_running_product_summary_equals_batch(spark):
    def start(stream, root):
        return jobs.start_upsert(jobs.running_product_summary(stream), ["product"],
                                 VersionedTable(spark, root + "/t"), root + "/cp")
    root = _run_in_parts(spark, start)
    got = VersionedTable(spark, root + "/t").read().select("product", "order_count", "total_value")
    want = sales.product_summary(spark.createDataFrame(ROWS, SALES_ORDERS))
    assert not diff(_rows(got), _rows(want))


def test_corrections_replace_earlier_versions_across_restarts(spark):
    # Made-up corrections: another product, nulls, back to the first version, and a tie decided by the tags.
    more = [
        (2, "Bob", "Lamp", "2023/12/20", None, 99.5, "", T0 + dt.timedelta(days=4)),
        (3, None, "Desk", "n/a", 2, 0.1, None, T0 + dt.timedelta(days=4)),
        (3, None, "Desk", "n/a", 7, 0.1, None, T0 + dt.timedelta(hours=1)),
        (1, "Acme", "Mouse", "2024/01/01", 2, 10.0, "Urgent:Gift", T0 + dt.timedelta(days=5)),
        (6, "Ed", "Pen", None, 1, 0.3, None, T0), (6, "Ed", "Pen", None, 1, 0.7, None, T0),
    ]
    parts = (ROWS[:3], ROWS[3:6], ROWS[6:], more)

    def start(stream, root):
        return jobs.start_corrected_sales(stream, VersionedTable(spark, root + "/t"), root + "/cp")

    root = _run_in_parts(spark, start, parts)
    current = quality.latest_versions(spark.createDataFrame([r for p in parts for r in p], SALES_ORDERS))
    want = current.groupBy("product").agg(F.count("*"), F.sum("quantity"), F.sum(F.col("quantity") * F.col("rate")))
    table = VersionedTable(spark, root + "/t")
    got = _rows(jobs.corrected_sales(table))
    assert not diff(got, _rows(want)) and len(got) == 4
    # A replay of the last batch adds nothing.
    jobs.add_changes_to(table)(spark.createDataFrame([(1, "Pen", True, 1, True, 1.0)], jobs.no_changes(spark).schema), len(parts) - 1)
    assert _rows(jobs.corrected_sales(table)) == got


def _many_orders(n):
    """Made-up order lines with ids of their own."""
    return [(i, f"c{i % 7}", f"p{i % 3}", "2024/01/01", i % 5, 1.5, "", T0 + dt.timedelta(seconds=i)) for i in range(n)]


def test_current_versions_are_kept_by_groups_of_orders(spark):
    rows, root = _many_orders(2000), tempfile.mkdtemp(prefix="tallyframe-stream-test-")
    _land(spark, root + "/feed", rows, "part")
    table = VersionedTable(spark, root + "/t")
    query = jobs.start_corrected_sales(jobs.order_stream(spark, root + "/feed/*"), table, root + "/cp")
    query.awaitTermination()
    stored = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert 0 < stored <= jobs.ID_GROUPS
    want = {f"p{k}": (len(part), sum(r[4] for r in part), sum(r[4] * r[5] for r in part))
            for k in range(3) for part in [[r for r in rows if r[2] == f"p{k}"]]}
    assert {r[0]: tuple(r[1:]) for r in jobs.corrected_sales(table).collect()} == want


def test_first_deliveries_hold_a_group_of_ids_at_a_time(spark, monkeypatch):
    earliest = jobs._earliest

    def small_only(table):
        if table.num_rows > 300:
            raise MemoryError(f"{table.num_rows} rows at once")
        return earliest(table)

    monkeypatch.setattr(jobs, "_earliest", small_only)
    orders = spark.createDataFrame(_many_orders(4000) + _many_orders(50), SALES_ORDERS).repartition(20)
    assert jobs.first_deliveries(orders).count() == 4000


def test_running_tag_counts_equal_batch(spark):
    def start(stream, root):
        return jobs.start_upsert(jobs.running_tag_counts(stream), ["tag"], VersionedTable(spark, root + "/t"),
                                 root + "/cp")
    root = _run_in_parts(spark, start)
    got = VersionedTable(spark, root + "/t").read()
    want = sales.tag_order_counts(spark.createDataFrame(ROWS, SALES_ORDERS)).select("tag", "tag_count")
    assert not diff(_rows(got.select("tag", "tag_count")), _rows(want))


def test_first_deliveries_pass_each_id_once(spark):
    def start(stream, root):
        return jobs.start_append(jobs.first_deliveries(stream), root + "/sink", root + "/cp")
    root = _run_in_parts(spark, start)
    got = {r["id"]: r for r in jobs.read_sink(spark, root + "/sink").collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1]["quantity"] == 2 and got[1]["ingested_at"] == T0
    assert got[2]["ingested_at"] == T0 + dt.timedelta(hours=1)
    assert got[3]["quantity"] is None and got[3]["customer"] is None


def test_late_alerts_exactly_once(spark):
    def start(stream, root):
        return jobs.start_append(jobs.late_order_alerts(stream), root + "/sink", root + "/cp")
    root = _run_in_parts(spark, start)
    got = _rows(jobs.read_sink(spark, root + "/sink").select("id", "order_day", "ingested_at", "delay_days"))
    want = _rows(sales.late_order_arrivals(spark.createDataFrame(ROWS, SALES_ORDERS)))
    assert not diff(got, want)


def _watermark_by_hand(parts, lateness: dt.timedelta):
    """Brute-force daily totals under an event-time watermark.

    Each part is one micro-batch.  Lines dated after their delivery are left
    out.  A batch drops rows whose event time (the
    order day's midnight) is at or below the watermark left by the earlier
    batches; afterwards the watermark becomes the largest event time seen
    less the lateness, and every day whose end it has reached is final.
    """
    watermark = None
    latest = None
    counts: dict = {}
    for part in parts:
        for row in part:
            day = lenient_day(row[3])
            if day is None or day > row[7].date():
                continue
            ts = dt.datetime.combine(day, dt.time())
            if watermark is not None and ts <= watermark:
                continue
            n, v = counts.get(day, (0, None))
            value = None if row[4] is None or row[5] is None else float(row[4]) * row[5]
            counts[day] = (n + 1, v if value is None else (value if v is None else v + value))
            latest = ts if latest is None or ts > latest else latest
        if latest is not None:
            watermark = latest - lateness
    return {d: c for d, c in counts.items()
            if watermark is not None and dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1) <= watermark}


def lenient_day(text):
    import re
    if text is None:
        return None
    m = re.match(r"[ \t\n\x0b\f\r]*([0-9]{1,4})/([0-9]{1,4})/([0-9]{1,4})", text)
    if not m or int(m.group(1)) == 0:
        return None
    y, mo, d = (int(g) for g in m.groups())
    total = y * 12 + mo - 1
    return dt.date(total // 12, total % 12 + 1, 1) + dt.timedelta(days=d - 1)


def test_watermark_days_match_a_brute_force_run(spark):
    def start(stream, root):
        return jobs.start_append(jobs.daily_value_with_watermark(stream, "1 day"), root + "/sink", root + "/cp")
    # Made-up lines: one with a mistyped year in the first part, and one that closes the earlier days.
    mistyped = (7, "Di", "Lamp", "2042/01/01", 1, 5.0, None, T0)
    closing = (6, "Di", "Lamp", "2024/02/08", 1, 5.0, None, T0 + dt.timedelta(days=40))
    parts = [[*ROWS[:3], mistyped], ROWS[3:6], [*ROWS[6:], closing]]
    root = _run_in_parts(spark, start, parts)
    got = {r["order_day"]: (r["order_count"], r["total_value"])
           for r in jobs.read_sink(spark, root + "/sink").collect()}
    want = _watermark_by_hand(parts, dt.timedelta(days=1))
    assert len(want) == 3 and want[dt.date(2023, 12, 20)] == (1, 99.5)
    assert got == want


def test_lines_dated_after_their_delivery_are_set_aside(spark):
    rows = [*ROWS, (8, "Di", "Lamp", "2024/01/01", 1, 5.0, None, None)]
    aside = jobs.future_dated_lines(spark.createDataFrame(rows, SALES_ORDERS))
    assert sorted(r["id"] for r in aside.collect()) == [5, 8]
