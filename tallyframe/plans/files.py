"""Jobs over landed CSV files: typed scans, rejects, vendor reports.

The landed files are held as lines (``csv_lines``).  A typed scan parses
every line once and writes the typed rows and the set-aside lines side by
side in one pass (``status=typed`` / ``status=rejected``); reports are then
computed from the written typed rows, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import fixed_width_line, lenient_date, order_value
from tallyframe.operators.aggregates import with_previous_month
from tallyframe.plans import sales
from tallyframe.session import fresh_dir, written
from tallyframe.sources.landed_csv import (
    ORDER_FIELDS,
    ORDER_HEADER,
    SCORE_FIELDS,
    SCORE_HEADER,
    VENDOR_HEADER,
    landed_files,
    order_fields,
    parse_named_lines,
    parse_order_lines,
    parse_score_lines,
    rejected_lines,
    score_fields,
    without_cr,
)
from tallyframe.sources.sinks import Split, read_split, write_split, write_table
from tallyframe.sources.tables import read_table

ORDERS_FOLDER = "landing/orders/"
SCORES_FOLDER = "landing/scores/"
VENDORS_FOLDER = "landing/vendors/"

TYPED_ORDER_COLUMNS = ["file", "line_no", *ORDER_FIELDS]
TYPED_SCORE_COLUMNS = ["file", "line_no", *SCORE_FIELDS]
REJECT_COLUMNS = ["file", "line_no", "line"]


def _lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return landed_files(read_table(spark, data_dir, "csv_lines"), folder)


def _status(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("status", F.when(F.col("well_formed"), "typed").otherwise("rejected")).drop(
        "well_formed"
    )


def scan_landed_orders(lines: DataFrame, path: str) -> Split:
    """Parse landed order lines; write typed rows and rejects under ``path``."""
    return write_split(_status(parse_order_lines(lines)), path)


def scan_landed_scores(lines: DataFrame, path: str) -> Split:
    """Parse landed score lines; write typed rows and rejects under ``path``."""
    return write_split(_status(parse_score_lines(lines)), path)


def set_aside_lines(spark: SparkSession, split: Split) -> DataFrame:
    """The malformed lines of a scan written by ``scan_landed_orders`` or ``scan_landed_scores``."""
    return read_split(spark, split, "rejected", REJECT_COLUMNS)


def csv_scan_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = scan_landed_orders(_lines(spark, data_dir, ORDERS_FOLDER), fresh_dir(spark, "csv_scan_typed"))
    return read_split(spark, split, "typed", TYPED_ORDER_COLUMNS)


def csv_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set-aside lines of a typed scan of the landed order files."""
    split = scan_landed_orders(_lines(spark, data_dir, ORDERS_FOLDER), fresh_dir(spark, "csv_line_rejects"))
    return set_aside_lines(spark, split)


def score_file_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = scan_landed_scores(_lines(spark, data_dir, SCORES_FOLDER), fresh_dir(spark, "score_file_scan"))
    return read_split(spark, split, "typed", TYPED_SCORE_COLUMNS)


def csv_scan_named(lines: DataFrame) -> DataFrame:
    """Vendor lines read by name: product and vendor, quotes kept as text."""
    return parse_named_lines(lines, ["product", "vendor"]).where("well_formed").select(
        "file", "line_no", "product", "vendor"
    )


def csv_scan_named_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_scan_named(_lines(spark, data_dir, VENDORS_FOLDER))


def vendor_report_lines(vendors: DataFrame) -> DataFrame:
    """Per-vendor row counts rendered as ``%15s  %10s`` report lines."""
    counts = vendors.groupBy("vendor").agg(F.count(F.lit(1)).alias("product_count"))
    return counts.select("vendor", fixed_width_line("vendor", "product_count").alias("line"))


def vendor_report_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_report_lines(read_table(spark, data_dir, "product_vendor"))


def vendor_report_from_file(lines: DataFrame, aside_path: str) -> DataFrame:
    """Per-vendor counts and report lines from landed vendor files.

    Lines with fewer than two fields are written aside to ``aside_path``.
    """
    parsed = parse_named_lines(lines, ["product", "vendor"])
    write_table(rejected_lines(parsed), aside_path)
    counts = parsed.where("well_formed").groupBy("vendor").agg(F.count(F.lit(1)).alias("product_count"))
    return counts.select("vendor", "product_count", fixed_width_line("vendor", "product_count").alias("line"))


def vendor_report_from_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_report_from_file(_lines(spark, data_dir, VENDORS_FOLDER), fresh_dir(spark, "vendor_lines_aside"))


@dataclass
class OrderFileReport:
    """The product report of landed order files and its side outputs."""

    products: DataFrame
    customer_tags: DataFrame
    period_count: DataFrame
    totals: DataFrame


def order_file_report(typed: DataFrame, start: dt.date = sales.DEFAULT_PERIOD[0],
                      end: dt.date = sales.DEFAULT_PERIOD[1]) -> OrderFileReport:
    """Per-product count, value and mean value, with tag, period and total side outputs."""
    summary = sales.product_summary(typed)
    products = summary.withColumn(
        "avg_order_value", F.try_divide(F.col("total_value"), F.col("order_count").cast("double"))
    )
    return OrderFileReport(
        products=products,
        customer_tags=sales.customer_tags(typed),
        period_count=sales.order_count_in_period(typed, start, end),
        totals=sales.order_totals(typed),
    )


def period_count_and_totals(typed: DataFrame, start: dt.date = sales.DEFAULT_PERIOD[0],
                            end: dt.date = sales.DEFAULT_PERIOD[1]) -> DataFrame:
    """One row: lines dated in [start, end) and the overall totals, in one pass.

    Columns: order_count, total_quantity, total_value, avg_quantity, with
    the same rules as ``sales.order_count_in_period`` and ``sales.order_totals``.
    """
    day = lenient_date("order_date")
    q = F.col("quantity")
    total_q = F.sum(q.cast("bigint"))
    return typed.agg(
        F.count_if((day >= F.lit(start)) & (day < F.lit(end))).cast("bigint").alias("order_count"),
        total_q.alias("total_quantity"),
        F.sum(order_value()).alias("total_value"),
        F.try_divide(total_q.cast("double"), F.count(q)).alias("avg_quantity"),
    )


def order_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the landed order files once, write the side outputs, return the product report.

    The period count and the overall totals come from one aggregate pass over
    the typed rows; that single row is checkpointed and written as both side
    tables.
    """
    run = fresh_dir(spark, "order_file_report")
    scanned = scan_landed_orders(_lines(spark, data_dir, ORDERS_FOLDER), f"{run}/scan")
    typed = read_split(spark, scanned, "typed", TYPED_ORDER_COLUMNS)
    report = order_file_report(typed)
    write_table(report.customer_tags, f"{run}/customer_tags")
    stats = period_count_and_totals(typed).checkpoint()
    write_table(stats.select("order_count"), f"{run}/period_count")
    write_table(stats.select("total_quantity", "total_value", "avg_quantity"), f"{run}/totals")
    return report.products


_STRIP_CR = r"regexp_replace(line, '\r$', '')"
_FIELD = r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)'


def _field_sql(n: int) -> str:
    return f"'^{_FIELD}(?:,{_FIELD}){{{n - 1}}}$'"


def _parsed_sql(n: int) -> str:
    """DuckDB statement: body lines with a field list when they have n well-formed fields."""
    return (
        f"SELECT file, line_no, line, CASE WHEN regexp_full_match({_STRIP_CR}, {_field_sql(n)}) THEN "
        f"list_transform(regexp_extract_all({_STRIP_CR} || ',', '({_FIELD}),', 1), "
        f"lambda f: CASE WHEN starts_with(f, '\"') THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END) END AS fl "
        f"FROM csv_lines WHERE line_no <> 1"
    )


_ORDER_TYPED_SQL = (
    f"SELECT file, line_no, line, fl, "
    f"CASE WHEN fl IS NOT NULL AND regexp_full_match(fl[1], '-?[0-9]+') AND TRY_CAST(fl[1] AS BIGINT) IS NOT NULL "
    f"AND regexp_full_match(fl[5], '-?[0-9]+') AND TRY_CAST(fl[5] AS INTEGER) IS NOT NULL "
    f"AND regexp_full_match(fl[6], '-?[0-9]+(\\.[0-9]+)?') THEN true ELSE false END AS ok "
    f"FROM ({_parsed_sql(7)}) WHERE file LIKE 'landing/orders/%'"
)

CSV_SCAN_TYPED_SQL = (
    f"SELECT file, line_no, CAST(fl[1] AS BIGINT) AS id, fl[2] AS customer, fl[3] AS product, "
    f"fl[4] AS order_date, CAST(fl[5] AS INTEGER) AS quantity, CAST(fl[6] AS DOUBLE) AS rate, fl[7] AS tags "
    f"FROM ({_ORDER_TYPED_SQL}) WHERE ok"
)

CSV_LINE_REJECTS_SQL = f"SELECT file, line_no, line FROM ({_ORDER_TYPED_SQL}) WHERE NOT ok"

SCORE_FILE_SCAN_SQL = (
    f"SELECT file, line_no, fl[1] AS student, fl[2] AS subject, CAST(fl[3] AS DOUBLE) AS class_score, "
    f"CAST(fl[4] AS DOUBLE) AS test_score FROM ({_parsed_sql(4)}) WHERE file LIKE 'landing/scores/%' "
    f"AND fl IS NOT NULL AND regexp_full_match(fl[3], '-?[0-9]+(\\.[0-9]+)?') "
    f"AND regexp_full_match(fl[4], '-?[0-9]+(\\.[0-9]+)?')"
)

_NAMED_SQL = (
    f"SELECT file, line_no, string_split({_STRIP_CR}, ',') AS p FROM csv_lines "
    f"WHERE file LIKE 'landing/vendors/%' AND line_no <> 1 AND {_STRIP_CR} <> ''"
)

CSV_SCAN_NAMED_SQL = f"SELECT file, line_no, p[1] AS product, p[2] AS vendor FROM ({_NAMED_SQL}) WHERE len(p) >= 2"

VENDOR_REPORT_FROM_FILE_SQL = (
    f"SELECT p[2] AS vendor, count(*) AS product_count, "
    f"lpad(p[2], CAST(greatest(15, length(p[2])) AS INTEGER), ' ') || '  ' || lpad(CAST(count(*) AS VARCHAR), "
    f"CAST(greatest(10, length(CAST(count(*) AS VARCHAR))) AS INTEGER), ' ') AS line FROM ({_NAMED_SQL}) WHERE len(p) >= 2 "
    f"GROUP BY p[2]"
)

VENDOR_REPORT_LINES_SQL = (
    "SELECT vendor, lpad(vendor, CAST(greatest(15, length(vendor)) AS INTEGER), ' ') || '  ' || "
    "lpad(CAST(count(*) AS VARCHAR), CAST(greatest(10, length(CAST(count(*) AS VARCHAR))) AS INTEGER), ' ') AS line "
    "FROM product_vendor GROUP BY vendor"
)

ORDER_FILE_REPORT_SQL = (
    f"SELECT product, count(*) AS order_count, sum(CAST(quantity AS DOUBLE) * rate) AS total_value, "
    f"sum(CAST(quantity AS DOUBLE) * rate) / count(*) AS avg_order_value FROM ({CSV_SCAN_TYPED_SQL}) "
    f"GROUP BY product"
)


def landed_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: its kind, arrival, and how its lines fared.

    line_count counts every line; blank_lines the empty body lines (after
    the carriage return is dropped); repeated_headers the body lines equal to
    the kind's header; typed_lines the body lines the kind's reading accepts;
    rejected_lines the remaining body lines.  Each kind's lines are checked
    with that kind's rule in its own projection (so the field extraction is
    shared within a line), and the three results meet in one aggregate.
    """
    text = without_cr("line")

    def checked(folder: str, kind: str, header: str, accepted) -> DataFrame:
        body = F.col("line_no") != 1
        return landed_files(lines, folder).select(
            "file", "arrived_at", F.lit(kind).alias("kind"), body.alias("body"),
            (text == "").alias("blank"), (text == header).alias("header"), accepted.alias("accepted"),
        )

    parts = [
        checked(ORDERS_FOLDER, "orders", ORDER_HEADER, order_fields(text)[0]),
        checked(SCORES_FOLDER, "scores", SCORE_HEADER, score_fields(text)[0]),
        checked(VENDORS_FOLDER, "vendors", VENDOR_HEADER, F.size(F.split(text, ",", -1)) >= 2),
    ]
    others = lines.where(
        ~(F.col("file").startswith(ORDERS_FOLDER) | F.col("file").startswith(SCORES_FOLDER)
          | F.col("file").startswith(VENDORS_FOLDER))
    ).select("file", "arrived_at", F.lit("other").alias("kind"), (F.col("line_no") != 1).alias("body"),
             (text == "").alias("blank"), F.lit(False).alias("header"), F.lit(False).alias("accepted"))
    checked_lines = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(others)
    body, blank = F.col("body"), F.col("blank")
    typed = body & ~blank & F.col("accepted")
    return checked_lines.groupBy("file").agg(
        F.first("kind").alias("kind"),
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(body & blank).alias("blank_lines"),
        F.count_if(body & F.col("header")).alias("repeated_headers"),
        F.count_if(typed).alias("typed_lines"),
        F.count_if(body & ~blank & ~typed).alias("rejected_lines"),
    )


def landed_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_file_audit(read_table(spark, data_dir, "csv_lines"))


_AUDIT_ORDERS_OK = (
    f"SELECT file, line_no, ok FROM ({_ORDER_TYPED_SQL})"
)
_AUDIT_SCORES_OK = (
    f"SELECT file, line_no, fl IS NOT NULL AND regexp_full_match(fl[3], '-?[0-9]+(\\.[0-9]+)?') "
    f"AND regexp_full_match(fl[4], '-?[0-9]+(\\.[0-9]+)?') AS ok FROM ({_parsed_sql(4)}) "
    f"WHERE file LIKE 'landing/scores/%'"
)
LANDED_FILE_AUDIT_SQL = (
    f"WITH ok AS ({_AUDIT_ORDERS_OK} UNION ALL {_AUDIT_SCORES_OK} UNION ALL "
    f"SELECT file, line_no, len(string_split({_STRIP_CR}, ',')) >= 2 FROM csv_lines "
    f"WHERE file LIKE 'landing/vendors/%' AND line_no <> 1), "
    f"l AS (SELECT c.*, {_STRIP_CR} AS t, CASE WHEN file LIKE 'landing/orders/%' THEN 'orders' "
    f"WHEN file LIKE 'landing/scores/%' THEN 'scores' WHEN file LIKE 'landing/vendors/%' THEN 'vendors' "
    f"ELSE 'other' END AS kind, coalesce(ok.ok, false) AS accepted FROM csv_lines c "
    f"LEFT JOIN ok USING (file, line_no)) "
    f"SELECT file, any_value(kind) AS kind, max(arrived_at) AS arrived_at, count(*) AS line_count, "
    f"count(*) FILTER (WHERE line_no <> 1 AND t = '') AS blank_lines, "
    f"count(*) FILTER (WHERE line_no <> 1 AND t = CASE kind WHEN 'orders' THEN '{ORDER_HEADER}' "
    f"WHEN 'scores' THEN '{SCORE_HEADER}' WHEN 'vendors' THEN '{VENDOR_HEADER}' END) AS repeated_headers, "
    f"count(*) FILTER (WHERE line_no <> 1 AND t <> '' AND accepted) AS typed_lines, "
    f"count(*) FILTER (WHERE line_no <> 1 AND t <> '' AND NOT accepted) AS rejected_lines "
    f"FROM l GROUP BY file"
)


def subject_score_drift(typed_scores: DataFrame) -> DataFrame:
    """Mean total score per subject and month of landing, with the change from the month before.

    Takes typed score rows with the arrival time of their file (as written
    by ``scan_landed_scores``); the month is that of the file's arrival.  The
    previous calendar month's mean comes from the same monthly table in one
    more grouping; a subject without rows in the previous month has a null
    change.
    """
    dated = typed_scores.select(
        "subject", (F.col("class_score") + F.col("test_score")).alias("total"),
        F.trunc(F.col("arrived_at").cast("date"), "month").alias("month"),
    )
    monthly = dated.groupBy("subject", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("total").alias("avg_total")
    )
    paired = with_previous_month(monthly, ["subject"], "month", "avg_total", "previous_avg")
    return paired.select(
        "subject", "month", "row_count", "avg_total", "previous_avg",
        (F.col("avg_total") - F.col("previous_avg")).alias("avg_change"),
    )


def subject_score_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = scan_landed_scores(_lines(spark, data_dir, SCORES_FOLDER), fresh_dir(spark, "subject_score_drift"))
    return subject_score_drift(read_split(spark, split, "typed", [*TYPED_SCORE_COLUMNS, "arrived_at"]))


SUBJECT_SCORE_DRIFT_SQL = (
    f"WITH s AS ({SCORE_FILE_SCAN_SQL}), a AS (SELECT s.subject, s.class_score + s.test_score AS total, "
    f"CAST(date_trunc('month', c.arrived_at) AS DATE) AS month FROM s JOIN csv_lines c USING (file, line_no)), "
    f"m AS (SELECT subject, month, count(*) AS row_count, avg(total) AS avg_total FROM a GROUP BY ALL) "
    f"SELECT m.subject, m.month, m.row_count, m.avg_total, p.avg_total AS previous_avg, "
    f"m.avg_total - p.avg_total AS avg_change FROM m LEFT JOIN m p ON m.subject IS NOT DISTINCT FROM p.subject "
    f"AND m.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)"
)


def vendor_list_changes(lines: DataFrame) -> DataFrame:
    """Product and vendor pairs that a landed vendor file adds or drops against the file before it.

    All vendor files are numbered by arrival, also those that list nothing.
    Every pair then speaks for its own file and, as an earlier entry, for the next
    one; grouping the two finds pairs that only one of the lists has.
    """
    lines = lines.where(F.col("file").startswith(VENDORS_FOLDER))
    by_arrival = Window.orderBy("arrived_at", "file")
    # One row per file is all that is put in order here.
    files = written(lines.groupBy("file").agg(F.max("arrived_at").alias("arrived_at")).select(
        "file", "arrived_at", F.row_number().over(by_arrival).alias("number"), F.lag("file").over(by_arrival).alias("previous_file")), "vendor_files")
    pairs = csv_scan_named(lines).select("file", "product", "vendor").distinct().join(files.select("file", "number"), "file")
    votes = pairs.select("product", "vendor", F.inline(F.array(
        F.struct("number", F.lit(True).alias("listed"), F.lit(False).alias("before")),
        F.struct((F.col("number") + 1).alias("number"), F.lit(False).alias("listed"), F.lit(True).alias("before")))))
    changed = votes.groupBy("number", "product", "vendor").agg(F.max("listed").alias("listed"), F.max("before").alias("before")).where("listed <> before")
    return changed.join(files.where("previous_file is not null"), "number").select(
        "file", "arrived_at", "previous_file", "product", "vendor", F.when(F.col("listed"), "added").otherwise("dropped").alias("change"))


def vendor_list_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_list_changes(read_table(spark, data_dir, "csv_lines"))


VENDOR_LIST_CHANGES_SQL = (
    "WITH f AS (SELECT file, max(arrived_at) AS arrived_at FROM csv_lines WHERE file LIKE 'landing/vendors/%' GROUP BY file), "
    "n AS (SELECT *, lag(file) OVER (ORDER BY arrived_at, file) AS previous_file FROM f), "
    f"p AS (SELECT DISTINCT file, product, vendor FROM ({CSV_SCAN_NAMED_SQL})), "
    "a AS (SELECT n.file, product, vendor FROM n JOIN p USING (file) WHERE previous_file IS NOT NULL), "
    "b AS (SELECT n.file, product, vendor FROM n JOIN p ON p.file = n.previous_file), "
    "c AS (SELECT *, 'added' AS change FROM (FROM a EXCEPT FROM b) UNION ALL SELECT *, 'dropped' FROM (FROM b EXCEPT FROM a)) "
    "SELECT file, arrived_at, previous_file, product, vendor, change FROM c JOIN n USING (file)"
)
