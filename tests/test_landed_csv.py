"""Parsing landed CSV lines: quoting, carriage returns, malformed lines."""

from __future__ import annotations

from tallyframe.plans import files
from tallyframe.sources.landed_csv import parse_named_lines, parse_order_lines, parse_score_lines

SCHEMA = "file string, line_no bigint, line string, arrived_at timestamp_ntz"


def _lines(spark, folder, texts):
    rows = [(f"{folder}/f1.csv", i + 1, t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ORDER_LINES = [
    "ID,Customer,Product,Date,Quantity,Rate,Tags",                  # header, skipped
    '1,"Acme, Inc.","Mouse","2024/01/02",2,10.5,"Urgent:Gift"',     # quoted comma
    '2,Bob,Desk,2024/1/2,1,3,',                                      # bare empty tags
    '3,"He said ""hi""",Lamp,2024/01/02,1,3.25,""\r',                # doubled quotes, CR
    "",                                                              # blank
    "ID,Customer,Product,Date,Quantity,Rate,Tags",                  # repeated header
    "4,Bob,Desk,2024/01/02,x,3.0,",                                  # bad quantity
    "5,Bob,Desk,2024/01/02,1,12,50,",                                # unquoted comma
    '6,"Bob,Desk,2024/01/02,1,3.0,',                                 # unclosed quote
    "7,Bob,Desk,2024/01/02, 1,3.0,",                                 # leading blank
    "8,Bob,Desk,2024/01/02,3000000000,3.0,",                         # quantity too large for int
    "9,Bob,Desk,2024/01/02,1,3.0",                                   # short row
    '10,"a"b,Desk,2024/01/02,1,3.0,',                                # text after closing quote
    "-11, Bob ,Desk,,0,-0.5,a::b",                                   # blanks kept, negatives
]


def test_order_lines_typed_and_rejected(spark):
    parsed = parse_order_lines(_lines(spark, "landing/orders", ORDER_LINES))
    good = {r["id"]: r for r in parsed.where("well_formed").collect()}
    assert sorted(good) == [-11, 1, 2, 3]
    assert good[1]["customer"] == "Acme, Inc." and good[1]["tags"] == "Urgent:Gift" and good[1]["rate"] == 10.5
    assert good[2]["tags"] == "" and good[2]["rate"] == 3.0
    assert good[3]["customer"] == 'He said "hi"' and good[3]["tags"] == ""
    assert good[-11]["customer"] == " Bob " and good[-11]["order_date"] == "" and good[-11]["quantity"] == 0
    bad = sorted(r["line_no"] for r in parsed.where("not well_formed").collect())
    assert bad == [5, 6, 7, 8, 9, 10, 11, 12, 13]


def test_score_lines(spark):
    texts = ["Student,Subject,\"Class Score\",\"Test Score\"", "Amy,math,0.5,2.25", '"Bo, Jr","Art",1,3\r',
             "Cy,Art,0.5,", "Cy,Art,0.5", "Cy,Art,abs,1.0"]
    parsed = parse_score_lines(_lines(spark, "landing/scores", texts))
    cols = ["student", "subject", "class_score", "test_score"]
    good = sorted(tuple(r) for r in parsed.where("well_formed").select(*cols).collect())
    assert good == [("Amy", "math", 0.5, 2.25), ("Bo, Jr", "Art", 1.0, 3.0)]
    assert "arrived_at" in parsed.columns


def test_named_lines_keep_quotes_and_split_every_comma(spark):
    texts = ["Product,Vendor", 'Mouse,"Acme"', 'Desk,"Big, Co"', "Lamp", "", "Pad,Acme ,extra\r"]
    got = sorted((r["line_no"], r["product"], r["vendor"])
                 for r in files.csv_scan_named(_lines(spark, "landing/vendors", texts)).collect())
    assert got == [(2, "Mouse", '"Acme"'), (3, "Desk", '"Big'), (6, "Pad", "Acme ")]
    parsed = parse_named_lines(_lines(spark, "landing/vendors", texts), ["product", "vendor"])
    assert [r["line_no"] for r in parsed.where("not well_formed").collect()] == [4]


def test_scan_writes_typed_rows_and_set_aside_lines(spark):
    import tempfile
    path = files.scan_landed_orders(_lines(spark, "landing/orders", ORDER_LINES),
                                    tempfile.mkdtemp(prefix="tallyframe-scan-") + "/scan")
    aside = sorted(r["line_no"] for r in files.set_aside_lines(spark, path).collect())
    assert aside == [5, 6, 7, 8, 9, 10, 11, 12, 13]
