"""Parse landed CSV files held as lines: (file, line_no, line, arrived_at).

Files dropped into the landing folders arrive as one row per line, so a file
never has to be read by one task: lines are parsed independently, in
parallel, with JVM regular expressions (no Python in the row path).

Two readings are offered, as the order and score feeds and the vendor feed
need:

* typed reading: comma-separated fields with double-quote quoting (a field
  that starts with a quote runs to the closing quote, ``""`` inside it is one
  quote), an exact field count, and typed numeric fields; anything else is a
  malformed line and is set aside with its file and line number;
* named reading: split at every comma, quotes being ordinary characters.

Line 1 of each file is its header and is skipped; a trailing carriage return
is dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: a quoted field (doubled quotes inside), an unquoted field that
# does not start with a quote, or nothing.
FIELD = r'(?:"(?:[^"]|"")*+"|[^,"][^,]*+|)'

# An optional minus and digits (id, quantity), and a plain decimal (rates, scores).
INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"

# The header line of each kind of landed file.
ORDER_HEADER = "ID,Customer,Product,Date,Quantity,Rate,Tags"
SCORE_HEADER = 'Student,Subject,"Class Score","Test Score"'
VENDOR_HEADER = "Product,Vendor"

ORDER_FIELDS = ["id", "customer", "product", "order_date", "quantity", "rate", "tags"]
SCORE_FIELDS = ["student", "subject", "class_score", "test_score"]


def landed_files(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of the files under one landing folder, e.g. ``landing/orders/``."""
    return lines.where(F.col("file").startswith(folder))


def without_cr(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def _decode(field: Column) -> Column:
    """A raw field's value: outer quotes removed and doubled quotes made single."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def quoted_fields(text: Column, n: int) -> tuple[Column, list[Column]]:
    """(well-formed, fields) for a line of exactly ``n`` quoted-CSV fields.

    ``well-formed`` is true when the whole line is n fields with no unclosed
    quote.  ``fields`` holds the n decoded values (outer quotes removed,
    doubled quotes made single, an empty field as '') and is meaningful only
    for well-formed lines.  Each field is decoded by its own expression, so
    everything stays in Spark's generated code.
    """
    whole = rf"\A{FIELD}(?:,{FIELD}){{{n - 1}}}\z"
    raw = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(rf"({FIELD}),"), 1)
    return text.rlike(whole), [_decode(F.get(raw, i)) for i in range(n)]


def _typed(field: Column, pattern: str, type_: str) -> tuple[Column, Column]:
    value = field.try_cast(type_)
    return field.rlike(pattern) & value.isNotNull(), value


def _checked(text: Column, n: int, typed: dict[int, tuple[str, str]]) -> tuple[Column, list[Column]]:
    """(well-formed, values): exactly n fields, and the typed ones parse.

    Typed fields come back cast.  The extraction is shared by every field;
    in a projection Spark computes it once.  Jobs that only keep or drop
    lines should write the parse (typed rows and set-aside lines side by
    side) and read a part back, rather than filter on this test directly.
    """
    shape_ok, fields = quoted_fields(text, n)
    ok = shape_ok
    values = list(fields)
    for i, (pattern, type_) in typed.items():
        field_ok, values[i] = _typed(fields[i], pattern, type_)
        ok = ok & field_ok
    return F.coalesce(ok, F.lit(False)), values


def order_fields(text: Column) -> tuple[Column, dict[str, Column]]:
    """(well-formed, typed values) of one order line (carriage return already dropped)."""
    ok, values = _checked(text, len(ORDER_FIELDS),
                          {0: (INTEGER_TEXT, "bigint"), 4: (INTEGER_TEXT, "int"), 5: (DECIMAL_TEXT, "double")})
    return ok, dict(zip(ORDER_FIELDS, values))


def score_fields(text: Column) -> tuple[Column, dict[str, Column]]:
    """(well-formed, typed values) of one score line (carriage return already dropped)."""
    ok, values = _checked(text, len(SCORE_FIELDS), {2: (DECIMAL_TEXT, "double"), 3: (DECIMAL_TEXT, "double")})
    return ok, dict(zip(SCORE_FIELDS, values))


def _parse(lines: DataFrame, fields_of) -> DataFrame:
    body = lines.where(F.col("line_no") != 1)
    ok, values = fields_of(without_cr("line"))
    carried = [c for c in ("arrived_at",) if c in lines.columns]
    return body.select(
        "file", "line_no", "line", *carried, ok.alias("well_formed"),
        *[F.when(ok, v).alias(k) for k, v in values.items()],
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse order lines (header lines removed) into typed columns plus ``well_formed``.

    Output: file, line_no, line (as stored), arrived_at when the input has
    it, well_formed, and the seven order fields, which are null on malformed
    lines.
    """
    return _parse(lines, order_fields)


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Parse score lines (header lines removed) into typed columns plus ``well_formed``."""
    return _parse(lines, score_fields)


def parse_named_lines(lines: DataFrame, names: list[str]) -> DataFrame:
    """Split lines at every comma into named fields; quotes are ordinary text.

    Header lines and blank lines are dropped.  ``well_formed`` is false for a
    line with fewer fields than names; further fields are ignored.
    """
    text = without_cr("line")
    parts = F.split(text, ",", -1)
    body = lines.where((F.col("line_no") != 1) & (text != ""))
    ok = F.size(parts) >= len(names)
    return body.select(
        "file", "line_no", "line", ok.alias("well_formed"),
        *[F.when(ok, F.get(parts, i)).alias(n) for i, n in enumerate(names)],
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Malformed lines of a parsed set: file, line_no and the line as stored."""
    return parsed.where(~F.col("well_formed")).select("file", "line_no", "line")
