"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space as Java's \s defines it, then year/month/day as three
# runs of one to four digits separated by '/'.  Anything after them is ignored.
LENIENT_DATE_PREFIX = r"^[ \t\n\x0B\f\r]*(\d{1,4}/\d{1,4}/\d{1,4})"



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_value(quantity: str | Column = "quantity", rate: str | Column = "rate") -> Column:
    """quantity x rate in double; the integer quantity is widened first."""
    return _col(quantity).cast("double") * _col(rate)


def net_value(
    quantity: str | Column = "quantity",
    rate: str | Column = "rate",
    discount: str | Column = "discount",
) -> Column:
    """quantity x rate x (1 - discount): (quantity x rate) first, then the discount.

    The discount factor is written as the left operand.  Multiplication of two
    doubles is commutative bit for bit, so the value equals
    ``(quantity x rate) x (1 - discount)``; putting the discount first makes
    Spark evaluate it on every row, so a lookup miss raises its error even
    when quantity or rate is null.
    """
    return (F.lit(1.0) - _col(discount)) * (_col(quantity).cast("double") * _col(rate))


def total_score(
    class_score: str | Column = "class_score", test_score: str | Column = "test_score"
) -> Column:
    """class score + test score; null if either is null."""
    return _col(class_score) + _col(test_score)


def is_canonical_date(text: str | Column) -> Column:
    """True when the text is exactly ``yyyy/MM/dd``: ten characters, ASCII digits and two slashes.

    Checked with substring and ``translate`` rather than a regular expression.
    """
    t = _col(text)
    return (
        (F.length(t) == 10)
        & (F.substring(t, 5, 1) == "/")
        & (F.substring(t, 8, 1) == "/")
        & (F.translate(t, "0123456789", "") == "//")
    )


def lenient_date(text: str | Column) -> Column:
    """Read ``y/m/d`` text the lenient way, rolling out-of-range parts over.

    The date is 1 January of year y, plus m - 1 months, plus d - 1 days, so
    ``2024/02/31`` is 2024-03-02 and ``2023/13/05`` is 2024-01-05.  One-digit
    parts, leading white space and trailing text are accepted.  Text that
    does not start with the three numbers, null, and year 0 give null.

    Most dates are written canonically (``yyyy/MM/dd``); those with a month
    from 1 to 12 take a fast path of substrings and ``make_date``.  Everything
    else goes through one regular expression and the general rule.  Each
    piece appears once in the expression (the split parts are bound once
    through a lambda), because Spark does not share repeated subexpressions
    inside filters; ``make_date`` is reached only through the CASE branch
    whose condition makes its arguments valid.
    """
    t = _col(text)
    cy = F.substring(t, 1, 4).try_cast("int")
    cm = F.substring(t, 6, 2).try_cast("int")
    cd = F.substring(t, 9, 2).try_cast("int")
    fast = is_canonical_date(t) & (cy > 0) & (cm >= 1) & (cm <= 12)
    quick = F.date_add(F.make_date(cy, cm, F.lit(1)), cd - 1)

    def from_parts(parts: Column) -> Column:
        year = F.get(parts, 0).try_cast("int")
        month = F.get(parts, 1).try_cast("int")
        day = F.get(parts, 2).try_cast("int")
        return F.when(year > 0, F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1))

    # One regular expression finds the y/m/d prefix; a literal split takes it
    # apart.  No match gives '', so the year is null and so is the date.
    parts = F.split(F.regexp_extract(t, LENIENT_DATE_PREFIX, 1), "/")
    general = F.element_at(F.transform(F.array(parts), from_parts), 1)
    return F.when(fast, quick).otherwise(general)


def order_day(text: str | Column) -> Column:
    """``lenient_date`` for texts whose year has four digits; others, such as ``24/3/7``, give null."""
    t = _col(text)
    return F.when(t.rlike(r"^[ \t\n\x0B\f\r]*[0-9]{4}/"), lenient_date(t))


def folded_name(name: str | Column) -> Column:
    """A name in lower case, without white space around it and with one blank for each run inside."""
    return F.lower(F.regexp_replace(F.btrim(_col(name), F.lit(" \t\n\x0b\f\r")), r"[ \t\n\x0B\f\r]+", " "))


def split_tags(tags: str | Column) -> Column:
    """Split colon-joined tags into an array, keeping empty pieces.

    Null gives null; text made only of ':' gives an empty array; otherwise
    trailing ':' are removed and the rest split at every ':'.  '' gives
    [''], ':a' gives ['', 'a'] and 'a::b' gives ['a', '', 'b'].  Pieces are
    not trimmed, case-folded or de-duplicated.
    """
    t = _col(tags)
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t.rlike(r"\A:+\z"), F.array().cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .otherwise(F.split(F.regexp_replace(t, r":+\z", ""), ":", -1))
    )


def right_aligned(value: str | Column, width: int) -> Column:
    """Left-pad to ``width`` characters without ever cutting a longer value."""
    v = _col(value).cast("string")
    return F.lpad(v, F.greatest(F.lit(width), F.char_length(v)), " ")


def fixed_width_line(left: str | Column, right: str | Column, left_width: int = 15,
                     right_width: int = 10) -> Column:
    """Two right-aligned fields separated by two spaces, as in ``%15s  %10s``."""
    return F.concat(right_aligned(left, left_width), F.lit("  "), right_aligned(right, right_width))


def plain_double_text(value: str | Column) -> Column:
    """A double as its shortest round-trip decimal, never in E-notation.

    Spark prints 12.5 and 7.0 plainly but switches to E-notation from 1e7 and
    below 1e-3; there the point is moved within Spark's own digits.
    """
    text = _col(value).cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "0+$", "")
    # Digits before the point; not positive when zeros follow it.
    before = F.substring_index(text, "E", -1).try_cast("int") + 1
    zeros = F.lit("0")
    moved = (F.when(before <= 0, F.concat(F.lit("0."), F.repeat(zeros, -before), digits))
             .when(before >= F.length(digits), F.concat(digits, F.repeat(zeros, before - F.length(digits)), F.lit(".0")))
             .otherwise(F.concat(F.substring(digits, F.lit(1), before), F.lit("."), F.substring(digits, before + 1, F.length(digits)))))
    return F.when(text.contains("E"), F.concat(sign, moved)).otherwise(text)


def null_text(value: str | Column) -> Column:
    """The value as text, with null printed as 'null'."""
    return F.coalesce(_col(value).cast("string"), F.lit("null"))


def ntz_literal(ts) -> Column:
    """A zone-less timestamp literal, exact to the microsecond.

    Going through text avoids any conversion through the session or Python
    time zone.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def tuple_line(*cols: str | Column) -> Column:
    """``(a,b,c)``: values joined by ',' in parentheses, null printed as 'null'."""
    return F.concat(F.lit("("), F.concat_ws(",", *[null_text(c) for c in cols]), F.lit(")"))


def record_line(name: str, cols: list[str]) -> Column:
    """``Name{a='x', b='y'}``: a named record with quoted field values."""
    fields = [F.concat(F.lit(f"{c}='"), null_text(c), F.lit("'")) for c in cols]
    return F.concat(F.lit(name + "{"), F.concat_ws(", ", *fields), F.lit("}"))
