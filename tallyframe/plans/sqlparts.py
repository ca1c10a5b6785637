"""SQL fragments for the statements that state each job's expected result.

Each job module keeps, beside its code, a DuckDB statement stating what the
job returns; tests run that statement over the same Parquet tables and
compare.  These fragments spell the shared rules (lenient dates, tag
splitting) once so every statement reads them the same way.
"""

from __future__ import annotations

# Leading white space, then year/month/day as three runs of 1 to 4 digits.
_DATE_RE = r"'^[ \t\n\x0B\f\r]*(\d{1,4})/(\d{1,4})/(\d{1,4})'"


def order_day_sql(col: str = "order_date") -> str:
    """Lenient y/m/d reading: 1 January of y, plus m - 1 months, plus d - 1 days."""
    def part(i: int) -> str:
        return f"TRY_CAST(regexp_extract({col}, {_DATE_RE}, {i}) AS INTEGER)"

    return (
        f"(CASE WHEN {part(1)} > 0 THEN CAST(make_date({part(1)}, 1, 1) "
        f"+ to_months({part(2)} - 1) + to_days({part(3)} - 1) AS DATE) END)"
    )


def four_digit_day_sql(col: str = "order_date") -> str:
    """Lenient reading of texts whose year has four digits."""
    return f"(CASE WHEN regexp_matches({col}, '^[ \\t\\n\\x0B\\f\\r]*[0-9]{{4}}/') THEN {order_day_sql(col)} END)"


def folded_name_sql(col: str) -> str:
    """White space removed at both ends, one blank for each run inside, lower case."""
    white = r"[ \t\n\x0B\f\r]+"
    return f"lower(regexp_replace(regexp_replace({col}, '^{white}|{white}$', '', 'g'), '{white}', ' ', 'g'))"


# The current row of every order id: the latest delivery, ties going to the greatest business columns.
VERSION_KEY_SQL = (
    "(ingested_at, customer IS NOT NULL, customer, product IS NOT NULL, product, order_date IS NOT NULL, order_date, "
    "quantity IS NOT NULL, quantity, rate IS NOT NULL, rate, tags IS NOT NULL, tags)"
)
CURRENT_ORDERS_SQL = (
    "SELECT id, r.customer, r.product, r.order_date, r.quantity, r.rate, r.tags, r.ingested_at, first_ingested_at FROM ("
    "SELECT id, min(ingested_at) AS first_ingested_at, arg_max({'customer': customer, 'product': product, "
    "'order_date': order_date, 'quantity': quantity, 'rate': rate, 'tags': tags, 'ingested_at': ingested_at}, "
    f"{VERSION_KEY_SQL}) AS r FROM sales_orders GROUP BY id)"
)


def tag_list_sql(col: str = "tags") -> str:
    """Split colon-joined tags, keeping empty pieces; only-colon text gives none."""
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN regexp_matches({col}, '^:+$') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({col}, ':+$', ''), ':') END)"
    )


ORDER_VALUE_SQL = "(CAST(quantity AS DOUBLE) * rate)"
TOTAL_SCORE_SQL = "(class_score + test_score)"
