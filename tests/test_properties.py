"""Generated inputs: Spark column rules agree with plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.functions.columns import lenient_date, split_tags
from tallyframe.plans import custom

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

tag_text = st.one_of(st.none(), st.text(alphabet=":ab \tU", max_size=8))


def tag_pieces(tags: str) -> list[str]:
    return [] if tags and not tags.strip(":") else tags.rstrip(":").split(":")


def _add_months(d: dt.date, months: int) -> dt.date:
    total = d.year * 12 + (d.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def lenient_date_by_hand(text: str | None) -> dt.date | None:
    """Brute-force version of the lenient y/m/d rule, for comparison."""
    if text is None:
        return None
    m = re.match(r"[ \t\n\x0b\f\r]*([0-9]{1,4})/([0-9]{1,4})/([0-9]{1,4})", text)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    if y == 0:
        return None
    try:
        return _add_months(dt.date(y, 1, 1), mo - 1) + dt.timedelta(days=d - 1)
    except (ValueError, OverflowError):
        return dt.date.max


date_text = st.one_of(
    st.none(),
    st.builds(
        lambda pre, y, m, d, sep, post: f"{pre}{y}{sep}{m}{sep}{d}{post}",
        st.sampled_from(["", " ", "\t", "x"]),
        st.integers(0, 2100).map(str) | st.sampled_from(["0007", "2024", "12345"]),
        st.integers(0, 40).map(str) | st.sampled_from(["02", "13"]),
        st.integers(0, 70).map(str) | st.sampled_from(["01", "31"]),
        st.sampled_from(["/", "/", "-"]),
        st.sampled_from(["", " 10:42", "Z", "/9"]),
    ),
)


@SETTINGS
@given(st.lists(tag_text, min_size=1, max_size=40))
def test_split_tags_matches_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", split_tags("v").alias("t")).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else tag_pieces(v)
        assert got[i] == expected, (v, got[i], expected)


@SETTINGS
@given(st.lists(tag_text, min_size=1, max_size=40))
def test_tags_split_by_the_batch_match_plain_python(values):
    batch = pa.RecordBatch.from_pydict({"customer": [str(i) for i in range(len(values))], "tags": pa.array(values, pa.string())})
    got = [tuple(r.values()) for r in custom.customer_tag_batch(batch).to_pylist()]
    assert got == [(str(i), t) for i, v in enumerate(values) if v is not None for t in tag_pieces(v)]


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=40))
def test_lenient_date_matches_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", lenient_date("v").cast("string").alias("d")).collect()
    got = {r["i"]: r["d"] for r in rows}
    for i, v in enumerate(values):
        expected = lenient_date_by_hand(v)
        if expected == dt.date.max:
            continue
        assert got[i] == (None if expected is None else expected.isoformat()), (v, got[i], expected)
