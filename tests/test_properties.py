"""Parsing agrees with plain-Python readings on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from carteira.functions import parse_snapshot_date

_DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=4)


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y").date()
    except ValueError:
        return None


def python_percent(text):
    if text is None:
        return None
    t = text.replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t) else None


date_texts = st.one_of(
    st.none(),
    st.builds(lambda d, m, y: f"{d}-{m}-{y}", _DIGITS, _DIGITS, _DIGITS),
    st.text(alphabet="0123456789-/ ", max_size=12),
)
percent_texts = st.one_of(
    st.none(),
    st.builds(lambda a, b: f"{a},{b}", _DIGITS, _DIGITS),
    st.text(alphabet="0123456789.,-+ ", max_size=10),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=200))
def test_dates_agree(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(parse_snapshot_date("v")).collect()] == [python_date(t) for t in texts]
