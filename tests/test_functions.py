import datetime as dt

import pytest
from pyspark.sql import functions as F

from carteira.functions import (
    format_snapshot_date, parse_snapshot_date,
)
from carteira.functions.html import clean_text, first_table, row_texts, table_rows


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_snapshot_date_is_strict(spark):
    texts = ["10-03-2025", "31-04-2025", "30-02-2025", "29-02-2024", "2025-03-10", "1-3-2025", "10-3-2025", "",
             None, " 10-03-2025", "10/03/2025"]
    got = [r[0] for r in one_column(spark, texts).select(parse_snapshot_date("v")).collect()]
    assert got == [dt.date(2025, 3, 10), None, None, dt.date(2024, 2, 29)] + [None] * 7


def test_format_snapshot_date_pads(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 1),), (dt.date(2025, 12, 31),)], "d date")
    assert [r[0] for r in df.select(format_snapshot_date("d")).collect()] == ["01-03-2025", "31-12-2025"]


def test_clean_text(spark):
    # Made-up cell markup for the test.
    texts = ["<span> ON&nbsp;&nbsp;NM </span>", "B&amp;T S/A", "<!---->\n   TELMO  INVEST  ", "", "<b></b>",
             "a &amp;lt; b"]
    got = [r[0] for r in one_column(spark, texts).select(clean_text("v")).collect()]
    assert got == ["ON NM", "B&T S/A", "TELMO INVEST", None, None, "a &lt; b"]


def test_first_table_ignores_scripts_and_later_tables(spark):
    # A made-up page: a script and a comment that contain table markup, then two tables.
    html = ("<script>var s = '<table><tr><td>no</td></tr></table>';</script><!-- <table> -->"
            "<table id=a><tr><td>yes</td></tr></table><table class=legenda><tr><td>x</td></tr></table>")
    df = one_column(spark, [html, "<p>error</p>", None])
    got = df.select(first_table("v").alias("t")).select(
        "t", F.transform(table_rows("t"), row_texts).alias("cells")).collect()
    assert got[0]["cells"] == [["yes"]]
    assert got[1]["t"] is None and got[2]["t"] is None


def test_colspan_fills_positions(spark):
    row = '<td colspan="3">Total</td><td>4.395.446.829</td><td></td>'
    assert one_column(spark, [row]).select(row_texts("v")).first()[0] == ["Total"] * 3 + ["4.395.446.829", None]
