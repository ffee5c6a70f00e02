import datetime as dt
from html import escape

import pytest

from carteira.operators import html_tables as H
from carteira.schemas import INDEX_PAGES_SCHEMA
from carteira.sources import read_index_pages, table_path

DAY = dt.date(2025, 3, 10)
AT = dt.datetime(2025, 3, 10, 18, 0, tzinfo=dt.timezone.utc)

# Made-up pages of both views, shaped like the site's markup.
CODE_PAGE = """<div><table>
<thead><tr><th>Código</th><th>Ação</th><th>Tipo</th><th>Qtde. Teórica</th><th>Part. (%)</th></tr></thead>
<tbody>
<tr><td>ALFA3</td><td>ALFA</td><td>ON  NM</td><td>4.394.245.879</td><td>2,500</td></tr>
<tr><td>BETA4</td><td>B&amp;T S/A</td><td></td><td>1.200.000</td><td>0,075</td></tr>
<tr><td>SOLO3</td><td>SOLO</td><td>ON</td><td>950</td><td>11,040</td></tr>
</tbody>
<tfoot>
<tr><td colspan="3">Total</td><td>4.395.446.829</td><td>13,615</td></tr>
<tr><td colspan="3">Nota</td><td>1.234.567,89</td><td></td></tr>
</tfoot>
</table></div>"""

SECTOR_PAGE = """<table>
<thead>
<tr><th rowspan="2">Setor</th><th rowspan="2">Código</th><th rowspan="2">Ação</th><th colspan="2">Peso</th></tr>
<tr><th>Part. (%)</th><th>Part. (%)Acum.</th></tr>
</thead>
<tbody>
<tr><td>Energia</td><td>ALFA3</td><td>ALFA</td><td>2,500</td><td>2,500</td></tr>
<tr><td>Energia</td><td>BETA4</td><td>B&amp;T S/A</td><td>0,075</td><td>2,575</td></tr>
</tbody>
<tfoot>
<tr><td colspan="3">Total</td><td>2,575</td><td></td></tr>
<tr><td colspan="5">Nota</td></tr>
</tfoot>
</table>"""

ONLY_FOOTER = """<table><tr><th>Código</th><th>Ação</th><th>Tipo</th><th>Qtde. Teórica</th><th>Part. (%)</th></tr>
<tr><td colspan="3">Total</td><td>0</td><td>0</td></tr><tr><td colspan="3">x</td><td>1</td><td></td></tr></table>"""


def pages_df(spark, pages):
    rows = [(i + 1, "IBOV", DAY, view, page_no, AT, html) for i, (view, page_no, html) in enumerate(pages)]
    return spark.createDataFrame(rows, INDEX_PAGES_SCHEMA)


def test_sector_header_from_two_rows(spark):
    p = pages_df(spark, [("sector", 1, SECTOR_PAGE)])
    assert H.sector_header_names(p).first()["columns"] == ["Setor", "Código", "Ação", "Part. (%)", "Part. (%)Acum."]


def test_named_cells(spark):
    p = pages_df(spark, [("code", 1, CODE_PAGE), ("sector", 1, SECTOR_PAGE)])
    code = H.named_cells(p, "code").orderBy("row_no").collect()
    assert [f["name"] for f in code[0]["fields"]] == ["Código", "Ação", "Tipo", "Qtde. Teórica", "Part. (%)"]
    assert [f["value"] for f in code[1]["fields"]] == ["BETA4", "B&T S/A", None, "1.200.000", "0,075"]
    sector = H.named_cells(p, "sector").orderBy("row_no").collect()
    assert [(f["name"], f["value"]) for f in sector[1]["fields"]][-1] == ("Part. (%)Acum.", "2,575")
    assert len(code) == 3 and len(sector) == 2


def test_page_variations(spark):
    p = pages_df(spark, [
        ("code", 1, CODE_PAGE), ("code", 2, CODE_PAGE),        # the same table read under two numbers
        ("code", 4, ONLY_FOOTER), ("code", 5, "<p>erro</p>"), ("code", 6, CODE_PAGE), ("sector", 1, None)])
    union = {(r["view"], r["pages"], r["data_rows"]) for r in H.union_pages_report(p).collect()}
    assert union == {("code", 4, 6), ("sector", 1, 0)}
    coverage = {r["view"]: tuple(r)[3:] for r in H.page_coverage(p).collect()}
    assert coverage["code"] == (4, 2, 1, 1, [3])
    reasons = {r["page_no"]: r["reason"] for r in H.failed_capture_quarantine(p).collect()}
    assert reasons == {4: "no_data_rows", 5: "no_table", 1: "null_html"}
    kept = {r["capture_id"]: (r["rows_below_header"], r["rows_kept"]) for r in H.drop_footer_report(p).collect()}
    assert kept[1] == (5, 3) and kept[3] == (2, 0)


def _grouped(n: int) -> str:
    return f"{n:,}".replace(",", ".")


def _comma(w: float) -> str:
    return f"{w:.3f}".replace(".", ",")


def _code_page(rows) -> str:
    """Markup of a code-view page for rows (ticker, company, share class, quantity, weight)."""
    body = "".join(
        f"<tr><td>{escape(t)}</td><td><span>{escape(c or '')}</span></td><td>{escape(tp or '')}</td>"
        f"<td>{_grouped(q)}</td><td>{_comma(w)}</td></tr>" for t, c, tp, q, w in rows)
    return ("<table><thead><tr><th>Código</th><th>Ação</th><th>Tipo</th><th>Qtde. Teórica</th><th>Part. (%)</th>"
            f"</tr></thead><tbody>{body}</tbody><tfoot><tr><td colspan=3>Soma</td><td>1</td><td>1</td></tr>"
            "<tr><td colspan=3>Fator</td><td>1,5</td><td></td></tr></tfoot></table>")


@pytest.fixture(scope="module")
def reference_cache():
    return {}


PAGE_SQL_CASES = [
    ("page_capture_scan", H.page_capture_scan, "PAGE_CAPTURE_SCAN"),
    ("capture_duration", H.capture_duration, "CAPTURE_DURATION"),
    ("drop_footer_rows", H.drop_footer_report, "DROP_FOOTER_ROWS"),
    ("union_pages", H.union_pages_report, "UNION_PAGES"),
    ("page_coverage", H.page_coverage, "PAGE_COVERAGE"),
    ("failed_capture_quarantine", H.failed_capture_quarantine, "FAILED_CAPTURE_QUARANTINE"),
    ("stamp_snapshot_date", H.stamp_report, "STAMP_SNAPSHOT_DATE"),
    ("parse_grouped_integer", H.quantity_cells, "PARSE_GROUPED_INTEGER"),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"], indirect=True)
@pytest.mark.parametrize("name,build,sql", PAGE_SQL_CASES, ids=[c[0] for c in PAGE_SQL_CASES])
def test_page_reports_match_sql(spark, tables, name, build, sql):
    from carteira.operators import html_tables_sql
    from tests.compare import assert_same_rows
    assert_same_rows(build(read_index_pages(spark, table_path(tables, "index_pages"))),
                     getattr(html_tables_sql, sql), tables)


def test_the_footer_is_read_without_cleaning_the_other_cells(spark):
    page = spark.createDataFrame([("code", CODE_PAGE)], "view string, html string")
    footers = H.with_table(page).select("footer_cells")
    assert footers.first()[0] == [["Total", "4.395.446.829", "13,615"], ["Nota", "1.234.567,89", None]]
    assert "_cells#" not in footers._jdf.queryExecution().optimizedPlan().toString().replace("footer_cells#", "")
