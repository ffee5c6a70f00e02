"""Column functions that read tables out of browser-serialised HTML.

The pages are markup as a browser serialises it, with closed tags and no
nested tables, so regular expressions evaluated in the JVM suffice: no parser
library and no Python worker is involved. Scripts, styles and comments are
removed before the first table is searched, so markup inside them is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HIDDEN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
_FIRST_TABLE = r"(?is)<table\b.*?</table\s*>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
# Inner markup and attributes of each cell; both patterns match the same cells.
_CELL_INNER = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"
_CELL_ATTRS = r"(?is)<t[dh]\b([^>]*)>.*?</t[dh]\s*>"
_COMMENT = r"(?s)<!--.*?-->"
_TAG = r"<[^>]*>"
# White space, including the no-break spaces that &nbsp; stands for.
_SPACE_RUN = "[\\s\\u00A0\\u2007\\u202F]+"

# Character references decoded in cell text, as the site's pages use them;
# &amp; comes last so that an escaped reference such as &amp;lt; is decoded once.
_ENTITIES = [
    ("&nbsp;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&amp;", "&"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(markup: Column | str) -> Column:
    """Visible text of a cell: comments and tags removed, entities decoded,
    white space runs collapsed to one space and trimmed; empty text is null."""
    text = F.regexp_replace(_col(markup), _COMMENT, "")
    text = F.regexp_replace(text, _TAG, "")
    for entity, char in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    text = F.trim(F.regexp_replace(text, _SPACE_RUN, " "))
    return F.nullif(text, F.lit(""))


def first_table(html: Column | str) -> Column:
    """Markup of the page's first ``<table>``, or null when it has none."""
    visible = F.regexp_replace(_col(html), _HIDDEN, "")
    return F.nullif(F.regexp_extract(visible, _FIRST_TABLE, 0), F.lit(""))


def table_rows(table: Column | str) -> Column:
    """Inner markup of every ``<tr>`` of a table, header and footer rows included."""
    return F.regexp_extract_all(_col(table), F.lit(_ROW), 1)


def row_count(table: Column | str) -> Column:
    """Number of ``<tr>`` rows of a table, found as :func:`table_rows` finds them."""
    return F.regexp_count(_col(table), F.lit(_ROW))


def _span(attrs: Column, name: str) -> Column:
    value = F.regexp_extract(attrs, rf"(?i)\b{name}\s*=\s*[\"']?\s*([0-9]+)", 1).try_cast("int")
    return F.greatest(F.coalesce(value, F.lit(1)), F.lit(1))


def _cell_text(inner: Column) -> Column:
    """Visible text of a cell's inner markup, with comments already removed
    (tables come from :func:`first_table`); empty text stays ``""``."""
    text = F.regexp_replace(inner, _TAG, "")
    for entity, char in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(text, _SPACE_RUN, " "))


def row_cells(row: Column | str) -> Column:
    """A row's cells as ``struct<texts: array<string>, spans: array<struct<colspan, rowspan>>>``.

    ``texts`` holds each cell's cleaned text (null when empty). ``spans`` is
    null when no cell of the row carries a span attribute, the usual case for
    body rows, so spans are only parsed where they exist.
    """
    row = _col(row)
    texts = F.transform(F.transform(F.regexp_extract_all(row, F.lit(_CELL_INNER), 1), _cell_text),
                        lambda t: F.nullif(t, F.lit("")))
    spans = F.when(row.rlike(r"(?i)<t[dh]\b[^>]*span"), F.transform(
        F.regexp_extract_all(row, F.lit(_CELL_ATTRS), 1),
        lambda a: F.struct(_span(a, "colspan").alias("colspan"), _span(a, "rowspan").alias("rowspan"))))
    return F.struct(texts.alias("texts"), spans.alias("spans"))


def expand_colspans(cells: Column) -> Column:
    """Cell texts by position, from :func:`row_cells`: a cell spanning k columns fills k positions."""
    texts, spans = cells["texts"], cells["spans"]
    spread_out = F.flatten(F.transform(texts, lambda t, i: F.array_repeat(t, F.get(spans, i)["colspan"])))
    return F.when(spans.isNull(), texts).otherwise(spread_out)


def row_texts(row: Column | str) -> Column:
    """Cleaned cell texts of a row by position, column spans expanded."""
    return expand_colspans(row_cells(row))


def header_grid(upper_cells: Column) -> Column:
    """Positions of an upper header row, from :func:`row_cells`: its text, and
    whether the cell also fills the position below it (it spans two rows)."""
    texts, spans = upper_cells["texts"], upper_cells["spans"]
    return F.flatten(F.transform(texts, lambda t, i: F.array_repeat(
        F.struct(t.alias("text"), F.coalesce(F.get(spans, i)["rowspan"] >= 2, F.lit(False)).alias("down")),
        F.coalesce(F.get(spans, i)["colspan"], F.lit(1)))))


def two_row_header(grid: Column, lower: Column) -> Column:
    """Column names of a table whose header takes two rows.

    ``grid`` is :func:`header_grid` of the upper row and ``lower`` the lower
    row's texts by position; both should be columns already computed, since
    they are read once per position. Upper cells fill every position they span,
    and an upper cell spanning two rows also fills the lower position below it;
    the lower row's cells take the remaining positions from left to right.
    Position i is named by the lower text there, or by the upper text when the
    lower is missing or empty.
    """
    n_upper = F.size(grid)
    n_down = F.size(F.filter(grid, lambda u: u["down"]))
    width = F.greatest(n_upper, n_down + F.size(lower))

    def name(i: Column) -> Column:
        up = F.get(grid, i)
        # Lower cells placed before position i: positions left of i not taken
        # by a two-row upper cell.
        taken = F.size(F.filter(F.slice(grid, 1, F.least(i, n_upper)), lambda u: u["down"]))
        below = F.when(F.coalesce(up["down"], F.lit(False)), up["text"]).otherwise(F.get(lower, i - taken))
        return F.coalesce(below, up["text"])

    names = F.transform(F.sequence(F.lit(0), F.greatest(width - 1, F.lit(0))), name)
    return F.when(width > 0, names).otherwise(F.array().cast("array<string>"))
