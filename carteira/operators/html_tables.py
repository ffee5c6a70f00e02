"""Tables of captured pages as DataFrames: one row per page, then per data row.

A page's table is the first ``<table>`` of its html. Its header takes one row
in the code view and two in the sector view; every row below the header is a
body row, and the page's last two rows are dropped blindly, by position, before
anything is parsed (they hold the totals and the adjustment factor). Pages are
parsed independently, so the work spreads over as many tasks as there are pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.dates import format_snapshot_date
from carteira.functions.html import (
    expand_colspans, first_table, header_grid, row_cells, row_count, table_rows, two_row_header,
)
from carteira.functions.numbers import parse_comma_percent, parse_grouped_integer
from carteira.sources.tables import spread

CODE_VIEW = "code"
SECTOR_VIEW = "sector"
VIEWS = (CODE_VIEW, SECTOR_VIEW)

# Pages a collection reads in each view, and trailing rows dropped per page.
DEFAULT_PAGE_LIMIT = 5
FOOTER_ROWS = 2

# Header texts of the site's columns, as shown on the pages.
TICKER = "Código"
COMPANY = "Ação"
SHARE_CLASS = "Tipo"
QUANTITY = "Qtde. Teórica"
WEIGHT = "Part. (%)"
SECTOR = "Setor"
CUMULATIVE_WEIGHT = "Part. (%)Acum."

# Weight columns of each view.
WEIGHT_COLUMNS = {CODE_VIEW: (WEIGHT,), SECTOR_VIEW: (WEIGHT, CUMULATIVE_WEIGHT)}


def page_capture_scan(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT,
                      views: Sequence[str] = VIEWS) -> DataFrame:
    """The captures a collection reads: pages 1 to ``page_limit`` of the views.

    Every capture is kept, repeated captures, error pages and null html
    included; a page that failed simply has no row.
    """
    return (pages.where(F.col("view").isin(list(views)) & F.col("page_no").between(1, page_limit))
            .select("capture_id", "index_code", "snapshot_date", "view", "page_no", "html"))


def header_row_count(view: Column | str = "view") -> Column:
    """Header rows of a view's table: two for the sector view, one otherwise."""
    view = F.col(view) if isinstance(view, str) else view
    return F.when(view == SECTOR_VIEW, F.lit(2)).otherwise(F.lit(1))


def with_table(pages: DataFrame, footer_rows: int = FOOTER_ROWS, cells: bool = True) -> DataFrame:
    """Add the parsed table of each page.

    ``has_table``; ``rows_below_header``, the body and footer rows, and
    ``data_rows``, the body minus the last ``footer_rows`` rows (both null
    without a table). With ``cells``, also ``header``, the column names,
    ``data_cells``, the cleaned cell texts of each data row, and
    ``footer_cells``, those of the footer rows as written, spans ignored.

    Row counts come from counting rows, not from parsing cells, so filters on
    them stay cheap wherever the optimizer places them. Each parsing stage is
    its own column so that every cell is cleaned once, and the footer is read
    from its own rows, so a caller that needs no more cleans no other cells. A scan that arrives in
    fewer partitions than the cluster has cores is spread first, because
    parsing, not reading, dominates the cost.
    """
    parsed = spread(pages).withColumns({"_table": first_table("html"), "_header_rows": header_row_count("view")})
    below = F.when(F.col("_table").isNotNull(),
                   F.greatest(row_count("_table") - F.col("_header_rows"), F.lit(0)))
    parsed = parsed.withColumns({
        "has_table": F.col("_table").isNotNull(),
        "rows_below_header": below.cast("bigint"),
        "data_rows": F.greatest(below - footer_rows, F.lit(0)).cast("bigint"),
    })
    if not cells:
        return parsed.drop("_table", "_header_rows")
    parsed = parsed.withColumn("_rows", table_rows("_table")).withColumn("_cells", F.transform("_rows", row_cells))
    parsed = parsed.withColumns({
        "_grid": header_grid(F.get("_cells", 0)),
        "_lower": expand_colspans(F.get("_cells", 1)),
        "_first": expand_colspans(F.get("_cells", 0)),
    })
    header = F.when(F.col("_header_rows") == 2, two_row_header(F.col("_grid"), F.col("_lower"))) \
              .otherwise(F.col("_first"))
    body = F.slice("_cells", F.col("_header_rows") + 1, F.coalesce(F.col("data_rows").cast("int"), F.lit(0)))
    return (parsed.withColumns({
        "header": F.when(F.col("_table").isNotNull(), header),
        "data_cells": F.when(F.col("_table").isNotNull(), F.transform(body, expand_colspans)),
        "footer_cells": F.when(F.col("rows_below_header") >= footer_rows, F.transform(
            F.slice("_rows", (F.col("_header_rows") + F.col("data_rows") + 1).cast("int"), F.lit(footer_rows)),
            lambda row: row_cells(row)["texts"])),
    }).drop("_table", "_rows", "_cells", "_header_rows", "_grid", "_lower", "_first"))


def data_row_count() -> Column:
    """Data rows of a page parsed by :func:`with_table` (0 without a table)."""
    return F.coalesce(F.col("data_rows"), F.lit(0))


def page_data_rows(pages: DataFrame, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """One row per data row of every page: the page's columns, ``row_no``
    (1 is the first row below the header), ``header`` and ``cells``.

    The outer explode keeps Spark from inferring a filter on the parsed cells,
    which it would push below the spreading exchange; the pages without data
    rows are removed after the explode instead. A header that is never null
    does the same for filters on a named cell.
    """
    keep = [c for c in pages.columns if c != "html"]
    parsed = with_table(pages, footer_rows)
    header = F.coalesce("header", F.array().cast("array<string>")).alias("header")
    exploded = parsed.select(*keep, header, F.posexplode_outer("data_cells").alias("_pos", "cells"))
    return exploded.where(F.col("_pos").isNotNull()).select(
        *keep, (F.col("_pos") + 1).alias("row_no"), "header", "cells")


def cell(name: str) -> Column:
    """The text of column ``name`` in a data row, found by header name; null when absent."""
    return F.get(F.col("cells"), (F.array_position("header", name) - 1).cast("int"))


def named_cells(pages: DataFrame, view: str, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """Data rows of the ``view`` pages (any page number), each cell named by its
    header: one row per data row with ``fields``, an array of (name, value)
    pairs in column order. The code view has a one-row header and the sector
    view a two-row one."""
    rows = page_data_rows(pages.where(F.col("view") == view), footer_rows)
    fields = F.transform(F.col("header"), lambda name, i: F.struct(name.alias("name"), F.get("cells", i).alias("value")))
    return rows.select("capture_id", "index_code", "snapshot_date", "page_no",
                       F.col("row_no").cast("int").alias("row_no"), fields.alias("fields"))


def capture_duration(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Per index and day: the captures a collection read (both views, pages 1 to
    ``page_limit``), the first and last capture times and the seconds between
    them, to spot slow or retried collections."""
    read = pages.where(F.col("view").isin(list(VIEWS)) & F.col("page_no").between(1, page_limit))
    per_day = read.groupBy("index_code", "snapshot_date").agg(
        F.count(F.lit(1)).alias("captures"), F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"))
    seconds = F.unix_micros("last_capture") - F.unix_micros("first_capture")
    return per_day.withColumn("seconds", (seconds / 1_000_000).cast("double"))


def drop_footer_report(pages: DataFrame, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """Per page with a table: rows below the header and the rows kept after the
    last ``footer_rows`` are dropped."""
    parsed = with_table(pages, footer_rows, cells=False).where("has_table")
    kept = F.greatest(F.col("rows_below_header") - footer_rows, F.lit(0)).cast("bigint")
    return parsed.select("capture_id", "view", "rows_below_header", kept.alias("rows_kept"))


def sector_header_names(pages: DataFrame) -> DataFrame:
    """Per sector-view page with a table: its column names, from both header rows."""
    parsed = with_table(pages.where(F.col("view") == SECTOR_VIEW)).where("has_table")
    return parsed.select("capture_id", F.col("header").alias("columns"))


def union_pages_report(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Per index, day and view: captures read and their data rows, all
    concatenated, so a page read twice counts twice."""
    parsed = with_table(page_capture_scan(pages, page_limit), cells=False)
    return parsed.groupBy("index_code", "snapshot_date", "view").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(data_row_count()).cast("bigint").alias("data_rows"))


def page_coverage(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Per index, day and view: captures, those with data rows, failed (null html
    or no table), empty (a table without data rows), and the page numbers up to
    the greatest captured one that have no capture."""
    parsed = with_table(page_capture_scan(pages, page_limit), cells=False)
    n = data_row_count()
    grouped = parsed.groupBy("index_code", "snapshot_date", "view").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when(n > 0, F.lit(1))).alias("with_rows"),
        F.count(F.when(~F.col("has_table"), F.lit(1))).alias("failed"),
        F.count(F.when(F.col("has_table") & (n == 0), F.lit(1))).alias("empty"),
        F.max("page_no").alias("_last"),
        F.collect_set("page_no").alias("_seen"))
    missing = F.array_except(F.sequence(F.lit(1), F.col("_last")), F.col("_seen"))
    return grouped.select("index_code", "snapshot_date", "view", "captures", "with_rows", "failed", "empty",
                          missing.alias("missing_pages"))


def failed_capture_quarantine(pages: DataFrame) -> DataFrame:
    """Every capture that yields no data row, with the reason: ``null_html``,
    ``no_table`` or ``no_data_rows``; the collection goes on without them."""
    parsed = with_table(pages, cells=False)
    reason = (F.when(F.col("html").isNull(), "null_html")
              .when(~F.col("has_table"), "no_table")
              .when(data_row_count() == 0, "no_data_rows"))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("capture_id", "index_code", "snapshot_date", "view", "page_no", "reason"))


def quantity_cells(pages: DataFrame) -> DataFrame:
    """The quantity cell of every code-view data row, any page: its text and the
    64-bit value. A text that is not a grouped integer fails the job."""
    rows = page_data_rows(pages.where(F.col("view") == CODE_VIEW))
    return rows.select("capture_id", F.col("row_no").cast("int").alias("row_no"), cell(QUANTITY).alias("qty_text"),
                       parse_grouped_integer(cell(QUANTITY)).alias("qty"))


def weight_cells(pages: DataFrame) -> DataFrame:
    """Every weight cell of every data row, any page: the column's header name,
    the cell text and its value in percentage points (null when unreadable)."""
    rows = page_data_rows(pages.where(F.col("view").isin(list(VIEWS))))
    per_view = F.when(F.col("view") == SECTOR_VIEW,
                      F.array(*[F.struct(F.lit(c).alias("column"), cell(c).alias("text"))
                                for c in WEIGHT_COLUMNS[SECTOR_VIEW]])) \
                .otherwise(F.array(*[F.struct(F.lit(c).alias("column"), cell(c).alias("text"))
                                     for c in WEIGHT_COLUMNS[CODE_VIEW]]))
    cells = rows.select("capture_id", F.col("row_no").cast("int").alias("row_no"), F.inline(per_view))
    return cells.select("capture_id", "row_no", "column", "text", parse_comma_percent("text").alias("value"))


def stamp_report(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Per index and day with code-view data rows: the ``Data`` stamp, taken
    from the capture's snapshot_date and never from a clock, and the rows stamped."""
    rows = page_data_rows(page_capture_scan(pages, page_limit, (CODE_VIEW,)))
    return rows.groupBy("index_code", "snapshot_date").agg(F.count(F.lit(1)).alias("rows")).select(
        "index_code", "snapshot_date", format_snapshot_date("snapshot_date").alias("Data"), "rows")


def code_sector_join_report(pages: DataFrame, page_limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Per index and day: code rows, sector rows, the pairs an inner join on
    ticker forms (repeats multiply), and the rows of either view left unmatched.

    Rows are counted per ticker in each view first, so the pairs are counted as
    products and never materialised; a null ticker pairs with nothing.
    """
    rows = page_data_rows(page_capture_scan(pages, page_limit)).select(
        "index_code", "snapshot_date", "view", cell(TICKER).alias("ticker"))
    counts = rows.groupBy("index_code", "snapshot_date", "ticker").agg(
        F.count(F.when(F.col("view") == CODE_VIEW, F.lit(1))).alias("code"),
        F.count(F.when(F.col("view") == SECTOR_VIEW, F.lit(1))).alias("sector"))
    paired = F.col("ticker").isNotNull() & (F.col("code") > 0) & (F.col("sector") > 0)
    return counts.groupBy("index_code", "snapshot_date").agg(
        F.sum("code").alias("code_rows"),
        F.sum("sector").alias("sector_rows"),
        F.sum(F.when(paired, F.col("code") * F.col("sector")).otherwise(0)).alias("joined_rows"),
        F.sum(F.when(paired, 0).otherwise(F.col("code"))).alias("code_unmatched"),
        F.sum(F.when(paired, 0).otherwise(F.col("sector"))).alias("sector_unmatched"))
