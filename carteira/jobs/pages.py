"""Jobs over the captured pages (``index_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira.operators import captures, html_tables
from carteira.plans import ingest
from carteira.sources.tables import read_history, read_index_pages, table_path


def pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_index_pages(spark, table_path(tables, "index_pages"))


def page_capture_scan(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.page_capture_scan(pages(spark, tables))


def html_table_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Code-view tables as rows of cells named by the one-row header."""
    return html_tables.named_cells(pages(spark, tables), html_tables.CODE_VIEW)


def html_table_two_level_header(spark: SparkSession, tables: str) -> DataFrame:
    """Sector-view tables as rows of cells named by the two-row header."""
    return html_tables.named_cells(pages(spark, tables), html_tables.SECTOR_VIEW)


def capture_duration(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.capture_duration(pages(spark, tables))


def drop_footer_rows(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.drop_footer_report(pages(spark, tables))


def flatten_header(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.sector_header_names(pages(spark, tables))


def union_pages(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.union_pages_report(pages(spark, tables))


def page_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.page_coverage(pages(spark, tables))


def failed_capture_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.failed_capture_quarantine(pages(spark, tables))


def parse_grouped_integer(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.quantity_cells(pages(spark, tables))


def parse_comma_percent(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.weight_cells(pages(spark, tables))


def stamp_snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.stamp_report(pages(spark, tables))


def join_code_sector(spark: SparkSession, tables: str) -> DataFrame:
    return html_tables.code_sector_join_report(pages(spark, tables))


def holdings_by_code(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.holdings_by_code(pages(spark, tables))


def holdings_by_sector(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.holdings_by_sector(pages(spark, tables))


def daily_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Stored snapshot rows built from the captures, stamped with the run time."""
    return ingest.daily_snapshot(pages(spark, tables))


def snapshot_from_either_view(spark: SparkSession, tables: str) -> DataFrame:
    return captures.snapshot_from_either_view(pages(spark, tables))


def capture_vs_history(spark: SparkSession, tables: str) -> DataFrame:
    return captures.capture_vs_history(pages(spark, tables), read_history(spark, table_path(tables, "holding_snapshots")))
