"""Projections that fix the order, names and types of snapshot columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.schemas import HISTORY_SCHEMA, RAW_SNAPSHOT_COLUMNS

_TYPES = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}


def conform_schema(history: DataFrame) -> DataFrame:
    """index_code and snapshot_date, then the nine raw columns in the raw order and types."""
    cols = ["index_code", "snapshot_date", *RAW_SNAPSHOT_COLUMNS]
    return history.select(*[F.col(c).cast(_TYPES[c]).alias(c) for c in cols])


def select_columns(history: DataFrame) -> DataFrame:
    """Ticker, sector and the two sector weights, found by their exact names."""
    return history.select("index_code", "snapshot_date", "ticker", "Setor",
                          "sector_weight_pct", "sector_cum_weight_pct")


def rename_columns(history: DataFrame) -> DataFrame:
    """The refine job's names for ticker, company and quantity; other columns dropped."""
    renamed = history.withColumnsRenamed({"ticker": "codigo", "company": "empresa", "theoretical_qty": "quantidade"})
    return renamed.select("index_code", "snapshot_date", "codigo", "empresa", "quantidade", "Data", "Setor")
