"""The stored history cleaned for analysis: one row per index, day and ticker, contradictions set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.dates import format_snapshot_date
from carteira.functions.text import tidy_text
from carteira.operators.joins import join_small

KEYS = ["index_code", "snapshot_date", "ticker"]
DETAILS = ["company", "Tipo", "theoretical_qty", "weight_pct", "Setor"]


def tidy_history(history: DataFrame) -> DataFrame:
    """The keys and details of every row with tidied texts; tickers and companies in upper case."""
    return history.select(
        "index_code", "snapshot_date", F.upper(tidy_text("ticker")).alias("ticker"), F.upper(tidy_text("company")).alias("company"),
        tidy_text("Tipo").alias("Tipo"), "theoretical_qty", "weight_pct", tidy_text("Setor").alias("Setor"))


def merged_rows(history: DataFrame) -> DataFrame:
    """Per index, day and tidied ticker its merged details, the ``rows`` merged, and ``contradicts``.

    A detail is its only distinct non-null value. ``contradicts`` names those that have several, as ``company, Setor``;
    it is empty where the rows agree.
    """
    grouped = tidy_history(history).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), *(F.min(c).alias(c) for c in DETAILS), *(F.max(c).alias(f"_{c}") for c in DETAILS))
    several = [F.when(F.col(c) != F.col(f"_{c}"), c) for c in DETAILS]
    return grouped.withColumn("contradicts", F.concat_ws(", ", *several)).drop(*(f"_{c}" for c in DETAILS))


def curated_rows(merged: DataFrame) -> DataFrame:
    """The groups of :func:`merged_rows` that agree and have a ticker, with ``Data`` as the day's own text."""
    kept = merged.where((F.col("contradicts") == "") & F.col("ticker").isNotNull())
    return kept.select(*KEYS, *DETAILS, format_snapshot_date("snapshot_date").alias("Data"), "rows")


def quarantined_rows(history: DataFrame, merged: DataFrame) -> DataFrame:
    """Every stored row that :func:`curated_rows` leaves out, unchanged, with the ``reason``.

    Groups to leave out are few, so the history is matched with them where it lies.
    """
    reason = F.when(F.col("ticker").isNull(), "no ticker").otherwise(F.concat(F.lit("several values of "), "contradicts"))
    left_out = merged.where((F.col("contradicts") != "") | F.col("ticker").isNull()).select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in KEYS), reason.alias("reason"))
    matched = history.withColumns({
        "_index_code": F.coalesce("index_code", F.lit("")),
        "_snapshot_date": F.coalesce(F.col("snapshot_date").cast("string"), F.lit("")),
        "_ticker": F.coalesce(F.upper(tidy_text("ticker")), F.lit(""))})
    return join_small(matched, left_out, [f"_{c}" for c in KEYS]).select(*history.columns, "reason")
