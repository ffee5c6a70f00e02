"""One lasting identity per company, however its name is spelled or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.operators.components import connected_components


def company_identity(history: DataFrame) -> DataFrame:
    """Per distinct company text (as ``empresa``) the company that it names.

    Two texts name one company when some ticker appears with both, over any number of steps. ``company_id`` is the
    company's least ticker in byte order, ``names`` counts its texts and ``tickers`` its tickers. Texts are compared
    exactly; rows without a company or a ticker say nothing.

    Rows shrink to distinct (company, ticker) pairs first. Each text then links its tickers to the least of them, so
    a text with n tickers gives n links and a ticker with many texts none of its own.
    """
    pairs = history.where("company IS NOT NULL AND ticker IS NOT NULL").select("company", "ticker").distinct().checkpoint()
    texts = pairs.groupBy("company").agg(F.min("ticker").alias("least"))
    found = connected_components(pairs.join(texts, "company").select("ticker", "least"), "ticker", "least")

    def identified(rows: DataFrame, ticker: str) -> DataFrame:
        # A ticker without links is a company's only one.
        known = rows.join(found.withColumnRenamed("node", ticker), ticker, "left")
        return known.withColumn("company_id", F.coalesce("component", ticker))

    named = identified(texts, "least").select(F.col("company").alias("empresa"), "company_id")
    names = named.groupBy("company_id").agg(F.count(F.lit(1)).alias("names"))
    tickers = identified(pairs.select("ticker").distinct(), "ticker").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("tickers"))
    return named.join(names.join(tickers, "company_id"), "company_id").select("empresa", "company_id", "names", "tickers")
