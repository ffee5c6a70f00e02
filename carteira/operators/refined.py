"""Operators over the published refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.functions.diffs import null_guarded_diff
from carteira.schemas import REFINED_COLUMNS


def check_published_diffs(refined: DataFrame) -> DataFrame:
    """Recompute each published change and flag whether it agrees.

    ``expected_diff`` is 0 without a previous total, else current minus previous;
    ``agrees`` compares it with ``diff_quantidade``, two nulls counting as equal.
    """
    expected = null_guarded_diff("quantidade_total", "quantidade_total_previous")
    return refined.select(
        "index_code", "empresa", "Setor", "Data", "quantidade_total", "quantidade_total_previous",
        expected.alias("expected_diff"),
        expected.eqNullSafe(F.col("diff_quantidade")).alias("agrees"))


def dedupe_refined(refined: DataFrame) -> DataFrame:
    """One row per distinct published row: rows equal in all seven columns collapse."""
    return refined.select(*REFINED_COLUMNS).distinct()


def top_movers(refined: DataFrame, n: int = 3) -> DataFrame:
    """Per index and date, the ``n`` largest absolute changes among distinct rows.

    Ties are broken by company, sector, change and totals ascending (nulls
    last). The rank filter lets Spark keep only the top rows of each group in
    every partition before the shuffle, so a large group never reaches one task whole.
    """
    rows = dedupe_refined(refined).where(F.col("diff_quantidade").isNotNull())
    w = Window.partitionBy("index_code", "Data").orderBy(
        F.abs("diff_quantidade").desc(), F.col("empresa").asc_nulls_last(), F.col("Setor").asc_nulls_last(),
        F.col("diff_quantidade").asc_nulls_last(), F.col("quantidade_total").asc_nulls_last(),
        F.col("quantidade_total_previous").asc_nulls_last())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("index_code", "Data", "rank", "empresa", "Setor", "diff_quantidade", "quantidade_total")


def reconcile_with_history(refined: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each distinct published total with the total recomputed from the
    stored rows of the same index, date text, company and sector.

    ``status`` is missing without such rows, match when the totals are equal and
    mismatch otherwise (a null on either side is a mismatch).
    """
    recomputed = (history.groupBy("index_code", "Data", F.col("company").alias("empresa"), "Setor")
                  .agg(F.sum("theoretical_qty").alias("history_total"), F.count(F.lit(1)).alias("_rows")))
    joined = dedupe_refined(refined).join(recomputed, ["index_code", "Data", "empresa", "Setor"], "left")
    status = (F.when(F.col("_rows").isNull(), "missing")
              .when(F.col("history_total") == F.col("quantidade_total"), "match").otherwise("mismatch"))
    return joined.select("index_code", "empresa", "Setor", "Data", "quantidade_total", "history_total",
                         status.alias("status"))


# Per index and date of the published table: rows, total quantity, net change
# and the companies without a previous total.
DAILY_SUMMARY_SQL = """
SELECT index_code, Data, COUNT(*) AS rows, SUM(quantidade_total) AS quantity,
       SUM(diff_quantidade) AS net_change, COUNT_IF(quantidade_total_previous IS NULL) AS new_companies
FROM {refined}
GROUP BY index_code, Data
"""


def daily_summary(spark: SparkSession, refined: DataFrame | str) -> DataFrame:
    """Run :data:`DAILY_SUMMARY_SQL` over a refined table, given as a DataFrame
    or as a catalog table name; a date filter on a catalog table prunes partitions."""
    source = spark.table(refined) if isinstance(refined, str) else refined
    return spark.sql(DAILY_SUMMARY_SQL, refined=source)
