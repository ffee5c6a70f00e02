"""Composition analytics over the stored snapshot history.

Every report works per index on valid dates (exact ``dd-MM-yyyy`` text naming a
real day). Rows are aggregated to (index, date, key) before any window or join,
and windows only run over those small per-key series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import format_snapshot_date, parse_snapshot_date
from carteira.functions.diffs import null_guarded_diff
from carteira.operators.joins import join_small, together
from carteira.operators.snapshots import index_dates, rows_on_latest, tag_newest_two


def _parsed(per_text: DataFrame) -> DataFrame:
    """Aggregates keyed by ``Data`` text, with the text parsed as ``date`` and invalid ones dropped."""
    return per_text.withColumn("date", parse_snapshot_date("Data")).where(F.col("date").isNotNull())


def index_size_over_time(history: DataFrame) -> DataFrame:
    """Per index and valid date: distinct tickers and companies, rows and total quantity.

    Valid date text is canonical, so rows are grouped by text and only the
    groups are parsed.
    """
    per_text = history.groupBy("index_code", "Data").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("company").alias("companies"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("theoretical_qty").alias("qty_sum"),
    )
    return _parsed(per_text).select("index_code", "date", "tickers", "companies", "rows", "qty_sum")


def company_presence_gaps(history: DataFrame) -> DataFrame:
    """Per index and company: first and last valid date, dates present, and the
    index's dates between them on which the company has no row.

    Each index date gets its ordinal, so the dates between first and last are a
    difference of ordinals and no range join is needed.
    """
    ordinals = index_dates(history).select(
        "index_code", "Data", "date", F.row_number().over(Window.partitionBy("index_code").orderBy("date")).alias("ordinal"))
    company_dates = (history.where(F.col("company").isNotNull())
                     .select("index_code", "company", "Data").distinct())
    dated = join_small(company_dates, ordinals, ["index_code", "Data"])
    spans = dated.groupBy("index_code", "company").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("dates_present"),
        F.min("ordinal").alias("_first"), F.max("ordinal").alias("_last"))
    return spans.select(
        "index_code", F.col("company").alias("empresa"), "first_date", "last_date", "dates_present",
        (F.col("_last") - F.col("_first") + 1 - F.col("dates_present")).cast("bigint").alias("dates_missing"))


def company_quantity_history(history: DataFrame) -> DataFrame:
    """Per index, company and valid date: its quantity, its own previous appearance
    (``last_seen``) and the change since then. Gaps are skipped per company."""
    per_text = (history.where(F.col("company").isNotNull())
                .groupBy("index_code", "company", "Data").agg(F.sum("theoretical_qty").alias("quantity")))
    per_date = _parsed(per_text)
    w = Window.partitionBy("index_code", "company").orderBy("date")
    return per_date.select(
        "index_code", F.col("company").alias("empresa"), "date", "quantity",
        F.lag("date").over(w).alias("last_seen"),
        (F.col("quantity") - F.lag("quantity").over(w)).alias("change"))


def sector_share_of_index(history: DataFrame) -> DataFrame:
    """Per index's newest snapshot and sector: summed quantity, its share of the
    index's total quantity that day, and the summed index weight."""
    sectors = rows_on_latest(history).groupBy("index_code", "Setor").agg(
        F.sum("theoretical_qty").alias("sector_qty"), F.sum("weight_pct").alias("weight_sum"))
    total = F.sum("sector_qty").over(Window.partitionBy("index_code"))
    share = F.when(total != 0, F.col("sector_qty") / total)
    return sectors.select("index_code", "Setor", "sector_qty", share.alias("qty_share"), "weight_sum")


def index_overlap(history: DataFrame) -> DataFrame:
    """For each pair of indexes whose newest snapshots share a ticker: shared
    tickers, the size of the union and the Jaccard similarity.

    Tickers held by the same set of indexes are counted together first, so the
    pairs are generated once per distinct holder set, never per row.
    """
    members = rows_on_latest(history).where(F.col("ticker").isNotNull()).select("index_code", "ticker").distinct()
    holder_sets = (members.groupBy("ticker").agg(F.array_sort(F.collect_set("index_code")).alias("holders"))
                   .where(F.size("holders") >= 2)
                   .groupBy("holders").agg(F.count(F.lit(1)).alias("tickers")))
    # Each holder in turn meets those after it, so no row ever holds all pairs.
    firsts = holder_sets.select("holders", "tickers", F.posexplode("holders").alias("at", "index_a"))
    shared = (firsts.select("index_a", "tickers", F.explode(F.slice("holders", F.col("at") + 2, F.size("holders"))).alias("index_b"))
              .groupBy("index_a", "index_b").agg(F.sum("tickers").alias("shared")))
    sizes = members.groupBy("index_code").agg(F.count(F.lit(1)).alias("size"))
    out = (shared.join(sizes.withColumnsRenamed({"index_code": "index_a", "size": "size_a"}), "index_a")
           .join(sizes.withColumnsRenamed({"index_code": "index_b", "size": "size_b"}), "index_b"))
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return out.select("index_a", "index_b", "shared", union_size.alias("union_size"),
                      (F.col("shared") / union_size).alias("jaccard"))


def company_cross_index_exposure(history: DataFrame) -> DataFrame:
    """Per company in the newest snapshots: how many indexes and tickers hold it
    and its summed quantity across them."""
    return (rows_on_latest(history).where(F.col("company").isNotNull())
            .groupBy(F.col("company").alias("empresa")).agg(
                F.count_distinct("index_code").alias("indexes"),
                F.count_distinct("ticker").alias("tickers"),
                F.sum("theoretical_qty").alias("total_qty")))


def approx_distinct_companies(history: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per index: an estimate (HyperLogLog++) of distinct companies ever held.

    With the default relative standard deviation of 1%, estimates stay well
    within 5% of the exact count; merging sketches needs no shuffle of the names.
    """
    return history.groupBy("index_code").agg(
        F.approx_count_distinct("company", relative_sd).cast("bigint").alias("companies_est"))


def approx_quantity_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sector across the newest snapshots: the value count and approximate
    median and 90th percentile of theoretical quantity (rank error at most
    n / ``accuracy``)."""
    values = rows_on_latest(history).where(F.col("theoretical_qty").isNotNull())
    q = F.percentile_approx("theoretical_qty", [0.5, 0.9], accuracy)
    return (values.groupBy("Setor").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("Setor", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90")))


def sector_delta(history: DataFrame) -> DataFrame:
    """Per index and sector on the newest date: companies, total quantity, the
    previous date's total and the change (0 when there is none)."""
    tagged = tag_newest_two(history)
    latest = F.col("rank") == 1
    split = F.when(F.col("Setor").isNull(), F.col("rank"))
    grouped = tagged.groupBy("index_code", "Setor", split.alias("_null_key_rank")).agg(
        F.max(F.when(latest, F.col("date"))).alias("_latest"),
        F.count_distinct(F.when(latest, F.col("company"))).alias("companies"),
        F.sum(F.when(latest, F.col("theoretical_qty"))).alias("sector_total"),
        F.sum(F.when(F.col("rank") == 2, F.col("theoretical_qty"))).alias("sector_total_previous"))
    return (grouped.where(F.col("_latest").isNotNull())
            .select("index_code", "Setor", format_snapshot_date("_latest").alias("Data"), "companies",
                    "sector_total", "sector_total_previous",
                    null_guarded_diff("sector_total", "sector_total_previous").alias("diff")))


def constituent_changes(history: DataFrame) -> DataFrame:
    """Tickers that entered, left or stayed in each index between its previous
    and newest dates, with their quantities on each. Indexes with a single
    date give nothing."""
    compared = tag_newest_two(history).where((F.col("rank") == 2) | F.col("previous_date").isNotNull())
    per_ticker = compared.where(F.col("ticker").isNotNull()).groupBy("index_code", "ticker").agg(
        F.max((F.col("rank") == 1).cast("int")).alias("_latest"),
        F.max((F.col("rank") == 2).cast("int")).alias("_previous"),
        F.sum(F.when(F.col("rank") == 1, F.col("theoretical_qty"))).alias("qty_latest"),
        F.sum(F.when(F.col("rank") == 2, F.col("theoretical_qty"))).alias("qty_previous"))
    status = (F.when((F.col("_latest") == 1) & (F.col("_previous") == 1), "stayed")
              .when(F.col("_latest") == 1, "entered").otherwise("left"))
    return per_ticker.select("index_code", "ticker", status.alias("status"), "qty_latest", "qty_previous")


def constituent_turnover(history: DataFrame) -> DataFrame:
    """Per index and month, how many tickers entered or left between consecutive dates.

    Each valid date is compared with the index's previous one, in the month of
    the later date. ``tickers`` counts those on either side of the month's
    comparisons, and ``turnover`` is the share that entered or left at least once.
    """
    by_date = Window.partitionBy("index_code").orderBy("date")
    dates = index_dates(history).select(
        "index_code", "Data", F.when(F.lag("date").over(by_date).isNotNull(), F.col("date")).alias("own"),
        F.lead("date").over(by_date).alias("next"))
    held = together(history.where(F.col("ticker").isNotNull()).select("index_code", "Data", "ticker"), history,
                    "index_code", "ticker").distinct()
    sides = F.explode(F.array(F.struct(F.col("own").alias("date"), F.lit(1).alias("later")),
                              F.struct(F.col("next").alias("date"), F.lit(0).alias("later"))))
    compared = (join_small(held, dates, ["index_code", "Data"]).select("index_code", "ticker", sides.alias("side"))
                .where(F.col("side.date").isNotNull()).groupBy("index_code", "ticker", "side.date")
                .agg(F.min("side.later").alias("only_later"), (1 - F.max("side.later")).alias("only_earlier")))
    tickers = compared.groupBy("index_code", F.trunc("date", "month").alias("month"), "ticker").agg(
        F.max("only_later").alias("entered"), F.max("only_earlier").alias("left"))
    moved = F.sum(F.greatest("entered", "left")) / F.count(F.lit(1))
    return tickers.groupBy("index_code", "month").agg(
        F.count(F.lit(1)).alias("tickers"), F.sum("entered").cast("long").alias("entered"),
        F.sum("left").cast("long").alias("left"), moved.alias("turnover"))


def sector_reclassifications(history: DataFrame) -> DataFrame:
    """Companies present on both of an index's newest two dates whose sorted
    sets of sectors differ between them."""
    tagged = tag_newest_two(history).where(F.col("company").isNotNull())
    per_company = tagged.groupBy("index_code", "company").agg(
        F.max((F.col("rank") == 1).cast("int")).alias("_latest"),
        F.max((F.col("rank") == 2).cast("int")).alias("_previous"),
        F.array_sort(F.collect_set(F.when(F.col("rank") == 2, F.col("Setor")))).alias("sectors_previous"),
        F.array_sort(F.collect_set(F.when(F.col("rank") == 1, F.col("Setor")))).alias("sectors_latest"))
    return (per_company.where((F.col("_latest") == 1) & (F.col("_previous") == 1)
                              & (F.col("sectors_previous") != F.col("sectors_latest")))
            .select("index_code", F.col("company").alias("empresa"), "sectors_previous", "sectors_latest"))


def weight_view_mismatch(history: DataFrame) -> DataFrame:
    """Stored rows whose index weight from the code view differs from the weight
    the sector view shows for the same ticker, with the difference
    (sector minus code, rounded to 6 decimals) and how many rows carry it."""
    both = history.where(F.col("weight_pct").isNotNull() & F.col("sector_weight_pct").isNotNull())
    diff = F.round(F.col("sector_weight_pct") - F.col("weight_pct"), 6)
    return (both.where(diff != 0)
            .groupBy("index_code", "snapshot_date", "ticker", "weight_pct", "sector_weight_pct")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("index_code", "snapshot_date", "ticker", "weight_pct", "sector_weight_pct",
                    F.round(F.col("sector_weight_pct") - F.col("weight_pct"), 6).alias("difference"), "rows"))


def share_class_changes(history: DataFrame) -> DataFrame:
    """Tickers present on both of an index's newest two dates whose sorted sets
    of share classes (Tipo) differ between them."""
    tagged = tag_newest_two(history).where(F.col("ticker").isNotNull())
    per_ticker = tagged.groupBy("index_code", "ticker").agg(
        F.max((F.col("rank") == 1).cast("int")).alias("_latest"),
        F.max((F.col("rank") == 2).cast("int")).alias("_previous"),
        F.array_sort(F.collect_set(F.when(F.col("rank") == 2, F.col("Tipo")))).alias("classes_previous"),
        F.array_sort(F.collect_set(F.when(F.col("rank") == 1, F.col("Tipo")))).alias("classes_latest"))
    return (per_ticker.where((F.col("_latest") == 1) & (F.col("_previous") == 1)
                             & (F.col("classes_previous") != F.col("classes_latest")))
            .select("index_code", "ticker", "classes_previous", "classes_latest"))


def weight_drift(history: DataFrame) -> DataFrame:
    """Per index, tickers present on both of its newest two dates: the index
    weight shown on each (repeated rows are copies, so the greatest is taken),
    the change, and its rank among the index's tickers by absolute change
    (largest first, ties by ticker). The window runs over one row per ticker."""
    tagged = tag_newest_two(history).where(F.col("ticker").isNotNull())
    per_ticker = tagged.groupBy("index_code", "ticker").agg(
        F.max((F.col("rank") == 1).cast("int")).alias("_latest"),
        F.max((F.col("rank") == 2).cast("int")).alias("_previous"),
        F.max(F.when(F.col("rank") == 2, F.col("weight_pct"))).alias("weight_previous"),
        F.max(F.when(F.col("rank") == 1, F.col("weight_pct"))).alias("weight_latest"))
    both = per_ticker.where((F.col("_latest") == 1) & (F.col("_previous") == 1)).withColumn(
        "drift", F.round(F.col("weight_latest") - F.col("weight_previous"), 6))
    w = Window.partitionBy("index_code").orderBy(F.abs("drift").desc_nulls_last(), F.col("ticker"))
    return both.select("index_code", "ticker", "weight_previous", "weight_latest", "drift",
                       F.row_number().over(w).alias("rank"))


def sector_concentration(history: DataFrame) -> DataFrame:
    """Per index: how concentrated its index weight is across sectors on the
    newest date, as the Herfindahl index of sector shares (sum of squared
    shares, 1 when one sector holds everything), and the same on the previous
    date with the change (0 without a previous date, like the refine).

    Rows without a weight are left out; a null sector counts as one sector.
    Aggregations run over sector totals, never over rows.
    """
    tagged = tag_newest_two(history).where(F.col("weight_pct").isNotNull())
    sectors = tagged.groupBy("index_code", "rank", "date", "Setor").agg(F.sum("weight_pct").alias("w"))
    total = F.sum("w").over(Window.partitionBy("index_code", "rank"))
    shares = sectors.withColumn("share", F.when(total != 0, F.col("w") / total))
    per_date = shares.groupBy("index_code", "rank", "date").agg(
        F.count(F.lit(1)).alias("sectors"), F.sum(F.col("share") * F.col("share")).alias("hhi"))
    latest = F.col("rank") == 1
    per_index = per_date.groupBy("index_code").agg(
        F.max(F.when(latest, F.col("sectors"))).alias("sectors"),
        F.max(F.when(latest, F.col("hhi"))).alias("hhi"),
        F.max(F.when(F.col("rank") == 2, F.col("hhi"))).alias("hhi_previous"),
        F.max(F.when(latest, F.col("date"))).alias("_latest"))
    change = F.when(F.col("hhi_previous").isNull(), F.lit(0.0)).otherwise(F.col("hhi") - F.col("hhi_previous"))
    return (per_index.where(F.col("_latest").isNotNull())
            .select("index_code", format_snapshot_date("_latest").alias("Data"), "sectors", F.round("hhi", 6).alias("hhi"),
                    F.round("hhi_previous", 6).alias("hhi_previous"), F.round(change, 6).alias("change")))
