"""The refine job's analytic core: each index's newest snapshot and its change.

The history is a time series of full snapshots. An index's dates are the
distinct valid dates of its ``Data`` text (see
:func:`carteira.functions.dates.parse_snapshot_date`); *latest* is the greatest
and *previous* the greatest below it, one pair per index. A company that skips
the previous date compares with nothing, never with its own last appearance.

Plans aggregate before they compare: the per-index date table, one row per index
and date, is ranked with a window and broadcast behind a size check, and each
comparison is one conditional aggregation over (index, company, sector), so a
large index never puts all its rows into a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.dates import format_snapshot_date, parse_snapshot_date
from carteira.functions.diffs import null_guarded_diff
from carteira.operators.joins import join_small

DEFAULT_KEYS = ("empresa", "Setor")


def with_parsed_date(history: DataFrame, text_col: str = "Data", out: str = "date") -> DataFrame:
    """Add the parsed snapshot date of ``text_col`` as ``out`` (null when invalid)."""
    return history.withColumn(out, parse_snapshot_date(text_col))


def _as_of(labels: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    return labels if as_of is None else labels.where(F.col("date") <= F.lit(as_of).cast("date"))


def date_labels(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per index and valid ``Data`` text: its ``date`` and its ``rows``.

    Valid text is canonical (one text per day), so the dates are parsed on this
    small table, one row per index and day, instead of on every row; rows are
    then matched to it by text.
    """
    labels = history.groupBy("index_code", "Data").agg(F.count(F.lit(1)).alias("rows"))
    return _as_of(labels.withColumn("date", parse_snapshot_date("Data")).where(F.col("date").isNotNull()), as_of)


def rename_for_refine(history: DataFrame) -> DataFrame:
    """The refine job's names: ticker as codigo, company as empresa, quantity as quantidade."""
    return history.withColumnsRenamed({"ticker": "codigo", "company": "empresa", "theoretical_qty": "quantidade"})


def index_dates(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct (index_code, date) pairs of valid rows, with ``Data`` and ``rows``."""
    return date_labels(history, as_of).select("index_code", "date", "Data", "rows")


def ranked_dates(history: DataFrame, newest: int | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Each index's dates with ``rank`` (1 is the newest), ``previous_date`` and ``Data``.

    The window runs over the small per-index date table, never over rows.
    ``newest`` keeps only the dates ranked up to that number.
    """
    w = Window.partitionBy("index_code").orderBy(F.col("date").desc())
    dates = index_dates(history, as_of).select("index_code", "date", "Data")
    ranked = dates.withColumns({"rank": F.row_number().over(w), "previous_date": F.lead("date").over(w)})
    if newest is not None:
        ranked = ranked.where(F.col("rank") <= newest)
    return ranked


def latest_snapshot_date(history: DataFrame) -> DataFrame:
    """Per index with a valid date: ``latest``, its greatest valid date."""
    return index_dates(history).groupBy("index_code").agg(F.max("date").alias("latest"))


def previous_snapshot_date(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per index with a valid date: ``latest`` and ``previous``, the greatest valid
    date strictly below it, or null when the index has a single date."""
    ranked = ranked_dates(history, newest=1, as_of=as_of)
    return ranked.select("index_code", F.col("date").alias("latest"), F.col("previous_date").alias("previous"))


def tag_newest_two(history: DataFrame, as_of: dt.date | str | None = None,
                   ranks: Sequence[int] = (1, 2)) -> DataFrame:
    """Valid rows of each index's two newest dates, with ``date``, ``rank`` 1 (latest) or 2, and ``previous_date``.

    With only one of the ``ranks``, only that date's rows are read."""
    newest = ranked_dates(history, newest=2, as_of=as_of).where(F.col("rank").isin(*ranks)).select(
        "index_code", "Data", "date", "rank", "previous_date")
    return join_small(history, newest, ["index_code", "Data"], prune="Data")


def rows_on_latest(history: DataFrame) -> DataFrame:
    """Every row whose ``Data`` is its index's greatest valid date, columns unchanged."""
    latest = ranked_dates(history, newest=1).select("index_code", "Data")
    return join_small(history, latest, ["index_code", "Data"], prune="Data").select(*history.columns)


def rows_on_previous_date(history: DataFrame) -> DataFrame:
    """Every row whose ``Data`` is its index's previous valid date, columns
    unchanged: the parsed date that selected them is dropped again."""
    previous = ranked_dates(history, newest=2).where(F.col("rank") == 2).select("index_code", "Data")
    return join_small(history, previous, ["index_code", "Data"], prune="Data").select(*history.columns)


def rows_before_latest(history: DataFrame) -> DataFrame:
    """Per index and valid date strictly below its latest: ``rows`` and ``qty_sum``.

    This is the pool from which the previous snapshot is chosen. Rows are
    aggregated per index and date text before anything is parsed or compared.
    """
    per_text = history.groupBy("index_code", "Data").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("theoretical_qty").alias("qty_sum"))
    per_date = per_text.withColumn("date", parse_snapshot_date("Data")).where(F.col("date").isNotNull())
    latest = per_date.groupBy("index_code").agg(F.max("date").alias("latest"))
    return (per_date.join(latest, "index_code")
            .where(F.col("date") < F.col("latest"))
            .select("index_code", "date", "rows", "qty_sum"))


def _group_totals(tagged: DataFrame, rank: int, keys: Sequence[str], total: str, with_date: bool) -> DataFrame:
    rows = rename_for_refine(tagged).where(F.col("rank") == rank)
    group = ["index_code", *keys] + (["Data"] if with_date else [])
    return rows.groupBy(*group).agg(F.sum("quantidade").alias(total))


def current_totals(history: DataFrame, as_of: dt.date | str | None = None,
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per index, company, ``Data`` and sector on the latest date: ``quantidade_total``.

    Share classes and repeated rows add up; a null company or sector forms its
    own group; the total is null when every quantity is null.
    """
    totals = _group_totals(tag_newest_two(history, as_of, ranks=(1,)), 1, keys, "quantidade_total", with_date=True)
    return totals.select("index_code", keys[0], "Data", *keys[1:], "quantidade_total")


def previous_totals(history: DataFrame, as_of: dt.date | str | None = None,
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per index, company and sector on the previous date: ``quantidade_total_previous``."""
    return _group_totals(tag_newest_two(history, as_of, ranks=(2,)), 2, keys, "quantidade_total_previous", with_date=False)


def join_previous_totals(current: DataFrame, previous: DataFrame,
                         keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Attach the previous total to each current total; unmatched current rows stay.

    The equi-join never matches a null company or sector, and previous groups
    without a current group give no row.
    """
    joined = current.join(previous, ["index_code", *keys], "left")
    return joined.select("index_code", *keys, "Data", "quantidade_total", "quantidade_total_previous")


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def compare_newest_two(tagged: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, measure: str = "theoretical_qty",
                       total: str = "quantidade_total", previous: str = "quantidade_total_previous",
                       diff: str = "diff_quantidade") -> DataFrame:
    """Latest totals per (index, keys) with the previous date's total and the change.

    One aggregation does the whole comparison: rows of both dates are summed by
    (index, keys) with the date rank as a condition. A group with a null key is
    split by rank as well, so it never finds a previous total, just as a null
    never matches in a join. Groups absent on the latest date give no row.
    """
    split = F.when(_any_null(keys), F.col("rank"))
    on_latest = F.col("rank") == 1
    grouped = tagged.groupBy("index_code", *keys, split.alias("_null_key_rank")).agg(
        F.max(F.when(on_latest, F.col("date"))).alias("_latest"),
        F.sum(F.when(on_latest, F.col(measure))).alias(total),
        F.sum(F.when(F.col("rank") == 2, F.col(measure))).alias(previous),
    )
    return (grouped.where(F.col("_latest").isNotNull())
            .select("index_code", *keys, format_snapshot_date("_latest").alias("Data"), total, previous,
                    null_guarded_diff(total, previous).alias(diff)))


def snapshot_delta(history: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Newest totals per index, company and sector, and the change since the previous date.

    Output columns: index_code, empresa, Setor, Data, quantidade_total,
    quantidade_total_previous, diff_quantidade. The change is 0 for a group that
    is new on the latest date (a sector change counts as new) and null when the
    latest total is null but a previous one exists. With ``as_of`` the result is
    the one a run on that cut-off date would have produced.
    """
    tagged = rename_for_refine(tag_newest_two(history, as_of))
    return compare_newest_two(tagged, measure="quantidade")


def first_snapshot_default(history: DataFrame) -> DataFrame:
    """Refine as on a first run, from each index's latest date alone.

    Every previous total is null and every change is a 64-bit 0, in the same
    seven-column schema as :func:`snapshot_delta`.
    """
    tagged = rename_for_refine(tag_newest_two(history, ranks=(1,)))
    return compare_newest_two(tagged, measure="quantidade")


def delta_all_dates(history: DataFrame) -> DataFrame:
    """Totals and change for every valid date of every index (a backfill).

    Each date D is compared with its index's previous valid date. Every row is
    emitted once for its own date and once, as the previous total, for the next
    date of its index; one aggregation then pairs them, with no self-join.
    The row set for each index's greatest date equals :func:`snapshot_delta`.
    """
    nxt = Window.partitionBy("index_code").orderBy("date")
    dates = index_dates(history).select("index_code", "Data", "date", F.lead("date").over(nxt).alias("next_date"))
    roles = F.array(
        F.struct(F.col("date").alias("at"), F.lit(1).alias("rank")),
        F.struct(F.col("next_date").alias("at"), F.lit(2).alias("rank")),
    )
    emitted = (join_small(rename_for_refine(history), dates, ["index_code", "Data"])
               .select("index_code", "empresa", "Setor", "quantidade", F.explode(roles).alias("role"))
               .where(F.col("role.at").isNotNull())
               .select("index_code", "empresa", "Setor", "quantidade",
                       F.col("role.at").alias("date"), F.col("role.rank").alias("rank")))
    return compare_by_date(emitted)


def compare_by_date(emitted: DataFrame) -> DataFrame:
    """Totals per index, company, sector and ``date``, with the previous totals and the change.

    Rows of ``rank`` 1 are those of the date, rows of rank 2 those that it is compared with. A null company or
    sector never finds a previous total, and groups without rows of the date itself give nothing.
    """
    split = F.when(_any_null(DEFAULT_KEYS), F.col("rank"))
    grouped = emitted.groupBy("index_code", "empresa", "Setor", "date", split.alias("_null_key_rank")).agg(
        F.max((F.col("rank") == 1).cast("int")).alias("_present"),
        F.sum(F.when(F.col("rank") == 1, F.col("quantidade"))).alias("quantidade_total"),
        F.sum(F.when(F.col("rank") == 2, F.col("quantidade"))).alias("quantidade_total_previous"),
    )
    return (grouped.where(F.col("_present") == 1)
            .select("index_code", "empresa", "Setor", format_snapshot_date("date").alias("Data"),
                    "quantidade_total", "quantidade_total_previous",
                    null_guarded_diff("quantidade_total", "quantidade_total_previous").alias("diff_quantidade")))
