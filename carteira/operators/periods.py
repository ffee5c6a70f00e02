"""The stored history told as periods and changes instead of daily copies.

Text dates are parsed once per index and day. An index's valid dates are numbered, so that rows on neighbouring dates
have neighbouring numbers, whatever calendar days lie between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.text import compose, tidy_text
from carteira.operators.joins import join_small, together
from carteira.operators.snapshots import index_dates, with_parsed_date

# What an index shows of a ticker on a date.
ENTRY = ["index_code", "ticker", "company", "Tipo", "theoretical_qty", "Setor"]


def numbered_dates(history: DataFrame) -> DataFrame:
    """Per index and valid ``Data`` text its ``date``, its ``number`` from 1 and the index's ``last_number``."""
    dates = index_dates(history).select("index_code", "Data", "date")
    of_index = Window.partitionBy("index_code")
    return dates.withColumns({"number": F.row_number().over(of_index.orderBy("date")),
                              "last_number": F.count(F.lit(1)).over(of_index).cast("int")})


def holding_periods(history: DataFrame) -> DataFrame:
    """Periods in which an index held a ticker with unchanged details.

    An entry is a distinct combination of :data:`ENTRY`, nulls being equal. Per entry and longest unbroken run of the
    index's valid dates that show it: ``valid_from``, ``valid_to``, the number of ``dates`` in between, and
    ``is_current`` when the run reaches the index's newest date. Listing each period at every date of its index gives
    back the distinct entries of every day. Rows with an invalid date are ignored; repeated rows change nothing.

    All steps after the first exchange work within one entry, so rows move once.
    """
    dated = join_small(history.select(*ENTRY, "Data"), numbered_dates(history), ["index_code", "Data"])
    seen = together(dated, history, "index_code", "ticker").groupBy(*ENTRY, "last_number").agg(F.sort_array(F.collect_set(F.struct("number", "date"))).alias("seen"))
    # In an unbroken run the date's number grows as fast as its position.
    steps = seen.select(*ENTRY, "last_number", F.posexplode("seen").alias("position", "on"))
    runs = steps.groupBy(*ENTRY, "last_number", (F.col("on.number") - F.col("position")).alias("run")).agg(
        F.min("on.date").alias("valid_from"), F.max("on.date").alias("valid_to"), F.count(F.lit(1)).alias("dates"),
        F.max("on.number").alias("to_number"))
    return runs.select(*ENTRY, "valid_from", "valid_to", "dates", (F.col("to_number") == F.col("last_number")).alias("is_current"))


def weight_change_attribution(history: DataFrame) -> DataFrame:
    """Why a ticker's index weight changed since the index's previous date: by quantity or by relative price.

    One row per index, ticker and valid date, where the ticker is also on the index's previous valid date. The weight
    that the ticker would show with its former quantity splits the change: up to it the price moved, from it on the
    quantity. Both effects are rounded to 6 decimals, and null when a weight or quantity is missing or the quantity
    is 0. Repeated rows are copies, so the greatest values count.
    """
    dated = join_small(history.where("ticker IS NOT NULL").select("index_code", "ticker", "Data", "theoretical_qty", "weight_pct"),
                       numbered_dates(history).drop("last_number"), ["index_code", "Data"])
    # One exchange serves both the aggregation and the window.
    daily = together(dated, history, "index_code", "ticker").groupBy("index_code", "ticker", "date", "number").agg(
        F.max("theoretical_qty").alias("quantity"), F.max("weight_pct").alias("weight"))
    order = Window.partitionBy("index_code", "ticker").orderBy("number")
    before = F.lag(F.struct("number", "quantity", "weight")).over(order)
    both = daily.withColumn("before", before).where(F.col("before.number") == F.col("number") - 1)
    kept = F.try_divide(F.col("weight") * F.col("before.quantity"), F.col("quantity"))
    complete = F.col("before.weight").isNotNull()
    return both.select("index_code", "ticker", "date", F.col("before.weight").alias("weight_previous"), "weight",
                       F.when(complete, F.round(F.col("weight") - kept, 6)).alias("quantity_effect"),
                       F.round(kept - F.col("before.weight"), 6).alias("price_effect"))


def security_master(history: DataFrame) -> DataFrame:
    """Each ticker's company, share class and sector over time, as most indexes show them.

    On each valid date on which any index has the ticker, ``company`` (in upper case), ``Tipo`` and ``Setor`` are
    separately the tidied text that most indexes show, ties going to the least text; without any, the ticker's
    previous value stays. One row per ticker and longest run of its dates with the same three values, nulls being
    equal: ``valid_from``, ``valid_to``, and ``is_current`` for its last run.
    """
    details = {"company": F.upper(tidy_text("company")), "Tipo": tidy_text("Tipo"), "Setor": tidy_text("Setor")}
    shown = with_parsed_date(history).where("date IS NOT NULL AND ticker IS NOT NULL").select(
        "ticker", "date", "index_code", *(text.alias(name) for name, text in details.items()))
    votes = shown.select("ticker", "date", "index_code", F.inline(F.array(
        *(F.struct(F.lit(name).alias("detail"), F.col(name).alias("value")) for name in details))))
    counted = votes.groupBy("ticker", "date", "detail", "value").agg(F.count_distinct("index_code").alias("indexes"))

    def most_shown(name: str):
        shown_by = F.when((F.col("detail") == name) & F.col("value").isNotNull(), F.struct(-F.col("indexes"), "value"))
        return F.min(shown_by)["value"].alias(name)

    daily = counted.groupBy("ticker", "date").agg(*map(most_shown, details))
    by_date = Window.partitionBy("ticker").orderBy("date")
    filled = daily.select("ticker", "date", *(F.last(name, ignorenulls=True).over(by_date).alias(name) for name in details))
    state = F.struct(*details)
    started = filled.withColumn("starts", (~state.eqNullSafe(F.lag(state).over(by_date))).cast("int"))
    numbered = started.withColumns({"run": F.sum("starts").over(by_date),
                                    "last_date": F.max("date").over(Window.partitionBy("ticker"))})
    return numbered.groupBy("ticker", *details, "run", "last_date").agg(
        F.min("date").alias("valid_from"), F.max("date").alias("valid_to")).select(
            "ticker", *details, "valid_from", "valid_to", (F.col("valid_to") == F.col("last_date")).alias("is_current"))


def sector_hierarchy_totals(history: DataFrame) -> DataFrame:
    """Tickers, quantity and weight at every level of the sector hierarchy, per index and valid date.

    ``Setor`` reads "Group / Subgroup"; without a slash all of it is the group. ``level`` is index, group or subgroup
    and tells a total from a group whose label is null. Repeated rows add up. One pass serves all levels: rows are
    summed per ticker and subgroup first, and the levels are totals of that. A ticker counts where it stands first in a
    level's group, so no task holds the tickers of all groups and levels in memory.
    """
    parts = F.split("Setor", "/", 2)
    labels = {name: F.nullif(compose(F.trim(F.get(parts, F.lit(i)))), F.lit(""))
              for i, name in enumerate(("sector_group", "subgroup"))}
    rows = with_parsed_date(history).where("date IS NOT NULL").select(
        "index_code", "date", "ticker", "theoretical_qty", "weight_pct", *(c.alias(name) for name, c in labels.items()))
    per_ticker = together(rows, history, "index_code", "date").groupBy("index_code", "date", *labels, "ticker").agg(
        F.sum("theoretical_qty").alias("quantity"), F.sum("weight_pct").alias("weight"))
    # Both windows need the same order, so the rows are sorted once.
    in_index = Window.partitionBy("index_code", "date", "ticker").orderBy("sector_group", "subgroup")
    in_group = Window.partitionBy("index_code", "date", "ticker", "sector_group").orderBy("subgroup")
    placed = per_ticker.withColumns({"first_in_index": F.row_number().over(in_index) == 1, "first_in_group": F.row_number().over(in_group) == 1})
    # Unlike grouping sets, this leaves index and date as they are, so the rows stay where they lie.
    none = F.lit(None).cast("string")
    levels = F.inline(F.array(*(
        F.struct(F.lit(level).alias("level"), group.alias("sector_group"), sub.alias("subgroup"), first.alias("first")) for level, group, sub, first in (
            ("index", none, none, F.col("first_in_index")), ("group", F.col("sector_group"), none, F.col("first_in_group")),
            ("subgroup", F.col("sector_group"), F.col("subgroup"), F.lit(True))))))
    return placed.select("index_code", "date", "ticker", "quantity", "weight", levels).groupBy(
        "index_code", "date", "level", *labels).agg(
            F.count_if(F.col("first") & F.col("ticker").isNotNull()).alias("tickers"), F.sum("quantity").alias("quantity"),
            F.sum("weight").alias("weight"))
