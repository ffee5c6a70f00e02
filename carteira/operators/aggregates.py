"""Aggregation by a list of (column, function) pairs, as the refine job applies it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (column, aggregate function name, output name); "*" stands for the whole row.
Aggregate = tuple[str, str, str]


def _expr(column: str, function: str, alias: str):
    arg = F.lit(1) if column == "*" else F.col(column)
    return F.call_function(function, arg).alias(alias)


def grouped_aggregate(df: DataFrame, keys: Sequence[str], aggregates: Sequence[Aggregate]) -> DataFrame:
    """Apply each aggregate per group of ``keys``; with no keys, one row overall.

    Any one-argument Spark SQL aggregate can be named, e.g. ``sum``, ``max`` or
    ``count``. Null keys form their own groups. Sums of 64-bit columns fail on
    overflow under ANSI mode instead of wrapping.
    """
    exprs = [_expr(*a) for a in aggregates]
    return df.groupBy(*keys).agg(*exprs) if keys else df.agg(*exprs)


def global_aggregate(df: DataFrame, aggregates: Sequence[Aggregate]) -> DataFrame:
    """The aggregates over the whole frame: exactly one row, even when it is empty."""
    return grouped_aggregate(df, [], aggregates)


# Sums and counts per index, date text and sector of the stored history.
HISTORY_GROUP_KEYS = ("index_code", "Data", "Setor")
HISTORY_GROUP_AGGREGATES: tuple[Aggregate, ...] = (
    ("theoretical_qty", "sum", "qty_sum"),
    ("weight_pct", "sum", "weight_sum"),
    ("*", "count", "rows"),
)
HISTORY_TOTAL_AGGREGATES: tuple[Aggregate, ...] = (
    ("*", "count", "rows"),
    ("theoretical_qty", "sum", "qty_sum"),
    ("theoretical_qty", "max", "qty_max"),
    ("weight_pct", "sum", "weight_sum"),
)
