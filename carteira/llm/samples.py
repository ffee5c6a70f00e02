"""Bounded samples for fitting models, and the split between training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``; all rows where there are fewer.

    The choice needs a count but no shuffle, and is the same in every run.
    """
    count = rows.count()
    if count <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * limit / count))


def id_remainder(divisor: int, key: str = "doc_id") -> Column:
    """The remainder that splits rows into training and held-out ones: crc32 of the id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(divisor))
