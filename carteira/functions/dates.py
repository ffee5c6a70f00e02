"""Snapshot dates as day-month-year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a snapshot date, in the Data column and in raw file names.
SNAPSHOT_DATE_FORMAT = "dd-MM-yyyy"

# Exactly two-digit day, two-digit month and four-digit year.
_SNAPSHOT_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_snapshot_date(text: Column | str) -> Column:
    """Parse ``dd-MM-yyyy`` text into a date; anything else becomes null.

    The text must be exactly two-digit day, hyphen, two-digit month, hyphen,
    four-digit year and name a real calendar day, so ``31-04-2025``,
    ``2025-03-10``, ``1-3-2025`` and empty text give null. Never fails.
    """
    text = _col(text)
    return F.when(text.rlike(_SNAPSHOT_DATE_SHAPE), F.try_to_date(text, SNAPSHOT_DATE_FORMAT))


def format_snapshot_date(date: Column | str | None = None) -> Column:
    """Format a date as ``dd-MM-yyyy``; today's date when none is given."""
    date = F.current_date() if date is None else _col(date)
    return F.date_format(date, SNAPSHOT_DATE_FORMAT)
