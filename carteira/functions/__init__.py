"""Column -> Column functions: dates, locale numbers, HTML cells and changes."""

from carteira.functions.dates import format_snapshot_date, parse_snapshot_date

__all__ = [
    "format_snapshot_date",
    "parse_snapshot_date",
]
