"""Readers for the captured pages, the stored history and the refined table."""

from carteira.sources.tables import read_history, read_index_pages, read_refined, table_path

__all__ = ["read_history", "read_index_pages", "read_refined", "table_path"]
