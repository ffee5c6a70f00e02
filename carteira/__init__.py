"""carteira: Spark jobs for periodic snapshots of stock-index composition.

The library turns captured HTML pages of an index's two views (by ticker and by
sector) into typed daily snapshots, stores them as a dated Parquet history, and
refines that history into per-company and per-sector totals with their change
since the index's previous snapshot. Results are quality-checked and published
as partitioned catalog tables, in batch or as a Structured Streaming job.

Every function is DataFrame -> DataFrame or Column -> Column; only the sinks and
streams in :mod:`carteira.sinks` and :mod:`carteira.streaming` run actions.
"""

__version__ = "0.1.0"
