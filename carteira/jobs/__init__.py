"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``index_pages.parquet``, ``holding_snapshots.parquet`` and
``refined_totals.parquet``. Jobs that write keep their output in a new folder
under the session's checkpoint folder (see :func:`carteira.session.run_dir`).
"""
