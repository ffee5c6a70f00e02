"""Reference SQL, in DuckDB's dialect, for aggregates and projections of the history."""

GROUPED_AGGREGATE = """
SELECT index_code, Data, Setor, CAST(SUM(theoretical_qty) AS BIGINT) AS qty_sum, SUM(weight_pct) AS weight_sum,
       COUNT(*) AS rows
FROM holding_snapshots GROUP BY index_code, Data, Setor
"""

GLOBAL_AGGREGATE = """
SELECT COUNT(*) AS rows, CAST(SUM(theoretical_qty) AS BIGINT) AS qty_sum, MAX(theoretical_qty) AS qty_max,
       SUM(weight_pct) AS weight_sum
FROM holding_snapshots
"""

CONFORM_SCHEMA = """
SELECT index_code, snapshot_date, ticker, company, Tipo, theoretical_qty, weight_pct, Data, Setor,
       sector_weight_pct, sector_cum_weight_pct
FROM holding_snapshots
"""

SELECT_COLUMNS = """
SELECT index_code, snapshot_date, ticker, Setor, sector_weight_pct, sector_cum_weight_pct FROM holding_snapshots
"""

RENAME_COLUMNS = """
SELECT index_code, snapshot_date, ticker AS codigo, company AS empresa, theoretical_qty AS quantidade, Data, Setor
FROM holding_snapshots
"""

# Per distinct source_file: rows, summed quantity and rows without a date text.
FILE_SUMMARY = """
SELECT source_file, COUNT(*) AS rows, CAST(SUM(theoretical_qty) AS BIGINT) AS qty_sum,
       COUNT(*) FILTER (WHERE Data IS NULL) AS null_data
FROM holding_snapshots GROUP BY source_file
"""
