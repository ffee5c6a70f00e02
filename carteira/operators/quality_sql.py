"""Reference SQL, in DuckDB's dialect, for the history quality checks."""

from carteira.operators.snapshots_sql import VALID_DATE

BAD_DATE_ROWS = f"""
SELECT index_code, snapshot_date, ticker, Data, source_file FROM holding_snapshots WHERE ({VALID_DATE}) IS NULL
"""

DATE_TEXT_REPORT = f"""
SELECT Data, {VALID_DATE} AS parsed, COUNT(*) AS rows FROM holding_snapshots GROUP BY Data
"""

SNAPSHOT_DATE_LABELS = """
SELECT snapshot_date, strftime(snapshot_date, '%d-%m-%Y') AS Data, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE Data IS DISTINCT FROM strftime(snapshot_date, '%d-%m-%Y')) AS label_differs
FROM holding_snapshots GROUP BY snapshot_date
"""

DATE_LABEL_MISMATCH = f"""
WITH v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots)
SELECT source_file, index_code, snapshot_date, Data, COUNT(*) AS rows, CAST(MAX(d) - snapshot_date AS INTEGER) AS days
FROM v WHERE d IS NOT NULL AND d <> snapshot_date
GROUP BY source_file, index_code, snapshot_date, Data
"""

DUPLICATE_SNAPSHOT_ROWS = """
SELECT index_code, snapshot_date, ticker, theoretical_qty, source_file, COUNT(*) AS copies
FROM holding_snapshots
GROUP BY ALL_COLUMNS
HAVING COUNT(*) >= 2
""".replace("ALL_COLUMNS", "index_code, snapshot_date, ticker, company, Tipo, theoretical_qty, weight_pct, Data, "
            "Setor, sector_weight_pct, sector_cum_weight_pct, source_file, loaded_at")

WEIGHT_SUM_CHECK = """
WITH d AS (SELECT DISTINCT * FROM holding_snapshots),
a AS (SELECT index_code, snapshot_date, COUNT(*) AS rows, SUM(weight_pct) AS weight_sum
      FROM holding_snapshots GROUP BY index_code, snapshot_date),
b AS (SELECT index_code, snapshot_date, COUNT(*) AS distinct_rows, SUM(weight_pct) AS weight_sum_distinct
      FROM d GROUP BY index_code, snapshot_date)
SELECT index_code, snapshot_date, rows, distinct_rows, weight_sum, weight_sum_distinct
FROM a JOIN b USING (index_code, snapshot_date)
"""

REPEATED_SNAPSHOTS = f"""
WITH v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots),
c AS (SELECT DISTINCT index_code, d, ticker, theoretical_qty, Setor FROM v WHERE d IS NOT NULL),
dates AS (SELECT index_code, d, lag(d) OVER (PARTITION BY index_code ORDER BY d) AS p
          FROM (SELECT DISTINCT index_code, d FROM c))
SELECT index_code, d AS date, p AS previous_date,
       NOT EXISTS (SELECT 1 FROM c x WHERE x.index_code = dates.index_code AND x.d = dates.d
                   AND NOT EXISTS (SELECT 1 FROM c y WHERE y.index_code = x.index_code AND y.d = dates.p
                                   AND y.ticker IS NOT DISTINCT FROM x.ticker
                                   AND y.theoretical_qty IS NOT DISTINCT FROM x.theoretical_qty
                                   AND y.Setor IS NOT DISTINCT FROM x.Setor))
   AND NOT EXISTS (SELECT 1 FROM c y WHERE y.index_code = dates.index_code AND y.d = dates.p
                   AND NOT EXISTS (SELECT 1 FROM c x WHERE x.index_code = y.index_code AND x.d = dates.d
                                   AND y.ticker IS NOT DISTINCT FROM x.ticker
                                   AND y.theoretical_qty IS NOT DISTINCT FROM x.theoretical_qty
                                   AND y.Setor IS NOT DISTINCT FROM x.Setor)) AS identical
FROM dates WHERE p IS NOT NULL
"""

LATE_SNAPSHOT_FILES = """
WITH f AS (SELECT source_file, MIN(index_code) AS index_code, MIN(snapshot_date) AS snapshot_date,
                  MIN(loaded_at) AS loaded_at FROM holding_snapshots GROUP BY source_file)
SELECT a.source_file, a.index_code, a.snapshot_date, a.loaded_at, COUNT(*) AS overtaken_by
FROM f a JOIN f b ON a.index_code = b.index_code AND b.snapshot_date > a.snapshot_date AND b.loaded_at < a.loaded_at
GROUP BY a.source_file, a.index_code, a.snapshot_date, a.loaded_at
"""

SECTOR_ACCUMULATED_WEIGHT_CHECK = """
WITH d AS (SELECT DISTINCT * FROM holding_snapshots
           WHERE Setor IS NOT NULL AND sector_weight_pct IS NOT NULL AND sector_cum_weight_pct IS NOT NULL),
g AS (SELECT index_code, snapshot_date, Setor,
             abs(sector_cum_weight_pct - coalesce(lag(sector_cum_weight_pct) OVER (
                 PARTITION BY index_code, snapshot_date, Setor ORDER BY sector_cum_weight_pct, ticker,
                 sector_weight_pct, company, theoretical_qty, source_file), 0) - sector_weight_pct) AS gap
      FROM d)
SELECT index_code, snapshot_date, Setor, COUNT(*) AS rows, round(MAX(gap), 3) AS max_gap
FROM g GROUP BY index_code, snapshot_date, Setor
"""
