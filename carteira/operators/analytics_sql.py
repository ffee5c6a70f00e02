"""Reference SQL, in DuckDB's dialect, for the composition analytics."""

from carteira.operators.snapshots_sql import VALID_DATE

_LATEST = f"""
v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots),
lt AS (SELECT index_code, MAX(d) AS d FROM v WHERE d IS NOT NULL GROUP BY index_code),
l AS (SELECT v.* FROM v JOIN lt USING (index_code, d))
"""

_TWO = f"""
v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots),
r AS (SELECT index_code, d, row_number() OVER (PARTITION BY index_code ORDER BY d DESC) AS rk
      FROM (SELECT DISTINCT index_code, d FROM v WHERE d IS NOT NULL)),
t AS (SELECT v.*, rk FROM v JOIN r USING (index_code, d) WHERE rk <= 2)
"""

INDEX_SIZE_OVER_TIME = f"""
WITH v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots)
SELECT index_code, d AS date, COUNT(DISTINCT ticker) AS tickers, COUNT(DISTINCT company) AS companies,
       COUNT(*) AS rows, CAST(SUM(theoretical_qty) AS BIGINT) AS qty_sum
FROM v WHERE d IS NOT NULL GROUP BY index_code, d
"""

COMPANY_PRESENCE_GAPS = f"""
WITH v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots),
idx AS (SELECT DISTINCT index_code, d FROM v WHERE d IS NOT NULL),
c AS (SELECT index_code, company, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(DISTINCT d) AS dates_present
      FROM v WHERE d IS NOT NULL AND company IS NOT NULL GROUP BY index_code, company)
SELECT c.index_code, c.company AS empresa, first_date, last_date, dates_present,
       (SELECT COUNT(*) FROM idx WHERE idx.index_code = c.index_code AND idx.d BETWEEN first_date AND last_date)
         - dates_present AS dates_missing
FROM c
"""

COMPANY_QUANTITY_HISTORY = f"""
WITH v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots),
g AS (SELECT index_code, company, d, CAST(SUM(theoretical_qty) AS BIGINT) AS quantity
      FROM v WHERE d IS NOT NULL AND company IS NOT NULL GROUP BY index_code, company, d)
SELECT index_code, company AS empresa, d AS date, quantity,
       lag(d) OVER w AS last_seen, quantity - lag(quantity) OVER w AS change
FROM g WINDOW w AS (PARTITION BY index_code, company ORDER BY d)
"""

SECTOR_SHARE_OF_INDEX = f"""
WITH {_LATEST},
s AS (SELECT index_code, Setor, CAST(SUM(theoretical_qty) AS BIGINT) AS sector_qty, SUM(weight_pct) AS weight_sum
      FROM l GROUP BY index_code, Setor),
tot AS (SELECT index_code, SUM(theoretical_qty) AS total FROM l GROUP BY index_code)
SELECT s.index_code, Setor, sector_qty,
       CASE WHEN total <> 0 THEN CAST(sector_qty AS DOUBLE) / CAST(total AS DOUBLE) END AS qty_share, weight_sum
FROM s JOIN tot USING (index_code)
"""

INDEX_OVERLAP = f"""
WITH {_LATEST},
m AS (SELECT DISTINCT index_code, ticker FROM l WHERE ticker IS NOT NULL),
sz AS (SELECT index_code, COUNT(*) AS n FROM m GROUP BY index_code),
p AS (SELECT a.index_code AS index_a, b.index_code AS index_b, COUNT(*) AS shared
      FROM m a JOIN m b ON a.ticker = b.ticker AND a.index_code < b.index_code GROUP BY 1, 2)
SELECT index_a, index_b, shared, sa.n + sb.n - shared AS union_size,
       CAST(shared AS DOUBLE) / (sa.n + sb.n - shared) AS jaccard
FROM p JOIN sz sa ON sa.index_code = index_a JOIN sz sb ON sb.index_code = index_b
"""

COMPANY_CROSS_INDEX_EXPOSURE = f"""
WITH {_LATEST}
SELECT company AS empresa, COUNT(DISTINCT index_code) AS indexes, COUNT(DISTINCT ticker) AS tickers,
       CAST(SUM(theoretical_qty) AS BIGINT) AS total_qty
FROM l WHERE company IS NOT NULL GROUP BY company
"""

SECTOR_DELTA = f"""
WITH {_TWO},
cur AS (SELECT index_code, Setor, strftime(MAX(d), '%d-%m-%Y') AS Data, COUNT(DISTINCT company) AS companies,
               CAST(SUM(theoretical_qty) AS BIGINT) AS sector_total
        FROM t WHERE rk = 1 GROUP BY index_code, Setor),
prev AS (SELECT index_code, Setor, CAST(SUM(theoretical_qty) AS BIGINT) AS sector_total_previous
         FROM t WHERE rk = 2 GROUP BY index_code, Setor)
SELECT cur.index_code, cur.Setor, Data, companies, sector_total, sector_total_previous,
       CASE WHEN sector_total_previous IS NULL THEN 0 ELSE sector_total - sector_total_previous END AS diff
FROM cur LEFT JOIN prev ON cur.index_code = prev.index_code AND cur.Setor = prev.Setor
"""

CONSTITUENT_CHANGES = f"""
WITH {_TWO},
two AS (SELECT index_code FROM r WHERE rk = 2),
k AS (SELECT index_code, ticker,
             MAX(CASE WHEN rk = 1 THEN 1 ELSE 0 END) AS in_l, MAX(CASE WHEN rk = 2 THEN 1 ELSE 0 END) AS in_p,
             CAST(SUM(CASE WHEN rk = 1 THEN theoretical_qty END) AS BIGINT) AS qty_latest,
             CAST(SUM(CASE WHEN rk = 2 THEN theoretical_qty END) AS BIGINT) AS qty_previous
      FROM t WHERE ticker IS NOT NULL GROUP BY index_code, ticker)
SELECT index_code, ticker,
       CASE WHEN in_l = 1 AND in_p = 1 THEN 'stayed' WHEN in_l = 1 THEN 'entered' ELSE 'left' END AS status,
       qty_latest, qty_previous
FROM k WHERE index_code IN (SELECT index_code FROM two)
"""

SECTOR_RECLASSIFICATIONS = f"""
WITH {_TWO},
k AS (SELECT index_code, company,
             MAX(CASE WHEN rk = 1 THEN 1 ELSE 0 END) AS in_l, MAX(CASE WHEN rk = 2 THEN 1 ELSE 0 END) AS in_p,
             list_sort(list_distinct(list(CASE WHEN rk = 2 THEN Setor END))) AS sectors_previous,
             list_sort(list_distinct(list(CASE WHEN rk = 1 THEN Setor END))) AS sectors_latest
      FROM t WHERE company IS NOT NULL GROUP BY index_code, company)
SELECT index_code, company AS empresa, sectors_previous, sectors_latest
FROM k WHERE in_l = 1 AND in_p = 1 AND sectors_previous <> sectors_latest
"""

WEIGHT_VIEW_MISMATCH = """
SELECT index_code, snapshot_date, ticker, weight_pct, sector_weight_pct,
       round(sector_weight_pct - weight_pct, 6) AS difference, COUNT(*) AS rows
FROM holding_snapshots
WHERE weight_pct IS NOT NULL AND sector_weight_pct IS NOT NULL AND round(sector_weight_pct - weight_pct, 6) <> 0
GROUP BY index_code, snapshot_date, ticker, weight_pct, sector_weight_pct
"""

SHARE_CLASS_CHANGES = f"""
WITH {_TWO},
k AS (SELECT index_code, ticker,
             MAX(CASE WHEN rk = 1 THEN 1 ELSE 0 END) AS in_l, MAX(CASE WHEN rk = 2 THEN 1 ELSE 0 END) AS in_p,
             list_sort(list_distinct(list(CASE WHEN rk = 2 THEN Tipo END))) AS classes_previous,
             list_sort(list_distinct(list(CASE WHEN rk = 1 THEN Tipo END))) AS classes_latest
      FROM t WHERE ticker IS NOT NULL GROUP BY index_code, ticker)
SELECT index_code, ticker, classes_previous, classes_latest
FROM k WHERE in_l = 1 AND in_p = 1 AND classes_previous <> classes_latest
"""

WEIGHT_DRIFT = f"""
WITH {_TWO},
k AS (SELECT index_code, ticker,
             MAX(CASE WHEN rk = 1 THEN 1 ELSE 0 END) AS in_l, MAX(CASE WHEN rk = 2 THEN 1 ELSE 0 END) AS in_p,
             MAX(CASE WHEN rk = 2 THEN weight_pct END) AS weight_previous,
             MAX(CASE WHEN rk = 1 THEN weight_pct END) AS weight_latest
      FROM t WHERE ticker IS NOT NULL GROUP BY index_code, ticker),
b AS (SELECT *, round(weight_latest - weight_previous, 6) AS drift FROM k WHERE in_l = 1 AND in_p = 1)
SELECT index_code, ticker, weight_previous, weight_latest, drift,
       CAST(row_number() OVER (PARTITION BY index_code ORDER BY abs(drift) DESC NULLS LAST, ticker) AS INTEGER) AS rank
FROM b
"""

SECTOR_CONCENTRATION = f"""
WITH {_TWO},
s AS (SELECT index_code, rk, Setor, SUM(weight_pct) AS w FROM t WHERE weight_pct IS NOT NULL GROUP BY index_code, rk, Setor),
sh AS (SELECT *, CASE WHEN SUM(w) OVER (PARTITION BY index_code, rk) <> 0
                      THEN w / SUM(w) OVER (PARTITION BY index_code, rk) END AS share FROM s),
d AS (SELECT index_code, rk, COUNT(*) AS sectors, SUM(share * share) AS hhi FROM sh GROUP BY index_code, rk),
l AS (SELECT * FROM d WHERE rk = 1), p AS (SELECT * FROM d WHERE rk = 2)
SELECT l.index_code, strftime(r.d, '%d-%m-%Y') AS Data, l.sectors, round(l.hhi, 6) AS hhi,
       round(p.hhi, 6) AS hhi_previous,
       round(CASE WHEN p.hhi IS NULL THEN 0.0 ELSE l.hhi - p.hhi END, 6) AS change
FROM l JOIN r ON r.index_code = l.index_code AND r.rk = 1 LEFT JOIN p ON p.index_code = l.index_code
"""
