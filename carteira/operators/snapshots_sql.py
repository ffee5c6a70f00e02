"""Reference SQL, in DuckDB's dialect, for the snapshot operators.

Each constant states over the raw tables, registered as views under their own
names, what the matching operator returns; the tests compare the two.
"""

# Parsed Data: exact dd-MM-yyyy text naming a real day, else null.
VALID_DATE = (
    "CASE WHEN regexp_full_match(Data, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "THEN CAST(try_strptime(Data, '%d-%m-%Y') AS DATE) END"
)


def _ranked(cutoff: str = "") -> str:
    bound = f" AND d <= DATE '{cutoff}'" if cutoff else ""
    return f"""
v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots),
r AS (SELECT index_code, d, row_number() OVER (PARTITION BY index_code ORDER BY d DESC) AS rk
      FROM (SELECT DISTINCT index_code, d FROM v WHERE d IS NOT NULL{bound}))
"""


_RANKED = _ranked()

LATEST_SNAPSHOT_DATE = f"""
WITH {_RANKED}
SELECT index_code, d AS latest FROM r WHERE rk = 1
"""

PREVIOUS_SNAPSHOT_DATE = f"""
WITH {_RANKED}
SELECT a.index_code, a.d AS latest, b.d AS previous
FROM r a LEFT JOIN r b ON a.index_code = b.index_code AND b.rk = 2
WHERE a.rk = 1
"""

ROWS_ON_LATEST = f"""
WITH {_RANKED}
SELECT index_code, snapshot_date, ticker, company, Tipo, theoretical_qty, weight_pct, Data, Setor,
       sector_weight_pct, sector_cum_weight_pct, source_file, loaded_at
FROM v JOIN r USING (index_code, d) WHERE rk = 1
"""

ROWS_ON_PREVIOUS_DATE = f"""
WITH {_RANKED}
SELECT index_code, snapshot_date, ticker, company, Tipo, theoretical_qty, weight_pct, Data, Setor,
       sector_weight_pct, sector_cum_weight_pct, source_file, loaded_at
FROM v JOIN r USING (index_code, d) WHERE rk = 2
"""

ROWS_BEFORE_LATEST = f"""
WITH {_RANKED}
SELECT index_code, d AS date, COUNT(*) AS rows, CAST(SUM(theoretical_qty) AS BIGINT) AS qty_sum
FROM v JOIN r USING (index_code, d) WHERE rk > 1
GROUP BY index_code, d
"""

_TOTALS = """
cur AS (SELECT v.index_code, company AS empresa, Setor, Data, CAST(SUM(theoretical_qty) AS BIGINT) AS quantidade_total
        FROM v JOIN r USING (index_code, d) WHERE rk = 1 GROUP BY v.index_code, company, Setor, Data),
prev AS (SELECT v.index_code, company AS empresa, Setor, CAST(SUM(theoretical_qty) AS BIGINT) AS quantidade_total_previous
         FROM v JOIN r USING (index_code, d) WHERE rk = 2 GROUP BY v.index_code, company, Setor)
"""

CURRENT_TOTALS = f"""
WITH {_RANKED}, {_TOTALS}
SELECT index_code, empresa, Data, Setor, quantidade_total FROM cur
"""

PREVIOUS_TOTALS = f"""
WITH {_RANKED}, {_TOTALS}
SELECT index_code, empresa, Setor, quantidade_total_previous FROM prev
"""

JOIN_PREVIOUS_TOTALS = f"""
WITH {_RANKED}, {_TOTALS}
SELECT cur.index_code, cur.empresa, cur.Setor, cur.Data, quantidade_total, quantidade_total_previous
FROM cur LEFT JOIN prev ON cur.index_code = prev.index_code AND cur.empresa = prev.empresa AND cur.Setor = prev.Setor
"""

SNAPSHOT_DELTA = f"""
WITH {_RANKED}, {_TOTALS}
SELECT cur.index_code, cur.empresa, cur.Setor, cur.Data, quantidade_total, quantidade_total_previous,
       CASE WHEN quantidade_total_previous IS NULL THEN 0
            ELSE quantidade_total - quantidade_total_previous END AS diff_quantidade
FROM cur LEFT JOIN prev ON cur.index_code = prev.index_code AND cur.empresa = prev.empresa AND cur.Setor = prev.Setor
"""

SNAPSHOT_DELTA_AS_OF_2025_03_10 = SNAPSHOT_DELTA.replace(_RANKED, _ranked("2025-03-10"))

FIRST_SNAPSHOT_DEFAULT = f"""
WITH {_RANKED}, {_TOTALS}
SELECT index_code, empresa, Setor, Data, quantidade_total,
       CAST(NULL AS BIGINT) AS quantidade_total_previous, CAST(0 AS BIGINT) AS diff_quantidade
FROM cur
"""

DELTA_ALL_DATES = f"""
WITH v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots),
dates AS (SELECT index_code, d, lag(d) OVER (PARTITION BY index_code ORDER BY d) AS prev_d
          FROM (SELECT DISTINCT index_code, d FROM v WHERE d IS NOT NULL)),
g AS (SELECT index_code, company AS empresa, Setor, d, CAST(SUM(theoretical_qty) AS BIGINT) AS total
      FROM v WHERE d IS NOT NULL GROUP BY index_code, company, Setor, d)
SELECT g.index_code, g.empresa, g.Setor, strftime(g.d, '%d-%m-%Y') AS Data, g.total AS quantidade_total,
       p.total AS quantidade_total_previous,
       CASE WHEN p.total IS NULL THEN 0 ELSE g.total - p.total END AS diff_quantidade
FROM g JOIN dates USING (index_code, d)
LEFT JOIN g p ON p.index_code = g.index_code AND p.empresa = g.empresa AND p.Setor = g.Setor AND p.d = dates.prev_d
"""
