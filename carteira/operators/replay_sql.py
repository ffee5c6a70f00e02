"""Reference SQL, in DuckDB's dialect, for the replayed published table: it steps through every run."""

from carteira.operators.snapshots_sql import VALID_DATE

PUBLISHED_HISTORY = f"""
WITH v AS (SELECT *, {VALID_DATE} AS d FROM holding_snapshots),
runs AS (SELECT DISTINCT index_code, loaded_at AS t FROM holding_snapshots),
landed AS (SELECT index_code, d, min(loaded_at) AS first FROM v WHERE d IS NOT NULL GROUP BY 1, 2),
known AS (SELECT r.index_code, t, d, row_number() OVER (PARTITION BY r.index_code, t ORDER BY d DESC) AS rk
          FROM runs r JOIN landed l ON r.index_code = l.index_code AND first <= t),
state AS (SELECT a.index_code, a.t, a.d, b.d AS before FROM known a
          LEFT JOIN known b ON a.index_code = b.index_code AND a.t = b.t AND b.rk = 2 WHERE a.rk = 1),
last AS (SELECT * FROM state QUALIFY row_number() OVER (PARTITION BY index_code, d ORDER BY t DESC) = 1),
cur AS (SELECT l.index_code, l.d, company AS empresa, Setor, CAST(sum(theoretical_qty) AS BIGINT) AS total
        FROM last l JOIN v ON v.index_code = l.index_code AND v.d = l.d AND loaded_at <= t GROUP BY ALL),
prev AS (SELECT l.index_code, l.d, company AS empresa, Setor, CAST(sum(theoretical_qty) AS BIGINT) AS total
         FROM last l JOIN v ON v.index_code = l.index_code AND v.d = l.before AND loaded_at <= t GROUP BY ALL)
SELECT c.index_code, c.empresa, c.Setor, strftime(c.d, '%d-%m-%Y') AS Data, c.total AS quantidade_total,
       p.total AS quantidade_total_previous, CASE WHEN p.total IS NULL THEN 0 ELSE c.total - p.total END AS diff_quantidade
FROM cur c LEFT JOIN prev p ON c.index_code = p.index_code AND c.d = p.d AND c.empresa = p.empresa AND c.Setor = p.Setor
"""
