"""Reference SQL, in DuckDB's dialect, for the periods and changes of the history."""

from carteira.operators.snapshots_sql import VALID_DATE

_DATED = f"""
v AS (SELECT *, {VALID_DATE} AS date FROM holding_snapshots),
dates AS (SELECT index_code, date, row_number() OVER (PARTITION BY index_code ORDER BY date) AS n,
                 max(date) OVER (PARTITION BY index_code) AS newest
          FROM (SELECT DISTINCT index_code, date FROM v WHERE date IS NOT NULL))
"""

HOLDING_PERIODS = f"""
WITH {_DATED},
e AS (SELECT DISTINCT index_code, ticker, company, Tipo, theoretical_qty, Setor, date, n, newest FROM v JOIN dates USING (index_code, date)),
r AS (SELECT *, n - row_number() OVER (PARTITION BY index_code, ticker, company, Tipo, theoretical_qty, Setor ORDER BY n) AS run FROM e)
SELECT index_code, ticker, company, Tipo, theoretical_qty, Setor, min(date) AS valid_from, max(date) AS valid_to,
       count(*) AS dates, max(date) = any_value(newest) AS is_current
FROM r GROUP BY index_code, ticker, company, Tipo, theoretical_qty, Setor, run
"""

WEIGHT_CHANGE_ATTRIBUTION = f"""
WITH {_DATED},
t AS (SELECT index_code, ticker, date, n, max(theoretical_qty) AS q, max(weight_pct) AS w
      FROM v JOIN dates USING (index_code, date) GROUP BY ALL)
SELECT b.index_code, b.ticker, b.date, a.w AS weight_previous, b.w AS weight,
       CASE WHEN a.w IS NOT NULL AND b.q <> 0 THEN round(b.w - b.w * a.q / b.q, 6) END AS quantity_effect,
       CASE WHEN b.q <> 0 THEN round(b.w * a.q / b.q - a.w, 6) END AS price_effect
FROM t a JOIN t b ON a.index_code = b.index_code AND a.ticker = b.ticker AND a.n + 1 = b.n
"""

_SPACES = r"'[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"


def tidy(column: str) -> str:
    return f"nullif(nfc_normalize(trim(regexp_replace({column}, {_SPACES}, ' ', 'g'))), '')"


SECURITY_MASTER = f"""
WITH v AS (SELECT *, {VALID_DATE} AS date FROM holding_snapshots),
c AS (SELECT ticker, date, index_code, upper({tidy('company')}) AS company, {tidy('Tipo')} AS Tipo, {tidy('Setor')} AS Setor
      FROM v WHERE date IS NOT NULL AND ticker IS NOT NULL),
days AS (SELECT DISTINCT ticker, date FROM c),
{', '.join(f"""
{name}_votes AS (SELECT ticker, date, {name} AS x FROM c WHERE {name} IS NOT NULL GROUP BY ticker, date, {name}
                 QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY count(DISTINCT index_code) DESC, {name}) = 1)"""
           for name in ("company", "Tipo", "Setor"))},
filled AS (SELECT ticker, date, last_value(a.x IGNORE NULLS) OVER w AS company, last_value(b.x IGNORE NULLS) OVER w AS Tipo,
                  last_value(s.x IGNORE NULLS) OVER w AS Setor
           FROM days LEFT JOIN company_votes a USING (ticker, date) LEFT JOIN Tipo_votes b USING (ticker, date)
           LEFT JOIN Setor_votes s USING (ticker, date) WINDOW w AS (PARTITION BY ticker ORDER BY date)),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
             - row_number() OVER (PARTITION BY ticker, company, Tipo, Setor ORDER BY date) AS run,
             max(date) OVER (PARTITION BY ticker) AS newest FROM filled)
SELECT ticker, company, Tipo, Setor, min(date) AS valid_from, max(date) AS valid_to, max(date) = any_value(newest) AS is_current
FROM n GROUP BY ticker, company, Tipo, Setor, run
"""

SECTOR_HIERARCHY_TOTALS = f"""
WITH v AS (SELECT *, {VALID_DATE} AS date, strpos(Setor, '/') AS slash FROM holding_snapshots),
p AS (SELECT *, nullif(nfc_normalize(trim(CASE WHEN slash > 0 THEN left(Setor, slash - 1) ELSE Setor END)), '') AS sector_group,
             nullif(nfc_normalize(trim(CASE WHEN slash > 0 THEN substr(Setor, slash + 1) END)), '') AS subgroup
      FROM v WHERE date IS NOT NULL)
SELECT index_code, date, ['subgroup', 'group', '', 'index'][GROUPING(sector_group, subgroup) + 1] AS level, sector_group, subgroup,
       count(DISTINCT ticker) AS tickers, CAST(sum(theoretical_qty) AS BIGINT) AS quantity, sum(weight_pct) AS weight
FROM p GROUP BY GROUPING SETS ((index_code, date), (index_code, date, sector_group), (index_code, date, sector_group, subgroup))
"""
