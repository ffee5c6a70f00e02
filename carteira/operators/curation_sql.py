"""Reference SQL, in DuckDB's dialect, for the curated history."""

from carteira.operators.curation import DETAILS
from carteira.operators.periods_sql import tidy

CURATED_HISTORY = f"""
WITH c AS (SELECT index_code, snapshot_date, upper({tidy('ticker')}) AS ticker, upper({tidy('company')}) AS company,
                  {tidy('Tipo')} AS Tipo, theoretical_qty, weight_pct, {tidy('Setor')} AS Setor FROM holding_snapshots)
SELECT index_code, snapshot_date, ticker, {', '.join(f'any_value({c}) AS {c}' for c in DETAILS)},
       strftime(snapshot_date, '%d-%m-%Y') AS Data, count(*) AS rows
FROM c WHERE ticker IS NOT NULL GROUP BY index_code, snapshot_date, ticker
HAVING {' AND '.join(f'count(DISTINCT {c}) <= 1' for c in DETAILS)}
"""
