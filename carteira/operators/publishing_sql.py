"""Reference SQL, in DuckDB's dialect, for what the publishing jobs leave behind."""

from carteira.operators.snapshots_sql import SNAPSHOT_DELTA

# The published table after the newest refine replaced its index dates.
REFINED_AFTER_DATE_REPLACE = f"""
WITH delta AS ({SNAPSHOT_DELTA})
SELECT index_code, empresa, Setor, Data, quantidade_total, quantidade_total_previous, diff_quantidade
FROM refined_totals r
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.index_code = r.index_code AND d.Data = r.Data)
UNION ALL
SELECT index_code, empresa, Setor, Data, quantidade_total, quantidade_total_previous, diff_quantidade FROM delta
"""

# The refine output's ruleset: one rule, on its seven columns.
QUALITY_RULE_CHECK = """
SELECT 'refine_quality' AS context, 'ColumnCount > 0' AS rule, CAST(7 AS BIGINT) AS observed, true AS passed
FROM (SELECT 1)
"""

# Rows and nulls per index and column of the newest refine.
REFINE_OBSERVATIONS = f"""
WITH delta AS ({SNAPSHOT_DELTA}),
cells AS (UNPIVOT (SELECT index_code AS i, index_code IS NULL AS index_code, empresa IS NULL AS empresa, Setor IS NULL AS Setor,
                          Data IS NULL AS Data, quantidade_total IS NULL AS quantidade_total,
                          quantidade_total_previous IS NULL AS quantidade_total_previous, diff_quantidade IS NULL AS diff_quantidade
                   FROM delta) ON COLUMNS(* EXCLUDE i) INTO NAME name VALUE missing)
SELECT i AS index_code, name AS column, count(*) AS rows, count(*) FILTER (missing) AS nulls FROM cells GROUP BY i, name
"""
