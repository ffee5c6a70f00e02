"""Reference SQL, in DuckDB's dialect, for the refined-table operators."""

CHECK_PUBLISHED_DIFFS = """
SELECT index_code, empresa, Setor, Data, quantidade_total, quantidade_total_previous,
       CASE WHEN quantidade_total_previous IS NULL THEN 0 ELSE quantidade_total - quantidade_total_previous END
         AS expected_diff,
       (CASE WHEN quantidade_total_previous IS NULL THEN 0 ELSE quantidade_total - quantidade_total_previous END)
         IS NOT DISTINCT FROM diff_quantidade AS agrees
FROM refined_totals
"""

DEDUPE_REFINED = "SELECT DISTINCT * FROM refined_totals"

TOP_MOVERS = """
WITH d AS (SELECT DISTINCT * FROM refined_totals WHERE diff_quantidade IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY index_code, Data ORDER BY abs(diff_quantidade) DESC,
             empresa ASC NULLS LAST, Setor ASC NULLS LAST, diff_quantidade, quantidade_total ASC NULLS LAST,
             quantidade_total_previous ASC NULLS LAST) AS INTEGER) AS rank FROM d)
SELECT index_code, Data, rank, empresa, Setor, diff_quantidade, quantidade_total FROM r WHERE rank <= 3
"""

RECONCILE_WITH_HISTORY = """
WITH d AS (SELECT DISTINCT * FROM refined_totals),
h AS (SELECT index_code, Data, company, Setor, CAST(SUM(theoretical_qty) AS BIGINT) AS history_total, COUNT(*) AS n
      FROM holding_snapshots GROUP BY index_code, Data, company, Setor)
SELECT d.index_code, d.empresa, d.Setor, d.Data, d.quantidade_total, h.history_total,
       CASE WHEN h.n IS NULL THEN 'missing' WHEN h.history_total = d.quantidade_total THEN 'match'
            ELSE 'mismatch' END AS status
FROM d LEFT JOIN h ON h.index_code = d.index_code AND h.Data = d.Data AND h.company = d.empresa AND h.Setor = d.Setor
"""

DAILY_SUMMARY = """
SELECT index_code, Data, COUNT(*) AS rows, CAST(SUM(quantidade_total) AS BIGINT) AS quantity,
       CAST(SUM(diff_quantidade) AS BIGINT) AS net_change,
       COUNT(*) FILTER (WHERE quantidade_total_previous IS NULL) AS new_companies
FROM refined_totals GROUP BY index_code, Data
"""

REFINED_ROWS = "SELECT * FROM refined_totals"
