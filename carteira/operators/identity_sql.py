"""Reference SQL, in DuckDB's dialect, for the company identities."""

COMPANY_IDENTITY = """
WITH RECURSIVE pairs AS (SELECT DISTINCT company, ticker FROM holding_snapshots WHERE company IS NOT NULL AND ticker IS NOT NULL),
links AS (SELECT DISTINCT a.company AS a, b.company AS b FROM pairs a JOIN pairs b USING (ticker)),
reached AS (SELECT company AS a, company AS b FROM pairs UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT r.a AS empresa, MIN(p.ticker) AS company_id, COUNT(DISTINCT r.b) AS names, COUNT(DISTINCT p.ticker) AS tickers
FROM reached r JOIN pairs p ON p.company = r.b GROUP BY r.a
"""
