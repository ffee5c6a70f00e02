"""Reference SQL, in DuckDB's dialect, for the page reports that need no HTML parsing."""

PAGE_CAPTURE_SCAN = """
SELECT capture_id, index_code, snapshot_date, view, page_no, html FROM index_pages
WHERE view IN ('code', 'sector') AND page_no BETWEEN 1 AND 5
"""

CAPTURE_DURATION = """
SELECT index_code, snapshot_date, COUNT(*) AS captures, MIN(captured_at) AS first_capture,
       MAX(captured_at) AS last_capture,
       CAST(epoch_us(MAX(captured_at)) - epoch_us(MIN(captured_at)) AS DOUBLE) / 1000000 AS seconds
FROM index_pages WHERE view IN ('code', 'sector') AND page_no BETWEEN 1 AND 5
GROUP BY index_code, snapshot_date
"""

# Per page: its first table (scripts, styles and comments ignored), header rows
# by view, rows below the header, and data rows after the last two are dropped.
_PAGES = r"""
p AS (SELECT *,
             NULLIF(regexp_extract(regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->',
                                                  '', 'g'), '(?is)<table\b.*?</table\s*>', 0), '') AS tbl,
             CASE WHEN view = 'sector' THEN 2 ELSE 1 END AS hdr
      FROM index_pages),
q AS (SELECT *, CASE WHEN tbl IS NOT NULL
                     THEN greatest(len(regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)) - hdr, 0) END AS below
      FROM p),
r AS (SELECT *, CASE WHEN tbl IS NOT NULL THEN greatest(below - 2, 0) END AS data_rows FROM q)
"""

DROP_FOOTER_ROWS = f"""
WITH {_PAGES}
SELECT capture_id, view, CAST(below AS BIGINT) AS rows_below_header, CAST(data_rows AS BIGINT) AS rows_kept
FROM r WHERE tbl IS NOT NULL
"""

UNION_PAGES = f"""
WITH {_PAGES}
SELECT index_code, snapshot_date, view, COUNT(*) AS pages, CAST(SUM(coalesce(data_rows, 0)) AS BIGINT) AS data_rows
FROM r WHERE view IN ('code', 'sector') AND page_no BETWEEN 1 AND 5
GROUP BY index_code, snapshot_date, view
"""

PAGE_COVERAGE = f"""
WITH {_PAGES},
g AS (SELECT index_code, snapshot_date, view, COUNT(*) AS captures,
             COUNT(*) FILTER (WHERE coalesce(data_rows, 0) > 0) AS with_rows,
             COUNT(*) FILTER (WHERE tbl IS NULL) AS failed,
             COUNT(*) FILTER (WHERE tbl IS NOT NULL AND data_rows = 0) AS empty,
             list(page_no) AS seen, MAX(page_no) AS last_page
      FROM r WHERE view IN ('code', 'sector') AND page_no BETWEEN 1 AND 5
      GROUP BY index_code, snapshot_date, view)
SELECT index_code, snapshot_date, view, captures, with_rows, failed, empty,
       list_transform(list_filter(range(1, last_page + 1), lambda x: NOT list_contains(seen, x)),
                      lambda x: CAST(x AS INTEGER)) AS missing_pages
FROM g
"""

FAILED_CAPTURE_QUARANTINE = f"""
WITH {_PAGES}
SELECT capture_id, index_code, snapshot_date, view, page_no,
       CASE WHEN html IS NULL THEN 'null_html' WHEN tbl IS NULL THEN 'no_table' ELSE 'no_data_rows' END AS reason
FROM r WHERE html IS NULL OR tbl IS NULL OR data_rows = 0
"""

STAMP_SNAPSHOT_DATE = f"""
WITH {_PAGES}
SELECT index_code, snapshot_date, strftime(snapshot_date, '%d-%m-%Y') AS Data, CAST(SUM(data_rows) AS BIGINT) AS rows
FROM r WHERE view = 'code' AND page_no BETWEEN 1 AND 5 AND data_rows > 0
GROUP BY index_code, snapshot_date
"""

# Cleaned text of a cell's inner markup c: tags removed, character references
# decoded, white space collapsed and trimmed, empty as null.
_CLEAN = (
    "nullif(trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace("
    "regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
    "'&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '[\\s\\x{00A0}\\x{2007}\\x{202F}]+', ' ', 'g')), '')"
)

PARSE_GROUPED_INTEGER = f"""
WITH {_PAGES},
cells AS (SELECT capture_id, hdr, data_rows,
                 list_transform(regexp_extract_all(tbl, '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1),
                                lambda t: list_transform(regexp_extract_all(t, '(?is)<t[dh]\\b[^>]*>(.*?)</t[dh]\\s*>', 1),
                                                         lambda c: {_CLEAN})) AS rc
          FROM r WHERE view = 'code' AND data_rows > 0),
d AS (SELECT capture_id, hdr, rc, unnest(range(1, data_rows + 1)) AS row_no FROM cells),
t AS (SELECT capture_id, CAST(row_no AS INTEGER) AS row_no,
             rc[hdr + row_no][list_position(rc[1], 'Qtde. Teórica')] AS qty_text FROM d)
SELECT capture_id, row_no, qty_text, CAST(replace(qty_text, '.', '') AS BIGINT) AS qty FROM t
"""
