"""A plain-Python reading of captured pages, used to check the Spark operators.

It walks the markup with the standard library's HTML parser rather than with
regular expressions, so it checks the extraction independently.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser


class _TableReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0          # nesting of <table> inside the first table
        self.done = False
        self.found = False
        self.rows: list[list[dict]] = []
        self.cell: dict | None = None
        self.skip = 0           # inside <script> or <style>

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.skip or self.done:
            return
        if tag == "table":
            self.depth += 1
            self.found = True
            return
        if self.depth != 1:
            return
        a = dict(attrs)
        if tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th") and self.rows:
            def span(k):
                m = re.match(r"\s*(\d+)", a.get(k) or "")
                return max(int(m.group(1)), 1) if m else 1
            self.cell = {"text": [], "colspan": span("colspan"), "rowspan": span("rowspan")}
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(self.skip - 1, 0)
            return
        if self.skip or self.done:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.done = True
        elif tag in ("td", "th"):
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None and not self.skip and not self.done:
            self.cell["text"].append(data)


def _clean(parts: list[str]) -> str | None:
    text = " ".join("".join(parts).split())
    return text or None


def read_table(html: str | None):
    """(rows, found): each row a list of (text, colspan, rowspan); found is False without a table."""
    if html is None:
        return None, False
    reader = _TableReader()
    reader.feed(html)
    reader.close()
    rows = [[(_clean(c["text"]), c["colspan"], c["rowspan"]) for c in r] for r in reader.rows]
    return rows, reader.found


def expand(row):
    out = []
    for text, colspan, _ in row:
        out.extend([text] * colspan)
    return out


def two_row_header(upper, lower):
    grid_up = []
    for text, colspan, rowspan in upper:
        grid_up.extend([(text, rowspan >= 2)] * colspan)
    low = expand(lower)
    names, k = [], 0
    width = max(len(grid_up), sum(1 for _, d in grid_up if d) + len(low))
    for i in range(width):
        up = grid_up[i] if i < len(grid_up) else (None, False)
        if up[1]:
            below = up[0]
        else:
            below = low[k] if k < len(low) else None
            k += 1
        names.append(below if below not in (None, "") else up[0])
    return names


def parse_page(view: str, html: str | None, footer: int = 2):
    rows, found = read_table(html)
    if not found:
        return {"has_table": False, "below": None, "header": None, "data": []}
    nh = 2 if view == "sector" else 1
    below = max(len(rows) - nh, 0)
    header = two_row_header(rows[0] if rows else [], rows[1] if len(rows) > 1 else []) if nh == 2 \
        else expand(rows[0]) if rows else []
    data = [expand(r) for r in rows[nh:nh + max(below - footer, 0)]]
    return {"has_table": True, "below": below, "header": header, "data": data}


def col(header, cells, name):
    if header is None or name not in header:
        return None
    i = header.index(name)
    return cells[i] if i < len(cells) else None


def grouped_int(text):
    if text is None:
        raise ValueError("null quantity")
    digits = text.replace(".", "")
    if not re.fullmatch(r"[+-]?[0-9]+", digits):
        raise ValueError(text)
    return int(digits)


def comma_float(text):
    if text is None:
        return None
    t = text.replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t) else None


def ddmmyyyy(d: dt.date) -> str:
    return d.strftime("%d-%m-%Y")


def expected_reports(pages, limit: int = 5):
    """pages: iterable of dicts with the index_pages columns. Returns a dict of row lists."""
    parsed = [(p, parse_page(p["view"], p["html"])) for p in pages]
    scan = [(p, t) for p, t in parsed if p["view"] in ("code", "sector") and 1 <= p["page_no"] <= limit]
    out = {}
    out["drop_footer_rows"] = [(p["capture_id"], p["view"], t["below"], max(t["below"] - 2, 0))
                               for p, t in parsed if t["has_table"]]
    out["flatten_header"] = [(p["capture_id"], tuple(t["header"])) for p, t in parsed
                             if p["view"] == "sector" and t["has_table"]]
    groups = defaultdict(list)
    for p, t in scan:
        groups[(p["index_code"], p["snapshot_date"], p["view"])].append((p, t))
    out["union_pages"] = [(*k, len(v), sum(len(t["data"]) for _, t in v)) for k, v in groups.items()]
    cov = []
    for k, v in groups.items():
        seen = {p["page_no"] for p, _ in v}
        cov.append((*k, len(v), sum(1 for _, t in v if t["data"]), sum(1 for _, t in v if not t["has_table"]),
                    sum(1 for _, t in v if t["has_table"] and not t["data"]),
                    tuple(i for i in range(1, max(seen) + 1) if i not in seen)))
    out["page_coverage"] = cov
    q = []
    for p, t in parsed:
        reason = "null_html" if p["html"] is None else "no_table" if not t["has_table"] \
            else "no_data_rows" if not t["data"] else None
        if reason:
            q.append((p["capture_id"], p["index_code"], p["snapshot_date"], p["view"], p["page_no"], reason))
    out["failed_capture_quarantine"] = q
    out["parse_grouped_integer"] = [
        (p["capture_id"], i + 1, col(t["header"], c, "Qtde. Teórica"), grouped_int(col(t["header"], c, "Qtde. Teórica")))
        for p, t in parsed if p["view"] == "code" for i, c in enumerate(t["data"])]
    w = []
    for p, t in parsed:
        names = ["Part. (%)"] if p["view"] == "code" else ["Part. (%)", "Part. (%)Acum."] if p["view"] == "sector" else []
        for i, c in enumerate(t["data"]):
            for n in names:
                text = col(t["header"], c, n)
                w.append((p["capture_id"], i + 1, n, text, comma_float(text)))
    out["parse_comma_percent"] = w
    stamp = Counter()
    for p, t in scan:
        if p["view"] == "code" and t["data"]:
            stamp[(p["index_code"], p["snapshot_date"])] += len(t["data"])
    out["stamp_snapshot_date"] = [(i, d, ddmmyyyy(d), n) for (i, d), n in stamp.items()]
    code, sector = defaultdict(Counter), defaultdict(Counter)
    code_rows, sector_rows = defaultdict(list), defaultdict(list)
    for p, t in scan:
        key = (p["index_code"], p["snapshot_date"])
        for c in t["data"]:
            tk = col(t["header"], c, "Código")
            if p["view"] == "code":
                code[key][tk] += 1
                code_rows[key].append((tk, col(t["header"], c, "Ação"), col(t["header"], c, "Tipo"),
                                       grouped_int(col(t["header"], c, "Qtde. Teórica")),
                                       comma_float(col(t["header"], c, "Part. (%)"))))
            else:
                sector[key][tk] += 1
                sector_rows[key].append((tk, col(t["header"], c, "Setor"), comma_float(col(t["header"], c, "Part. (%)")),
                                         comma_float(col(t["header"], c, "Part. (%)Acum."))))
    jr = []
    for key in set(code) | set(sector):
        c, s = code[key], sector[key]
        joined = sum(n * s[tk] for tk, n in c.items() if tk is not None and tk in s)
        cu = sum(n for tk, n in c.items() if tk is None or tk not in s)
        su = sum(n for tk, n in s.items() if tk is None or tk not in c)
        jr.append((*key, sum(c.values()), sum(s.values()), joined, cu, su))
    out["join_code_sector"] = jr
    snap = []
    for key in code_rows:
        for crow in code_rows[key]:
            for srow in sector_rows.get(key, []):
                if crow[0] is not None and crow[0] == srow[0]:
                    snap.append((key[0], key[1], crow[0], crow[1], crow[2], crow[3], crow[4], ddmmyyyy(key[1]),
                                 srow[1], srow[2], srow[3]))
    out["daily_snapshot"] = snap
    return out
