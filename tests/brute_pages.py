"""A plain-Python model of the page rules built on the standard library's HTML parser (tests only)."""

from __future__ import annotations

from html.parser import HTMLParser

BREAK_AFTER = {"p", "div", "pre", "tr", "table"}
SKIP = {"script", "style"}
WS = "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


class Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.skip = 0
        self.in_body = False
        self.saw_body = False
        self.body, self.all_text = [], []
        self.pre_depth, self.pres, self.has_pre = 0, [], False
        self.tables, self.table_depth = [], 0
        self.row, self.cell = None, None

    def _text(self, s):
        if self.skip:
            return
        self.all_text.append(s)
        if self.in_body:
            self.body.append(s)
        if self.pre_depth and self.pres:
            self.pres[-1].append(s)
        if self.cell is not None:
            self.cell.append(s)

    def handle_starttag(self, tag, attrs):
        if tag in SKIP:
            self.skip += 1
        elif tag == "body":
            self.in_body, self.saw_body = True, True
        elif tag == "pre":
            self.has_pre = True
            self.pre_depth += 1
            self.pres.append([])
        elif tag == "br":
            self._text("\n")
        elif tag == "table":
            self.table_depth += 1
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.row = []
            self.tables[-1].append(self.row)
        elif tag in ("td", "th") and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag in SKIP:
            self.skip = max(0, self.skip - 1)
            return
        if tag in ("td", "th") and self.cell is not None:
            self.row.append("".join(self.cell))
            self.cell = None
        if tag == "pre":
            self.pre_depth = max(0, self.pre_depth - 1)
        if tag in BREAK_AFTER:
            self._text("\n")
        if tag == "body":
            self.in_body = False

    def handle_data(self, data):
        self._text(data)


def _quote(c):
    return '"' + c.replace('"', '""') + '"' if (";" in c or '"' in c) else c


def analyse(html):
    p = Page()
    p.feed(html)
    p.close()
    body = "".join(p.body if p.saw_body else p.all_text)
    pre = "".join(p.pres[0]) if p.pres else None
    table_lines = None
    if p.tables:
        best = max(range(len(p.tables)), key=lambda i: (len(p.tables[i]), i))
        table_lines = [";".join(_quote(c.replace("\n", " ").strip(WS)) for c in row) for row in p.tables[best]]
    if pre is not None and ";" in pre:
        origin, payload = "pre", pre
    elif ";" in body:
        origin, payload = "body", body
    elif p.tables:
        origin, payload = "table", "\n".join(table_lines)
    else:
        origin, payload = None, None
    if not p.has_pre and not p.tables:
        error = "no_content"
    elif origin is None:
        error = "no_table"
    elif len(payload.strip(WS).split("\n")) < 2:
        error = "one_line"
    else:
        error = None
    if error:
        return {"origin": None, "payload": None, "error": error, "message": body.strip(WS)[:300], "table": table_lines}
    return {"origin": origin, "payload": payload.strip(WS), "error": None, "message": None, "table": table_lines}
