"""A plain-Python, row-by-row model of the loading rules, used only by the tests.

It reads the landed lines with pyarrow and follows the rules one character and
one line at a time, the slow obvious way, so the Spark jobs can be compared
with an independent implementation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


def trim(s):
    return s.strip(WS) if s is not None else None


def split_line(line):
    """Cells of a ';' line.  Cut at the quotes, every second part is quoted text; an empty part between two quoted ones is a doubled quote."""
    parts = line.split('"')
    text = ""
    for i, part in enumerate(parts):
        if i % 2:
            text += part
        elif not part and 0 < i < len(parts) - 1:
            text += '"'
        else:
            text += part.replace(";", "\0")
    return [trim(cell) for cell in text.split("\0")]


def measure_of(name):
    n = name.lower()
    return "qtd_aprovada" if "qtd" in n else "valor_aprovado" if "valor" in n else "desconhecido"


def period_of(name):
    m = re.search(r"(\d{2})(\d{4})\.csv$", name, re.I)
    if not m or not 1 <= int(m.group(1)) <= 12:
        return None
    return int(m.group(2)), int(m.group(1))


def parse_null(raw):
    if raw is None:
        return None
    t = trim(raw).replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?\d+(\.\d{1,2})?", t):
        return None
    d = Decimal(t)
    return d if abs(d) < Decimal(10) ** 16 else None


def parse_zero(raw):
    v = parse_null(raw)
    return Decimal(0) if v is None else v


def roles_of(header):
    roles, code_seen, ent_seen = [], False, False
    for h in header:
        lh = h.lower()
        if lh == "periodo":
            roles.append("period")
        elif lh == "conteudo":
            roles.append("measure")
        elif not code_seen and re.search(r"cod.*mun|ibge|^codigo$", h, re.I):
            roles.append("code")
            code_seen = True
        elif not ent_seen and "munic" in lh and not re.search("cod|uf|ibge", lh):
            roles.append("entity")
            ent_seen = True
        elif lh == "total":
            roles.append("total")
        elif h == "":
            roles.append("ignored")
        else:
            roles.append("category")
    return roles


def split_label(label, code_cell, has_code):
    if has_code:
        code = code_cell if code_cell else None
        name = label
    elif label is not None and re.match(r"^\d{6}", label):
        code, name = label[:6], trim(label[6:])
    else:
        code, name = None, label
    return code, (name if name else None)


class Landed:
    """Versions and chosen versions of every landed file, computed row by row."""

    def __init__(self, path):
        t = pq.read_table(path).to_pylist()
        seen = {}
        for r in t:
            seen[(r["folder"], r["file_name"], r["saved_at"], r["line_no"])] = r["line"]
        self.versions = defaultdict(list)
        for (folder, name, saved, no), line in seen.items():
            text = line
            if text.startswith("\ufeff"):
                text = text[1:]
            if text.endswith("\r"):
                text = text[:-1]
            self.versions[(folder, name, saved)].append((no, text))
        for k in self.versions:
            self.versions[k].sort()
        by_file = defaultdict(list)
        for (folder, name, saved) in self.versions:
            by_file[(folder, name)].append(saved)
        self.files = {k: sorted(v) for k, v in by_file.items()}

    def filled(self, key):
        return [(n, t) for n, t in self.versions[key] if trim(t) != ""]

    def loadable(self, key):
        return period_of(key[1]) is not None and len(self.filled(key)) >= 2

    def chosen(self):
        out = {}
        for (folder, name), saves in self.files.items():
            ok = [s for s in saves if self.loadable((folder, name, s))]
            if ok:
                out[(folder, name)] = ok[-1]
        return out

    def data_lines(self, key):
        """(line_no, text, cells, header, roles) for every data line of a version."""
        f = self.filled(key)
        header = split_line(f[0][1])
        roles = roles_of(header)
        for no, text in f[1:]:
            yield no, text, split_line(text), header, roles


def line_entity(cells, header, roles):
    ent = roles.index("entity") if "entity" in roles else None
    code_i = roles.index("code") if "code" in roles else None
    label = cells[ent] if ent is not None and ent < len(cells) else None
    code_cell = cells[code_i] if code_i is not None and code_i < len(cells) else None
    code, name = split_label(label, code_cell, code_i is not None)
    footer = name is not None and name.lower() == "total"
    return label, code_cell, code, name, footer


def facts(landed):
    """(period, year, month, code, name, category, measure, quantity, amount, source_file) rows."""
    rows = []
    for (folder, name), saved in landed.chosen().items():
        y, m = period_of(name)
        meas = measure_of(name)
        for no, text, cells, header, roles in landed.data_lines((folder, name, saved)):
            _, _, code, ename, footer = line_entity(cells, header, roles)
            if footer:
                continue
            for i, (h, r) in enumerate(zip(header, roles)):
                if r != "category":
                    continue
                v = parse_null(cells[i] if i < len(cells) else None)
                q = int(v) if (v is not None and meas == "qtd_aprovada") else None
                a = v if meas == "valor_aprovado" else None
                rows.append(((y, m), y, m, code, ename, h, meas, q, a, f"{folder}/{name}"))
    return rows


def totals(landed):
    acc = {}
    for (folder, name), saved in landed.chosen().items():
        meas = measure_of(name)
        if meas == "desconhecido":
            continue
        y, m = period_of(name)
        for no, text, cells, header, roles in landed.data_lines((folder, name, saved)):
            _, _, code, ename, footer = line_entity(cells, header, roles)
            if footer:
                continue
            if "total" in roles:
                i = roles.index("total")
                d = parse_zero(cells[i] if i < len(cells) else None)
            else:
                d = sum((parse_zero(cells[i] if i < len(cells) else None) for i, r in enumerate(roles) if r == "category"), Decimal(0))
            k = ((y, m), code, ename)
            q, a = acc.get(k, (None, None))
            if meas == "qtd_aprovada":
                q = (q or 0) + int(d)
            else:
                a = (a or Decimal(0)) + d
            acc[k] = (q, a)
    return acc


def rejects(landed):
    """(file_name, level, reason, line_no, col_no, raw) rows, as the quarantine rules state them."""
    out = []
    chosen = landed.chosen()
    for (folder, name), saves in landed.files.items():
        saved = chosen.get((folder, name), saves[-1])
        key = (folder, name, saved)
        if period_of(name) is None:
            out.append((name, "file", "no_period", None, None, None))
            continue
        if len(landed.filled(key)) < 2:
            out.append((name, "file", "empty", None, None, None))
            continue
        if measure_of(name) == "desconhecido":
            out.append((name, "file", "unknown_measure", None, None, None))
        for no, text, cells, header, roles in landed.data_lines(key):
            if len(cells) < len(header):
                out.append((name, "line", "short_line", no, None, text))
            elif len(cells) > len(header):
                out.append((name, "line", "long_line", no, None, text))
            for i, r in enumerate(roles):
                if r not in ("category", "total") or i >= len(cells):
                    continue
                raw = cells[i]
                if trim(raw) != "" and raw != "-" and parse_null(raw) is None:
                    out.append((name, "cell", "bad_number", no, i + 1, raw))
    return out


def _declared(cells, header, roles):
    if "total" in roles:
        i = roles.index("total")
        return parse_zero(cells[i] if i < len(cells) else None)
    return sum((parse_zero(cells[i] if i < len(cells) else None) for i, r in enumerate(roles) if r == "category"), Decimal(0))


def declared_checks(landed):
    out = []
    for (folder, name), saved in landed.chosen().items():
        if measure_of(name) == "desconhecido":
            continue
        for no, text, cells, header, roles in landed.data_lines((folder, name, saved)):
            if "total" not in roles:
                continue
            _, _, code, ename, footer = line_entity(cells, header, roles)
            if footer:
                continue
            declared = _declared(cells, header, roles)
            computed = sum((parse_zero(cells[i] if i < len(cells) else None) for i, r in enumerate(roles) if r == "category"), Decimal(0))
            if declared != computed:
                out.append((folder, name, no, code, ename, declared, computed, declared - computed))
    return out


def revisions(landed):
    out = []
    for (folder, name), saves in landed.files.items():
        if measure_of(name) == "desconhecido":
            continue
        ok = [s for s in saves if landed.loadable((folder, name, s))]
        if len(ok) < 2:
            continue
        prev = None
        for v, saved in enumerate(ok, start=1):
            n, total = 0, Decimal(0)
            for no, text, cells, header, roles in landed.data_lines((folder, name, saved)):
                if line_entity(cells, header, roles)[4]:
                    continue
                n += 1
                total += _declared(cells, header, roles)
            out.append((folder, name, v, n, total, None if prev is None else total - prev))
            prev = total
    return out


def cells_of_latest(landed):
    out = []
    for (folder, name), saves in landed.files.items():
        key = (folder, name, saves[-1])
        if len(landed.filled(key)) < 2:
            continue
        for no, text, cells, header, roles in landed.data_lines(key):
            for i, h in enumerate(header):
                out.append((folder, name, no, i + 1, h, cells[i] if i < len(cells) else None))
    return out
