"""Column expressions for the text layer of the extracts: lines, cells, labels.

Everything here is a plain ``pyspark.sql.Column`` expression, so it runs inside
whole-stage code generation (or the interpreted higher-order-function path for
array lambdas) and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind, as the extracts carry it: tab, line feed, vertical
# tab, form feed, carriage return, space, the non-breaking space, the other
# Unicode space separators, the line and paragraph separators and the BOM.
WS_CHARS = (
    "\t\n\x0b\x0c\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)
WS_CLASS = "[\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"

# One cell of a ';' line followed by its separator.  A cell is a run of quoted
# segments (where ';' is text and a doubled quote is a quote) and plain
# characters.  Possessive quantifiers keep the scan linear on long lines.
CELL_PATTERN = '((?:"(?:[^"]++|"")*+"|[^";]++)*+);'

# A quoted segment inside one cell, with its content captured; possessive as well,
# so that a segment of any length needs no stack.
QUOTED_SEGMENT = '"((?:[^"]++|"")*+)"'


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim white space of any kind (non-breaking and BOM included) at both ends."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after trimming; NULL counts as blank."""
    return F.coalesce(trim_ws(c) == F.lit(""), F.lit(True))


def clean_line(c: Column | str) -> Column:
    """A saved line without a leading byte-order mark and a trailing carriage return."""
    line = col_(c)
    no_bom = F.when(line.startswith("\ufeff"), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def unquote_cell(c: Column | str) -> Column:
    """Remove enclosing quotes of every quoted segment, undouble inner quotes, trim."""
    v = col_(c)
    unq = F.replace(F.regexp_replace(v, QUOTED_SEGMENT, "$1"), F.lit('""'), F.lit('"'))
    return trim_ws(F.when(v.contains('"'), unq).otherwise(v))


def closed_line(c: Column | str) -> Column:
    """A ';' line whose quotes are balanced and whose last cell ends in ';' like the others."""
    line = col_(c)
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.concat(F.when(quotes % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line), F.lit(";"))


def split_cells(c: Column | str) -> Column:
    """Split a ';' line into its cleaned cells (array<string>).

    ';' inside double quotes is text, a doubled quote inside quotes is one
    quote, enclosing quotes are dropped and every cell is trimmed.  A line with
    an unbalanced quote is closed at its end, so the rest of the line is one
    cell, as a character-by-character reader would do.
    """
    return F.transform(F.regexp_extract_all(closed_line(c), F.lit(CELL_PATTERN), 1), unquote_cell)


def cell_at(c: Column | str, position: Column) -> Column:
    """The cell at a 1-based position, as ``split_cells`` gives it, without splitting the rest; NULL where there is none."""
    before = F.concat(F.lit("^(?:" + CELL_PATTERN.replace("((?:", "(?:(?:", 1) + "){"), (position - 1).cast("string"), F.lit("}" + CELL_PATTERN))
    return F.when(position > 0, unquote_cell(F.get(F.regexp_extract_all(closed_line(c), before, 1), F.lit(0))))


def quote_cell(c: Column | str) -> Column:
    """Quote a cell for a ';' line when it holds ';' or '"', doubling inner quotes."""
    v = col_(c)
    needs = v.contains(";") | v.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def py_slice(c: Column | str, start: int, stop: int) -> Column:
    """Characters ``[start:stop]`` of a string, like a Python slice with non-negative bounds."""
    return F.substring(col_(c), start + 1, stop - start)
