"""Brazilian numerals in and out, and exact rounding helpers.

Extract cells hold numbers such as ``1.234.567`` or ``1.234,56``: '.' groups
thousands and ',' precedes the cents.  A lone '-' means nothing was produced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, trim_ws

VALUE_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"

# A converted numeral: optional minus, digits, optionally '.' and one or two decimals.
NUMERAL_RE = "^-?[0-9]+(\\.[0-9]{1,2})?$"


def parse_br_null(c: Column | str, trimmed: bool = False) -> Column:
    """Brazilian numeral -> decimal(18,2); blanks, '-', junk and overflow give NULL.

    Every '.' is deleted and ',' becomes '.', so ``1.5`` reads as 15, as the
    remote extracts mean it.  ``trimmed`` skips the trim for cells already
    trimmed by the line split.
    """
    converted = F.translate(col_(c) if trimmed else trim_ws(c), ",.", ".")
    return F.when(converted.rlike(NUMERAL_RE), converted.try_cast(VALUE_TYPE))


def parse_br_zero(c: Column | str) -> Column:
    """The same conversion with every unreadable or empty cell read as 0."""
    return F.coalesce(parse_br_null(c), F.lit(0).cast(VALUE_TYPE))


def format_grouped(c: Column | str, decimals: int) -> Column:
    """English grouping: ``1,234,567`` or ``1,234.50``."""
    return F.format_number(col_(c), decimals)


def format_br(c: Column | str, decimals: int) -> Column:
    """Brazilian grouping: ``1.234.567`` or ``1.234,50``; zero is written '-'."""
    v = col_(c)
    return F.when(v == 0, F.lit("-")).otherwise(F.translate(F.format_number(v, decimals), ",.", ".,"))


def mean_half_up(total_units: Column, count: Column, unit_scale: int, scale: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places, exactly.

    ``total_units`` is a whole number in units of ``10**-unit_scale`` (a long
    sum of quantities, or cents for amounts) and ``count`` a positive count;
    the rounding is integer arithmetic, so no binary floating-point step can
    move a half-way case.  NULL when ``count`` is 0 or NULL.
    """
    m = 10 ** (scale - unit_scale)
    a = F.abs(total_units.cast("long"))
    q = F.call_function("div", a * F.lit(2 * m) + count, count * F.lit(2))
    signed = F.when(total_units < 0, -q).otherwise(q)
    return F.when(count > 0, signed / F.lit(float(10 ** scale)))
