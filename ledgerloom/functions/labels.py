"""Expressions for file names, periods, measures, header roles and entity labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, trim_ws

QUANTITY = "qtd_aprovada"
AMOUNT = "valor_aprovado"
UNKNOWN_MEASURE = "desconhecido"
MEASURES = (QUANTITY, AMOUNT)
SOURCE_TAG = "remote_tab"

# Header roles of an extract column.
ROLE_PERIOD, ROLE_MEASURE, ROLE_CODE, ROLE_ENTITY = "period", "measure", "code", "entity"
ROLE_TOTAL, ROLE_IGNORED, ROLE_CATEGORY = "total", "ignored", "category"

# Name tail holding the period: MMYYYY then '.csv', any case.
NAME_PERIOD_RE = "(?i)([0-9]{2})([0-9]{4})\\.csv$"
# Header of a separate entity-code column; of the entity column; words that exclude the latter.
CODE_HEADER_RE = "(?i)cod.*mun|ibge|^codigo$"
ENTITY_HEADER_RE = "(?i)munic"
NOT_ENTITY_RE = "(?i)cod|uf|ibge"
SIX_DIGITS_RE = "^[0-9]{6}"


def measure_from_name(name: Column | str) -> Column:
    """'qtd' in the lower-cased name wins, then 'valor', else the unknown measure."""
    n = F.lower(col_(name))
    return (
        F.when(n.contains("qtd"), F.lit(QUANTITY))
        .when(n.contains("valor"), F.lit(AMOUNT))
        .otherwise(F.lit(UNKNOWN_MEASURE))
    )


def month_from_name(name: Column | str) -> Column:
    m = F.regexp_extract(col_(name), NAME_PERIOD_RE, 1)
    mi = m.try_cast("int")
    return F.when(mi.between(1, 12), mi)


def year_from_name(name: Column | str) -> Column:
    y = F.regexp_extract(col_(name), NAME_PERIOD_RE, 2)
    return F.when(month_from_name(name).isNotNull(), y.try_cast("int"))


def period_from_name(name: Column | str) -> Column:
    """Month start read from the name's trailing MMYYYY.csv; NULL when absent or invalid."""
    return F.make_date(year_from_name(name), month_from_name(name), F.lit(1))


def parse_period_text(c: Column | str) -> Column:
    """'MM/YYYY' or 'M/YYYY' (trimmed) -> month start; anything else -> NULL."""
    t = trim_ws(c)
    ok = t.rlike("^[0-9]{1,2}/[0-9]{4}$")
    month = F.regexp_extract(t, "^([0-9]{1,2})/", 1).try_cast("int")
    year = F.regexp_extract(t, "/([0-9]{4})$", 1).try_cast("int")
    return F.when(ok & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def period_label(period: Column | str) -> Column:
    """Month start -> 'MM/YYYY'."""
    return F.date_format(col_(period), "MM/yyyy")


def extract_file_name(measure: Column | str, period: Column | str) -> Column:
    """The name an extract of one measure and month is saved under."""
    return F.concat(F.lit("extract_"), col_(measure), F.lit("_"), F.date_format(col_(period), "MMyyyy"), F.lit(".csv"))


def header_roles(cells: Column) -> Column:
    """Role of every header cell (array<string>), from that header alone.

    Rules in order: 'periodo' -> period, 'conteudo' -> measure, the first code
    header -> code, the first entity header -> entity, 'total' -> total,
    empty -> ignored, anything else -> category.
    """
    code_pos = F.array_position(F.transform(cells, lambda h: h.rlike(CODE_HEADER_RE)), True)
    entity_pos = F.array_position(
        F.transform(cells, lambda h: h.rlike(ENTITY_HEADER_RE) & ~h.rlike(NOT_ENTITY_RE)), True
    )

    def role(h: Column, i: Column) -> Column:
        lh = F.lower(h)
        return (
            F.when(lh == "periodo", F.lit(ROLE_PERIOD))
            .when(lh == "conteudo", F.lit(ROLE_MEASURE))
            .when(i + 1 == code_pos, F.lit(ROLE_CODE))
            .when(i + 1 == entity_pos, F.lit(ROLE_ENTITY))
            .when(lh == "total", F.lit(ROLE_TOTAL))
            .when(h == "", F.lit(ROLE_IGNORED))
            .otherwise(F.lit(ROLE_CATEGORY))
        )

    return F.transform(cells, role)


def split_code(label: Column, code_cell: Column, has_code_column: Column) -> Column:
    """Entity code: the separate code cell when the file has one, else a six-digit label prefix."""
    from_label = F.when(label.rlike(SIX_DIGITS_RE), F.substring(label, 1, 6))
    return F.when(has_code_column, F.nullif(code_cell, F.lit(""))).otherwise(from_label)


def split_name(label: Column, has_code_column: Column) -> Column:
    """Entity name: the label, without a six-digit prefix when there is no code column; '' is NULL."""
    rest = F.when(label.rlike(SIX_DIGITS_RE), trim_ws(F.substring(label, 7, 1 << 30))).otherwise(label)
    return F.nullif(F.when(has_code_column, label).otherwise(rest), F.lit(""))


def is_footer_name(name: Column | str) -> Column:
    """The margin row of an extract is labelled 'Total' in any case."""
    return F.coalesce(F.lower(col_(name)) == "total", F.lit(False))
