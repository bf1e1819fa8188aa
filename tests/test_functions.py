"""Scalar rules: numerals, labels, cells, periods and header roles."""

from decimal import Decimal

import pytest

from ledgerloom.functions.labels import header_roles, measure_from_name, parse_period_text, period_from_name
from ledgerloom.functions.numbers import format_br, parse_br_null, parse_br_zero
from ledgerloom.functions.text import split_cells
from pyspark.sql import functions as F


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "raw,null_value,zero_value",
    [
        ("1.234.567", Decimal("1234567"), Decimal("1234567")),
        ("1.234,56", Decimal("1234.56"), Decimal("1234.56")),
        ("1.5", Decimal("15"), Decimal("15")),
        ("-5", Decimal("-5"), Decimal("-5")),
        (" 12 ", Decimal("12"), Decimal("12")),
        ("-", None, Decimal("0")),
        ("", None, Decimal("0")),
        (None, None, Decimal("0")),
        ("...", None, Decimal("0")),
        ("abc", None, Decimal("0")),
        ("1,2,3", None, Decimal("0")),
        ("n/d", None, Decimal("0")),
    ],
)
def test_numerals(spark, raw, null_value, zero_value):
    assert _one(spark, parse_br_null, raw) == null_value
    assert _one(spark, parse_br_zero, raw) == zero_value


def test_cells_split(spark):
    line = 'a;"b;c"; "d""e" ;;"x "; y'
    assert _one(spark, split_cells, line) == ["a", "b;c", 'd"e', "", "x", "y"]
    # an unbalanced quote keeps the rest of the line in one cell
    assert _one(spark, split_cells, 'a;"b;c') == ["a", "b;c"]
    assert _one(spark, split_cells, "") == [""]


def test_names_and_periods(spark):
    assert _one(spark, measure_from_name, "extract_QTD_valor_012024.csv") == "qtd_aprovada"
    assert _one(spark, measure_from_name, "extract_pacientes_012024.csv") == "desconhecido"
    assert str(_one(spark, period_from_name, "x_122025.CSV")) == "2025-12-01"
    assert _one(spark, period_from_name, "x_132025.csv") is None
    assert _one(spark, period_from_name, "x_backup.csv") is None
    assert str(_one(spark, parse_period_text, " 3/2024 ")) == "2024-03-01"
    assert _one(spark, parse_period_text, "13/2024") is None


def test_header_roles(spark):
    head = ["periodo", "conteudo", "cod_municipio", "Município", "Município UF", "Cód", "", "0101 A", "Total"]
    got = _one(spark, lambda c: header_roles(c), head, "array<string>")
    assert got == ["period", "measure", "code", "entity", "category", "category", "ignored", "category", "total"]


def test_brazilian_format(spark):
    assert _one(spark, lambda c: format_br(c, 2), Decimal("1234567.5"), "decimal(18,2)") == "1.234.567,50"
    assert _one(spark, lambda c: format_br(c, 0), Decimal("0"), "decimal(18,2)") == "-"
