"""Gaps filled from saved pages, and coverage per inhabitant, on hand-written rows (all values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import ranking
from ledgerloom.plans import gaps
from ledgerloom.sources.extract_lines import ExtractSet

from .helpers import landed

HEADER = 'periodo;conteudo;"Município";"0101  ALPHA";"0909 Own";"Total"'
JAN, FEB = "sia_qtd_aprovada_012024.csv", "sia_qtd_aprovada_022024.csv"


def page(*lines):
    return "\n".join([HEADER, *(f"02/2024;qtd_aprovada;{line}" for line in lines)])


def saved_pages(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = landed(spark, {JAN: page('"100001 NORTH";9;9;18', '"100007 NEW";7;-;7')}, "page_1", early)
    rows = rows.union(landed(spark, {FEB: page('"100001 N.";1;2;3', '"100002 TWIN";5;6', '"Total";1;2;3')}, "page_2", late))
    rows = rows.union(landed(spark, {FEB: page('"100001 N.";3;4;7', '"100001 N.";8;8;16')}, "page_3", late))
    return ExtractSet(rows.union(landed(spark, {FEB: page('"100001 N.";5;6;11', '"100003 IDLE";0;x;0')}, "page_4", early)))


def test_coverage_weighs_entities_by_their_inhabitants(spark):
    jan, feb, old = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2023, 1, 1)
    rows = [(jan, "a", "x", 30), (feb, "a", "x", 10), (jan, "b", "x", None), (jan, "b", None, 6), (jan, "c", "x", 5), (jan, None, "y", 9), (old, "a", "z", 0)]
    panel = spark.createDataFrame(rows, "period date, entity_code string, category string, quantity bigint").withColumn("year", F.year("period"))
    people = spark.createDataFrame([("a", 1000), ("b", 3000), ("c", None), ("d", 50)], "entity_code string, population bigint")
    found = {(r.year, r.entity_code, r.category): (r.population, r.quantity, r.per_1000, r.coverage_pct) for r in ranking.coverage_per_capita(panel, people).collect()}
    assert found == {
        (2024, "a", "x"): (1000, 40, 40.0, 400.0), (2024, "b", "x"): (3000, 0, 0.0, 0.0), (2024, "c", "x"): (None, 5, None, None),
        (2024, "a", None): (1000, 0, 0.0, 0.0), (2024, "b", None): (3000, 6, 2.0, pytest.approx(400 / 3)), (2024, "c", None): (None, 0, None, None),
        (2023, "a", "z"): (1000, 0, 0.0, None),
    }
    doubled = ranking.coverage_per_capita(panel, people.withColumn("population", F.col("population") * 2)).collect()
    assert {(r.year, r.entity_code, r.category): r.coverage_pct for r in doubled} == {k: v[3] for k, v in found.items()}
