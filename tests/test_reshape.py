"""Wide-table helpers: union by name, unpivot, shares, matrix and display formats."""

import pytest

from ledgerloom.operators import ingest, reshape
from ledgerloom.sources.extract_lines import ExtractSet

from .helpers import GOLDEN, landed


def test_union_and_unpivot_keep_nulls(spark):
    a = spark.createDataFrame([("x", "1")], "k string, A string")
    b = spark.createDataFrame([("y", "2")], "k string, B string")
    wide = reshape.union_extracts([a, b])
    long = reshape.unpivot_categories(wide, ["k"], ["A", "B"]).collect()
    assert sorted((r.k, r.category, r.raw) for r in long) == [("x", "A", "1"), ("x", "B", None), ("y", "A", None), ("y", "B", "2")]


def test_share_within_adds_to_100(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5)], "g string, v long")
    rows = reshape.share_within(df, "v", ("g",)).collect()
    assert sum(r.pct for r in rows if r.g == "a") == pytest.approx(100.0)


def test_seasonality_matrix_and_views(spark):
    es = ExtractSet(landed(spark, GOLDEN))
    facts = ingest.build_facts(es)
    panel = ingest.build_panel(facts)
    m = reshape.seasonality_matrix(panel)
    assert m.columns == ["category", "01/2024", "01/2025"]
    assert m.count() == 3
    names = reshape.register_views(spark, facts, panel)
    assert spark.sql(f"select count(*) from {names[0]}").first()[0] > 0


def test_format_report(spark):
    df = spark.createDataFrame([(1234567.5, 12.34)], "v double, g double")
    r = reshape.format_report(df, {"m": ("millions", "v"), "p": ("pct", "g"), "i": ("int", "v")}).first()
    assert (r.m, r.p, r.i) == ("1.2M", "+12.3%", "1,234,568")


def test_footer_and_names(spark):
    df = spark.createDataFrame([("TOTAL",), ("x",), (None,), ("  ",)], "entity_name string")
    assert reshape.drop_total_rows(df).count() == 3
    assert reshape.named_entities(df).count() == 2
