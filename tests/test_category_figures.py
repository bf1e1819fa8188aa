"""Category rankings, growth and seasonality from monthly category sums (all values made up for the tests)."""

import datetime as dt

import pytest

from ledgerloom.operators import growth, ingest, ranking
from ledgerloom.operators.report import findings


@pytest.fixture(scope="module")
def facts(spark):
    """Two years: A doubles, B halves, C reports in one month only; two entities share every value."""
    monthly = {"0101 A": (10, 20), "0202 B": (40, 20)}
    rows = [
        (dt.date(year, month, 1), entity, category, measure, value if measure == "qtd_aprovada" else None, value if measure == "valor_aprovado" else None)
        for category, values in monthly.items()
        for year, value in zip((2024, 2025), values, strict=True)
        for month in range(1, 13)
        for entity in ("NORTH", "SOUTH")
        for measure in ("qtd_aprovada", "valor_aprovado")
    ]
    rows += [(dt.date(2024, 5, 1), "NORTH", "0303 C", "qtd_aprovada", 7, None), (dt.date(2024, 5, 1), "NORTH", "0404 D", "other", 9, None)]
    df = spark.createDataFrame(rows, "period date, entity_name string, category string, measure string, quantity long, amount int")
    return df.withColumn("amount", df.amount.cast("decimal(18,2)"))


@pytest.fixture(scope="module")
def months(facts):
    return ingest.category_months(facts).cache()


def test_sums_leave_out_files_of_unknown_measure(months):
    got = {(r.year, r.month, r.category): (r.quantity, r.amount) for r in months.collect()}
    assert len(got) == 49
    assert got[2024, 3, "0101 A"] == (20, 20)
    assert got[2024, 5, "0303 C"] == (7, None)


def test_top_categories(months):
    got = [(r["rank"], r.category, r.quantity, round(r.pct_of_top, 3), r.short_label) for r in ranking.top_categories(months, 2).collect()]
    assert got == [(1, "0202 B", 1440, 66.667, "B"), (2, "0101 A", 720, 33.333, "A")]


def test_growth_extremes_hold_complete_categories_only(months):
    got = [(r.side, r["rank"], r.category, r.growth_pct, r.negative) for r in growth.growth_extremes(growth.comparable_growth(months), 1).collect()]
    assert got == [("low", 1, "0202 B", -50.0, True), ("high", 1, "0101 A", 100.0, False)]


def test_seasonality_counts_missing_months_as_zero(months):
    got = {(r.category, r.period): r["index"] for r in growth.seasonality_index(months).collect()}
    assert len(got) == 3 * 24
    assert got["0303 C", dt.date(2024, 5, 1)] == pytest.approx(24)
    assert got["0303 C", dt.date(2024, 6, 1)] == 0


def test_findings_name_the_leaders(spark, months):
    totals = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 2024, 1, "1", "NORTH", 30, 60), (dt.date(2025, 1, 1), 2025, 1, "2", "SOUTH", 60, 60), (dt.date(2025, 1, 1), 2025, 1, "3", "IDLE", 0, 0)],
        "period date, year int, month int, entity_code string, entity_name string, quantity long, amount int",
    )
    row = findings(totals, months).first()
    assert (row.quantity, row.categories, row.growth_pct, row.top_category, row.top_entity) == (90, 3, 100.0, "0202 B", "SOUTH")
    assert row.peak_period == dt.date(2025, 1, 1)
