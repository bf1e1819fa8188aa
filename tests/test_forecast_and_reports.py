"""Forecasts, the spending report and small reports on hand-made and sample data."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import distribution, forecast, growth, ranking, report
from ledgerloom.plans import coverage, queries
from ledgerloom.session import materialize

from .helpers import GOLDEN, V24, landed


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return queries._shared_panel(spark, small_dir)


def rows_of(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_forecast_follows_level_and_season(spark):
    months = [dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(30)]
    shape = np.array([1, 2, 3, 2, 1, 1, 2, 4, 2, 1, 1, 4])
    rows = [(m, m.year, m.month, code, "n", "c", int(size * shape[m.month - 1]), None) for m in months for code, size in (("1", 10), ("2", 700))]
    rows += [(months[0], 2024, 1, None, "n", "c", 5, None), (months[0], 2024, 1, "3", "n", "c", 0, None), (months[-1], 2026, 6, "4", "n", "d", 6, None)]
    schema = "period date, year int, month int, entity_code string, entity_name string, category string, quantity bigint, amount decimal(28,2)"
    out = forecast.capacity_forecast(spark.createDataFrame(rows, schema)).collect()
    assert {r.entity_code for r in out} == {"1", "2", "4"} and len(out) == 3 * 18
    for r in out:
        if r.entity_code in "12":
            expected = {"1": 10, "2": 700}[r.entity_code] * shape[r.period.month - 1]
            assert r.forecast == pytest.approx(expected) and r.actual == (expected if r.kind == "check" else None)
    assert {r.period for r in out if r.kind == "plan"} == {dt.date(2026 + (5 + i) // 12 , (6 + i) % 12 + 1, 1) if i < 6 else dt.date(2027, (6 + i) % 12 + 1, 1) for i in range(12)}
    assert [r.forecast for r in out if r.entity_code == "4" and r.kind == "check"] == [0.0] * 6


def test_check_forecasts_beat_last_year_and_ignore_what_they_forecast(spark, panel):
    found = forecast.capacity_forecast(panel).filter("kind = 'check'")
    before = panel.groupBy("entity_code", "category", F.add_months("period", 12).alias("period")).agg(F.sum("quantity").alias("last_year"))
    error, repeated = found.join(before, ["entity_code", "category", "period"], "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.coalesce("last_year", F.lit(0)) - F.col("actual")))
    ).first()
    assert error <= 0.9 * repeated
    recent = F.col("period") >= found.agg(F.min("period")).first()[0]
    other = forecast.capacity_forecast(panel.withColumn("quantity", F.when(recent, F.col("quantity") * 3 + 1).otherwise(F.col("quantity")))).filter("kind = 'check'")
    key = ["period", "entity_code", "category"]
    assert rows_of(found.join(other.select(*key, F.col("forecast").alias("f")), key), F.round(F.col("forecast") - F.col("f"), 6)) == {(0.0,)}


def test_spending_report_by_quantity_equals_the_single_reports(spark, small_dir):
    out = materialize(queries.spending_report(spark, small_dir, "quantity").withColumn("pct", F.round("pct", 6)))
    months = materialize(queries._category_months(spark, small_dir))
    totals = materialize(queries._totals(spark, small_dir))

    def part(name):
        return out.filter(F.col("section") == name)

    assert rows_of(part("category"), "item", "rank", "pct") == rows_of(ranking.top_categories(months), "category", "rank", F.round("pct_of_top", 6))
    assert rows_of(part("entity"), "item", "rank", "pct") == rows_of(ranking.top_entities(totals), "entity_name", "rank", F.round("pct_of_total", 6))
    comparable = growth.comparable_growth(months).filter("growth_pct is not null")
    assert rows_of(part("growth"), "item", "pct") == rows_of(comparable, "category", F.round("growth_pct", 6))
    assert rows_of(part("seasonality"), "item", "period", "pct") == rows_of(growth.seasonality_index(months), "category", "period", F.round(100 * F.col("index"), 6))


def test_spending_report_keeps_cents(spark, tmp_path):
    landed(spark, GOLDEN).write.parquet(str(tmp_path / "extract_lines.parquet"))
    out = {(r.section, r.item): (r.rank, r.value) for r in queries.spending_report(spark, str(tmp_path)).filter("rank is not null").collect()}
    assert out["category", "0101 Alpha"] == (1, Decimal("2519.75")) and out["entity", "TWIN"] == (2, Decimal("199.50"))


def test_missing_extracts_name_the_reason(spark, tmp_path):
    files = {"extract_qtd_aprovada_012024.csv": GOLDEN["sia_qtd_aprovada_012024.csv"], "extract_valor_aprovado_012024.csv": V24.split("\n")[0]}
    landed(spark, files).write.parquet(str(tmp_path / "extract_lines.parquet"))
    got = {(r.period, r.measure): r.reason for r in queries.missing_extracts(spark, str(tmp_path)).collect()}
    assert got.pop((dt.date(2024, 1, 1), "valor_aprovado")) == "skipped_empty"
    assert len(got) == 48 and set(got.values()) == {"absent"}
    assert coverage.expected_extracts(spark).count() == 50


def test_monthly_statistics_match_numpy(spark):
    values = [5, 1, 9, 4, 4]
    rows = [(dt.date(2024, m + 1, 1), 2024, m + 1, v, Decimal(v) / 4) for m, v in enumerate(values)]
    summary = spark.createDataFrame(rows, "period date, year int, month int, quantity bigint, amount decimal(28,2)")
    for r in distribution.describe_monthly(summary).collect():
        scaled = np.array(values) / (4 if "a" == r[0][0] or "valor" in r[0] else 1)
        expected = [5, scaled.mean(), scaled.std(ddof=1), *np.percentile(scaled, [0, 25, 50, 75, 100])]
        assert [float(x) for x in tuple(r)[1:]] == pytest.approx(expected)


def test_wide_scan_aligns_columns_by_name(spark, tmp_path):
    landed(spark, GOLDEN).write.parquet(str(tmp_path / "extract_lines.parquet"))
    rows = {(r.source_file[-10:], r.line_no): r for r in queries.scan_extracts(spark, str(tmp_path)).collect()}
    assert len(rows) == 6 and rows["012024.csv", 2]["0101 Alpha"] == "1.200" and rows["012025.csv", 2]["0101 Alpha"] == "1.890"
    assert rows["012024.csv", 2]['0303 Gamma; "new"'] is None
