"""Hand-worked expectations on three tiny extract files."""

from decimal import Decimal

import pytest

from ledgerloom.operators import distribution, growth, ingest, ranking, summary
from ledgerloom.sources.extract_lines import ExtractSet

from .helpers import GOLDEN, Q24, V24, landed


@pytest.fixture(scope="module")
def first_year(spark):
    es = ExtractSet(landed(spark, {"sia_qtd_aprovada_012024.csv": Q24, "sia_valor_aprovado_012024.csv": V24}))
    facts = ingest.build_facts(es)
    return es, facts, ingest.build_totals(es), ingest.build_panel(facts)


@pytest.fixture(scope="module")
def both_years(spark):
    es = ExtractSet(landed(spark, GOLDEN))
    facts = ingest.build_facts(es)
    return es, facts, ingest.build_totals(es), ingest.build_panel(facts)


def test_facts_exclude_margins(first_year):
    _, facts, _, _ = first_year
    assert facts.count() == 16
    assert facts.agg({"quantity": "sum"}).first()[0] == 1600


def test_kpis_and_zero_share(first_year):
    _, _, totals, _ = first_year
    k = summary.kpis(totals).first()
    assert k.quantity == 1600 and k.amount == Decimal("3500.00")
    assert k.avg_ticket == pytest.approx(2.1875)
    assert k.entities == 3
    z = summary.zero_share(totals).first()
    assert z.zero_share_pct == pytest.approx(25.0)


def test_top_entities_share_of_all(first_year):
    _, _, totals, _ = first_year
    rows = ranking.top_entities(totals, 15).collect()
    got = [(r.entity_name, r.quantity, round(r.pct_of_total, 4)) for r in rows]
    assert got == [("NORTH", 1500, 93.75), ("TWIN", 100, 6.25), ("IDLE", 0, 0.0)]


def test_volume_bands_and_percentiles(first_year):
    _, _, totals, _ = first_year
    et = ranking.entity_totals(totals)
    bands = distribution.volume_bands(et).collect()
    assert [b.band_no for b in bands] == [1, 2, 3, 4, 5, 6]
    assert [b.entities for b in bands] == [1, 1, 0, 0, 0, 0]
    assert bands[0].pct == pytest.approx(100 / 3)
    ps = [r.value for r in distribution.entity_percentiles(et).collect()]
    assert ps == pytest.approx([450, 800, 1150, 1360, 1486])
    box = distribution.box_stats(et).first()
    assert box.n == 2 and box.q1 == pytest.approx(450) and box.outliers == 0


def test_period_category_summary_skips_nulls(first_year):
    _, facts, _, _ = first_year
    alpha = [r for r in summary.period_category_summary(facts).collect() if r.category == "0101 Alpha"][0]
    assert alpha.entities == 4 and alpha.quantity == 1260 and alpha.avg_quantity == 630.0


def test_ranking_on_panel_keeps_amount(first_year):
    _, facts, _, panel = first_year
    north = [r for r in ranking.entity_ranking(panel).collect() if r.entity_name == "NORTH"][0]
    assert north.amount == Decimal("3300.50")


def test_summary_needs_both_measures(both_years):
    _, facts, totals, _ = both_years
    assert [r.period.year for r in summary.monthly_summary(totals).collect()] == [2024]
    assert [r.period.year for r in summary.monthly_series(facts).collect()] == [2024, 2025]


def test_growth(both_years):
    _, _, totals, panel = both_years
    yoy = growth.year_over_year(totals, 2024, 2025).first()
    assert yoy.measure == "quantity" and yoy.growth_pct == pytest.approx(29.375)
    g = {r.category: r.growth_pct for r in growth.category_growth(panel, 2024, 2025).collect()}
    assert g == pytest.approx({"0101 Alpha": 50.0, "0202 Beta, lab. tests": -50.0})
    comp = growth.comparable_growth(panel, 2024, 2025).collect()
    assert sum(1 for r in comp if not r.comparable) == 3
    assert growth.growth_extremes(growth.comparable_growth(panel, 2024, 2025), 8).count() == 0


def test_seasonality(both_years):
    _, _, _, panel = both_years
    idx = {(r.category[:4], r.period.year): r["index"] for r in growth.seasonality_index(panel).collect()}
    assert idx[("0101", 2024)] == pytest.approx(0.8) and idx[("0101", 2025)] == pytest.approx(1.2)
    assert idx[("0202", 2024)] == pytest.approx(4 / 3) and idx[("0202", 2025)] == pytest.approx(2 / 3)
    assert idx[("0303", 2024)] == pytest.approx(0.0) and idx[("0303", 2025)] == pytest.approx(2.0)


def test_quoted_category_header(both_years):
    es, _, _, _ = both_years
    heads = {r.header for r in ingest.classify_columns(es).collect()}
    assert '0303 Gamma; "new"' in heads
