"""Concentration, losses in falling categories and reasons for changed amounts, against plain models over invented panels."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerloom.operators import distribution, growth

PANEL = "period date, year int, month int, entity_code string, entity_name string, category string, quantity bigint, amount decimal(28,2)"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for code in [None, *(f"{i:06d}" for i in range(12))]:
        for category in ("A", "B", "C"):
            for year in (2023, 2024, 2025):
                for month in range(1, 13):
                    if rng.random() < 0.4:
                        quantity = rng.choice([None, 0, -3, 5, 5, 40, rng.randrange(1, 900) // (year - 2022)])
                        amount = rng.choice([None, Decimal(0), Decimal(rng.randrange(1, 90_000)) / 100])
                        out += [(dt.date(year, month, 1), year, month, code, f"n{rng.random()}", category, quantity, amount)] * rng.choice([1, 1, 2])
    return out


@pytest.fixture(scope="module")
def panel(spark, rows):
    return spark.createDataFrame(rows, PANEL)


@pytest.mark.parametrize("at_once", [3, 10_000])
def test_concentration_equals_comparing_all_pairs(panel, rows, monkeypatch, at_once):
    monkeypatch.setattr(distribution, "RANKS_AT_ONCE", at_once)
    sums, codes = defaultdict(lambda: defaultdict(int)), defaultdict(set)
    for _, year, _, code, _, category, quantity, _ in rows:
        if code is not None:
            codes[year].add(code)
            for key in ((year, category), (year, None)):
                sums[key][code] += quantity or 0
    found = {(r.year, r.category): r for r in distribution.service_concentration(panel).collect()}
    assert set(found) == {k for k, v in sums.items() if max(v.values()) > 0}
    for key, r in found.items():
        x = sorted((max(0, sums[key].get(c, 0)) for c in codes[key[0]]), reverse=True)
        half = next(k for k in range(1, len(x) + 1) if 2 * sum(x[:k]) >= sum(x))
        assert (r.entities, r.producing, r.quantity, r.half_entities) == (len(x), sum(v > 0 for v in x), sum(x), half)
        assert r.top_pct == pytest.approx(100 * x[0] / sum(x))
        assert r.gini == pytest.approx(sum(abs(a - b) for a in x for b in x) / (2 * len(x) * sum(x)))


def test_losses_in_falling_categories(panel, rows):
    months, amounts = defaultdict(int), defaultdict(Decimal)
    for period, year, _, code, _, category, quantity, amount in rows:
        months[category, code, period] += quantity or 0
        amounts[category, code, year] += amount or 0
    sums = defaultdict(int)
    for (category, code, period), q in months.items():
        sums[category, code, period.year] += q
    expected = {}
    for category in "ABC":
        of = {c: (sums[category, c, 2024], sums[category, c, 2025]) for c in {k[1] for k in months if k[0] == category}}
        if sum(b for b, _ in of.values()) > sum(c for _, c in of.values()):
            lost = sum(b - c for b, c in of.values() if c < b)
            for code, (b, c) in of.items():
                if c < b:
                    last = max((p for (k, e, p), q in months.items() if (k, e) == (category, code) and q > 0), default=None)
                    expected[category, code] = (b, c, amounts[category, code, 2024], amounts[category, code, 2025], pytest.approx(100 * (b - c) / lost), last)
    assert expected
    assert {(r.category, r.entity_code): tuple(r[2:]) for r in growth.access_watch(panel).collect()} == expected


def test_reasons_for_changed_amounts_add_up(panel, rows):
    cells = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for _, year, month, code, _, category, quantity, amount in rows:
        if year > 2023:
            cell = cells[category, code, month]
            cell[2 * (year - 2024)] += quantity or 0
            cell[2 * (year - 2024) + 1] += amount or 0
    expected = defaultdict(lambda: dict.fromkeys(("volume", "price", "started", "ended", "unmatched"), 0.0))
    for (category, _, _), (q0, a0, q1, a1) in cells.items():
        parts, change = expected[category], float(a1 - a0)
        if q0 == a0 == 0:
            parts["started"] += change
        elif q1 == a1 == 0:
            parts["ended"] += change
        elif min(q0, a0, q1, a1) > 0:
            volume = (q1 - q0) * float(a0) / q0
            parts["volume"] += volume
            parts["price"] += change - volume
        else:
            parts["unmatched"] += change
    found = {r.category: r for r in growth.spending_drivers(panel).collect()}
    assert set(found) == set(expected)
    for category, parts in expected.items():
        r = found[category]
        assert {k: float(r[k]) for k in parts} == pytest.approx(parts, abs=0.01)
        assert float(r.comp_amount - r.base_amount) == pytest.approx(sum(parts.values()), abs=0.01)
