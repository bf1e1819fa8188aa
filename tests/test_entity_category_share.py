"""Category shares of each entity's yearly production against a pandas model (made-up panel rows)."""

import datetime as dt
from decimal import Decimal

import pandas as pd

from ledgerloom.operators.ranking import entity_category_share

PANEL_SCHEMA = (
    "period date, year int, month int, entity_code string, entity_name string, category string, "
    "quantity long, amount decimal(28,2)"
)


def _panel_rows():
    d = dt.date
    return [
        (d(2024, 1, 1), 2024, 1, "100001", "NORTH", "A", 30, Decimal("3.00")),
        (d(2024, 2, 1), 2024, 2, "100001", "NORTH", "A", 10, Decimal("1.00")),
        (d(2024, 1, 1), 2024, 1, "100001", "NORTH", "B", 60, None),
        # namesake with another code stays apart
        (d(2024, 1, 1), 2024, 1, "200001", "NORTH", "A", 5, Decimal("0.50")),
        # an idle entity: zero total, shares are NULL
        (d(2024, 1, 1), 2024, 1, "100003", "IDLE", "A", 0, Decimal("0.00")),
        (d(2024, 1, 1), 2024, 1, "100003", "IDLE", "B", None, None),
        # unnamed and code-less rows group together as their own entity
        (d(2025, 3, 1), 2025, 3, None, None, "A", 7, Decimal("7.00")),
        (d(2025, 4, 1), 2025, 4, None, None, "B", 7, Decimal("21.00")),
        # the same entity a year later is a separate entity-year
        (d(2025, 1, 1), 2025, 1, "100001", "NORTH", "B", 20, Decimal("2.00")),
    ]


def _model(rows):
    df = pd.DataFrame(rows, columns=["period", "year", "month", "entity_code", "entity_name", "category", "quantity", "amount"])
    df["amount"] = df["amount"].map(lambda v: None if v is None else float(v))
    keys = ["year", "entity_code", "entity_name"]
    g = df.groupby(keys + ["category"], dropna=False).agg(
        quantity=("quantity", lambda s: s.sum(min_count=1)), amount=("amount", lambda s: s.sum(min_count=1))
    ).reset_index()
    out = {}
    for _, r in g.iterrows():
        mine = g[
            (g["year"] == r["year"])
            & (g["entity_code"].fillna("<na>") == ("<na>" if pd.isna(r["entity_code"]) else r["entity_code"]))
            & (g["entity_name"].fillna("<na>") == ("<na>" if pd.isna(r["entity_name"]) else r["entity_name"]))
        ]
        qt, at = mine["quantity"].sum(min_count=1), mine["amount"].sum(min_count=1)
        qs = None if pd.isna(qt) or qt == 0 or pd.isna(r["quantity"]) else 100.0 * r["quantity"] / qt
        ams = None if pd.isna(at) or at == 0 or pd.isna(r["amount"]) else 100.0 * r["amount"] / at
        key = (
            int(r["year"]),
            None if pd.isna(r["entity_code"]) else r["entity_code"],
            None if pd.isna(r["entity_name"]) else r["entity_name"],
            r["category"],
        )
        out[key] = (qs, ams)
    return out


def test_shares_match_model(spark):
    rows = _panel_rows()
    got = entity_category_share(spark.createDataFrame(rows, PANEL_SCHEMA)).collect()
    want = _model(rows)
    assert len(got) == len(want)
    for r in got:
        qs, ams = want[(r["year"], r["entity_code"], r["entity_name"], r["category"])]
        for g, w in ((r["quantity_share"], qs), (r["amount_share"], ams)):
            assert (g is None) == (w is None), (r, qs, ams)
            if w is not None:
                assert abs(g - w) < 1e-9
    north = {r["category"]: r for r in got if r["entity_code"] == "100001" and r["year"] == 2024}
    assert north["A"]["quantity"] == 40 and abs(north["A"]["quantity_share"] - 40.0) < 1e-9
    assert abs(north["A"]["quantity_share"] + north["B"]["quantity_share"] - 100.0) < 1e-9
    # sorted by year, then entity
    assert [r["year"] for r in got] == sorted(r["year"] for r in got)


def test_fact_path_equals_panel_path(spark, small_dir):
    """Summing facts straight to years gives the same shares as going through the monthly panel."""
    from ledgerloom.plans import queries as q

    direct = q.entity_category_share(spark, small_dir)
    via_panel = entity_category_share(q.build_panel(spark, small_dir))
    assert direct.count() > 0
    assert direct.exceptAll(via_panel).count() == 0
    assert via_panel.exceptAll(direct).count() == 0
