"""The Spark load against a row-by-row model of the same rules, on the sample and odd tables."""

from collections import Counter
from decimal import Decimal

import pytest

from ledgerloom.operators import ingest
from ledgerloom.sources.extract_lines import ExtractSet

from . import brute


def _spark_facts(spark, base):
    es = ExtractSet.from_path(spark, f"{base}/extract_lines.parquet")
    rows = ingest.build_facts(es).collect()
    return es, rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_facts_equal_brute_force(spark, which, request):
    base = request.getfixturevalue(which)
    es, rows = _spark_facts(spark, base)
    got = Counter(
        ((r.period.year, r.period.month), r.year, r.month, r.entity_code, r.entity_name, r.category, r.measure, r.quantity,
         r.amount, r.source_file)
        for r in rows
    )
    want = Counter(brute.facts(brute.Landed(f"{base}/extract_lines.parquet")))
    assert got == want
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    assert all(r.source == "remote_tab" for r in rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_totals_equal_brute_force(spark, which, request):
    base = request.getfixturevalue(which)
    es = ExtractSet.from_path(spark, f"{base}/extract_lines.parquet")
    got = {
        ((r.period.year, r.period.month), r.entity_code, r.entity_name): (r.quantity, r.amount)
        for r in ingest.build_totals(es).collect()
    }
    want = brute.totals(brute.Landed(f"{base}/extract_lines.parquet"))
    assert got.keys() == want.keys()
    for k in want:
        q, a = want[k]
        assert got[k][0] == q
        assert (got[k][1] is None and a is None) or Decimal(got[k][1]) == a


def test_panel_merges_measures(spark, small_dir):
    es = ExtractSet.from_path(spark, f"{small_dir}/extract_lines.parquet")
    facts = ingest.build_facts(es)
    panel = ingest.build_panel(facts)
    keys = ["period", "entity_code", "entity_name", "category"]
    assert panel.count() == panel.dropDuplicates(keys).count()
    f = facts.filter("measure in ('qtd_aprovada','valor_aprovado')").agg({"quantity": "sum", "amount": "sum"}).first()
    p = panel.agg({"quantity": "sum", "amount": "sum"}).first()
    assert f[0] == p[0] and f[1] == p[1]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rejects_equal_brute_force(spark, which, request):
    base = request.getfixturevalue(which)
    es = ExtractSet.from_path(spark, f"{base}/extract_lines.parquet")
    got = Counter(
        (r.file_name, r.level, r.reason, r.line_no, r.col_no, r.raw) for r in ingest.quarantine_rejects(es).collect()
    )
    want = Counter(brute.rejects(brute.Landed(f"{base}/extract_lines.parquet")))
    assert got == want


def test_year_restriction_equals_filter_after(spark, small_dir):
    path = f"{small_dir}/extract_lines.parquet"
    full = ingest.build_totals(ExtractSet.from_path(spark, path)).filter("year = 2025")
    only = ingest.build_totals(ExtractSet.from_path(spark, path, years=[2025]))
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, only.collect()))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reports_equal_brute_force(spark, which, request):
    from ledgerloom.operators import quality

    base = request.getfixturevalue(which)
    path = f"{base}/extract_lines.parquet"
    es = ExtractSet.from_path(spark, path)
    landed = brute.Landed(path)
    got = Counter(tuple(r) for r in quality.declared_total_check(es).collect())
    assert got == Counter(brute.declared_checks(landed))
    rev = Counter((r.folder, r.file_name, r.version, r.lines, r.total, r.change) for r in quality.revision_history(es).collect())
    assert rev == Counter(brute.revisions(landed))
    cells = Counter(tuple(r) for r in ingest.read_cells(es).collect())
    assert cells == Counter(brute.cells_of_latest(landed))
