"""Each job with reference SQL against that SQL run by DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerloom.plans import queries
from ledgerloom.plans.reference_sql import ORACLE_SQL

TABLES = ["extract_lines", "loaded_rows"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(base, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    cols, want = _duck(base, ORACLE_SQL[name])
    got_df = getattr(queries, name)(spark, base)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(_norm(v) for v in r) for r in got_df.collect())
    exp = Counter(tuple(_norm(v) for v in r) for r in want)
    assert got == exp
