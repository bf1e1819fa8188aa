"""Exact percentiles against numpy's linear interpolation, including ties, one value and no value."""

import numpy as np
import pytest

from ledgerloom.operators.distribution import exact_percentiles

CASES = {
    "random": [float(x) for x in np.random.default_rng(7).integers(1, 10_000, 257)],
    "ties": [5.0] * 7 + [1.0, 9.0, 9.0],
    "one": [42.0],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_percentiles_match_numpy(spark, name):
    vals = CASES[name]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r.p: r.value for r in exact_percentiles(df).collect()}
    for p in (25, 50, 75, 90, 99):
        assert got[p] == pytest.approx(float(np.percentile(vals, p)))


def test_exact_percentiles_empty(spark):
    df = spark.createDataFrame([], "v double")
    assert all(r.value is None for r in exact_percentiles(df).collect())
