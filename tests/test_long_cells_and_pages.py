"""Cells of any length, and pages as browsers read them (all texts made up for the tests)."""

from pyspark.sql import functions as F

from ledgerloom.functions.text import split_cells


def test_long_quoted_cells_are_split(spark):
    long = "x;" * 50_000
    rows = [(f'a;"{long}";b',), (f'a;b "{long}',), ('"p ""q""; r";""',)]
    out = [r[0] for r in spark.createDataFrame(rows, "line string").select(split_cells(F.col("line"))).collect()]
    assert out == [["a", long, "b"], ["a", f"b {long}"], ['p "q"; r', ""]]
