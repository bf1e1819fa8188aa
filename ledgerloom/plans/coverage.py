"""Coverage of the landing folders: which month and measure extracts are expected and missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import MEASURES, extract_file_name

# The months the extract robot requests by default: January 2024 to January 2026.
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2026, 1, 1)


def _month_grid(start: dt.date, end: dt.date, measures) -> tuple:
    months = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))).alias("period")
    meas = F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure")
    return months, meas


def expected_extracts(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, measures=MEASURES) -> DataFrame:
    """Every month x measure in the range with its expected file name and the remote source key."""
    months, meas = _month_grid(start, end, measures)
    g = spark.range(1).select(months).select("period", meas)
    return g.select(
        "period",
        "measure",
        extract_file_name("measure", "period").alias("file_name"),
        F.concat(F.lit("qabr"), F.date_format("period", "yyMM"), F.lit(".dbf")).alias("source_key"),
    )


def missing_extracts(manifest: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, measures=MEASURES) -> DataFrame:
    """Per landing folder, the expected extracts that are absent or did not load, with the reason."""
    months, meas = _month_grid(start, end, measures)
    # each folder expands to its own month x measure grid: no join between folders and months
    expected = (
        manifest.select("folder").distinct()
        .select("folder", months)
        .select("folder", "period", meas)
        .withColumn("file_name", extract_file_name("measure", "period"))
    )
    status = manifest.select("folder", "file_name", "status")
    j = expected.join(status, ["folder", "file_name"], "left")
    return j.filter(F.coalesce(F.col("status") != "loaded", F.lit(True))).select(
        "folder", "period", "measure", "file_name", F.coalesce(F.col("status"), F.lit("absent")).alias("reason")
    )
