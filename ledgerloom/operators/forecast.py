"""Monthly forecasts for very many series at once, from sums alone.

A series is an entity's quantity in a category.  Its own months are too few and too noisy
to show a season, so the season comes from the category as a whole: how its production in
each month of the year compares with its average month.  The series only gives the level,
a mean of its recent months after the season is taken out, in which later months weigh
more.  A series is one row with all its months, so its forecasts need no join with its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if, measured_small, store

PLAN_MONTHS = 12
CHECK_MONTHS = 6
# A month weighs this much of the month after it.
MEMORY = 0.8


def season(sums: DataFrame) -> DataFrame:
    """How each month of the year compares with a category's average producing month: category, month, factor."""
    totals = sums.groupBy("category", "period").agg(F.sum("quantity").cast("double").alias("q")).filter("q > 0")
    by_month = totals.groupBy("category", F.month("period").alias("month")).agg(F.avg("q").alias("q"))
    mean = by_month.groupBy("category").agg(F.avg("q").alias("mean"))
    return by_month.join(mean, "category").select("category", "month", (F.col("q") / F.col("mean")).alias("factor"))


def project(sums: DataFrame, series: DataFrame, months: list, known: list) -> DataFrame:
    """Forecast ``months`` for every given series from its values in the ``known`` months only.

    ``series`` has entity_code, category and actuals, a map of quantities by month that is passed on.
    """
    weights = {m: MEMORY ** (len(known) - 1 - i) for i, m in enumerate(known)}
    factors, fits = measured_small(season(sums.filter(F.col("period").isin(known)) if known else sums.limit(0)))
    by_month = factors.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("month", "factor"))).alias("factors"))
    rows = series.join(broadcast_if(by_month, fits), "category", "left")

    def factor(month):
        return F.coalesce(F.element_at("factors", F.lit(month.month)), F.lit(1.0))

    parts = [F.coalesce(F.element_at("actuals", F.lit(m)), F.lit(0)) * F.lit(w) / factor(m) for m, w in weights.items()]
    level = F.aggregate(F.array(F.lit(0.0), *parts), F.lit(0.0), lambda x, y: x + y) / (sum(weights.values()) or 1.0)
    rows = rows.select("entity_code", "category", "actuals", "factors", F.greatest(level, F.lit(0.0)).alias("level"))
    wanted = F.array(*[F.struct(F.lit(m).alias("period"), factor(m).alias("factor")) for m in months])
    return rows.select("entity_code", "category", "actuals", "level", F.inline(wanted)).select(
        "period", "entity_code", "category", (F.col("level") * F.col("factor")).alias("forecast"),
        F.coalesce(F.element_at("actuals", F.col("period")), F.lit(0)).alias("actual"),
    )


def capacity_forecast(panel: DataFrame) -> DataFrame:
    """The next twelve months of every series, and the last six on file forecast from those before them.

    Returns kind ('plan' or 'check'), period, entity_code, category, forecast and, for
    checks, the actual quantity.  Series that never produced are left out; a month without
    a value counts as 0.
    """
    coded = panel.groupBy("entity_code", "category", "period").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    # One row per series with all its months: months on file count even if only rows without a code have them.
    months = F.map_from_entries(F.collect_list(F.struct("period", "quantity"))).alias("actuals")
    series = store(coded.groupBy("entity_code", "category").agg(months, F.max("quantity").alias("most")))
    known = [r.period for r in series.select(F.explode(F.map_keys("actuals")).alias("period")).distinct().orderBy("period").collect()]
    series = series.filter("entity_code IS NOT NULL AND most > 0").select("entity_code", "category", "actuals")
    sums = series.select("category", F.explode("actuals").alias("period", "quantity"))
    if not known:
        return series.select(F.lit("plan").alias("kind"), F.lit(None).cast("date").alias("period"), "entity_code", "category", F.lit(0.0).alias("forecast"), F.lit(None).cast("long").alias("actual"))
    last = known[-1]
    ahead = [last.replace(year=last.year + (last.month + i) // 12, month=(last.month + i) % 12 + 1) for i in range(PLAN_MONTHS)]
    plan = project(sums, series, ahead, known).withColumn("actual", F.lit(None).cast("long"))
    check = project(sums, series, known[-CHECK_MONTHS:], known[:-CHECK_MONTHS])
    columns = ["period", "entity_code", "category", "forecast", "actual"]
    return plan.select(F.lit("plan").alias("kind"), *columns).union(check.select(F.lit("check").alias("kind"), *columns))
