"""Year-over-year growth, like-for-like category sets, extremes and seasonality.

A category's yearly figures come from conditional sums in one aggregation
(``sum(when(year == y, quantity))``), so two years never need a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import SUM_TYPE
from ..functions.text import py_slice
from ..session import broadcast_if, measured_small, store
from .ranking import top_categories


def year_over_year(totals: DataFrame, base: int = 2024, comp: int = 2025) -> DataFrame:
    """Both years' totals (months 1-12) and percent change, one row per measure."""
    t = totals.filter(F.col("month").between(1, 12) & F.col("year").isin(base, comp))

    def year_sum(measure: str, y: int):
        return F.coalesce(F.sum(F.when(F.col("year") == y, F.col(measure))), F.lit(0)).cast(SUM_TYPE)

    s = t.agg(
        year_sum("quantity", base).alias("qb"), year_sum("quantity", comp).alias("qc"),
        year_sum("amount", base).alias("ab"), year_sum("amount", comp).alias("ac"),
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit(1).alias("o"), F.lit("quantity").alias("measure"), F.col("qb").alias("b"), F.col("qc").alias("c")),
            F.struct(F.lit(2).alias("o"), F.lit("amount").alias("measure"), F.col("ab").alias("b"), F.col("ac").alias("c")),
        )
    )
    r = s.select(rows.alias("r")).select("r.*")
    return r.select(
        "measure",
        F.lit(base).alias("base_year"),
        F.lit(comp).alias("comp_year"),
        F.col("b").alias("base_total"),
        F.col("c").alias("comp_total"),
        F.when(F.col("b") != 0, 100.0 * (F.col("c") - F.col("b")).cast("double") / F.col("b").cast("double")).alias("growth_pct"),
    ).orderBy("o")


def _base_comp(panel: DataFrame, base: int, comp: int) -> DataFrame:
    def year_sum(y):
        return F.coalesce(F.sum(F.when(F.col("year") == y, F.col("quantity"))), F.lit(0)).cast("long")

    return panel.groupBy("category").agg(year_sum(base).alias("base"), year_sum(comp).alias("comp"))


def _growth(base_col="base", comp_col="comp"):
    return 100.0 * (F.col(comp_col) - F.col(base_col)).cast("double") / F.col(base_col).cast("double")


def category_growth(panel: DataFrame, base: int = 2024, comp: int = 2025) -> DataFrame:
    """Percent change of each category's quantity; zero base dropped, vanished categories at -100."""
    g = _base_comp(panel, base, comp).filter(F.col("base") != 0)
    return g.select("category", "base", "comp", _growth().alias("growth_pct")).orderBy("growth_pct", "category")


def access_watch(panel: DataFrame, base: int = 2024, comp: int = 2025) -> DataFrame:
    """Entities that lost production in a category which fell as a whole, with their share of its loss.

    An entity is a code, whatever its names; rows without a code are one entity.
    ``last_producing`` is the latest month on file in which it still produced.
    """
    def year_sum(value: str, year: int, kind: str):
        return F.coalesce(F.sum(F.when(F.year("period") == year, F.col(value))), F.lit(0)).cast(kind)

    months = panel.groupBy("category", "entity_code", "period").agg(F.sum("quantity").alias("q"), F.sum("amount").alias("a"))
    entities = store(months.groupBy("category", "entity_code").agg(
        year_sum("q", base, "long").alias("base"), year_sum("q", comp, "long").alias("comp"),
        year_sum("a", base, SUM_TYPE).alias("base_amount"), year_sum("a", comp, SUM_TYPE).alias("comp_amount"),
        F.max(F.when(F.col("q") > 0, F.col("period"))).alias("last_producing"),
    ))
    loss = F.col("base") - F.col("comp")
    totals = entities.groupBy("category").agg(F.sum("base").alias("b"), F.sum("comp").alias("c"), F.sum(F.when(loss > 0, loss)).alias("lost"))
    falling, fits = measured_small(totals.filter("b != 0 AND c < b").select("category", "lost"))
    return entities.filter(loss > 0).join(broadcast_if(falling, fits), "category").select(
        "category", "entity_code", "base", "comp", "base_amount", "comp_amount", (100.0 * loss / F.col("lost")).alias("pct_of_loss"), "last_producing"
    )


def spending_drivers(panel: DataFrame, base: int = 2024, comp: int = 2025) -> DataFrame:
    """Why each category's amount changed between two years, split by entity and month of the year.

    ``volume`` is what more or fewer units would have changed at the old amount per
    unit, ``price`` the rest.  Where one year has no production at all, the change is
    ``started`` or ``ended``; where only a quantity or an amount is there, it is ``unmatched``.
    """
    def year_sum(value: str, year: int, kind: str):
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col(value))), F.lit(0)).cast(kind)

    cells = panel.filter(F.col("year").isin(base, comp)).groupBy("category", "entity_code", "month").agg(
        year_sum("quantity", base, "long").alias("q0"), year_sum("amount", base, SUM_TYPE).alias("a0"),
        year_sum("quantity", comp, "long").alias("q1"), year_sum("amount", comp, SUM_TYPE).alias("a1"),
    )
    kind = (
        F.when(F.expr("q0 = 0 AND a0 = 0"), "started")
        .when(F.expr("q1 = 0 AND a1 = 0"), "ended")
        .when(F.expr("least(q0, q1) > 0 AND least(a0, a1) > 0"), "both")
        .otherwise("unmatched")
    )
    change = F.col("a1") - F.col("a0")
    volume = (F.col("q1") - F.col("q0")).cast("double") * F.col("a0").cast("double") / F.col("q0").cast("double")
    both = F.col("kind") == "both"

    def part(value, condition, type_name: str):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(type_name)

    return cells.withColumn("kind", kind).groupBy("category").agg(
        F.sum("a0").cast(SUM_TYPE).alias("base_amount"), F.sum("a1").cast(SUM_TYPE).alias("comp_amount"),
        part(volume, both, "double").alias("volume"), part(change.cast("double") - volume, both, "double").alias("price"),
        *[part(change, F.col("kind") == k, SUM_TYPE).alias(k) for k in ("started", "ended", "unmatched")],
    )


def active_months(panel: DataFrame, year: int = 2024) -> DataFrame:
    """Per category, the months of ``year`` whose summed quantity over all entities is above 0."""
    per_month = panel.groupBy("category", "year", "month").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("q"))
    active = per_month.groupBy("category").agg(
        F.count_if((F.col("year") == year) & (F.col("q") > 0)).cast("int").alias("active_months")
    )
    return active.select("category", F.lit(year).alias("year"), "active_months")


def _complete_flags(panel: DataFrame, base: int, comp: int) -> DataFrame:
    per_month = panel.filter(F.col("year").isin(base, comp)).groupBy("category", "year", "month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("q")
    )
    counts = per_month.groupBy("category").agg(
        F.count_if((F.col("year") == base) & (F.col("q") > 0)).alias("mb"),
        F.count_if((F.col("year") == comp) & (F.col("q") > 0)).alias("mc"),
    )
    return counts.select("category", ((F.col("mb") == 12) & (F.col("mc") == 12)).alias("complete"))


def complete_categories(panel: DataFrame, base: int = 2024, comp: int = 2025) -> DataFrame:
    """Categories active in all twelve months of both years."""
    return _complete_flags(panel, base, comp).filter("complete").select("category")


def comparable_growth(panel: DataFrame, base: int = 2024, comp: int = 2025) -> DataFrame:
    """Growth for like-for-like categories; every other category is marked not comparable."""
    g = _base_comp(panel, base, comp)
    flags = _complete_flags(panel, base, comp)
    j = g.join(flags, "category", "left")
    comparable = F.coalesce(F.col("complete"), F.lit(False))
    return j.select(
        "category",
        comparable.alias("comparable"),
        "base",
        "comp",
        F.when(comparable & (F.col("base") > 0), _growth()).alias("growth_pct"),
    )


def growth_extremes(growth: DataFrame, n: int = 8) -> DataFrame:
    """The n lowest and n highest growth rates with a side label, rank, sign flag and short label."""
    g = growth.filter(F.col("growth_pct").isNotNull()).select("category", "growth_pct")
    low = g.orderBy(F.col("growth_pct").asc(), F.col("category").asc()).limit(n).withColumn("side", F.lit("low"))
    high = g.orderBy(F.col("growth_pct").desc(), F.col("category").asc()).limit(n).withColumn("side", F.lit("high"))
    both = low.unionByName(high)
    signed = F.when(F.col("side") == "low", F.col("growth_pct")).otherwise(-F.col("growth_pct"))
    w = Window.partitionBy("side").orderBy(signed.asc(), F.col("category").asc())
    return both.select(
        "side",
        F.row_number().over(w).cast("int").alias("rank"),
        "category",
        "growth_pct",
        (F.col("growth_pct") < 0).alias("negative"),
        py_slice("category", 5, 38).alias("short_label"),
    ).orderBy(F.col("side").desc(), "rank")


def seasonality_index(panel: DataFrame, n: int = 10) -> DataFrame:
    """For the n largest categories, each month's quantity over the category's mean month (1 = average)."""
    top = top_categories(panel, n).select("category")
    periods = panel.select("period").distinct()
    # n categories x the months on file: both sides are small and bounded
    grid = F.broadcast(top).crossJoin(periods)
    sums = panel.join(F.broadcast(top), "category", "left_semi").groupBy("category", "period").agg(
        F.sum("quantity").alias("q")
    )
    g = grid.join(sums, ["category", "period"], "left").withColumn("total", F.coalesce(F.col("q"), F.lit(0)).cast("long"))
    mean = F.avg("total").over(Window.partitionBy("category"))
    return g.select(
        "category", "period", "total",
        F.when(mean != 0, F.col("total") / mean).alias("index"),
    ).orderBy("category", "period")
