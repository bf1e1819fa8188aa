"""Period and headline summaries over ``totals`` and ``facts``.

``totals`` (period x entity, declared row totals) feeds period and entity
figures; ``facts`` feeds the loader-side views.  Every function returns a lazy
DataFrame; all aggregates are hash aggregates with a partial (map-side) phase.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import MEASURES
from ..functions.numbers import SUM_TYPE, mean_half_up


def filter_periods(df: DataFrame, years: Iterable[int] | None = None, months=(1, 12), exclude_years=()) -> DataFrame:
    """Keep chosen years (None or empty = all), an inclusive month range, minus excluded years."""
    cond = F.col("month").between(months[0], months[1])
    years = list(years or [])
    if years:
        cond = cond & F.col("year").isin(years)
    if exclude_years:
        cond = cond & ~F.col("year").isin(list(exclude_years))
    return df.filter(cond)


def monthly_summary(totals: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Monthly quantity and amount side by side, only months that have both measures."""
    t = filter_periods(totals, years) if years else totals
    s = t.groupBy("period").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
        F.count("quantity").alias("nq"),
        F.count("amount").alias("na"),
    )
    return (
        s.filter((F.col("nq") > 0) & (F.col("na") > 0))
        .select("period", F.year("period").alias("year"), F.month("period").alias("month"), "quantity", "amount")
        .orderBy("period")
    )


def _per_entity(facts: DataFrame, keys: list[str]) -> DataFrame:
    """First of two aggregation levels: one row per ``keys`` and entity, with sums and non-NULL counts.

    Counting entities as rows of this level replaces a distinct count, which
    Spark would run by duplicating every fact row (an Expand) before the shuffle.
    """
    return facts.filter(F.col("measure").isin(*MEASURES)).groupBy(*keys, "entity_code", "entity_name").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
        F.count("quantity").alias("nq"),
        F.count("amount").alias("na"),
        F.sum((F.col("amount") * 100).cast("long")).alias("amount_cents"),
    )


def monthly_series(facts: DataFrame) -> DataFrame:
    """Per month: reporting entities (code and name pairs) and both sums; one-measure months kept."""
    return (
        _per_entity(facts, ["period"])
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("entities"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").cast(SUM_TYPE).alias("amount"),
        )
        .select("period", F.year("period").alias("year"), F.month("period").alias("month"), "entities", "quantity", "amount")
        .orderBy("period")
    )


def annual_totals(totals: DataFrame) -> DataFrame:
    """Quantity and amount per calendar year."""
    return (
        totals.groupBy("year")
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").cast(SUM_TYPE).alias("amount"))
        .orderBy("year")
    )


def kpis(totals: DataFrame) -> DataFrame:
    """One headline row: totals, distinct named entities, months, quantity per month, average ticket."""
    has_q = F.col("quantity").isNotNull()
    k = totals.agg(
        F.sum("quantity").alias("quantity"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
        F.count_distinct(F.when(has_q, F.col("entity_name"))).alias("entities"),
        F.count_distinct(F.when(has_q, F.col("period"))).alias("months"),
    )
    return k.select(
        "quantity", "amount", "entities", "months",
        F.try_divide(F.col("quantity").cast("double"), F.col("months").cast("double")).alias("quantity_per_month"),
        F.when(F.col("quantity") != 0, F.col("amount").cast("double") / F.col("quantity").cast("double")).alias("avg_ticket"),
    )


def zero_share(totals: DataFrame) -> DataFrame:
    """Share of period x entity rows whose quantity is exactly 0."""
    t = totals.filter(F.col("quantity").isNotNull())
    z = t.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("quantity") == 0).alias("zero_rows"))
    return z.select(
        "row_count", "zero_rows",
        F.when(F.col("row_count") > 0, 100.0 * F.col("zero_rows") / F.col("row_count")).alias("zero_share_pct"),
    )


def available_periods(totals: DataFrame) -> DataFrame:
    """Months on file, with the number of months of each year and whether the year is complete."""
    p = totals.select("period").distinct()
    w = Window.partitionBy("year")
    return (
        p.select("period", F.year("period").alias("year"), F.month("period").alias("month"))
        .withColumn("months_in_year", F.count(F.lit(1)).over(w).cast("int"))
        .withColumn("complete_year", F.col("months_in_year") == 12)
        .orderBy("period")
    )


def load_report(facts: DataFrame) -> DataFrame:
    """Fact rows per period plus an overall row (period NULL) sorted last."""
    r = facts.rollup("period").agg(F.count(F.lit(1)).alias("row_count"), F.grouping("period").alias("g"))
    return r.orderBy("g", "period").select("period", "row_count")


def period_category_summary(facts: DataFrame) -> DataFrame:
    """Per period and category: entities present, both sums and half-up rounded per-entity averages."""
    s = _per_entity(facts, ["period", "category"]).groupBy("period", "category").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
        F.sum("nq").alias("nq"),
        F.sum("na").alias("na"),
        F.sum("amount_cents").alias("amount_cents"),
    )
    return s.select(
        "period", F.year("period").alias("year"), F.month("period").alias("month"), "category",
        "entities", "quantity", "amount",
        mean_half_up(F.col("quantity"), F.col("nq"), 0).alias("avg_quantity"),
        mean_half_up(F.col("amount_cents"), F.col("na"), 2).alias("avg_amount"),
    ).orderBy("year", "month", "category")


# Columns that are counted together: those of a group take few combinations of values.
PROFILE_GROUPS = [
    ["period", "year", "month", "measure", "source", "source_file", "category"],
    ["entity_code", "entity_name"],
    ["quantity"],
    ["amount"],
]


def profile_dataset(facts: DataFrame, groups=PROFILE_GROUPS) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of each column of a stored fact table.

    Facts are first counted by the values of each group of columns, which reads only those
    columns and keeps few rows; only these counts are then split into (column, value) pairs.
    """
    pairs = []
    for columns in groups:
        counts = facts.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        pair = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
        pairs.append(counts.select(F.inline(F.array(*pair)), "n"))
    values = reduce(DataFrame.union, pairs).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
