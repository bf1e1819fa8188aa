"""Totals per category and entity, top-N lists, peak month and the entity ranking.

Top-N cuts are ``orderBy(...).limit(n)``, which Spark plans as a distributed
take-ordered (each task keeps its own n best, the driver merges n x tasks rows).
Shares are computed on the n kept rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import SUM_TYPE
from ..functions.text import is_blank, py_slice
from ..session import broadcast_if, measured_small, store


def _year_match(year):
    return F.lit(True) if year is None else (F.col("year") == F.lit(year))


def category_totals(panel: DataFrame, year: int | None = None) -> DataFrame:
    """Quantity and amount per category for one year (or all); categories absent that year show 0."""
    hit = _year_match(year)
    return panel.groupBy("category").agg(
        F.coalesce(F.sum(F.when(hit, F.col("quantity"))), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0)).cast(SUM_TYPE).alias("amount"),
    )


def entity_totals(totals: DataFrame, year: int | None = None, key: str = "name") -> DataFrame:
    """Production per entity name (namesakes merge) or per entity code (namesakes apart)."""
    t = totals if year is None else totals.filter(F.col("year") == year)
    if key == "name":
        t, k = t.filter(~is_blank("entity_name")), "entity_name"
    else:
        t, k = t.filter(F.col("entity_code").isNotNull()), "entity_code"
    return t.groupBy(k).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("amount"),
    )


def top_categories(panel: DataFrame, n: int = 10, year: int | None = None) -> DataFrame:
    """The n categories with the largest quantity, their share of those n, and a short label."""
    top = category_totals(panel, year).orderBy(F.col("quantity").desc(), F.col("category").asc()).limit(n)
    order = Window.orderBy(F.col("quantity").desc(), F.col("category").asc())
    everything = Window.partitionBy()
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "category",
        "quantity",
        F.try_divide(100.0 * F.col("quantity"), F.sum("quantity").over(everything).cast("double")).alias("pct_of_top"),
        py_slice("category", 5, 46).alias("short_label"),
    ).orderBy("rank")


def top_entities(totals: DataFrame, n: int = 15, year: int | None = None) -> DataFrame:
    """The n named entities with the largest quantity and their share of the whole selection."""
    t = totals if year is None else totals.filter(F.col("year") == year)
    grand = t.agg(F.sum("quantity").alias("grand"))
    top = entity_totals(totals, year).orderBy(F.col("quantity").desc(), F.col("entity_name").asc()).limit(n)
    order = Window.orderBy(F.col("quantity").desc(), F.col("entity_name").asc())
    # the grand total is a single row: a broadcast nested-loop join with one row
    return top.crossJoin(F.broadcast(grand)).select(
        F.row_number().over(order).cast("int").alias("rank"),
        "entity_name",
        "quantity",
        F.when(F.col("grand") != 0, 100.0 * F.col("quantity") / F.col("grand").cast("double")).alias("pct_of_total"),
    ).orderBy("rank")


def peak_period(summary: DataFrame) -> DataFrame:
    """The month with the largest quantity, earliest on a tie; no row for empty input."""
    return summary.orderBy(F.col("quantity").desc(), F.col("period").asc()).limit(1).select("period", "quantity", "amount")


def entity_ranking(panel: DataFrame) -> DataFrame:
    """Entity name and code pairs over their producing rows: months, quantity and amount."""
    p = panel.filter(F.col("quantity") > 0)
    entities = p.groupBy("entity_name", "entity_code").agg(
        F.count_distinct("period").alias("periods"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
    )
    # written once: a global sort reads its rows twice, and would sum up the panel twice
    return store(entities).orderBy(F.col("quantity").desc(), F.col("entity_code").asc(), F.col("entity_name").asc())


def namesake_groups(totals: DataFrame) -> DataFrame:
    """Names used by two or more entity codes, with the production that merges under them."""
    t = totals.filter(F.col("entity_code").isNotNull() & ~is_blank("entity_name"))
    return (
        t.groupBy("entity_name")
        .agg(F.count_distinct("entity_code").alias("codes"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))
        .filter(F.col("codes") >= 2)
    )


def entity_category_share(rows: DataFrame) -> DataFrame:
    """Each category's percent of its entity's own yearly quantity and amount.

    ``rows`` holds year, entity_code, entity_name, category, quantity and
    amount: the panel, or the fact table itself, which spares the panel's
    per-month shuffle.  One row per year, entity code and name, and category,
    so service mixes can be compared across towns of different size.  A share
    is NULL when the entity's yearly total is zero or unknown.  Rows are summed
    per year, entity and category first (partial sums before the shuffle); the
    window that adds each entity-year total then sees at most one row per
    category.
    """
    y = rows.groupBy("year", "entity_code", "entity_name", "category").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").cast(SUM_TYPE).alias("amount")
    )
    w = Window.partitionBy("year", "entity_code", "entity_name")
    return y.select(
        "year", "entity_code", "entity_name", "category", "quantity", "amount",
        F.try_divide(100.0 * F.col("quantity"), F.sum("quantity").over(w).cast("double")).alias("quantity_share"),
        F.try_divide(100.0 * F.col("amount").cast("double"), F.sum("amount").over(w).cast("double")).alias("amount_share"),
    ).orderBy("year", "entity_code", "entity_name", "category")


def coverage_per_capita(panel: DataFrame, population: DataFrame) -> DataFrame:
    """Each entity's yearly quantity per 1,000 inhabitants and category, against the average of all entities.

    ``population`` has entity_code and population, one row per code.  An entity on file in
    a year gets a row for every category of that year, with 0 where it has none of it.
    The average weighs entities by their inhabitants.  Entities without a population
    show their quantity only and don't count for the average; rows without a code are
    left out.
    """
    key = ["year", "entity_code", "category"]
    sums = panel.filter("entity_code IS NOT NULL").groupBy(*key).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    sums = store(sums.join(population.filter("population > 0"), "entity_code", "left"))
    entities = sums.select("year", "entity_code", "population").distinct()
    inhabitants = entities.groupBy("year").agg(F.sum("population").alias("inhabitants"))
    produced = F.sum(F.when(F.col("population").isNotNull(), F.col("quantity")))
    categories = sums.groupBy("year", "category").agg(produced.alias("produced")).join(inhabitants, "year")
    average = 1000.0 * F.col("produced") / F.col("inhabitants")
    categories, fits = measured_small(categories.select("year", "category", average.alias("average")))

    # The empty cells join the sums as zeros, so categories without a name need no special join.
    cells = entities.join(broadcast_if(categories, fits), "year").withColumn("quantity", F.lit(0).cast("long"))
    known = sums.withColumn("average", F.lit(None).cast("double"))
    grid = cells.unionByName(known).groupBy(*key).agg(*[F.max(c).alias(c) for c in ("population", "average")], F.sum("quantity").alias("quantity"))
    per_1000 = 1000.0 * F.col("quantity") / F.col("population")
    coverage = F.when(F.col("average") > 0, 100.0 * per_1000 / F.col("average"))
    return grid.select(*key, "population", "quantity", per_1000.alias("per_1000"), coverage.alias("coverage_pct"))
