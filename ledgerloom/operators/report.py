"""Composite reports: the one-row findings digest and the dashboard and notebook runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import SUM_TYPE
from ..functions.text import is_blank
from ..session import materialize, store
from ..sources.extract_lines import ExtractSet
from . import distribution, growth, ingest, ranking, summary


def _one_row(df: DataFrame, **cols) -> DataFrame:
    """First row of ``df`` as a one-row frame (NULLs when ``df`` is empty)."""
    return df.agg(*[F.first(F.col(src)).alias(dst) for dst, src in cols.items()])


def findings(totals: DataFrame, categories: DataFrame, base: int = 2024, comp: int = 2025) -> DataFrame:
    """One row: headline totals, zero share, yearly growth, peak month, leading category and entity."""
    k = summary.kpis(totals).select("quantity", "amount", "entities", "avg_ticket")
    cats = ranking.category_totals(categories).agg(F.count(F.lit(1)).alias("categories"))
    zero = summary.zero_share(totals).select("zero_share_pct")
    yoy = _one_row(growth.year_over_year(totals, base, comp).filter(F.col("measure") == "quantity"), growth_pct="growth_pct")
    peak = _one_row(ranking.peak_period(summary.monthly_summary(totals)), peak_period="period", peak_quantity="quantity")
    top_c = _one_row(ranking.top_categories(categories, 10).filter("rank = 1"), top_category="category", top_category_pct="pct_of_top")
    top_e = _one_row(ranking.top_entities(totals, 15).filter("rank = 1"), top_entity="entity_name", top_entity_pct="pct_of_total")
    # every part is exactly one row, so the cross joins stay one row
    row = reduce(lambda a, b: a.crossJoin(b), [k, cats, zero, yoy, peak, top_c, top_e])
    return row.select(
        "quantity", "amount", "entities", "avg_ticket", "categories", "zero_share_pct", "growth_pct",
        "peak_period", "peak_quantity", "top_category", "top_category_pct", "top_entity", "top_entity_pct",
    )


def spending_report(totals: DataFrame, categories: DataFrame, measure: str = "amount", base: int = 2024, comp: int = 2025) -> DataFrame:
    """Leading categories and entities, like-for-like growth and seasonality by one measure, amount or quantity.

    One row per item of a section: section, item, period (seasonality only), rank, value and
    pct.  Which categories are compared is always judged by quantity, so that both measures
    speak of the same ones.
    """
    value = F.coalesce(F.sum(measure), F.lit(0)).cast(SUM_TYPE).alias("value")

    def section(name, rows, item, pct, order=F.col("value").desc()):
        rank = F.row_number().over(Window.orderBy(order, F.col(item).asc())).cast("int")
        return rows.withColumn("pct", pct).select(
            F.lit(name).alias("section"), F.col(item).alias("item"), F.lit(None).cast("date").alias("period"), rank.alias("rank"), "value", "pct"
        )

    by_category = categories.groupBy("category").agg(value).orderBy(F.col("value").desc(), "category")
    top = materialize(by_category.limit(10))
    of_top = F.try_divide(100.0 * F.col("value"), F.sum("value").over(Window.partitionBy()).cast("double"))
    grand = totals.agg(F.sum(measure).cast("double").alias("grand"))
    entities = totals.filter(~is_blank("entity_name")).groupBy("entity_name").agg(value)
    entities = entities.orderBy(F.col("value").desc(), "entity_name").limit(15).crossJoin(F.broadcast(grand))
    of_all = F.try_divide(100.0 * F.col("value"), F.col("grand"))
    year = [F.coalesce(F.sum(F.when(F.col("year") == y, F.col(measure))), F.lit(0)).cast(SUM_TYPE) for y in (base, comp)]
    compared = categories.join(growth.complete_categories(categories, base, comp), "category", "left_semi")
    compared = compared.groupBy("category").agg(year[0].alias("base"), year[1].alias("value")).filter("base > 0")
    change = 100.0 * (F.col("value") - F.col("base")).cast("double") / F.col("base").cast("double")
    # Ten categories by the months on file: both sides are small and bounded.
    grid = F.broadcast(top.select("category")).crossJoin(categories.select("period").distinct())
    months = grid.join(categories.groupBy("category", "period").agg(value), ["category", "period"], "left").fillna(0, ["value"])
    mean = F.avg(F.col("value").cast("double")).over(Window.partitionBy("category"))
    seasons = months.select(
        F.lit("seasonality").alias("section"), F.col("category").alias("item"), "period", F.lit(None).cast("int").alias("rank"),
        F.col("value").cast(SUM_TYPE).alias("value"), F.when(mean != 0, 100.0 * F.col("value").cast("double") / mean).alias("pct"),
    )
    parts = [section("category", top, "category", of_top), section("entity", entities, "entity_name", of_all), section("growth", compared, "category", change, F.col("pct").asc()), seasons]
    return reduce(DataFrame.unionByName, parts)


def _as_figures(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("figures"))


def dashboard_figures(es: ExtractSet, years=None, n_categories=10, n_entities=15, n_extremes=8, base=2024, comp=2025) -> DataFrame:
    """Every dashboard panel's figures as (panel, figures-as-JSON) rows.

    Entity totals and monthly category sums are each computed from the files
    once, materialized and then shared by all the panels.
    """
    totals = materialize(ingest.build_totals(es))
    categories = materialize(ingest.category_months(ingest.build_facts(es)))
    year = years[0] if years and len(years) == 1 else None
    t_sel = summary.filter_periods(totals, years) if years else totals
    c_sel = summary.filter_periods(categories, years) if years else categories
    comparable = growth.comparable_growth(categories, base, comp)
    parts = [
        ("kpis", summary.kpis(t_sel)),
        ("zero_share", summary.zero_share(t_sel)),
        ("monthly_summary", summary.monthly_summary(totals, years)),
        ("annual_totals", summary.annual_totals(totals)),
        ("available_periods", summary.available_periods(totals)),
        ("top_categories", ranking.top_categories(c_sel, n_categories, year)),
        ("top_entities", ranking.top_entities(t_sel, n_entities, year)),
        ("year_over_year", growth.year_over_year(totals, base, comp)),
        ("comparable_growth", comparable),
        ("growth_extremes", growth.growth_extremes(comparable, n_extremes)),
        ("volume_bands", distribution.volume_bands(ranking.entity_totals(t_sel, year))),
        ("entity_percentiles", distribution.entity_percentiles(ranking.entity_totals(t_sel, year))),
        ("box_stats", distribution.box_stats(ranking.entity_totals(t_sel, year))),
        ("findings", findings(totals, categories, base, comp)),
    ]
    return reduce(DataFrame.unionByName, [_as_figures(n, d) for n, d in parts])


def notebook_figures(es: ExtractSet, base=2024, comp=2025) -> DataFrame:
    """The notebook run with fixed parameters, as (panel, figures-as-JSON) rows."""
    facts = store(ingest.build_facts(es))
    totals = materialize(ingest.build_totals(es))
    categories = materialize(ingest.category_months(facts))
    parts = [
        ("profile_dataset", summary.profile_dataset(facts)),
        ("describe_monthly", distribution.describe_monthly(summary.monthly_summary(totals))),
        ("seasonality_index", growth.seasonality_index(categories, 10)),
        ("category_growth", growth.category_growth(categories, base, comp)),
        ("year_over_year", growth.year_over_year(totals, base, comp)),
        ("volume_bands", distribution.volume_bands(ranking.entity_totals(totals))),
        ("entity_percentiles", distribution.entity_percentiles(ranking.entity_totals(totals))),
        ("findings", findings(totals, categories, base, comp)),
    ]
    return reduce(DataFrame.unionByName, [_as_figures(n, d) for n, d in parts])
