"""Named jobs over a folder of landed tables, each ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``extract_lines.parquet`` (every line of every saved extract
file), ``result_pages.parquet`` (saved HTML result pages) and
``loaded_rows.parquet`` (an export of the old relational long table).  Jobs
that write (loads, exports, incremental runs) write under a fresh folder inside
the shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import MEASURES, QUANTITY, period_label
from ..functions.numbers import format_grouped
from ..operators import distribution, forecast, growth, ingest, quality, ranking, summary
from ..session import configure, materialize, new_work_dir, store
from ..sources.extract_lines import ExtractSet
from . import coverage, gaps

BASE_YEAR, COMP_YEAR = 2024, 2025


def lines_path(base_dir: str) -> str:
    return f"{base_dir}/extract_lines.parquet"


def pages_path(base_dir: str) -> str:
    return f"{base_dir}/result_pages.parquet"


def loaded_rows_path(base_dir: str) -> str:
    return f"{base_dir}/loaded_rows.parquet"


def extracts(spark: SparkSession, base_dir: str, years=None) -> ExtractSet:
    return ExtractSet.from_path(configure(spark), lines_path(base_dir), years)


def _facts(spark, base_dir, by_entity: bool = False) -> DataFrame:
    return ingest.build_facts(extracts(spark, base_dir), by_entity=by_entity)


def _totals(spark, base_dir, years=None) -> DataFrame:
    """Declared totals; with ``years`` only those years' files are read and parsed."""
    return ingest.build_totals(extracts(spark, base_dir, years))


def _years(year) -> list | None:
    return None if year is None else [year]


def _panel(spark, base_dir) -> DataFrame:
    return ingest.build_panel(_facts(spark, base_dir, by_entity=True))


def _shared_panel(spark, base_dir) -> DataFrame:
    """The panel written once to the checkpoint folder, for jobs that read it several times."""
    return store(_panel(spark, base_dir))


def _category_months(spark, base_dir) -> DataFrame:
    return ingest.category_months(_facts(spark, base_dir))


# ---------------------------------------------------------------- loading


def read_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.read_cells(extracts(spark, base_dir))


def file_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.lineage(extracts(spark, base_dir))


def classify_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.classify_columns(extracts(spark, base_dir))


def split_entity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.split_entity_labels(extracts(spark, base_dir))


def parse_numbers_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_numbers(extracts(spark, base_dir), zero=False)


def parse_numbers_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_numbers(extracts(spark, base_dir), zero=True)


def parse_period_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_period_cells(extracts(spark, base_dir))


def ingest_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_manifest(extracts(spark, base_dir))


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected files, lines and cells; written beside a fact table, returned read back."""
    rejects = ingest.quarantine_rejects(extracts(spark, base_dir))
    out = new_work_dir(spark, "rejects")
    rejects.write.partitionBy("level").parquet(out)
    return spark.read.schema(rejects.schema).parquet(out).select(*rejects.columns)


def build_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return _panel(spark, base_dir)


def entity_category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and entity, each category's share of that entity's own production."""
    return ranking.entity_category_share(_facts(spark, base_dir, by_entity=True).filter(F.col("measure").isin(*MEASURES)))


def scan_extracts(spark: SparkSession, base_dir: str, measure: str = QUANTITY) -> DataFrame:
    """One wide all-text table of a measure's files, columns aligned by header name."""
    es = extracts(spark, base_dir)
    chosen = es.chosen.filter(F.col("measure") == measure)
    headers = [r["h"] for r in es.with_headers(chosen).select(F.explode(F.filter("header_cells", lambda h: h != "")).alias("h")).distinct().orderBy("h").collect()]
    cells = ingest.read_cells(es, chosen).filter(F.col("header") != "")
    return (
        cells.withColumn("source_file", F.concat_ws("/", "folder", "file_name"))
        .groupBy("source_file", "line_no")
        .pivot("header", headers)
        .agg(F.first("raw"))
    )


def load_extracts_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..streaming.incremental import IncrementalLoad

    src = configure(spark).read.parquet(lines_path(base_dir))
    job = IncrementalLoad(new_work_dir(spark, "incremental"))
    job.run(spark, lines_path(base_dir), src.schema)
    return job.result(spark)


def missing_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.missing_extracts(ingest.file_status(extracts(spark, base_dir)))


def expected_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage.expected_extracts(spark)


# ---------------------------------------------------------------- pages


def pages_to_extracts_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..streaming.incremental import IncrementalPages

    src = configure(spark).read.parquet(pages_path(base_dir))
    job = IncrementalPages(new_work_dir(spark, "page_stream"))
    job.run(spark, pages_path(base_dir), src.schema)
    return job.result(spark)


# ---------------------------------------------------------------- cross-tabs


# ---------------------------------------------------------------- legacy views


def _loaded_rows(spark, base_dir) -> DataFrame:
    return configure(spark).read.parquet(loaded_rows_path(base_dir))


# ---------------------------------------------------------------- analytics


def monthly_summary(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    return summary.monthly_summary(_totals(spark, base_dir, years), years)


def monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.monthly_series(_facts(spark, base_dir, by_entity=True))


def annual_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.annual_totals(_totals(spark, base_dir))


def kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.kpis(_totals(spark, base_dir))


def zero_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.zero_share(_totals(spark, base_dir))


def available_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.available_periods(_totals(spark, base_dir))


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.load_report(_facts(spark, base_dir))


def period_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.period_category_summary(_facts(spark, base_dir, by_entity=True))


def category_totals(spark: SparkSession, base_dir: str, year=None) -> DataFrame:
    return ranking.category_totals(_category_months(spark, base_dir), year)


def entity_totals(spark: SparkSession, base_dir: str, year=None) -> DataFrame:
    return ranking.entity_totals(_totals(spark, base_dir, _years(year)), year, key="name")


def entity_totals_by_code(spark: SparkSession, base_dir: str, year=None) -> DataFrame:
    return ranking.entity_totals(_totals(spark, base_dir, _years(year)), year, key="code")


def top_categories(spark: SparkSession, base_dir: str, n: int = 10, year=None) -> DataFrame:
    return ranking.top_categories(_category_months(spark, base_dir), n, year)


def top_entities(spark: SparkSession, base_dir: str, n: int = 15, year=None) -> DataFrame:
    return ranking.top_entities(_totals(spark, base_dir, _years(year)), n, year)


def peak_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.peak_period(summary.monthly_summary(_totals(spark, base_dir)))


def entity_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.entity_ranking(_panel(spark, base_dir))


def namesake_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.namesake_groups(_totals(spark, base_dir))


def year_over_year(spark: SparkSession, base_dir: str, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    return growth.year_over_year(_totals(spark, base_dir, [base, comp]), base, comp)


def category_growth(spark: SparkSession, base_dir: str, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    return growth.category_growth(_category_months(spark, base_dir), base, comp)


def active_months(spark: SparkSession, base_dir: str, year: int = BASE_YEAR) -> DataFrame:
    return growth.active_months(_category_months(spark, base_dir), year)


def complete_categories(spark: SparkSession, base_dir: str, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    return growth.complete_categories(_category_months(spark, base_dir), base, comp)


def comparable_growth(spark: SparkSession, base_dir: str, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    return growth.comparable_growth(materialize(_category_months(spark, base_dir)), base, comp)


def growth_extremes(spark: SparkSession, base_dir: str, n: int = 8, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    return growth.growth_extremes(growth.comparable_growth(materialize(_category_months(spark, base_dir)), base, comp), n)


def seasonality_index(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return growth.seasonality_index(materialize(_category_months(spark, base_dir)), n)


def describe_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return distribution.describe_monthly(summary.monthly_summary(_totals(spark, base_dir)))


def volume_bands(spark: SparkSession, base_dir: str, year=None) -> DataFrame:
    return distribution.volume_bands(ranking.entity_totals(_totals(spark, base_dir, _years(year)), year))


def entity_percentiles(spark: SparkSession, base_dir: str, year=None) -> DataFrame:
    return distribution.entity_percentiles(ranking.entity_totals(_totals(spark, base_dir, _years(year)), year))


def entity_percentiles_approx(spark: SparkSession, base_dir: str, year=None) -> DataFrame:
    return distribution.entity_percentiles_approx(ranking.entity_totals(_totals(spark, base_dir, _years(year)), year))


def box_stats(spark: SparkSession, base_dir: str, year=None) -> DataFrame:
    return distribution.box_stats(ranking.entity_totals(_totals(spark, base_dir, _years(year)), year))


def declared_total_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.declared_total_check(extracts(spark, base_dir))


def category_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    es = extracts(spark, base_dir)
    return quality.category_presence(es, ingest.build_facts(es))


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.revision_history(extracts(spark, base_dir))


def revision_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that changed when a file was saved again, from a stream of the landed lines."""
    from ..streaming.incremental import RevisionFeed

    src = configure(spark).read.parquet(lines_path(base_dir))
    job = RevisionFeed(new_work_dir(spark, "revisions"))
    job.run(spark, lines_path(base_dir), src.schema)
    return job.result(spark)


def underreporting_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities without production in several months, to look into under-reporting or missing services."""
    return quality.underreporting_watch(_totals(spark, base_dir))


def billing_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values whose amount per unit lies far outside what other entities are paid for the category."""
    return distribution.billing_outliers(_shared_panel(spark, base_dir))


def service_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unevenly each category's and year's production is spread over entities."""
    return distribution.service_concentration(_panel(spark, base_dir))


def access_watch(spark: SparkSession, base_dir: str, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    """Which entities lost production in falling categories, to find problems of access or financing."""
    return growth.access_watch(_panel(spark, base_dir), base, comp)


def spending_drivers(spark: SparkSession, base_dir: str, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    """Why amounts changed between two years: units, amount per unit, services started or ended, or gaps."""
    return growth.spending_drivers(_panel(spark, base_dir), base, comp)


def capacity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's monthly quantity of every entity and category, with a check on months already known."""
    return forecast.capacity_forecast(_panel(spark, base_dir))


def spending_report(spark: SparkSession, base_dir: str, measure: str = "amount", base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    """Rankings, growth and seasonality by the chosen measure, to show where the money goes."""
    from ..operators.report import spending_report as report

    es = extracts(spark, base_dir)
    return report(materialize(ingest.build_totals(es)), materialize(ingest.category_months(ingest.build_facts(es))), measure, base, comp)


def format_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    s = summary.monthly_summary(_totals(spark, base_dir))
    return s.select(
        "period",
        period_label("period").alias("period_label"),
        format_grouped("quantity", 0).alias("quantity_text"),
        F.concat(F.lit("R$ "), format_grouped("amount", 2)).alias("amount_text"),
    ).orderBy("period")


def findings_digest(spark: SparkSession, base_dir: str, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    from ..operators.report import findings

    es = extracts(spark, base_dir)
    return findings(materialize(ingest.build_totals(es)), materialize(ingest.category_months(ingest.build_facts(es))), base, comp)


def dashboard_refresh(spark: SparkSession, base_dir: str, years=None, n_categories: int = 10, n_entities: int = 15, n_extremes: int = 8, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    from ..operators.report import dashboard_figures

    return dashboard_figures(extracts(spark, base_dir), years, n_categories, n_entities, n_extremes, base, comp)


def notebook_report(spark: SparkSession, base_dir: str, base: int = BASE_YEAR, comp: int = COMP_YEAR) -> DataFrame:
    from ..operators.report import notebook_figures

    return notebook_figures(extracts(spark, base_dir), base, comp)
