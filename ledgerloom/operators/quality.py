"""Data-quality reports over the landed extracts: declared totals, header drift, revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import AMOUNT, MEASURES, QUANTITY, ROLE_CATEGORY
from ..functions.numbers import SUM_TYPE, VALUE_TYPE, parse_br_zero
from ..session import broadcast_if, materialize, measured_small
from ..sources.extract_lines import ExtractSet
from .ingest import explode_cells, version_totals


def declared_total_check(es: ExtractSet) -> DataFrame:
    """Entity lines whose declared Total differs from the sum of their category cells."""
    lines = es.with_headers(
        es.data_lines.filter(F.col("measure").isin(*MEASURES) & ~F.col("is_footer") & (F.col("total_idx") > 0))
    )
    declared = parse_br_zero(F.get(F.col("cells"), F.col("total_idx") - 1)).cast(VALUE_TYPE)
    computed = F.aggregate(
        F.filter("columns", lambda c: c["role"] == ROLE_CATEGORY),
        F.lit(0).cast(SUM_TYPE),
        lambda acc, c: (acc + parse_br_zero(F.get(F.col("cells"), c["idx"] - 1))).cast(SUM_TYPE),
    )
    checked = lines.select(
        "folder", "file_name", F.col("line_no").cast("int").alias("line_no"), "entity_code", "entity_name",
        declared.alias("declared"), computed.alias("computed"),
    )
    return checked.filter(F.col("declared") != F.col("computed")).withColumn(
        "difference", (F.col("declared") - F.col("computed")).cast(SUM_TYPE)
    )


def category_presence(es: ExtractSet, facts: DataFrame) -> DataFrame:
    """Per category header and measure: first and last month listed, months listed, months producing."""
    listed = (
        es.with_headers(es.chosen.filter(F.col("measure").isin(*MEASURES)))
        .select("measure", "period", F.explode(F.filter("columns", lambda c: c["role"] == ROLE_CATEGORY)).alias("c"))
        .select(F.col("c.header").alias("category"), "measure", "period")
    )
    span = listed.groupBy("category", "measure").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_distinct("period").cast("int").alias("periods"),
    )
    value = F.when(F.col("measure") == QUANTITY, F.col("quantity").cast(SUM_TYPE)).when(
        F.col("measure") == AMOUNT, F.col("amount").cast(SUM_TYPE)
    )
    producing = (
        facts.filter(F.col("measure").isin(*MEASURES) & (value > 0))
        .groupBy("category", "measure")
        .agg(F.count_distinct("period").cast("int").alias("producing_periods"))
    )
    return span.join(producing, ["category", "measure"], "left").select(
        "category", "measure", "first_period", "last_period", "periods",
        F.coalesce("producing_periods", F.lit(0)).cast("int").alias("producing_periods"),
    )


def underreporting_watch(totals: DataFrame, least: int = 2) -> DataFrame:
    """Entities with at least ``least`` months on file in which they produced nothing or are missing.

    ``longest_silence`` counts successive months on file; months that no entity reported
    are no months on file.
    """
    rows = totals.filter(F.col("entity_code").isNotNull() & F.col("quantity").isNotNull())
    months = rows.select("period").distinct()
    # One row with the months on file, a few hundred at most.
    calendar = months.agg(F.array_sort(F.collect_list("period")).alias("months"))
    sums = rows.groupBy("entity_code", "period").agg(F.sum("quantity").alias("q"), F.min("entity_name").alias("name"))
    latest_first = F.struct((-F.unix_date("period")).alias("at"), "name")
    entity = sums.groupBy("entity_code").agg(
        F.min(F.when(F.col("name").isNotNull(), latest_first)).alias("named"),
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("q") == 0).alias("zero"),
        F.max(F.when(F.col("q") != 0, F.col("period"))).alias("last_producing"),
        F.array_sort(F.collect_list(F.when(F.col("q") != 0, F.col("period")))).alias("producing"),
    ).crossJoin(F.broadcast(calendar))
    places = F.transform("producing", lambda p: F.array_position("months", p))
    edges = F.concat(F.array(F.lit(0).cast("long")), places, F.array(F.size("months").cast("long") + 1))
    gaps = F.zip_with(F.slice(edges, F.lit(2), F.size(edges) - 1), F.slice(edges, F.lit(1), F.size(edges) - 1), lambda b, a: b - a - 1)
    missing = F.size("months") - F.col("present")
    return entity.filter(F.col("zero") + missing >= least).select(
        "entity_code", F.col("named.name").alias("entity_name"), F.col("zero").cast("int").alias("zero_months"),
        missing.cast("int").alias("missing_months"), F.array_max(gaps).cast("int").alias("longest_silence"), "last_producing",
    )


def value_changes(es: ExtractSet) -> DataFrame:
    """Every entity and category value that differs between successive versions of a file.

    Only files saved more than once are read.  A value that a version lacks, or that it
    cannot read, is 0; repeated lines add up.  All versions of an entity's lines meet in
    one task, so that its values are compared without a shuffle of their own.
    """
    versions = es.described.filter(F.col("loadable") & F.col("measure").isin(*MEASURES))
    count = F.max("version_no").over(Window.partitionBy("folder", "file_name")).cast("int")
    versions = materialize(versions.withColumn("last_version", count).filter(F.col("last_version") > 1))
    keep = ["folder", "file_name", "version_no", "last_version", "entity_code", "entity_name"]
    lines = es.entity_lines_of(versions)
    lines = es.lines_of(versions) if lines is None else lines
    cells = explode_cells(es, lines.filter(~F.col("is_footer")), keep, (ROLE_CATEGORY,))
    key = ["folder", "file_name", "last_version", "entity_code", "entity_name", F.col("header").alias("category")]
    sums = cells.groupBy(*key, "version_no").agg(F.sum(parse_br_zero("raw")).cast(SUM_TYPE).alias("value"))
    # One value per version of the file, so the map stays short.
    values = sums.groupBy("folder", "file_name", "last_version", "entity_code", "entity_name", "category").agg(
        F.map_from_entries(F.collect_list(F.struct("version_no", "value"))).alias("values")
    )

    def value(version):
        return F.coalesce(F.try_element_at("values", version), F.lit(0).cast(SUM_TYPE))

    steps = F.transform(
        F.sequence(F.lit(2), F.col("last_version")),
        lambda v: F.struct(v.alias("version"), value(v - 1).alias("old_value"), value(v).alias("new_value")),
    )
    changes = values.select("folder", "file_name", "entity_code", "entity_name", "category", F.inline(F.filter(steps, lambda s: s["old_value"] != s["new_value"])))
    saved, fits = measured_small(versions.select("folder", "file_name", F.col("version_no").alias("version"), "saved_at"))
    return changes.join(broadcast_if(saved, fits), ["folder", "file_name", "version"]).select(
        "folder", "file_name", "version", "saved_at", "entity_code", "entity_name", "category", "old_value", "new_value"
    )


def revision_history(es: ExtractSet) -> DataFrame:
    """For files saved more than once: each loadable version's summed totals and change from the one before."""
    vt = version_totals(es)
    multi = vt.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("folder", "file_name"))).filter(F.col("n") >= 2)
    prev = F.lag("total").over(Window.partitionBy("folder", "file_name").orderBy("saved_at"))
    return multi.select(
        "folder", "file_name", F.col("version_no").cast("int").alias("version"), "saved_at",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("total"), F.lit(0)).cast(SUM_TYPE).alias("total"),
        (F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(prev, F.lit(0))).cast(SUM_TYPE).alias("change0"),
        prev.alias("prev"),
    ).withColumn("change", F.when(F.col("version") > 1, F.col("change0"))).drop("change0", "prev")
