"""From bound extract lines to the long fact table and its companions.

* ``facts``: one row per entity line and category cell of each file's chosen
  version, margins excluded, loader-style numbers (unreadable -> NULL).
* ``totals``: declared row totals per period and entity, both measures side by side.
* ``panel``: both measures of the facts merged per period, entity and category.
* ``manifest`` and ``rejects``: what each file gave and what the load set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import (
    AMOUNT,
    MEASURES,
    QUANTITY,
    ROLE_CATEGORY,
    ROLE_TOTAL,
    SOURCE_TAG,
    UNKNOWN_MEASURE,
    parse_period_text,
)
from ..functions.numbers import SUM_TYPE, VALUE_TYPE, parse_br_null, parse_br_zero
from ..functions.text import is_blank
from ..sources.extract_lines import FILE_KEYS, VERSION_KEYS, ExtractSet, file_lineage

FACT_COLUMNS = [
    "id", "period", "year", "month", "entity_code", "entity_name", "category", "measure",
    "quantity", "amount", "source", "loaded_at", "source_file",
]


def _loaded_at(loaded_at) -> Column:
    return F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")


def read_cells(es: ExtractSet, versions: DataFrame | None = None) -> DataFrame:
    """Every data line's cells bound by position to its own file's header.

    Uses each file's latest version, whatever its name, or the given ones of the described
    versions; a version with fewer than two non-blank lines gives nothing.
    """
    if versions is None:
        versions = es.described.filter(F.col("is_latest") & F.col("enough_lines"))
    lines = es.with_headers(es.lines_of(versions))
    return lines.select(
        "folder", "file_name", "line_no",
        F.posexplode("header_cells").alias("pos", "header"),
        "cells",
    ).select(
        "folder", "file_name", F.col("line_no").cast("int").alias("line_no"),
        (F.col("pos") + 1).cast("int").alias("col_no"), "header",
        F.get(F.col("cells"), F.col("pos")).alias("raw"),
    )


def lineage(es: ExtractSet) -> DataFrame:
    """Measure, period and lineage name of every landed file, read from its name."""
    names = file_lineage(es.raw.select(*FILE_KEYS).distinct())
    return names.select(*FILE_KEYS, "measure", "period", "year", "month", "source_file")


def classify_columns(es: ExtractSet) -> DataFrame:
    """Role of each header column of each chosen version."""
    return es.with_headers(es.chosen).select("folder", "file_name", F.explode("columns").alias("c")).select(
        "folder", "file_name", F.col("c.idx").cast("int").alias("col_no"),
        F.col("c.header").alias("header"), F.col("c.role").alias("role"),
    )


def split_entity_labels(es: ExtractSet) -> DataFrame:
    """Distinct (label, code cell) pairs of the data lines with the code and name they give."""
    return es.data_lines.select("raw_label", "raw_code", "entity_code", "entity_name").dropDuplicates(
        ["raw_label", "raw_code"]
    )


def explode_cells(es: ExtractSet, lines: DataFrame, keep: list[str], roles: tuple[str, ...]) -> DataFrame:
    """One row per header column with a role in ``roles`` and its raw cell (NULL past a short line's end).

    Header, roles and cells are zipped by position and exploded once; the
    role test is an ordinary filter on the exploded rows, so no per-cell
    lambda runs and each output row carries only its own cell.
    """
    zipped = F.arrays_zip(F.col("header_cells").alias("header"), F.col("roles").alias("role"), F.col("cells").alias("raw"))
    x = es.with_headers(lines).select(*keep, F.posexplode(zipped).alias("pos", "c"))
    return x.filter(F.col("c.role").isin(*roles)).select(
        *keep, (F.col("pos") + 1).alias("idx"), F.col("c.header").alias("header"),
        F.col("c.role").alias("role"), F.col("c.raw").alias("raw"),
    )


def measure_cells(es: ExtractSet) -> DataFrame:
    """Category and Total cells of every data line of the chosen versions (one row per cell)."""
    cells = explode_cells(es, es.data_lines, ["folder", "file_name", "saved_at", "line_no"], (ROLE_CATEGORY, ROLE_TOTAL))
    return cells.select("folder", "file_name", "saved_at", "line_no", F.col("idx").alias("col_no"), "role", "raw")


def parse_numbers(es: ExtractSet, zero: bool) -> DataFrame:
    """Distinct raw numeric cells with their value, loader style or dashboard style."""
    raw = measure_cells(es).select("raw").distinct()
    value = parse_br_zero("raw") if zero else parse_br_null("raw")
    return raw.select("raw", value.alias("value"))


def parse_period_cells(es: ExtractSet) -> DataFrame:
    """Distinct raw period cells of the data lines with the month they name."""
    raw = es.with_headers(es.data_lines).select(
        F.explode(F.filter("columns", lambda c: c["role"] == "period")).alias("c"), "cells"
    ).select(F.get(F.col("cells"), F.col("c.idx") - 1).alias("raw")).distinct()
    p = parse_period_text("raw")
    return raw.select("raw", p.alias("period"), F.year(p).alias("year"), F.month(p).alias("month"))


def build_facts(es: ExtractSet, loaded_at=None, keep_margins: bool = False, whole_lines: bool = False, by_entity: bool = False) -> DataFrame:
    """The long fact table: one row per entity line and category cell.

    ``keep_margins`` keeps the footer line and the Total column as data, as
    the old loader did (sums then count every value four times over).
    ``whole_lines`` leaves out lines with more or fewer cells than their header.
    ``by_entity`` lays the facts out by entity code, for sums per entity.
    """
    lines = es.entity_lines if by_entity else es.data_lines
    if whole_lines:
        lines = lines.filter(F.size("cells") == F.col("n_cols"))
    if not keep_margins:
        lines = lines.filter(~F.col("is_footer"))
    wanted = (ROLE_CATEGORY, ROLE_TOTAL) if keep_margins else (ROLE_CATEGORY,)
    keep = ["id_base", "id_stride", "line_no", "period", "year", "month", "entity_code", "entity_name", "measure", "source_file"]
    cells = explode_cells(es, lines, keep, wanted)
    value = parse_br_null(F.col("raw"), trimmed=True)
    measure = F.col("measure")
    return cells.select(
        (F.col("id_base") + F.col("line_no").cast("long") * F.col("id_stride") + F.col("idx")).alias("id"),
        "period",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "entity_code",
        "entity_name",
        F.col("header").alias("category"),
        "measure",
        F.when(measure == QUANTITY, value.cast("long")).alias("quantity"),
        F.when(measure == AMOUNT, value).cast(VALUE_TYPE).alias("amount"),
        F.lit(SOURCE_TAG).alias("source"),
        _loaded_at(loaded_at).alias("loaded_at"),
        "source_file",
    )


def declared_total(lines: DataFrame) -> Column:
    """A line's declared Total read zero-style, or the sum of its category cells without a Total column."""
    total_cell = parse_br_zero(F.get(F.col("cells"), F.col("total_idx") - 1)).cast(SUM_TYPE)
    summed = F.aggregate(
        F.filter("columns", lambda c: c["role"] == ROLE_CATEGORY),
        F.lit(0).cast(SUM_TYPE),
        lambda acc, c: (acc + parse_br_zero(F.get(F.col("cells"), c["idx"] - 1))).cast(SUM_TYPE),
    )
    return F.when(F.col("total_idx") > 0, total_cell).otherwise(summed)


def total_lines(es: ExtractSet) -> DataFrame:
    """Entity lines of quantity and amount files with their declared total."""
    lines = es.with_headers(es.data_lines.filter(F.col("measure").isin(*MEASURES) & ~F.col("is_footer")))
    return lines.withColumn("declared", declared_total(lines))


def build_totals(es: ExtractSet) -> DataFrame:
    """Declared row totals per period and entity, both measures side by side."""
    lines = total_lines(es)
    q = F.when(F.col("measure") == QUANTITY, F.col("declared").cast("long"))
    a = F.when(F.col("measure") == AMOUNT, F.col("declared"))
    t = lines.groupBy("period", "entity_code", "entity_name").agg(
        F.sum(q).alias("quantity"), F.sum(a).cast(SUM_TYPE).alias("amount")
    )
    return t.select(
        "period", F.year("period").alias("year"), F.month("period").alias("month"),
        "entity_code", "entity_name", "quantity", "amount",
    )


def build_panel(facts: DataFrame) -> DataFrame:
    """Both measures on one row per period, entity and category (NULL keys group together)."""
    p = facts.filter(F.col("measure").isin(*MEASURES)).groupBy(
        "period", "entity_code", "entity_name", "category"
    ).agg(F.sum("quantity").alias("quantity"), F.sum("amount").cast(SUM_TYPE).alias("amount"))
    return p.select(
        "period", F.year("period").alias("year"), F.month("period").alias("month"),
        "entity_code", "entity_name", "category", "quantity", "amount",
    )


def category_months(facts: DataFrame) -> DataFrame:
    """Both measures per month and category, summed over all entities.

    Rankings, growth and seasonality of categories need no entity, so they start
    from this small table; partial sums leave little of the facts to shuffle.
    """
    c = facts.filter(F.col("measure").isin(*MEASURES)).groupBy("period", "category").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").cast(SUM_TYPE).alias("amount")
    )
    return c.select("period", F.year("period").alias("year"), F.month("period").alias("month"), "category", "quantity", "amount")


def file_status(es: ExtractSet) -> DataFrame:
    """Every landed file with its latest version and whether it loads; reads no line beyond its blankness."""
    any_filled = F.max("enough_lines").over(Window.partitionBy(*FILE_KEYS))
    latest = es.versions.withColumn("any_filled", any_filled).filter("is_latest")
    status = (
        F.when(F.col("period").isNull(), F.lit("skipped_no_period"))
        .when(~F.col("any_filled"), F.lit("skipped_empty"))
        .otherwise(F.lit("loaded"))
    )
    return latest.select(*FILE_KEYS, "saved_at", "versions", "measure", "period", status.alias("status"))


def line_counts(es: ExtractSet) -> DataFrame:
    """What each chosen version holds: folder, file_name, data_lines, footers, categories, fact_rows.

    Lines are only numbered, not split; just those that may be the footer, for the word
    in them, are read for their label.
    """
    heads = es.chosen.select(*VERSION_KEYS, "header_line_no")
    numbers = es.clean.filter("filled").select(*VERSION_KEYS, "line_no").join(heads, VERSION_KEYS)
    lines = numbers.filter(F.col("line_no") > F.col("header_line_no")).select(*FILE_KEYS, "line_no").distinct()
    lines = lines.groupBy(*FILE_KEYS).agg(F.count(F.lit(1)).alias("data_lines"))
    may_be_footer = F.lower(F.replace("text", F.lit('"'), F.lit(""))).contains("total")
    footers = es.lines_of(es.chosen, may_be_footer).filter("is_footer")
    footers = footers.groupBy(*FILE_KEYS).agg(F.count(F.lit(1)).alias("footers"))
    categories = F.size(F.filter("roles", lambda r: r == ROLE_CATEGORY))
    width = es.with_headers(es.chosen).select(*FILE_KEYS, categories.alias("categories"))
    counts = width.join(lines, FILE_KEYS).join(footers, FILE_KEYS, "left").fillna(0, ["footers"])
    return counts.withColumn("fact_rows", (F.col("data_lines") - F.col("footers")) * F.col("categories"))


def ingest_manifest(es: ExtractSet) -> DataFrame:
    """One status line per file: name-derived measure and period, status, data lines and facts."""
    m = file_status(es).join(line_counts(es), FILE_KEYS, "left")
    loaded = F.col("status") == "loaded"
    return m.select(
        *FILE_KEYS, "saved_at", "versions", "measure", "period", "status",
        F.when(loaded, F.coalesce("data_lines", F.lit(0))).otherwise(0).cast("int").alias("data_lines"),
        F.when(loaded, F.coalesce("fact_rows", F.lit(0))).otherwise(0).cast("long").alias("fact_rows"),
    )


def quarantine_rejects(es: ExtractSet) -> DataFrame:
    """Files, lines and cells the load refuses or cannot read, each with a reason."""
    v = es.versions
    latest_no_load = v.filter(F.col("is_latest"))
    # the version each file is judged on: the one it loads from, else its latest
    has_load = es.chosen.select(*FILE_KEYS, F.lit(True).alias("has_load"))
    judged = (
        latest_no_load.join(has_load, FILE_KEYS, "left")
        .filter(F.col("has_load").isNull())
        .select(*FILE_KEYS, "saved_at", "period", "enough_lines", "measure")
        .unionByName(es.chosen.select(*FILE_KEYS, "saved_at", "period", "enough_lines", "measure"))
    )
    reason = (
        F.when(F.col("period").isNull(), F.lit("no_period"))
        .when(~F.col("enough_lines"), F.lit("empty"))
        .when(F.col("measure") == UNKNOWN_MEASURE, F.lit("unknown_measure"))
    )
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    files = judged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *FILE_KEYS, "saved_at", F.lit("file").alias("level"), "reason",
        null_int.alias("line_no"), null_int.alias("col_no"), null_str.alias("raw"),
    )
    lines = es.data_lines
    n = F.size("cells")
    line_reason = F.when(n < F.col("n_cols"), F.lit("short_line")).when(n > F.col("n_cols"), F.lit("long_line"))
    bad_lines = lines.withColumn("reason", line_reason).filter(F.col("reason").isNotNull()).select(
        *FILE_KEYS, "saved_at", F.lit("line").alias("level"), "reason",
        F.col("line_no").cast("int"), null_int.alias("col_no"), F.col("text").alias("raw"),
    )
    cells = measure_cells(es)
    bad = (~is_blank("raw")) & (F.col("raw") != "-") & parse_br_null("raw").isNull()
    bad_cells = cells.filter(bad).select(
        *FILE_KEYS, "saved_at", F.lit("cell").alias("level"), F.lit("bad_number").alias("reason"),
        F.col("line_no").cast("int"), F.col("col_no").cast("int"), "raw",
    )
    return files.unionByName(bad_lines).unionByName(bad_cells)


def version_totals(es: ExtractSet) -> DataFrame:
    """Every loadable quantity or amount version with its entity lines and summed declared totals."""
    loadable = es.described.filter(F.col("loadable") & F.col("measure").isin(*MEASURES))
    lines = es.with_headers(es.lines_of(loadable).filter(~F.col("is_footer")))
    lines = lines.withColumn("declared", declared_total(lines))
    sums = lines.groupBy(*FILE_KEYS, "saved_at").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("declared").cast(SUM_TYPE).alias("total")
    )
    return loadable.select(*FILE_KEYS, "saved_at", "version_no").join(sums, FILE_KEYS + ["saved_at"], "left")
