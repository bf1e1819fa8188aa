"""The landed extract lines: versions, the version each file loads from, and cells.

``extract_lines`` holds every physical line of every saved version of every
extract file.  A file is ``(folder, file_name)``; a version adds ``saved_at``.
This module turns those lines into per-version headers and into data lines bound
to the header of their own version, which is how drifting column orders are read
correctly: no header is ever applied by position across files.

Scale notes.  A single version can hold a large share of all lines (the latest
month is re-saved as late data arrives), so lines are never shuffled by version.
Per-version facts are found with partial aggregation, the small version table is
broadcast behind a measured size check, and the one shuffle of the lines (to
drop delivered-twice copies) is keyed by file plus a size-proportional salt, so
a hot file is spread over many tasks while each task still writes few files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import (
    ROLE_CODE,
    ROLE_ENTITY,
    ROLE_TOTAL,
    header_roles,
    is_footer_name,
    measure_from_name,
    month_from_name,
    period_from_name,
    split_code,
    split_name,
    year_from_name,
)
from ..functions.text import cell_at, clean_line, is_blank, split_cells
from ..session import broadcast_if, materialize, measured_small

FILE_KEYS = ["folder", "file_name"]
VERSION_KEYS = ["folder", "file_name", "saved_at"]
LINE_KEYS = VERSION_KEYS + ["line_no"]

# Target bytes of raw line text per task; a larger version is salted into more buckets.
# Cells take far more time and room than the text they are split from.
BUCKET_BYTES = 8 * 1024 * 1024
# Lines without an entity code may share a task up to this size.
UNCODED_BYTES = 64 * 1024 * 1024


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed lines table (Parquet) with only the columns the jobs use."""
    return spark.read.parquet(path).select("folder", "file_name", "saved_at", "line_no", "line")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without BOM and trailing CR, flagged filled (non-blank)."""
    text = clean_line("line")
    return lines.select(*LINE_KEYS, text.alias("text"), (~is_blank(text)).alias("filled"))


def file_lineage(df: DataFrame) -> DataFrame:
    """Add measure, period, year, month and source_file read from the file name."""
    return df.withColumns(
        {
            "measure": measure_from_name("file_name"),
            "period": period_from_name("file_name"),
            "year": year_from_name("file_name"),
            "month": month_from_name("file_name"),
            "source_file": F.concat_ws("/", "folder", "file_name"),
        }
    )


def file_versions(clean: DataFrame) -> DataFrame:
    """One row per saved version, with its loadability; only numbers are aggregated, no text.

    Columns: version keys, header_line_no, last_line_no, n_bytes, buckets, lineage,
    enough_lines, loadable, versions (per file), is_latest, load_rank (1 = the
    version the load uses), version_no (order among the file's loadable versions,
    oldest first).
    """
    filled = F.col("filled")
    agg = clean.groupBy(*VERSION_KEYS).agg(
        F.min(F.when(filled, F.col("line_no"))).alias("header_line_no"),
        F.max(F.when(filled, F.col("line_no"))).alias("last_line_no"),
        F.sum(F.length("text") + 1).alias("n_bytes"),
    )
    v = file_lineage(agg)
    enough = F.coalesce(F.col("header_line_no") < F.col("last_line_no"), F.lit(False))
    v = v.withColumns(
        {
            "enough_lines": enough,
            "loadable": enough & F.col("period").isNotNull(),
            "buckets": F.greatest(F.lit(1), F.ceil(F.col("n_bytes") / F.lit(BUCKET_BYTES))).cast("int"),
        }
    )
    per_file = Window.partitionBy(*FILE_KEYS)
    loadable_first = Window.partitionBy(*FILE_KEYS).orderBy(F.col("loadable").desc(), F.col("saved_at").desc())
    loadable_oldest = Window.partitionBy(*FILE_KEYS, "loadable").orderBy(F.col("saved_at").asc())
    return v.withColumns(
        {
            "versions": F.count(F.lit(1)).over(per_file).cast("int"),
            "is_latest": F.col("saved_at") == F.max("saved_at").over(per_file),
            "load_rank": F.when(F.col("loadable"), F.row_number().over(loadable_first)),
            "version_no": F.when(F.col("loadable"), F.row_number().over(loadable_oldest)),
        }
    )


def header_keys(clean: DataFrame, versions: DataFrame, fits: bool) -> DataFrame:
    """The header text of every version that has one, with the key it goes by: version keys, header_key, header_text."""
    lines = versions.select(*VERSION_KEYS, F.col("header_line_no").alias("line_no"))
    first = clean.join(broadcast_if(lines, fits), LINE_KEYS, "inner")
    return first.groupBy(*VERSION_KEYS).agg(F.first("text").alias("header_text")).withColumn("header_key", F.xxhash64("header_text"))


def describe_headers(headers: DataFrame) -> DataFrame:
    """The dictionary of distinct headers: cells, their roles and the positions of the key columns (1-based, 0 = none).

    Many files share one header, so the arrays are kept here once and lines carry the key.
    """
    h = headers.dropDuplicates(["header_key"]).select("header_key", split_cells("header_text").alias("header_cells"))
    h = h.withColumn("roles", header_roles(F.col("header_cells")))
    idx = F.sequence(F.lit(1), F.greatest(F.size("header_cells"), F.lit(1)))
    return h.withColumns(
        {
            "n_cols": F.size("header_cells"),
            "entity_idx": F.array_position("roles", ROLE_ENTITY).cast("int"),
            "code_idx": F.array_position("roles", ROLE_CODE).cast("int"),
            "total_idx": F.array_position("roles", ROLE_TOTAL).cast("int"),
            "columns": F.arrays_zip(idx.alias("idx"), F.col("header_cells").alias("header"), F.col("roles").alias("role")),
        }
    )


HEADER_ARRAYS = ["header_cells", "roles", "columns"]


def id_spans(chosen: DataFrame) -> DataFrame:
    """Give every chosen version a disjoint id range: ``id = id_base + line_no * id_stride + col_no``.

    The ranges are laid out in source-file order.  Each task adds up its own slice of
    the files; only one sum per slice is added up across them.
    """
    stride = (F.col("n_cols") + 1).cast("long")
    files = chosen.select(*VERSION_KEYS, stride.alias("id_stride"), ((F.col("last_line_no") + 1) * stride).alias("span"))
    # materialized once, so that both readers below see the same slices
    sliced = materialize(files.repartitionByRange(*VERSION_KEYS).withColumn("slice", F.spark_partition_id()))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("slice").agg(F.sum("span").alias("total"))
    slices = slices.select("slice", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("slice").orderBy(*VERSION_KEYS).rowsBetween(Window.unboundedPreceding, -1)
    base = F.col("offset") + F.coalesce(F.sum("span").over(inside), F.lit(0))
    return sliced.join(F.broadcast(slices), "slice").select(*VERSION_KEYS, "id_stride", "span", base.alias("id_base"))


def bind_lines(clean: DataFrame, selected: DataFrame, fits: bool) -> DataFrame:
    """Data lines of the selected versions, each with its version's columns and header key.

    Copies of a line (same version and line_no) are kept once; blank lines are dropped.
    ``fits`` says that the selected versions are few enough to be broadcast.
    """
    slim = broadcast_if(selected.select(*VERSION_KEYS, "header_line_no", "buckets"), fits)
    lines = clean.filter("filled").join(slim, VERSION_KEYS, "inner").filter(F.col("line_no") > F.col("header_line_no"))
    lines = lines.withColumn("bucket", F.pmod(F.xxhash64("line_no"), F.col("buckets")).cast("int"))
    # The shuffle that drops copies is keyed by file and salt bucket; the
    # distinct's grouping contains those keys, so it needs no second exchange.
    # Its width is the shuffle setting, or more if tasks would exceed the bucket size:
    # the work after it (splitting and parsing every cell) is CPU-heavy for its byte
    # size, so byte-based coalescing would leave too few tasks.
    n_bytes = selected.agg(F.sum("n_bytes")).first()[0] or 0
    width = max(int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // BUCKET_BYTES))
    lines = lines.repartition(width, "folder", "file_name", "bucket").select(*LINE_KEYS, "bucket", "text").distinct()
    lines = lines.join(broadcast_if(selected, fits), VERSION_KEYS, "inner")
    # Split inside a generator: later filters on entity fields then read the
    # split cells instead of having the split inlined into each condition.
    return lines.select("*", F.inline(F.array(F.struct(split_cells("text").alias("cells")))))


def bind_entity_lines(clean: DataFrame, selected: DataFrame, fits: bool) -> DataFrame | None:
    """The lines of ``bind_lines`` with entity_code, all lines of a code in one task.

    Sums per entity code then need no further shuffle: a line moves once, as text, and not
    once per cell with all its keys.  Lines without a code share a task; None if they are
    too many for that.
    """
    places = ["header_line_no", "entity_idx", "code_idx"]
    slim = broadcast_if(selected.select(*VERSION_KEYS, *places), fits)
    lines = clean.filter("filled").join(slim, VERSION_KEYS, "inner").filter(F.col("line_no") > F.col("header_line_no"))
    code = split_code(cell_at("text", F.col("entity_idx")), cell_at("text", F.col("code_idx")), F.col("code_idx") > 0)
    lines = lines.select(*LINE_KEYS, "text", code.alias("code"))
    n_bytes = lines.agg(F.sum(F.length("text")).alias("all"), F.sum(F.when(F.col("code").isNull(), F.length("text"))).alias("uncoded")).first()
    if (n_bytes["uncoded"] or 0) > UNCODED_BYTES:
        return None
    width = max(int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(n_bytes["all"] or 0) // BUCKET_BYTES))
    lines = lines.repartition(width, "code").distinct().join(broadcast_if(selected, fits), VERSION_KEYS, "inner")
    split = lines.select("*", F.inline(F.array(F.struct(split_cells("text").alias("cells")))))
    return with_entity(split).withColumn("entity_code", F.col("code")).drop("code")


def with_entity(lines: DataFrame) -> DataFrame:
    """Add the raw label and code cells and the split entity_code, entity_name and footer flag."""
    has_code = F.col("code_idx") > 0
    label = F.get(F.col("cells"), F.col("entity_idx") - 1)
    code_cell = F.when(has_code, F.get(F.col("cells"), F.col("code_idx") - 1))
    return (
        lines.withColumns({"raw_label": label, "raw_code": code_cell})
        .withColumns(
            {
                "entity_code": split_code(F.col("raw_label"), F.col("raw_code"), has_code),
                "entity_name": split_name(F.col("raw_label"), has_code),
            }
        )
        .withColumn("is_footer", is_footer_name("entity_name"))
    )


class ExtractSet:
    """The landed lines with their versions, computed once and shared by the jobs.

    The small version table is checkpointed when first used (it is read by
    several steps); the line-level frames stay lazy.
    """

    def __init__(self, lines: DataFrame, years=None):
        """``years`` restricts the load to files whose name's period falls in those years.

        The year is read from the file name, so the restriction applies to
        the small version table and drops other files' lines at the join,
        before any line is split or parsed.
        """
        self.raw = lines
        self.years = sorted(set(years)) if years else None
        self.clean = clean_lines(lines)
        self._versions = None
        self._headers = None
        self._described = None
        self._chosen = None
        self._data_lines = None
        self._entity_lines = None

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, years=None) -> "ExtractSet":
        return cls(read_extract_lines(spark, path), years)

    @property
    def versions(self) -> DataFrame:
        """One row per saved version (a small table), computed once and checkpointed."""
        if self._versions is None:
            self._versions, self._fits = measured_small(file_versions(self.clean))
        return self._versions

    @property
    def headers(self) -> DataFrame:
        """The dictionary of distinct headers, by header_key."""
        self._find_headers()
        return self._headers

    @property
    def described(self) -> DataFrame:
        """The versions that have a header, with its key and the positions of its key columns."""
        self._find_headers()
        return self._described

    def _find_headers(self) -> None:
        if self._headers is None:
            keys = materialize(header_keys(self.clean, self.versions, self._fits))
            self._headers, self._headers_fit = measured_small(describe_headers(keys))
            places = self._headers.drop(*HEADER_ARRAYS)
            self._described = materialize(self.versions.join(keys.drop("header_text"), VERSION_KEYS).join(places, "header_key"))

    @property
    def chosen(self) -> DataFrame:
        """The version each file loads from (its latest loadable one), with id ranges."""
        if self._chosen is None:
            chosen = self.described.filter(F.col("load_rank") == 1)
            if self.years:
                chosen = chosen.filter(F.col("year").isin(self.years))
            self._chosen = materialize(chosen.join(id_spans(chosen), VERSION_KEYS))
        return self._chosen

    @property
    def id_span(self) -> int:
        """How many ids the load of the chosen versions lays out."""
        return self.chosen.agg(F.max(F.col("id_base") + F.col("span"))).first()[0] or 0

    @property
    def data_lines(self) -> DataFrame:
        """Data lines (footer included) of the chosen versions, with entity fields."""
        if self._data_lines is None:
            self._data_lines = self.lines_of(self.chosen)
        return self._data_lines

    @property
    def entity_lines(self) -> DataFrame:
        """The same lines, laid out for sums per entity."""
        if self._entity_lines is None:
            lines = self.entity_lines_of(self.chosen)
            self._entity_lines = self.data_lines if lines is None else lines
        return self._entity_lines

    def entity_lines_of(self, selected: DataFrame) -> DataFrame | None:
        """Data lines of some of the described versions, laid out for sums per entity; None where they can't be."""
        return bind_entity_lines(self.clean, selected, self._fits) if self._fits else None

    def lines_of(self, selected: DataFrame, containing: Column | None = None) -> DataFrame:
        """Data lines of some of the described versions, with entity fields; only those that meet a condition on ``text``."""
        clean = self.clean if containing is None else self.clean.filter(containing)
        return with_entity(bind_lines(clean, selected, self._fits))

    def with_headers(self, rows: DataFrame) -> DataFrame:
        """Rows that carry a header_key with their header's cells, roles and columns."""
        arrays = self.headers.select("header_key", *HEADER_ARRAYS)
        return rows.join(broadcast_if(arrays, self._headers_fit), "header_key")
