"""Delete later copies of repeated runs of lines.

Each document is a sequence of line ids (hashes), and each line starts a suffix of it.
Suffixes that share their first lines lie side by side in a suffix array, as one
interval of common prefixes.  Prefix doubling finds these intervals: windows of 2n lines
are equal if both their halves have equal names, so names for 1, 2, 4, ... lines come
from joins on the names of the round before, and a window of any length between is named
by the two windows of n lines that overlap in it.

A run counts once it holds ``min_chars`` characters.  So intervals are only needed at
that depth: most lines reach it alone, short ones together with their neighbours.  All
but the first window of an interval are later copies, and those that overlap or touch in
a document unite to maximal runs, however long.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize, new_work_dir

LINE_STARTS = r"\n(?=[ \t\r]*+[^ \t\r\n])"
MIN_CHARS = 20  # shorter runs, such as a lone brace or "Yes.", may recur by chance and stay ...
COMMON_SHARE = 0.01  # ... unless a line stands more than once in a hundred documents
COMMON_LEAST = 10  # and at least so often, as few documents say nothing about shares
FREQUENT = 1000  # a name of over 1/1000 of all repeated windows is frequent; there are fewer than 1000 of them
NAME = ["name", "check"]


def later_copies(windows: DataFrame) -> DataFrame:
    """Windows whose name occurs more than once, with its count n and whether the window is a later copy.

    Frequent names are broadcast, so no task gets all rows of a very common line; the
    others are joined in a shuffle.
    """
    place = F.struct("doc_id", "doc", "at")
    names = materialize(windows.groupBy(*NAME).agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1"))
    limit = (names.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(names.where(F.col("n") > limit))
    others = windows.join(frequent, NAME, "left_anti").join(names.where(F.col("n") <= limit), NAME)
    found = windows.join(frequent, NAME).unionByName(others)
    return found.withColumn("later", (F.col("first.doc") != F.col("doc")) | (F.col("first.at") != F.col("at"))).drop("first")


def _windows_around_short_lines(found: DataFrame, min_chars: int) -> DataFrame:
    """The shortest windows of ``min_chars`` characters that start or end with a short line, with their names."""
    by_line = Window.partitionBy("doc").orderBy("at")
    rows = found.withColumn("stretch", F.col("at") - F.row_number().over(by_line))
    stretch = Window.partitionBy("doc", "stretch")
    tail = F.sum("chars").over(stretch.orderBy("at"))
    rows = rows.withColumn("tail", tail).withColumn("head", F.col("tail") - F.col("chars"))
    # The last line that leaves enough characters up to this one's end, and the first that follows enough from this one's start.
    before = F.max("at").over(stretch.orderBy("tail").rangeBetween(Window.unboundedPreceding, -min_chars))
    after = F.min("at").over(stretch.orderBy("head").rangeBetween(min_chars, Window.unboundedFollowing))
    rows = rows.withColumns({"before": before, "after": after, "from": F.min("at").over(stretch), "to": F.max("at").over(stretch) + 1, "all": F.sum("chars").over(stretch)})
    short = F.col("chars") < min_chars
    beside = short | (F.lag("chars").over(by_line) < min_chars) | (F.lead("chars").over(by_line) < min_chars)
    rows = materialize(rows.withColumn("beside", beside).where("beside"))

    ending = rows.where(short & (F.col("tail") >= min_chars)).select("doc_id", "doc", F.coalesce(F.col("before") + 1, "from").alias("at"), (F.col("at") + 1).alias("stop"))
    starting = rows.where(short & (F.col("all") - F.col("head") >= min_chars)).select("doc_id", "doc", "at", F.coalesce("after", "to").alias("stop"))
    wanted = materialize(ending.union(starting).distinct())
    longest = wanted.agg(F.max(F.col("stop") - F.col("at"))).first()[0] or 0

    names, size, named = rows.select("doc", "at", *NAME), 1, []
    while 2 * size <= longest:
        second = names.select("doc", (F.col("at") - size).alias("at"), F.col("name").alias("name2"), F.col("check").alias("check2"))
        names = materialize(names.join(second, ["doc", "at"]).select("doc", "at", F.xxhash64("name", "name2").alias("name"), F.xxhash64("check", "check2").alias("check")))
        size *= 2
        lines = F.col("stop") - F.col("at")
        last = names.select("doc", (F.col("at") + size).alias("stop"), F.col("name").alias("name2"), F.col("check").alias("check2"))
        these = wanted.where((lines >= size) & (lines < 2 * size)).join(names, ["doc", "at"]).join(last, ["doc", "stop"])
        named.append(these.select("doc_id", "doc", "at", "stop", F.xxhash64("name", "name2", lines).alias("name"), F.xxhash64("check", "check2", lines).alias("check")))
    if not named:
        return wanted.select("*", F.lit(0).cast("long").alias("name"), F.lit(0).cast("long").alias("check"))
    windows = named[0]
    for more in named[1:]:
        windows = windows.union(more)
    return materialize(windows)


def repeated_runs(lines: DataFrame, min_chars: int = MIN_CHARS, common: float = float("inf")) -> DataFrame:
    """Maximal runs of lines that are later copies: doc, start, stop.

    ``lines`` has doc_id, doc (a key that tells documents apart), at (line number),
    name and check (two hashes of the line) and chars.  A line belongs to a run if some
    lines in a row, this one among them and of ``min_chars`` characters together, also stand
    earlier, or if it alone stands at more than ``common`` places.  Earlier means a smaller
    doc_id (null first), then doc, then line number.
    """
    found = materialize(later_copies(lines).repartition("doc").dropDuplicates(["doc", "at"]))
    alone = found.where(F.col("later") & ((F.col("chars") >= min_chars) | (F.col("n") > common)))
    together = later_copies(_windows_around_short_lines(found, min_chars)).where("later")
    spans = alone.select("doc", F.col("at").alias("start"), (F.col("at") + 1).alias("stop")).union(together.select("doc", "at", "stop"))

    order = Window.partitionBy("doc").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("opens", F.when(reach >= F.col("start"), 0).otherwise(1))
    numbered = marked.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run")


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, counts: bool = True) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from text, plus n_lines and n_removed.

    The first occurrence of every run stays, and so does one copy of every line.  Runs of
    fewer than ``min_chars`` characters stay too, but for lines that stand more than once
    in a hundred documents.  A line is counted with the blank lines after it and compared
    without surrounding blanks; blank lines are no copies.  A document that is a later copy
    throughout keeps its row with an empty text; a null text stays null with no lines.  Rows
    repeated in full count as one document and each get its result.  All columns are kept;
    doc_id and text must be among them.  n_lines and n_removed replace columns so named,
    unless ``counts`` is false: then they are left out.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", LINE_STARTS)).alias("at", "line"))
    line = F.btrim("line", F.lit(" \t\r\n"))
    lines = keyed.select("doc_id", "doc", "at", line.alias("line")).where("line != ''")
    lines = lines.select("doc_id", "doc", "at", F.xxhash64("line").alias("name"), F.xxhash64(F.lit(1), "line").alias("check"), F.char_length("line").cast("long").alias("chars"))
    folder = new_work_dir(spark, "lines")
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)

    runs = repeated_runs(lines, min_chars, max(COMMON_LEAST, COMMON_SHARE * docs.count()))
    cut = runs.groupBy("doc").agg(F.flatten(F.collect_list(F.sequence("start", F.col("stop") - 1))).alias("cut"))
    # Numbered names can't clash with the names of the texts' own columns.
    numbered = {c: f"c{i}" for i, c in enumerate(docs.columns) if not (counts and c in ("n_lines", "n_removed"))}
    joined = docs.select(*[docs[f"`{c}`"].alias(n) for c, n in numbered.items()], F.xxhash64("doc_id", "text").alias("doc")).join(cut, "doc", "left")
    whole = F.col(numbered["text"])
    units = F.split(whole, LINE_STARTS)

    def without_cut(lines):
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As the variable of an outer function, the lines are split once per text, not once per kept line.
    text = F.when(F.col("cut").isNull(), whole).otherwise(F.get(F.transform(F.array(units), without_cut), F.lit(0)))
    columns = [(text if c == "text" else F.col(n)).alias(c) for c, n in numbered.items()]
    counted = [F.when(whole.isNull(), 0).otherwise(F.size(units)).alias("n_lines"), F.coalesce(F.size("cut"), F.lit(0)).alias("n_removed")] if counts else []
    return joined.select(*columns, *counted)


def dedup_corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut later copies of repeated lines from the whole documents table."""
    return dedup_lines(spark.read.parquet(f"{base_dir}/documents.parquet")).select("doc_id", "n_lines", "n_removed", "text")
