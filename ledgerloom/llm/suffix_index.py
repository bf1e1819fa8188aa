"""Cut long strings that occur more than once in a corpus, found through sorted suffixes.

Whatever is repeated holds a repeated window of fixed length.  A window is known by the
suffix that starts at its anchor, the place inside it whose next bytes hash lowest, so
equal windows have equal anchors.  Only suffixes at anchors are indexed, about one in 150
bytes, and neighbouring windows that share an anchor form one *run*.

Documents come in batches.  Each batch gets its own sorted array of suffix heads, which is
merge-scanned against the arrays of the levels before it; heads in both may begin long
matches.  Arrays of equal size then merge into the next level, so there are never more
levels than the logarithm of the number of batches, and arriving documents never cause
the whole index to be sorted again.

Runs with such heads are then settled.  Those equal in every byte repeat as a whole.  Where
a head has runs of several kinds, one of each kind is split into shorter runs and these
into single windows, so a passage in very many documents costs little more than its ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.runs import FACTORS, KEY, RUN, Tables, having, run_batch, run_rows, settle, span_hashes, with_keys
from ledgerloom.session import new_work_dir

WINDOW_BYTES = 400
HEAD_BYTES = 100
RUN_WINDOWS = 16
BATCHES = 4
PLACE_BITS = 20  # a text is indexed in stretches of at most 2**20 windows


def as_values(text: str | bytes | None) -> np.ndarray:
    data = text.encode() if isinstance(text, str) else text or b""
    return np.frombuffer(data, np.uint8) + np.uint64(1)


def lowest_places(ranks: np.ndarray, length: int) -> np.ndarray:
    """Where the lowest rank of each ``length`` neighbouring ones is, the first of equal ones."""
    mask = np.uint64((1 << PLACE_BITS) - 1)
    marked = (ranks & ~mask) | np.arange(len(ranks), dtype=np.uint64)
    blocks = np.r_[marked, np.full(-len(ranks) % length, ~np.uint64(0))].reshape(-1, length)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(ranks) - length + 1
    return (np.minimum(after[:last], before[length - 1 : length - 1 + last]) & mask).astype(np.int64)


def anchored_runs(values: np.ndarray, window: int, head: int) -> Iterator[np.ndarray]:
    """The runs of a text: start, number of windows, anchor, hash of the suffix head and two of all bytes."""
    for at in range(0, len(values) - window + 1, (1 << PLACE_BITS) - window):
        part = values[at : at + (1 << PLACE_BITS) - 1]
        if len(part) < window:
            break
        ranks = span_hashes(part, slice(0, len(part) - head + 1), slice(head, None), FACTORS[0])
        anchors = lowest_places(ranks, window - head + 1)
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        stops = np.r_[starts[1:], len(anchors)]
        yield run_rows(part, at, starts, stops, anchors[starts], ranks[anchors[starts]], window)


def find_runs(keyed: DataFrame, window: int, head: int) -> DataFrame:
    """The runs of every text that is at least one window long."""

    def find(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                rows = []
                for doc, check, text in zip(*(c.slice(at, 128).to_pylist() for c in batch.columns), strict=True):
                    rows += [(doc, check, None, r) for r in anchored_runs(as_values(text), window, head)]
                if rows:
                    yield run_batch(rows)

    return keyed.where(F.octet_length("text") >= window).select(*KEY, "text").mapInArrow(find, RUN)


class SuffixLevels(Tables):
    """Sorted arrays of suffix heads, at most one for each power of two batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.levels: dict[int, DataFrame] = {}

    def add(self, runs: DataFrame) -> DataFrame:
        """Index one batch; returns the heads it shares with an earlier batch or repeats itself."""
        new = self.write(runs.groupBy("head").agg(F.count("*").alias("n")).sortWithinPartitions("head"), "array")
        shared = new.where("n > 1").select("head")
        for level in self.levels.values():
            shared = shared.union(new.select("head").join(level.select("head").hint("merge"), "head"))
        shared = self.write(shared.distinct(), "shared")
        size = 0
        while size in self.levels:
            level = self.levels.pop(size)
            both = self.write(new.union(level).groupBy("head").agg(F.sum("n").alias("n")).sortWithinPartitions("head"), "array")
            self.drop(new, level)
            new, size = both, size + 1
        self.levels[size] = new
        return shared


def split_runs(texts: DataFrame, window: int, size: int) -> DataFrame:
    """Split runs, each given with the text that its windows cover, into runs of ``size`` windows.

    They are dealt by their distance to the anchor, so equal windows of different texts
    fall into equal places, and their head is what all windows at that place share.
    """

    def split(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                rows = []
                for doc, check, home, start, n, anchor, text in zip(*(c.slice(first, 1024).to_pylist() for c in batch.columns), strict=True):
                    values, anchor = as_values(text), anchor - start
                    place = (anchor - np.arange(n)) // size
                    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
                    stops, place = np.r_[starts[1:], n], place[starts]
                    common = anchor - place * size
                    heads = span_hashes(values, common, common - size + 1 + window, FACTORS[0]) ^ place.astype(np.uint64)
                    rows.append((doc, check, home, run_rows(values, start, starts, stops, np.full(len(starts), anchor), heads, window)))
                if rows:
                    yield run_batch(rows)

    return texts.select(*KEY, "home", "start", "n", "anchor", "text").mapInArrow(split, RUN)


def covered_texts(keyed: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The runs with the bytes that their windows cover."""
    wanted = runs.groupBy(*KEY).agg(F.collect_list(F.struct("home", "start", "n", "anchor")).alias("runs"))
    found = keyed.select(*KEY, F.encode("text", "UTF-8").alias("data")).dropDuplicates(KEY).join(wanted, KEY)
    rows = found.select(*KEY, "data", F.explode("runs").alias("run"))
    text = F.substring("data", (F.col("run.start") + 1).cast("int"), (F.col("run.n") + window - 1).cast("int"))
    return rows.select(*KEY, "run.*", text.alias("text"))


def cut_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, head: int = HEAD_BYTES, batches: int = BATCHES) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, kept (the remaining UTF-8 bytes, which may split a
    character) and spans (start and stop of each removed run of bytes).  Strings are judged
    on the texts as given, within a document too, and never cross documents.  A null text is
    empty.  Rows that repeat doc_id and text each count as a document.
    """
    spark = docs.sparkSession
    keyed = with_keys(docs)
    levels = SuffixLevels(spark, new_work_dir(spark, "suffixes"))
    found = levels.write(find_runs(keyed, window, head), "runs")
    batch = F.pmod(F.xxhash64(*KEY), F.lit(batches))
    shared = reduce(DataFrame.union, [levels.add(found.where(batch == i)) for i in range(batches)]).distinct()
    counted = reduce(DataFrame.union, levels.levels.values())
    counted = counted.join(shared, "head", "left_semi").groupBy("head").agg(F.sum("n").alias("n"))
    runs = levels.write(having(found, levels.write(counted, "counted"), ["head"]), "candidates")
    levels.drop(found, *levels.levels.values())
    whole, mixed = settle(levels, runs)
    texts = levels.write(covered_texts(keyed, mixed, window), "texts")
    shorter = levels.write(split_runs(texts, window, min(RUN_WINDOWS, window)), "shorter")
    whole_shorter, mixed = settle(levels, shorter)
    mixed = mixed.select(*KEY, "home", F.col("start").alias("from"), F.col("n").alias("count"))
    inner = texts.join(mixed, [*KEY, "home"]).select(
        *KEY, "home", F.col("from").alias("start"), F.col("count").alias("n"), "anchor",
        F.substring("text", (F.col("from") - F.col("start") + 1).cast("int"), (F.col("count") + window - 1).cast("int")).alias("text"),
    )
    whole_single, _ = settle(levels, levels.write(split_runs(inner, window, 1), "single"))
    repeated = whole.union(whole_shorter).union(whole_single)
    spans = repeated.groupBy(*KEY).agg(F.collect_set(F.struct("start", (F.col("start") + F.col("n") + window - 1).alias("stop"))).alias("spans"))
    return keyed.join(spans, KEY, "left").select("doc_id", "text", "spans").mapInArrow(cut_spans, CUT)


CUT = "doc_id bigint, n_bytes bigint, n_removed bigint, kept binary, spans array<struct<start:bigint,stop:bigint>>"
CUT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the union of the given spans out of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            out = []
            for doc_id, text, spans in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns), strict=True):
                data, gone, kept, last = (text or "").encode(), [], [], 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                    if gone and start <= gone[-1]["stop"]:
                        gone[-1]["stop"] = max(stop, gone[-1]["stop"])
                    else:
                        gone.append({"start": start, "stop": stop})
                for span in gone:
                    kept.append(data[last : span["start"]])
                    last = span["stop"]
                removed = sum(s["stop"] - s["start"] for s in gone)
                out.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": removed, "kept": b"".join([*kept, data[last:]]), "spans": gone})
            yield pa.RecordBatch.from_pylist(out, CUT_SCHEMA)


def cut_corpus_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut repeated strings of 400 bytes from the whole documents table; the kept bytes are given by their checksum."""
    cut = cut_repeated_strings(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
