"""Runs of neighbouring windows in texts, found and settled together.

A window is a piece of fixed length of a text given as numbers, one per byte or word.
Windows that share an anchor, a place chosen by content, form a run.  Runs equal
throughout repeat as a whole, so copies of a passage cost one row each however long it
is; only where runs with the same anchor differ are single windows compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
USUAL_LENGTH = 1 << 16  # bytes or words
FREQUENT = 1000  # a key with over 1/1000 of all rows is frequent; there are fewer than 1000 of them
KEY = ["doc", "check"]
RUN = "doc bigint, check bigint, home bigint, start bigint, n bigint, anchor bigint, head bigint, a bigint, b bigint"


@lru_cache(maxsize=8)
def usual_powers(factor: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(USUAL_LENGTH - 1, factor, np.uint64)])


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a factor, modulo 2**64; those for texts of usual length are kept."""
    if n <= USUAL_LENGTH:
        return usual_powers(factor)[:n]
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, factor, np.uint64)])


def span_hashes(values: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice, factor: int) -> np.ndarray:
    """A hash of ``values[start:stop]`` for each pair, which depends on the values and their order only."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(factor, n), out=sums[1:])
    mixed = (sums[stops] - sums[starts]) * powers(pow(factor, -1, 2**64), n + 1)[starts]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor)


def run_rows(values: np.ndarray, at: int, starts, stops, anchors, heads, window: int) -> np.ndarray:
    """Columns start to b of a run table; all bytes include where the run lies around its anchor."""
    place = (anchors - starts).astype(np.uint64) * np.uint64(FACTORS[1])
    both = [(span_hashes(values, starts, stops + window - 1, f) ^ place).view(np.int64) for f in FACTORS]
    return np.stack([starts + at, stops - starts, anchors + at, heads.view(np.int64), *both])


def run_batch(rows: list[tuple[int, int, int | None, np.ndarray]]) -> pa.RecordBatch:
    """One record batch of runs from (doc, check, home, columns); without a home, a run is its own."""
    columns = np.concatenate([np.stack([np.full(r.shape[1], doc), np.full(r.shape[1], check), r[0] if home is None else np.full(r.shape[1], home), *r]) for doc, check, home, r in rows], axis=1)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in RUN.split(", ")])


def with_keys(docs: DataFrame) -> DataFrame:
    """doc_id and text with a key of two numbers; rows with equal keys have equal texts."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.select(F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("text").alias("check"), "doc_id", "text")


class Tables:
    """Tables written to one folder of the shared work folder, deleted when nobody reads them any more."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.written: dict[DataFrame, str] = {}

    def write(self, rows: DataFrame, kind: str) -> DataFrame:
        path = f"{self.folder}/{kind}-{len(self.written)}"
        rows.write.parquet(path)
        table = self.spark.read.schema(rows.schema).parquet(path)
        self.written[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object has written and nobody reads any more."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written[table])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def having(rows: DataFrame, counted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys are in ``counted``, which says in ``n`` how many rows have them.

    Keys of over a thousandth of all counted rows, fewer than a thousand, are broadcast, so
    no task gets all rows of a frequent passage; the others are joined in a shuffle.
    """
    limit = (counted.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(counted.where(F.col("n") > limit).select(*keys))
    others = counted.where(F.col("n") <= limit).select(*keys)
    return rows.join(frequent, keys, "left_semi").union(rows.join(frequent, keys, "left_anti").join(others, keys, "left_semi"))


def settle(tables: Tables, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat as a whole, and one run of each kind whose head has runs of several kinds."""
    alike = ["head", "a", "b"]
    kinds = tables.write(runs.groupBy(*alike).agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "home", "start", "n", "anchor")).alias("run")), "kinds")
    whole = having(runs, kinds.where("n > 1"), alike)
    mixed = kinds.groupBy("head").agg(F.count("*").alias("n")).where("n > 1")
    return whole, having(kinds, mixed, ["head"]).select("run.*")
