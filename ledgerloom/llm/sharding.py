"""Deal documents into shards of near-equal size while copies of a text stay together.

Texts are ordered by their hash, and that order is cut into contiguous shards.
The atoms of the cut are hash ranges: all copies of a text fall into one, and
there are never more than 65,536, however large the corpus, so their sizes fit
on the driver.  A binary search finds the smallest capacity for which a greedy
walk over the atoms needs no more shards than there are; the cuts then stay
within that capacity and close to an even share.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

ATOM_BITS = 16
ROW_BYTES = 8  # what a row takes besides its text
ROWS_PER_CHUNK = 100_000


def shards_needed(ends: list[int], start: int, capacity: int, most: int) -> int:
    """Shards that a greedy walk fills from atom ``start`` on; ``most`` + 1 stands for any larger number."""
    used = 0
    while start < len(ends) and used <= most:
        done = ends[start - 1] if start else 0
        start = bisect_right(ends, done + capacity, start)
        used += 1
    return used


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least largest-shard size over all ways to cut ``sizes`` into ``shards`` contiguous runs."""
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, 0, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """First atom of each shard after the first, no shard above the smallest capacity.

    Each shard ends as near as it may to an even share of what is left.  Atoms
    that exceed such a share take a shard of their own and don't count for it.
    """
    ends, capacity = list(accumulate(sizes)), smallest_capacity(sizes, shards)
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        rest, n = sorted(sizes[start:], reverse=True), left
        total = sum(rest)
        for large in rest:
            if n == 1 or large * n <= total:
                break
            total, n = total - large, n - 1
        done = ends[start - 1] if start else 0
        stop = bisect_right(ends, done + total / n, start)
        if stop < len(ends) and (stop == start or ends[stop] - done - total / n < done + total / n - ends[stop - 1]):
            stop += 1
        while stop > start + 1 and ends[stop - 1] - done > capacity:
            stop -= 1
        while shards_needed(ends, stop, capacity, left - 1) > left - 1:
            stop += 1
        cuts.append(stop)
        start = stop
    return cuts


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot (its place there, gapless from 0).

    A document's size is its text's UTF-8 bytes plus eight.  A null text counts
    as empty, a null doc_id as a value, and repeated rows each get a slot.  An
    empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    atom = F.shiftrightunsigned(F.xxhash64(text), 64 - ATOM_BITS)
    slim = materialize(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), atom.alias("atom")))
    found = {r.atom: r for r in slim.groupBy("atom").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    atoms = sorted(found)
    cuts = [atoms[i] if i < len(atoms) else 1 << ATOM_BITS for i in cut_points([found[a].size for a in atoms], shards)]
    shard = sum((F.when(F.col("atom") >= c, 1).otherwise(0) for c in cuts), F.lit(0))

    # A shard may hold most rows, so its rows are numbered in chunks, and each chunk starts where those before it end.
    chunks = 1 + sum(r.n for r in found.values()) // ROWS_PER_CHUNK
    dealt = slim.withColumn("shard", shard).withColumn("chunk", F.pmod(F.xxhash64("doc_id", "size"), F.lit(chunks)))
    counts = dealt.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "size", "text_crc32"))
    placed = dealt.withColumn("place", place - 1).join(counts.select("shard", "chunk", before.alias("before")), ["shard", "chunk"])
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal the whole documents table into 24 shards of near-equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
