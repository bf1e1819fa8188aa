"""Near-duplicate documents by SimHash fingerprints.

A fingerprint keeps, for each of 64 bits, the majority over the hashes of all
word shingles.  Near copies differ in few bits.  To find them without comparing
all pairs, each fingerprint is mapped to the bit counts of its 2-bit segments:
the Manhattan distance between two such vectors never exceeds the number of
differing bits.  The segments are grouped into blocks; vectors within distance d
agree on all but d blocks, so fingerprints are joined on the grid cells given by
every choice of the other blocks, and the bits are then compared exactly.

Equal fingerprints count once.  A cell hands out one link per member, not one
per pair, and a crowded cell is cut into parts that are compared two by two in
tasks of their own.
"""

from __future__ import annotations

from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENTS = 32  # of two bits each
SEGMENT_INFORMATION = log2(8 / 3)  # bits by which an equal count in one segment narrows the search
CELL_ROWS = 64  # fingerprints that a cell should hold on average, at most
PART_ROWS = 4096  # a cell with more is cut into parts
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words, A-Z in lower case; a shorter text is one run, an empty one none."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if len(found) <= words:
        return [xxh64_intdigest(b" ".join(found), HASH_SEED)] if found else []
    joined, ends, at = b" ".join(found), [], -1
    for word in found:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends]]
    return [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[words - 1 :], strict=False)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them; zero for an empty run."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    starts = (np.cumsum(counts) - counts)[full]
    # Eight bits are summed at a time, one per byte, over at most 255 hashes, so that no byte overflows.
    blocks = -(-counts[full] // 255)
    first = np.cumsum(blocks) - blocks
    at = np.repeat(starts - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, at)
        ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > counts[full]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint (the 64 bits as a long).  Null and empty texts have fingerprint zero."""

    def compute(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [shingle_hashes(t, words) for t in part.column(1).to_pylist()]
                counts = np.array([len(x) for x in found], np.int64)
                hashes = np.fromiter((h for x in found for h in x), np.uint64, counts.sum())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(majority_bits(hashes, counts).view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id bigint, bits bigint")


def grid_masks(n: int, max_bits: int) -> list[int]:
    """Which segments each family of grid cells compares, for ``n`` fingerprints: a mask with a 1 for each such segment.

    With more fingerprints, more and smaller blocks make the cells finer.
    """
    for blocks in range(max_bits + 1, SEGMENTS + 1):
        compared = SEGMENTS * (blocks - max_bits) // blocks
        if n <= CELL_ROWS * 2 ** (compared * SEGMENT_INFORMATION) or blocks == max_bits + 6:
            break
    bounds = [SEGMENTS * b // blocks for b in range(blocks + 1)]
    cover = [sum(1 << (2 * s) for s in range(a, b)) for a, b in zip(bounds, bounds[1:], strict=False)]
    return [sum(cover[b] for b in kept) for kept in combinations(range(blocks), blocks - max_bits)]


def link_within_runs(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Within each run of equal keys, tie members at most ``max_bits`` apart, directly or through others, to one of them."""
    n = len(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    run = np.repeat(np.arange(len(first)), np.diff(np.r_[first, n]))
    end = np.r_[first[1:], n][run]
    root = np.arange(n)
    active, step = np.arange(n), 0
    while True:
        step += 1
        active = active[active + step < end[active]]
        if not len(active):
            break
        near = np.bitwise_count(bits[active] ^ bits[active + step]) <= max_bits
        a, b = active[near], active[near] + step
        while len(a):  # hook the larger root to the smaller, then shorten the paths
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(root, shorter := root[root]):
                root = shorter
        if step & (step - 1) == 0:  # runs that are tied together already need no more comparisons
            open_run = np.minimum.reduceat(root, first) != np.maximum.reduceat(root, first)
            active = active[open_run[run[active]]]
    tied = np.flatnonzero(root != np.arange(n))
    return bits[tied], bits[root[tied]]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ``distinct`` fingerprints (bits) at most ``max_bits`` apart."""
    n = distinct.count()
    masks = grid_masks(n, max_bits)
    # A segment's bit count is 0, 1 or 2, written in its own two bits: high = both set, low = just one.
    low = F.lit(0x5555555555555555)
    other = F.shiftrightunsigned("bits", 1)
    one, two = F.col("bits").bitwiseXOR(other).bitwiseAND(low), F.col("bits").bitwiseAND(other).bitwiseAND(low)
    cell = F.array(*[F.xxhash64(F.lit(i), one.bitwiseAND(F.lit(m)), two.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    cells = distinct.select("bits", F.explode(cell).alias("cell"))

    crowded = cells.groupBy("cell").count().where(F.col("count") > PART_ROWS)
    crowded = materialize(crowded.select("cell", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    spread = cells.join(crowded, "cell", "left").withColumn("part", F.pmod(F.xxhash64("bits"), F.coalesce("parts", F.lit(1))))
    spread = spread.select("bits", "cell", "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("with"))
    group = F.xxhash64("cell", F.least("part", "with"), F.greatest("part", "with"))

    def link(batches):
        keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            bits = np.r_[bits, batch.column(1).to_numpy().view(np.uint64)]
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done:
                yield as_batch(*link_within_runs(keys[:done], bits[:done], max_bits))
                keys, bits = keys[done:], bits[done:]
        if len(keys):
            yield as_batch(*link_within_runs(keys, bits, max_bits))

    def as_batch(a, b):
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    grouped = spread.select(group.alias("group"), "bits").repartition("group").sortWithinPartitions("group")
    return grouped.mapInArrow(link, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint (long) and the smallest doc_id that links lead to: doc_id, bits, component_id.

    Fingerprints link at ``max_bits`` or fewer differing bits.  Null and empty
    texts share fingerprint zero and link like any other.  A null doc_id gets a
    row but never names a component.  Repeated rows each give a row.
    """
    found = materialize(fingerprints(docs, words))
    distinct = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "doc_id", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    return found.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the near-duplicates of the whole documents table; fingerprints are written as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
