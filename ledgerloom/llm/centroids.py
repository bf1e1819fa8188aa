"""Exact k-means over integer vectors with a bounded search for the nearest centroid.

Each vector remembers its nearest and second-nearest centroid and a bound on its
distance to either.  After the centroids moved, bounds settle most vectors without any
distance.  The others measure both remembered centroids and start from the closer one:
its neighbours are scanned in order of their distance to it, within a ball that shrinks
whenever a closer runner-up turns up.  Candidates that survive are compared by exact
integer distances, so ties always go to the smaller centroid number.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize

SCALE = 256
# Squared distances of vectors whose whole-number components stay below this limit fit into a long.
LARGEST = 1 << 27
SLACK = 1e-9  # far above the rounding error of the bounds, far below any distance that matters
STATE = "vec_id bigint, vector binary, near int, second int, upper double, lower double, n bigint, sums binary"


def whole_vectors(table: DataFrame, vector: str, dimensions: int) -> DataFrame:
    """vec_id and vector (little-endian 32-bit integers floor(256 * x)) of the rows that take part.

    Vectors that are null, of another length, or hold null or non-finite components are
    left out, and so are those with components of 2**27 or more after scaling, whose
    distances would not fit into a long.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / SCALE))
    kept = table.where((F.size(vector) == dimensions) & fits).select(F.col("vec_id").cast("long"), whole.alias("vector"))

    def pack(batches):
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(-1, dimensions)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in values], pa.binary())], ["vec_id", "vector"])

    return kept.mapInArrow(pack, "vec_id bigint, vector binary")


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the centroid in the same row."""
    gap = vectors - centroids
    return np.einsum("ij,ij->i", gap, gap)


class Centroids:
    """The centroids of one round: for each, all others in order of distance, and how far each has moved."""

    def __init__(self, values: np.ndarray, before: np.ndarray | None = None):
        self.values = values
        gaps = np.stack([squared(values, np.broadcast_to(v, values.shape)) for v in values])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.sqrt(np.take_along_axis(gaps, self.order, 1))
        self.moved = np.zeros(len(values)) if before is None else np.sqrt(squared(values, before))

    def drift(self) -> np.ndarray:
        """For each centroid, the farthest that any other one has moved."""
        if len(self.moved) < 2:
            return np.zeros(len(self.moved))
        first, second = np.argsort(-self.moved, kind="stable")[:2]
        return np.where(np.arange(len(self.moved)) == first, self.moved[second], self.moved[first])

    def search(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray):
        """The nearest centroid, the runner-up and both squared distances, from two remembered centroids each."""
        if len(self.values) == 1:
            best = squared(vectors, np.broadcast_to(self.values[0], vectors.shape))
            return near, second, best, np.full(len(vectors), np.iinfo(np.int64).max)
        best, other = squared(vectors, self.values[near]), squared(vectors, self.values[second])
        swap = (other < best) | ((other == best) & (second < near))
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        best, other = np.where(swap, other, best), np.where(swap, best, other)
        start, around = near.copy(), np.sqrt(best)
        open_rows = np.arange(len(vectors))
        for place in range(self.order.shape[1]):
            # Whoever beats the runner-up lies within this ball around the start; it shrinks with the runner-up.
            ball = (around[open_rows] + np.sqrt(other[open_rows])) * (1 + SLACK)
            open_rows = open_rows[self.gaps[start[open_rows], place] <= ball]
            if not len(open_rows):
                break
            found = self.order[start[open_rows], place]
            new = (found != near[open_rows]) & (found != second[open_rows])
            rows, found = open_rows[new], found[new]
            there = squared(vectors[rows], self.values[found])
            first = (there < best[rows]) | ((there == best[rows]) & (found < near[rows]))
            runner = ~first & ((there < other[rows]) | ((there == other[rows]) & (found < second[rows])))
            up = rows[first]
            second[up], other[up] = near[up], best[up]
            near[up], best[up] = found[first], there[first]
            second[rows[runner]], other[rows[runner]] = found[runner], there[runner]
        return near, second, best, other


def assign_vectors(state: DataFrame, centroids: Centroids, dimensions: int) -> DataFrame:
    """Every vector with its nearest centroid and new bounds, and per task the count and sum of what joined or left each centroid."""
    sent = state.sparkSession.sparkContext.broadcast(centroids)
    k = len(centroids.values)

    def assign(batches):
        c = sent.value
        drift = c.drift()
        half = c.gaps[:, 1] / 2 if k > 1 else np.full(1, np.inf)
        half = half[np.arange(k)]
        n, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            ids, packed, was, second, upper, lower = (batch.column(i) for i in range(6))
            vectors = np.frombuffer(b"".join(packed.to_pylist()), "<i4").astype(np.int64).reshape(-1, dimensions)
            was, second, upper, lower = (x.to_numpy(zero_copy_only=False) for x in (was, second, upper, lower))
            near, second = np.maximum(was, 0), second.copy()
            upper, lower = upper + c.moved[near], lower - drift[near]
            doubt = np.flatnonzero(upper * (1 + SLACK) >= np.maximum(lower, half[near]) * (1 - SLACK))
            if len(doubt):
                a, b, best, other = c.search(vectors[doubt], near[doubt], second[doubt])
                near[doubt], second[doubt] = a, b
                upper[doubt], lower[doubt] = np.sqrt(best), np.sqrt(other)
            changed = near != was
            for rows, sign in ((changed, 1), (changed & (was >= 0), -1)):
                to = (near if sign > 0 else was)[rows]
                np.add.at(n, to, sign)
                np.add.at(sums, to, sign * vectors[rows])
            nothing = pa.nulls(len(near), pa.int64()), pa.nulls(len(near), pa.binary())
            yield pa.RecordBatch.from_arrays([ids, packed, *map(pa.array, (near.astype(np.int32), second.astype(np.int32), upper, lower)), *nothing], names)
        used = np.flatnonzero(n | sums.any(axis=1))
        gaps = [pa.nulls(len(used), t) for t in (pa.int64(), pa.binary())]
        rest = [pa.nulls(len(used), t) for t in (pa.int32(), pa.float64(), pa.float64())]
        yield pa.RecordBatch.from_arrays([*gaps, pa.array(used.astype(np.int32)), *rest, pa.array(n[used]), pa.array([s.tobytes() for s in sums[used]], pa.binary())], names)

    names = [part.split()[0] for part in STATE.split(", ")]
    return state.select(*names[:6]).mapInArrow(assign, STATE)


def moved_sums(state: DataFrame, k: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The counts and sums of what joined or left each centroid, added up over all tasks."""

    def unpack(batches):
        for batch in batches:
            for near, n, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = np.r_[n, np.frombuffer(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), near, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["near", "place", "value"])

    parts = state.where("sums is not null").select("near", "n", "sums").mapInArrow(unpack, "near int, place int, value bigint")
    totals = np.zeros((k, dimensions + 1), np.int64)
    for near, place, value in parts.groupBy("near", "place").agg(F.sum("value")).collect():
        totals[near, place] = value
    return totals[:, 0], totals[:, 1:]


def cluster_vectors(table: DataFrame, vector: str, first: Column, k: int, rounds: int, dimensions: int) -> DataFrame:
    """Cluster whole-number vectors: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    The ``k`` vectors that come first by ``first``, an expression of vec_id, start as the
    centroids (all vectors, if there are fewer).  Each round assigns every vector to its
    nearest centroid and replaces each centroid by the floor of its vectors' mean; one
    that lost all its vectors stays.  ``centroid_sha256`` is a checksum of the centroid's
    components, written as decimal numbers with commas between.  Repeated rows each take
    part; without any usable vector the result is empty.  What the driver holds depends
    on ``k`` and the number of dimensions only.
    """
    vectors = materialize(whole_vectors(table, vector, dimensions))
    start = vectors.orderBy(first.asc_nulls_last(), "vector").limit(k).collect()
    centroids = Centroids(np.array([np.frombuffer(r.vector, "<i4") for r in start], np.int64).reshape(-1, dimensions)) if start else None
    k = len(start)
    state = vectors.select("*", F.lit(-1).alias("near"), F.lit(min(1, k - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    n, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
    for _ in range(rounds if k else 0):
        state = materialize(assign_vectors(state, centroids, dimensions))
        more, moved = moved_sums(state, k, dimensions)
        n, sums = n + more, sums + moved
        means = np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], centroids.values)
        centroids = Centroids(means, centroids.values)
        state = state.where("vector is not null")
    return _measured(state, centroids, dimensions)


def _measured(state: DataFrame, centroids: Centroids | None, dimensions: int) -> DataFrame:
    """The last assignment, with exact distances and the sums over clusters and over all."""
    spark = state.sparkSession
    values = centroids.values if centroids else np.zeros((0, dimensions), np.int64)
    if centroids:
        state = assign_vectors(state, centroids, dimensions).where("vector is not null")

    def measure(batches):
        for batch in batches:
            ids, packed, near = (batch.column(i) for i in range(3))
            vectors = np.frombuffer(b"".join(packed.to_pylist()), "<i4").astype(np.int64).reshape(-1, dimensions)
            yield pa.RecordBatch.from_arrays([ids, near, pa.array(squared(vectors, values[near.to_numpy(zero_copy_only=False)]))], ["vec_id", "cluster", "distance"])

    found = materialize(state.select("vec_id", "vector", "near").mapInArrow(measure, "vec_id bigint, cluster int, distance bigint"))
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, v.tolist())).encode()).hexdigest() for v in values]
    rows = [(i, sums.get(i, 0), sum(sums.values()), d) for i, d in enumerate(digests)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings table in 40 clusters after five rounds, starting from the 40 vectors whose ids hash lowest."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return cluster_vectors(table, "embedding", F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256), k=40, rounds=5, dimensions=64)
