"""Approximate nearest neighbours by inner product, on pruned neighbour graphs.

Vectors are dealt at random into shards of bounded size.  Each shard becomes a
directed graph: greedy searches for a vector propose neighbours, and of these only
those are kept that no kept neighbour is much closer to, so that edges lead in all
directions and a walk needs few steps.  Every query is answered in every shard by a
beam search, and the shards' best answers are merged.

One more coordinate makes all vectors of a shard equally long, which turns the
largest inner product into the smallest distance.  Equal vectors count as one node.
All steps work on many searches at once, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 12_000
DEGREE = 32  # edges out of a node, at most
BEAM = 64  # nodes that a search keeps in view
RELAXED = 1.2  # how much closer a kept neighbour must be to replace an edge
AT_ONCE = 512  # searches that run together


def beam_search(points: np.ndarray, edges: np.ndarray, entry: np.ndarray, targets: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nodes nearest to each target that a walk from ``entry`` sees, nearest first, with squared distances.

    ``edges`` has a row of neighbours per node, filled up with -1; so are the
    answers of a walk that sees fewer nodes.
    """
    n, norms = len(targets), (points**2).sum(axis=1)
    rows = np.arange(n)[:, None]

    def distance(ids):
        d = norms[ids] - 2 * np.einsum("nkd,nd->nk", points[ids], targets)
        return np.where(ids < 0, np.inf, d)

    ids = np.full((n, beam), -1)
    ids[:, : len(entry)] = entry[:beam]
    dist, open_ = distance(ids), ids >= 0
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True
    seen[rows, ids] = True
    while open_.any():
        # Each search opens its nearest four nodes that are still closed.
        next_ = np.argsort(np.where(open_, dist, np.inf), axis=1)[:, :4]
        chosen = np.where(open_[rows, next_], ids[rows, next_], -1)
        open_[rows, next_] = False
        new = np.where(chosen[:, :, None] < 0, -1, edges[chosen]).reshape(n, -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        all_ids, all_dist = np.hstack([ids, new]), np.hstack([dist, distance(new)])
        best = np.argpartition(all_dist, beam - 1, axis=1)[:, :beam]
        ids, dist = all_ids[rows, best], all_dist[rows, best]
        open_ = np.hstack([open_, new >= 0])[rows, best] & (ids >= 0)
    order = np.argsort(dist, axis=1)
    return ids[rows, order], dist[rows, order] + (targets**2).sum(axis=1)[:, None]


def prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int = DEGREE, relaxed: float = RELAXED) -> np.ndarray:
    """Choose each node's edges from its proposed neighbours (-1: none): the nearest first, without those it makes needless."""
    proposed = np.sort(np.where(proposed == nodes[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    rows = np.arange(len(nodes))
    there = points[proposed]
    dist = np.where(proposed < 0, np.inf, ((there - points[nodes][:, None]) ** 2).sum(axis=2))
    left, edges = dist.copy(), np.full((len(nodes), degree), -1)
    for k in range(degree):
        nearest = left.argmin(axis=1)
        found = np.isfinite(left[rows, nearest])
        if not found.any():
            break
        edges[found, k] = proposed[rows, nearest][found]
        to_it = ((there - there[rows, nearest][:, None]) ** 2).sum(axis=2)
        left[relaxed**2 * to_it <= dist] = np.inf
        left[rows, nearest] = np.inf
    return edges


def build_graph(points: np.ndarray, degree: int = DEGREE) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every node and the nodes where searches start."""
    n, random = len(points), np.random.default_rng(5)
    centre = ((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin()
    entry = np.unique(np.r_[centre, random.integers(0, n, 7)])
    edges = np.full((n, degree), -1)
    edges[:, : degree // 4] = random.integers(0, n, (n, degree // 4))
    for start in range(0, n, AT_ONCE):
        order = np.arange(start, min(n, start + AT_ONCE))
        near, _ = beam_search(points, edges, entry, points[order])
        edges[order] = prune(points, order, np.hstack([near, edges[order]]))
        # Neighbours get an edge back; those without room for it choose anew among all they have.
        source, target = np.repeat(order, degree), edges[order].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        used = (edges[nodes] >= 0).sum(axis=1)
        roomy = np.repeat(used + count <= degree, count)
        place = np.arange(len(target)) - np.repeat(first, count)
        edges[target[roomy], (np.repeat(used, count) + place)[roomy]] = source[roomy]
        full = np.flatnonzero(used + count > degree)
        for at in range(0, len(full), AT_ONCE):
            some = full[at : at + AT_ONCE]
            back = np.full((len(some), count[some].max()), -1)
            wanted = np.arange(back.shape[1]) < count[some][:, None]
            back[wanted] = source[(first[some][:, None] + np.arange(back.shape[1]))[wanted]]
            edges[nodes[some]] = prune(points, nodes[some], np.hstack([edges[nodes[some]], back]))
    return edges, entry


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Best ``k`` rows of a shard for each query but its own row: query ids, vector ids and inner products."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    nodes, owner = np.unique(vectors, axis=0, return_inverse=True)
    by = np.argsort(owner, kind="stable")
    first = np.searchsorted(owner[by], np.arange(len(nodes) + 1))
    # The graph lies in single precision; lengths near one keep very large and very small vectors within its range.
    scaled = nodes / np.abs(nodes).max()
    scaled /= np.sqrt((scaled**2).sum(axis=1).max())
    lengths = (scaled**2).sum(axis=1)
    points = np.column_stack([scaled, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
    edges, entry = build_graph(points)
    for at in range(0, len(queries), AT_ONCE):
        some = queries[at : at + AT_ONCE]
        directions = some / np.abs(some).max(axis=1, keepdims=True)
        directions /= np.sqrt((directions**2).sum(axis=1, keepdims=True))
        near, _ = beam_search(points, edges, entry, np.column_stack([directions, np.zeros(len(some))]).astype(np.float32), max(BEAM, 2 * k))
        for query_id, query, found in zip(query_ids[at : at + AT_ONCE], some, near, strict=True):
            found = found[found >= 0]
            members = np.concatenate([by[first[f] : min(first[f + 1], first[f] + k + 1)] for f in found])
            members = members[ids[members] != query_id]
            score = (vectors[members] * query).sum(axis=1)
            best = np.lexsort((ids[members], -score))[:k]
            yield np.full(len(best), query_id), ids[members][best], score[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query row its ``k`` nearest other rows found: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; score is their inner product in double
    precision, larger is nearer, and equal scores rank by vec_id.  Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do rows
    without vec_id or with a length other than the commonest.  A repeated vec_id is
    found once, with its best score.  Without rows or queries the result is empty.
    """
    embedding = F.col("embedding").cast("array<double>")
    filled = F.exists("embedding", lambda x: x != 0)
    plain = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), embedding.alias("embedding"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & plain & filled)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("embedding") == lengths[0]["length"])
    shards = -(-lengths[0]["count"] // shard_rows)
    every = F.sequence(F.lit(0), F.lit(shards - 1))
    home = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "embedding")
    asked = rows.where("is_query").select(F.explode(every).alias("shard"), "vec_id", "embedding")

    def matrix(table):
        column = table.column("embedding").combine_chunks()
        return table.column("vec_id").to_numpy(), column.flatten().to_numpy().reshape(len(column), -1)

    def search(shard, queries):
        parts = list(search_shard(*matrix(shard), *matrix(queries), k)) if len(shard) and len(queries) else []
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.empty(0, int), np.empty(0, int), np.empty(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    found = home.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth row of the embeddings table, among all rows."""
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
