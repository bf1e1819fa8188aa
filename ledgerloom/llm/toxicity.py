"""Toxicity scores by weak supervision.

Many simple voters each look for one thing in a text: a word of a lexicon, or a
pattern, here a word's first four or five bytes, which also catches inflected and
compound forms.  The voters are mined from labelled documents.  A generative model
then estimates how often each votes on toxic and on other texts and how far voters
repeat each other, and turns their votes into probabilities.  A
linear classifier fitted to those probabilities scores every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.decontamination import words_of
from ledgerloom.session import materialize

TRAINING_ROWS = 20_000  # labelled documents that voters and models are fitted to, at most
FEATURES = 400
VOTERS = 200
STEMS = (4, 5)
MIN_LIFT = 3.5  # log of how much more often a sign must occur in toxic documents
MIN_DOCUMENTS = 5  # toxic documents that must show a sign, since rarer ones agree with the labels by chance


def signs_in(text: str | None) -> set[bytes]:
    """What voters can look for in a text: "=word" for whole words and "word-beginning*" for patterns."""
    words = set(words_of(text))
    return {b"=" + w for w in words}.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in STEMS))


def votes(texts: list[str | None], signs: list[bytes]) -> np.ndarray:
    """A row of zeros and ones for each text: which signs it holds."""
    whole = {s[1:]: i for i, s in enumerate(signs) if s.startswith(b"=")}
    stems = [{s[:-1]: i for i, s in enumerate(signs) if s.endswith(b"*") and not s.startswith(b"=") and len(s) == n + 1} for n in STEMS]
    out = np.zeros((len(texts), len(signs)), np.float32)
    for row, text in enumerate(texts):
        words = set(words_of(text))
        out[row, [whole[w] for w in whole.keys() & words]] = 1
        for n, known in zip(STEMS, stems, strict=True):
            out[row, [known[s] for s in known.keys() & {w[:n] for w in words if len(w) > n}]] = 1
    return out


def label_model(cast: np.ndarray, known: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Probability of each row being toxic, given its votes, by expectation maximisation from the ``known`` labels.

    A voter that finds nothing abstains: toxic texts differ too much for silence to
    mean much, so a text without votes keeps the prior.  Voters that agree with each other beyond what the label explains share one
    say: each one's weight is one over the sum of its correlations.
    """
    p, prior = known, known.mean()
    for _ in range(rounds):
        toxic, other = (np.clip((y @ cast + 0.1) / (y.sum() + 1), 1e-5, 1 - 1e-5) for y in (p, 1 - p))
        # What the likelier label leaves unexplained shows which voters repeat each other.
        residual = (cast - np.where(p[:, None] > 0.5, toxic, other)).astype(np.float32)
        spread = np.sqrt((residual**2).sum(axis=0)) + 1e-6
        agreement = residual.T @ residual / np.outer(spread, spread)
        weight = 1 / np.maximum(np.where(agreement > 0.5, agreement, 0).sum(axis=1), 1)
        say = cast @ (weight * np.log(toxic / other)) + np.log(prior / (1 - prior))
        p = 1 / (1 + np.exp(-np.clip(say, -30, 30)))
    return p


def fit_linear(x: np.ndarray, y: np.ndarray, rounds: int = 12, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method: weights and intercept."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w, ridge = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], penalty, np.float32)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y.astype(np.float32) - p) - ridge * w
        curve = x.T @ (x * (p * (1 - p))[:, None]) + np.diag(ridge)
        w = w + np.linalg.solve(curve, slope).astype(np.float32)
    return w[:-1].astype(float), float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS) -> Callable[[str], Column]:
    """A column function from text to the probability that it is toxic, 0 to 1.

    ``labels`` has doc_id and toxic (1 or 0; null or anything else is no label); documents for which
    ``held_out`` is true are not learned from.  Empty and null texts get the score
    of a text without any sign.  Without labels of both kinds the score is the share
    of toxic labels, or 0 if there are none.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("double").alias("y")).where(~F.coalesce(held_out, F.lit(False)) & F.col("y").isin(0.0, 1.0))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)  # few enough to broadcast
    sample = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id").select("text", "y"))
    n = {r.y: r["count"] for r in sample.groupBy("y").count().collect()}
    toxic, other = n.get(1.0, 0), n.get(0.0, 0)
    signs, weights, intercept = [], np.zeros(0), None
    if toxic and other:

        def count(batches):
            found = {0.0: Counter(), 1.0: Counter()}
            for batch in batches:
                for text, y in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    found[y].update(signs_in(text))
            rows = [(s, found[0.0][s], c) for s, c in found[1.0].items()] + [(s, c, 0) for s, c in found[0.0].items() if s not in found[1.0]]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64()))], ["sign", "other", "toxic"])

        counts = sample.mapInArrow(count, "sign binary, other bigint, toxic bigint").groupBy("sign").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
        lift = F.log((F.col("toxic") + 0.1) / toxic / ((F.col("other") + 0.5) / other))
        signs = [bytes(r.sign) for r in counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (lift > MIN_LIFT)).orderBy((F.col("toxic") * lift).desc(), "sign").limit(FEATURES).collect()]
    if signs:

        def vote(batches):
            for batch in batches:
                cast = votes(batch.column(0).to_pylist(), signs).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in cast], pa.binary()), batch.column(1)], ["votes", "y"])

        rows = sample.mapInArrow(vote, "votes binary, y double").toArrow()
        cast = np.frombuffer(b"".join(rows.column("votes").to_pylist()), np.uint8).reshape(-1, len(signs)).astype(np.float32)
        weights, intercept = fit_linear(cast, label_model(cast[:, :VOTERS], rows.column("y").to_numpy()))

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        if intercept is None:
            return pa.array(np.full(len(texts), toxic / max(1, toxic + other)))
        return pa.array(1 / (1 + np.exp(-(votes(texts.to_pylist(), signs) @ weights + intercept))))

    return score


def score_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the whole documents table, learning from labels of four fifths of the ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    toxicity = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
