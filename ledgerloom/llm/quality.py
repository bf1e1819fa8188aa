"""Document quality from boosted trees over text statistics.

Each document is described by a handful of statistics (shares of letters,
capitals, digits and marks, word and line lengths, repetition).  The trees are
fitted to a bounded sample of labelled documents and then score every document,
a whole Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.boosting import BoostedTrees, fit

TRAINING_ROWS = 30_000  # labelled documents that the trees are fitted to, at most
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t",
    "line": b"\n",
    "stop": b".",
    "comma": b",",
    "exclaim": b"!?",
    "quote": b"'\"`",
    "bracket": b"()[]{}<>",
    "bar": b"|",
    "link": b"/:@_-=",
    "sign": b"#$%&*+~^;\\",
    "control": bytes([*range(9), *range(11, 32), 127]),
    "other": bytes(range(128, 256)),
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text, all computed from how often each byte occurs in it; null counts as empty."""
    members = np.zeros((256, len(BYTE_CLASSES)))
    for c, chars in enumerate(BYTE_CLASSES.values()):
        members[list(chars), c] = 1
    counts = np.zeros((len(texts), 256))
    for i, text in enumerate(texts):
        if text.is_valid:
            counts[i] = np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
    total = counts.sum(axis=1)
    classes = counts @ members
    share = classes / np.maximum(total, 1)[:, None]
    blanks, lines = classes[:, 3], classes[:, 4]
    words = blanks + lines + 1
    used = (counts > 0).sum(axis=1)
    marks = classes[:, 5:13].sum(axis=1)
    return np.column_stack([share, np.log1p(total), total / words, words / (lines + 1), used / np.log2(total + 2), marks / words, classes[:, 1] / words])


def text_features(texts: pa.Array) -> np.ndarray:
    """The statistics of each text, and the share of its words that differ."""
    split = [(t or "").split() for t in texts.to_pylist()]
    varied = np.array([len(set(words)) / len(words) if words else 1.0 for words in split])
    return np.column_stack([text_statistics(texts), varied])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def measured(texts: pa.Array) -> pa.Array:
    return pa.array(list(text_features(texts)), pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: Column, training_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Trees that tell good documents from bad, fitted to at most ``training_rows`` labelled ones.

    ``labels`` has doc_id and quality (1 good, 0 bad; null or anything else is no label).
    Documents for which ``held_out`` is true are not learned from.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("y")).where(~F.coalesce(held_out, F.lit(False)) & F.col("y").isin(0.0, 1.0))
    by_chance = F.xxhash64("doc_id"), F.col("doc_id")
    known = known.orderBy(*by_chance).limit(training_rows)  # few enough to broadcast, and only their texts are measured
    labelled = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id")
    sample = labelled.select("doc_id", measured("text").alias("x"), "y").orderBy(*by_chance).limit(training_rows).toArrow()
    x = np.array(sample.column("x").to_pylist()) if len(sample) else np.zeros((0, 1))
    return fit(x, sample.column("y").to_numpy())


def quality_score(model: BoostedTrees) -> Callable[[str], Column]:
    """A column function from text to the probability that it is good, 0 to 1; null and empty texts are scored too."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_features(texts)))

    return score


def score_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the whole documents table, learning from labels of two thirds of the ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
