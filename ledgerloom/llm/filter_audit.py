"""How document filters interact: what each removes, alone and behind others, in every order.

A document is reduced to the set of filters that it fails, and documents are counted by
that set before anything else happens, so the audit of all orders costs the same for any
number of documents.  The step that removes a document is the smallest place, in the
order applied, of any filter that it fails: a product of the table of failures with the
table of places, in which entries are added and the smallest sum is kept.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
BLANKS = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, digest of the text, and the filters A to D that it fails, as bits 0 to 3.

    A: under 200 words; B: under half of the words distinct; C: over 3 % capitals;
    D: holds one of ``#$%&*|``.  A null text is empty, a null language the part ''.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    # The words are split once, inside a generator; later expressions read the array.
    split = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"), F.inline(F.array(F.struct(words.alias("words")))))
    n, distinct, length = F.size("words"), F.size(F.array_distinct("words")), F.char_length("text")
    capitals = length - F.char_length(F.translate("text", CAPITALS, ""))
    tests = [n < 200, 100 * distinct.cast("long") < 50 * n, 100 * capitals.cast("long") > 3 * length, F.col("text").rlike("[#$%&*|]")]
    mask = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    return split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.cast("int").alias("mask"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, set of failed filters and labels: part, mask, good, toxic, n.

    E fails for a text that a smaller doc_id has too.  Copies are counted per part and
    label before they meet, so however many there are, only a few rows of them do.
    Documents without a doc_id never fail E and make no other fail it; where labels
    repeat a doc_id, any 1 counts.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0))).alias("good"),
        F.max(F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0))).alias("toxic"),
    )
    kinds = ["digest", "part", "mask", "good", "toxic"]
    rows = text_failures(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = rows.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    copies = rows.groupBy(*kinds).agg(
        F.sum("n").alias("n"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("without_id"),
    )
    lowest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    single = F.col("without_id") + F.when(F.col("first.doc_id") == lowest, F.col("first.n")).otherwise(0)
    copies = copies.withColumn("single", single)
    unlike = F.array(F.struct("mask", F.col("single").alias("n")), F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("single")).alias("n")))
    return copies.select("part", "good", "toxic", F.inline(unlike)).groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def removal_steps(masks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each order and set of failed filters, the step that removes it (one past the last if none).

    ``places`` holds, per order, the step at which each filter is applied.
    """
    filters = places.shape[1]
    cost = np.where(masks[:, None] >> np.arange(filters) & 1, 0, filters)
    return np.minimum((places[:, None, :] + cost[None]).min(axis=2), filters)


def audit_part(masks: np.ndarray, good: np.ndarray, toxic: np.ndarray, n: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """All counts, one row per order and one column per step, from the documents ``n`` of each kind.

    ``orders`` lists, per order, the filter of each step.
    """
    filters = orders.shape[1]
    places = np.argsort(orders, axis=1)
    gone = removal_steps(masks, places)
    row = np.broadcast_to(np.arange(len(orders))[:, None], gone.shape)

    def scatter(weights):
        out = np.zeros((len(orders), filters + 1), np.int64)
        np.add.at(out, (row, gone), np.broadcast_to(weights, gone.shape))
        return out[:, :filters]

    removed = scatter(n)
    fails = masks[:, None] >> np.arange(filters) & 1
    failing, alone = n @ fails, n @ (fails * (fails.sum(axis=1) == 1)[:, None])
    shapley = np.zeros(filters, np.int64)
    np.add.at(shapley, orders, removed)
    return {
        "kept": n.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing[orders] - removed,
        "unique_fails": alone[orders], "good_lost": scatter(n * good), "toxic_lost": scatter(n * toxic), "shapley": shapley[orders],
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step: the counts listed in ``COUNTS``.

    ``docs`` has doc_id, text and lang, each possibly null; ``labels`` has doc_id, quality
    and toxic.  Repeated rows each count as a document.  No documents, no rows.
    """
    orders = np.array(list(permutations(range(len(FILTERS)))))
    names = ["".join(FILTERS[f] for f in order) for order in orders]

    def audit(batches):
        for batch in batches:
            for part, kinds in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                masks, good, toxic, n = np.array([[k[f] for f in ("mask", "good", "toxic", "n")] for k in kinds], np.int64).T
                counts = audit_part(masks, good, toxic, n, orders)
                steps = orders.size
                head = [pa.array([part] * steps), pa.array(np.repeat(names, len(FILTERS))), pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders)))]
                yield pa.RecordBatch.from_arrays([*head, *(pa.array(counts[c].ravel()) for c in COUNTS)], ["part", "filter_order", "step", *COUNTS])

    # At most 128 kinds of document per part: 32 sets of failures with two labels each.
    parts = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("kinds"))
    return parts.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS))


def audit_corpus_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of the whole documents table, per language."""
    return audit_filters(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))
