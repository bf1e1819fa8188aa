"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, base_dir) and returns what it keeps; ``run`` writes
every stage's result as Parquet in the shared work folder and reads it back for the
next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import without_leaks
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import fit_quality, quality_score
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to the labels table, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), F.lit(False))
    return docs.where(quality_score(model)("text") >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs; n_chars follows the new text."""
    cut = dedup_lines(docs, counts=False)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return cut.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the same one in every run.

    Rows are told apart by doc_id and text together, so documents that share a doc_id, or
    have none, are judged each for itself; of equal rows one stays.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct()
    rows = docs.select(key.alias("row_key"), F.struct(*docs.columns).alias("row"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark table."""
    return without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
