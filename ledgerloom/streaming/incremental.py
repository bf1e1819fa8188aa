"""Incremental ingestion with Structured Streaming.

Both jobs read their source as a stream, keep their progress in a streaming
checkpoint, and write each micro-batch with ``foreachBatch`` in a way that a
micro-batch replayed after a failure cannot double: page outputs are keyed by
the batch id and overwrite themselves, and staged lines of a replayed batch are
identical copies that the load drops.  Stopping and restarting at any point
therefore neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.quality import value_changes
from ..plans.file_table import FileTable
from ..plans.load import fact_table, load_facts
from ..session import broadcast_if, measured_small
from ..sources.extract_lines import FILE_KEYS, ExtractSet
from ..sources.pages import page_failures, page_payloads, pages_to_extracts


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet folder, or of a single Parquet file (watched in its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


class IncrementalLoad:
    """Streaming load of landed extract lines into the partitioned fact table.

    Every micro-batch is first staged (raw lines appended, gathered and partitioned by
    folder).  The files it touches are then rebuilt from all their staged lines: the
    version each loads from is chosen again, and all their rows are replaced in one step,
    also where that version has no facts.  A version that arrives over several
    micro-batches is rebuilt as its lines arrive; a later version that is not loadable
    leaves the earlier rows in place.  A replayed micro-batch appends identical copies of
    lines, which the load drops like any delivered-twice copy.
    """

    def __init__(self, root: str, loaded_at=None):
        self.root = root
        self.staging = f"{root}/staging"
        self.facts = f"{root}/facts"
        self.checkpoint = f"{root}/checkpoint"
        self.loaded_at = loaded_at

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.hint("rebalance", F.col("folder")).write.mode("append").partitionBy("folder").parquet(self.staging)
        touched, fits = measured_small(batch.select(*FILE_KEYS).distinct())
        staged = spark.read.schema(batch.schema).parquet(self.staging)
        self.rebuild(ExtractSet(staged.join(broadcast_if(touched, fits), FILE_KEYS, "left_semi")))

    def rebuild(self, es: ExtractSet) -> None:
        """Replace what the table holds of the touched files, given all their staged lines."""
        load_facts(es, self.facts, self.loaded_at)

    def run(self, spark: SparkSession, source_path: str, schema: StructType, max_files_per_trigger: int | None = None):
        """Process everything available now, then stop; call again to resume."""
        stream = parquet_stream(spark, source_path, schema, max_files_per_trigger)
        stream = stream.select("folder", "file_name", "saved_at", "line_no", "line")
        q = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return q

    def result(self, spark: SparkSession) -> DataFrame:
        return fact_table(spark, self.facts).read()


CHANGES = (
    "folder string, file_name string, version int, saved_at timestamp, entity_code string, entity_name string, "
    "category string, old_value decimal(28,2), new_value decimal(28,2), source_file string"
)


class RevisionFeed(IncrementalLoad):
    """Streaming feed of the values that changed when a file was saved again.

    Each file's staged lines are the state from which its changes are worked out, so a
    version may arrive in parts or late, and a restart repeats no change: the changes of a
    touched file replace those it had, in one step.
    """

    def table(self, spark: SparkSession) -> FileTable:
        return FileTable(spark, f"{self.root}/changes", StructType.fromDDL(CHANGES))

    def rebuild(self, es: ExtractSet) -> None:
        changes = value_changes(es).withColumn("source_file", F.concat_ws("/", *FILE_KEYS))
        self.table(es.raw.sparkSession).replace(changes, es.versions, next_id=1)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table(spark).read().drop("source_file")


class IncrementalPages:
    """Streaming page extraction: each saved page is turned into extract text once.

    Repeated copies of a page are dropped by a streaming deduplication on
    page_id, whose state lives in the checkpoint; every micro-batch writes its
    extract lines and its failures under its own batch id.
    """

    def __init__(self, root: str):
        self.root = root
        self.extracts = f"{root}/extracts"
        self.failures = f"{root}/failures"
        self.checkpoint = f"{root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        payloads = page_payloads(batch)
        pages_to_extracts(payloads).write.mode("overwrite").parquet(f"{self.extracts}/batch={batch_id}")
        page_failures(payloads).write.mode("overwrite").parquet(f"{self.failures}/batch={batch_id}")

    def run(self, spark: SparkSession, source_path: str, schema: StructType, max_files_per_trigger: int | None = None):
        stream = parquet_stream(spark, source_path, schema, max_files_per_trigger)
        stream = stream.select("page_id", "period", "measure", "fetched_at", "html")
        q = (
            stream.dropDuplicates(["page_id"])
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return q

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.extracts).select("page_id", "file_name", "line_no", "line")

    def failures_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.failures).drop("batch")
