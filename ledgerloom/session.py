"""Session settings, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small dimension tables (file versions, categories, periods) are broadcast
# only when measured below both limits; otherwise the join shuffles and adaptive
# execution splits skewed partitions.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Partition folders that a task writes at once before it sorts the rest of its rows by folder.
OPEN_FOLDERS = 16

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC session time, adaptive execution)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerloom") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Spark creates an application folder below it; jobs that must cut lineage
    or leave a written table behind put it there.  Where the setting is missing,
    a session on this machine alone uses a temporary folder, and a cluster stops:
    its executors would not see each other's files.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not conf_dir and (sc.master == "local" or sc.master.startswith("local[")):
            conf_dir = tempfile.mkdtemp(prefix="ledgerloom-")
        if not conf_dir:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(conf_dir)
        d = sc.getCheckpointDir()
    return d


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write a large intermediate result as Parquet below the checkpoint folder and read it from there.

    Repeated keys cost next to nothing in its columns, where a checkpoint keeps every row in full.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle rows by ``keys`` over as many tasks as the session's shuffle setting says.

    For work that takes long for its bytes, such as parsing pages or writing a file each:
    without a number, small partitions are merged by their bytes into few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables without sorting every row by its folder first, where a task has few folders.

    The sort holds all rows of a task with their repeated keys, which spills for large tasks.
    Only for tables whose rows need no order within a file.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def measured_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES):
    """Materialize ``df`` and measure it: ``(frame, fits)`` where ``fits`` means it may be broadcast."""
    small = materialize(df)
    stats = small.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length(F.to_json(F.struct(*small.columns)))).alias("b")).first()
    rows, size = int(stats["n"] or 0), int(stats["b"] or 0)
    return small, rows <= max_rows and size <= max_bytes


def broadcast_if(df: DataFrame, fits: bool) -> DataFrame:
    """Broadcast hint for a side measured small; otherwise leave the join to a shuffle join."""
    return F.broadcast(df) if fits else df


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES):
    """Materialize ``df`` and mark it for broadcast if it is measured small enough.

    Returns ``(frame, broadcast_used)``.  Beyond the limits the frame is
    returned as is, so joins fall back to a shuffle join (with adaptive skew
    handling).
    """
    small, fits = measured_small(df, max_rows, max_bytes)
    return broadcast_if(small, fits), fits
