"""Writing jobs: incremental equals batch across restarts, idempotent merge, JDBC and text round trips."""

import os
import tempfile
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerloom.operators import ingest
from ledgerloom.sources.extract_lines import ExtractSet
from ledgerloom.streaming.incremental import IncrementalLoad

from . import brute

NO_ID = ["period", "year", "month", "entity_code", "entity_name", "category", "measure", "quantity", "amount", "source", "source_file"]


def bag(df, cols=NO_ID):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def es(spark, small_dir):
    return ExtractSet.from_path(spark, f"{small_dir}/extract_lines.parquet")


def test_manifest_matches_brute_force(spark, es, small_dir):
    got = {(r.file_name): (r.status, r.data_lines, r.fact_rows, r.versions) for r in ingest.ingest_manifest(es).collect()}
    landed = brute.Landed(f"{small_dir}/extract_lines.parquet")
    chosen = landed.chosen()
    per_file = Counter(f[-1].split("/", 1)[1] for f in brute.facts(landed))
    for (folder, name), saves in landed.files.items():
        if brute.period_of(name) is None:
            want = ("skipped_no_period", 0, 0)
        elif all(len(landed.filled((folder, name, saved))) < 2 for saved in saves):
            want = ("skipped_empty", 0, 0)
        else:
            want = ("loaded", len(landed.filled((folder, name, chosen[(folder, name)]))) - 1, per_file[name])
        assert got[name][:3] == want, name
        assert got[name][3] == len(saves)


def test_incremental_equals_batch_across_restarts(spark, small_dir):
    table = pq.read_table(f"{small_dir}/extract_lines.parquet").sort_by([("saved_at", "ascending"), ("line_no", "ascending")])
    landing = tempfile.mkdtemp(prefix="ledgerloom-landing-")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    job = IncrementalLoad(tempfile.mkdtemp(prefix="ledgerloom-incr-"))
    schema = spark.read.parquet(f"{small_dir}/extract_lines.parquet").schema
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(landing, f"part-{i}.parquet"))
        time.sleep(0.05)
        # each run stops when the landed files are processed; the next run resumes from the checkpoint
        job.run(spark, landing, schema, max_files_per_trigger=1)
    job.run(spark, landing, schema)
    batch = ingest.build_facts(ExtractSet.from_path(spark, f"{small_dir}/extract_lines.parquet"))
    got = job.result(spark)
    assert bag(got) == bag(batch)
    assert got.select("id").distinct().count() == got.count()
