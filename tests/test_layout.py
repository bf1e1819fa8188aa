"""Sums per entity move each line once, as text, and no cell by itself."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerloom.functions.text import cell_at, split_cells
from ledgerloom.operators import ingest, quality, ranking
from ledgerloom.session import unsorted_partitions
from ledgerloom.sources.extract_lines import ExtractSet, clean_lines, file_versions
from tests.helpers import GOLDEN, Q24, SAVED, landed


def shuffles(df):
    """Exchanges by a key in the plan, other than those of broadcasts."""
    return len(re.findall(r"Exchange hashpartitioning", df._jdf.queryExecution().executedPlan().toString()))


def test_panel_and_shares_shuffle_only_lines(spark):
    facts = ingest.build_facts(ExtractSet(landed(spark, GOLDEN)), by_entity=True)
    panel = ingest.build_panel(facts)
    assert shuffles(panel) == 1
    assert shuffles(ranking.entity_category_share(facts)) == 1
    by_file = ingest.build_panel(ingest.build_facts(ExtractSet(landed(spark, GOLDEN))))
    assert panel.exceptAll(by_file).isEmpty() and by_file.exceptAll(panel).isEmpty()


def test_single_cells_are_those_of_the_whole_split(spark):
    lines = ["a;b;c", "", ";;", '"x;y";"say ""z""";  w ', 'open "quote;b;c', '""";""";b', "one"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").crossJoin(spark.range(5).select(F.col("id").cast("int").alias("at")))
    wrong = df.filter(~cell_at("line", F.col("at")).eqNullSafe(F.get(split_cells("line"), F.col("at") - 1)))
    assert wrong.isEmpty(), wrong.collect()


def test_loads_write_their_folders_without_a_sort(spark, tmp_path):
    spark.sql(f"CREATE TABLE folders (v BIGINT, k BIGINT) USING parquet PARTITIONED BY (k) LOCATION '{tmp_path}/folders'")
    try:
        insert = "EXPLAIN INSERT INTO folders SELECT id, id % 3 FROM range(9)"
        assert "Sort" in spark.sql(insert).first()[0]
        with unsorted_partitions(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
        assert "Sort" in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE folders")


def test_ranking_sums_the_panel_once(spark):
    panel = ingest.build_panel(ingest.build_facts(ExtractSet(landed(spark, GOLDEN)), by_entity=True))
    assert "Aggregate" not in ranking.entity_ranking(panel)._jdf.queryExecution().executedPlan().toString()


def test_changes_of_a_file_are_found_without_shuffling_cells(spark):
    name = "sia_qtd_aprovada_012024.csv"
    es = ExtractSet(landed(spark, {name: [(SAVED, Q24), (SAVED + dt.timedelta(1), Q24.replace("1.200", "1.300"))]}))
    changes = quality.value_changes(es)
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)", changes._jdf.queryExecution().executedPlan().toString())
    assert exchanges == ["code"]
    assert [(r.entity_code, r.category, int(r.old_value), int(r.new_value)) for r in changes.collect()] == [("100001", "0101 Alpha", 1200, 1300)]


def test_a_file_of_many_megabytes_is_split_over_several_tasks(spark):
    line = F.repeat(F.lit("1;"), F.lit(100)).alias("line")
    name, saved = F.lit("sia_qtd_aprovada_012024.csv").alias("file_name"), F.lit(SAVED).alias("saved_at")
    lines = spark.range(100_000).select(F.lit("a").alias("folder"), name, saved, F.col("id").cast("int").alias("line_no"), line)
    assert [r.buckets for r in file_versions(clean_lines(lines)).collect()] == [3]
