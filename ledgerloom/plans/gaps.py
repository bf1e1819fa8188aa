"""Fill months that an entity's extract files lack with the values of saved result pages.

A missing file makes a year's sum too small and its growth wrong, though the page that
the file was saved from may still be there.  What pages fill stands in the fact table
with the page as its source file, so it can be told apart and taken back: once an extract
file brings the month, the next run removes the page's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import QUANTITY
from ..functions.numbers import VALUE_TYPE
from ..functions.text import WS_CLASS
from ..operators import ingest
from ..session import broadcast_if, materialize, measured_small, store
from ..sources.extract_lines import ExtractSet
from .file_table import FileTable

GAP = ["period", "measure", "entity_code"]
FROM_PAGE = "source_file RLIKE '^page_-?[0-9]+/'"


def _page_id() -> Column:
    return F.regexp_extract("source_file", "^page_(-?[0-9]+)/", 1).cast("long")


def _same_text(c: str) -> Column:
    """A text without white space and case, equal for all spellings of one category."""
    return F.lower(F.regexp_replace(c, f"{WS_CLASS}+", ""))


def gap_rows(facts: DataFrame, pages: ExtractSet) -> DataFrame:
    """Page facts for the periods, measures and entities that ``facts`` has no row of, one per category.

    Categories and entities take the spelling of ``facts``, the first in ascending order.  Of
    several values the page fetched last counts, then the highest page id, then the first cell.
    """
    found = ingest.build_facts(pages, whole_lines=True).filter("entity_code IS NOT NULL AND coalesce(quantity, amount) IS NOT NULL")
    # An entity's line gives a fact per category: these few rows hold all that is asked of the facts but their categories.
    known = store(facts.select(*GAP, "entity_name").distinct())
    missing = found.join(known.select(*GAP).distinct(), GAP, "left_anti")

    # Written first: Spark would drop the distinct before a minimum, and compare the text of every fact.
    categories = materialize(facts.select("category").distinct())
    spelled, few = measured_small(categories.groupBy(_same_text("category").alias("text")).agg(F.min("category").alias("known_category")))
    named, fits = measured_small(known.filter("entity_name IS NOT NULL").groupBy("entity_code").agg(F.min("entity_name").alias("known_name")))
    fetched, small = measured_small(pages.chosen.select("source_file", F.col("saved_at").alias("fetched_at")))
    rows = missing.withColumn("text", _same_text("category")).join(broadcast_if(spelled, few), "text", "left")
    rows = rows.join(broadcast_if(named, fits), "entity_code", "left").join(broadcast_if(fetched, small), "source_file")
    rows = rows.withColumns({"category": F.coalesce("known_category", "category"), "entity_name": F.coalesce("known_name", "entity_name")})

    key = [*GAP, "category"]
    rest = [c for c in facts.columns if c not in key]
    newest = F.struct("fetched_at", _page_id(), -F.col("id"))
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), newest).alias("row")).select(*key, "row.*").select(*facts.columns)


def fill_gaps(pages: ExtractSet, table: FileTable) -> DataFrame:
    """Bring the fact table's page rows up to date and return them with their value and page.

    Only pages whose rows have changed are written, so a second run changes nothing.
    """
    stored = table.read()
    rows = materialize(gap_rows(stored.filter(f"NOT {FROM_PAGE}"), pages))
    content = [c for c in stored.columns if c not in ("id", "loaded_at")]
    old, new = stored.filter(FROM_PAGE).select(*content), rows.select(*content)
    changed = materialize(old.exceptAll(new).union(new.exceptAll(old)).select("source_file").distinct())
    if not changed.isEmpty():
        first = table.next_id()
        table.replace(rows.join(changed, "source_file", "left_semi").withColumn("id", F.col("id") + F.lit(first)), changed, first + pages.id_span)
    value = F.when(F.col("measure") == QUANTITY, F.col("quantity").cast(VALUE_TYPE)).otherwise(F.col("amount"))
    return table.read().filter(FROM_PAGE).select(*GAP, "entity_name", "category", value.alias("value"), _page_id().alias("page_id"))
