"""Wide-table helpers: union by column name, unpivot, footer and name filters, shares, views.

These serve the dashboard-style path, where each measure's files are read as one
wide all-text table (one column per category header) and reshaped long at the
boundary, so that a new category is a new value and not a new column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import is_footer_name, split_code, split_name
from ..functions.numbers import parse_br_null, parse_br_zero
from ..functions.text import is_blank
from .growth import seasonality_index
from .ranking import entity_ranking
from .summary import monthly_series, period_category_summary


def union_extracts(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column a frame lacks is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def unpivot_categories(wide: DataFrame, keys: list[str], categories: list[str]) -> DataFrame:
    """Wide -> long: one row per key row and category column; NULL cells are kept."""
    return wide.unpivot(keys, categories, "category", "raw")


def drop_total_rows(df: DataFrame, name: str = "entity_name") -> DataFrame:
    """Remove the margin row whose name is 'Total' in any case; NULL names stay."""
    return df.filter(~is_footer_name(name))


def named_entities(df: DataFrame, name: str = "entity_name") -> DataFrame:
    """Drop rows whose entity name is NULL or blank, before grouping by entity."""
    return df.filter(~is_blank(name))


def split_entity(df: DataFrame, label: str = "municipio", code: str | None = None) -> DataFrame:
    """Add entity_code and entity_name from a label column (and a separate code column when given)."""
    has_code = F.lit(code is not None)
    code_col = F.col(code) if code else F.lit(None).cast("string")
    return df.withColumns(
        {
            "entity_code": split_code(F.col(label), code_col, has_code),
            "entity_name": split_name(F.col(label), has_code),
        }
    )


def clean_numbers(df: DataFrame, cols: list[str], zero: bool) -> DataFrame:
    """Brazilian numerals to decimals in the given columns; unreadable as 0 (zero=True) or NULL."""
    parse = parse_br_zero if zero else parse_br_null
    return df.withColumns({c: parse(F.col(f"`{c}`")) for c in cols})


def share_within(df: DataFrame, value: str, by: tuple[str, ...] = (), name: str = "pct") -> DataFrame:
    """Each row's percent of the sum of ``value`` over its ``by`` group (the whole frame when empty).

    Meant for small results (a top-N cut, a group of categories); with no
    ``by`` columns the window runs in one task.
    """
    w = Window.partitionBy(*by)
    return df.withColumn(name, F.try_divide(100.0 * F.col(value), F.sum(value).over(w).cast("double")))


def seasonality_matrix(panel: DataFrame, n: int = 10) -> DataFrame:
    """The seasonality index as a category x month matrix, one column per month ('MM/YYYY')."""
    long = seasonality_index(panel, n).withColumn("label", F.date_format("period", "MM/yyyy"))
    months = [r["label"] for r in long.select("label", "period").distinct().orderBy("period").collect()]
    return long.groupBy("category").pivot("label", months).agg(F.first("index"))


def register_views(spark: SparkSession, facts: DataFrame, panel: DataFrame) -> list[str]:
    """Register the three reporting views as temporary views and return their names."""
    views = {
        "period_category_summary": period_category_summary(facts),
        "entity_ranking": entity_ranking(panel),
        "monthly_series": monthly_series(facts),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def format_report(df: DataFrame, spec: dict[str, tuple[str, Column | str]]) -> DataFrame:
    """Add display columns: ``spec`` maps a new column to (kind, source) with kind one of
    'period' ('MM/YYYY'), 'int' (grouped digits), 'money' ('R$ 1,234.50'),
    'millions', 'billions' (one decimal), 'pct' (signed, one decimal) or 'short' (label without its code).
    """
    out = {}
    for new, (kind, src) in spec.items():
        c = F.col(src) if isinstance(src, str) else src
        if kind == "period":
            out[new] = F.date_format(c, "MM/yyyy")
        elif kind == "int":
            out[new] = F.format_number(c, 0)
        elif kind == "money":
            out[new] = F.concat(F.lit("R$ "), F.format_number(c, 2))
        elif kind == "millions":
            out[new] = F.concat(F.format_number(F.bround(c / 1e6, 1), 1), F.lit("M"))
        elif kind == "billions":
            out[new] = F.concat(F.format_number(F.bround(c / 1e9, 1), 1), F.lit("B"))
        elif kind == "pct":
            out[new] = F.format_string("%+.1f%%", F.bround(c.cast("double"), 1))
        elif kind == "short":
            out[new] = F.substring(c, 6, 41)
        else:
            raise ValueError(f"unknown format kind: {kind}")
    return df.withColumns(out)
