"""Distributions: monthly statistics, volume bands, percentiles and box-plot numbers.

Percentiles run after reducing to one value per entity.  Exact percentiles of
entity totals are found without gathering the values in one place: the values
are range-partitioned and numbered (each task numbers its slice, offsets come
from the small table of slice counts), and only the two values around each
wanted rank are kept and interpolated linearly (as numpy's default).
``entity_percentiles_approx`` uses a bounded sketch instead.  The monthly
statistics use Spark's ``percentile`` directly, over one value per month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import broadcast_if, materialize, measured_small, store

RANKS_AT_ONCE = 10_000  # ranks summed up in one piece

PERCENTS = (25, 50, 75, 90, 99)

# Volume bands of entity totals: right-closed (lo, hi] edges and their labels.
BAND_EDGES = (0, 1_000, 100_000, 1_000_000, 10_000_000, 100_000_000, float("inf"))
BAND_LABELS = ("< 1K", "1K–100K", "100K–1M", "1M–10M", "10M–100M", "> 100M")


def describe_monthly(summary: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the monthly totals, per measure."""
    rows = []
    for o, m in enumerate(("quantity", "amount")):
        v = F.col(m).cast("double")
        rows.append(
            summary.agg(
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                F.percentile(v, F.lit(0.25)).alias("p25"),
                F.percentile(v, F.lit(0.5)).alias("p50"),
                F.percentile(v, F.lit(0.75)).alias("p75"),
                F.max(v).alias("max"),
            ).select(F.lit(o).alias("o"), F.lit(m).alias("measure"), "*")
        )
    return rows[0].unionByName(rows[1]).orderBy("o").drop("o")


def band_table(spark: SparkSession, edges=BAND_EDGES, labels=BAND_LABELS) -> DataFrame:
    """The band list (band_no, band, lo, hi) as a small DataFrame."""
    rows = [(i + 1, labels[i], float(edges[i]), float(edges[i + 1])) for i in range(len(labels))]
    return spark.createDataFrame(rows, "band_no int, band string, lo double, hi double")


def volume_bands(entity_totals: DataFrame, edges=BAND_EDGES, labels=BAND_LABELS) -> DataFrame:
    """Entities per right-closed band, with percent of all entities; empty bands listed."""
    v = F.col("quantity").cast("double")
    band_no = None
    for i in range(len(labels)):
        cond = (v > edges[i]) & (v <= edges[i + 1])
        band_no = F.when(cond, F.lit(i + 1)) if band_no is None else band_no.when(cond, F.lit(i + 1))
    counted = entity_totals.groupBy(band_no.alias("band_no")).agg(F.count(F.lit(1)).alias("n"))
    all_names = entity_totals.agg(F.count(F.lit(1)).alias("all_n"))
    bands = band_table(entity_totals.sparkSession, edges, labels)
    # the band list has len(labels) rows and the count is one row
    j = bands.join(counted, "band_no", "left").crossJoin(F.broadcast(all_names))
    n = F.coalesce(F.col("n"), F.lit(0))
    return j.select(
        "band_no", "band", n.alias("entities"),
        F.when(F.col("all_n") > 0, 100.0 * n / F.col("all_n")).alias("pct"),
    ).orderBy("band_no")


def _positive(entity_totals: DataFrame) -> DataFrame:
    return entity_totals.filter(F.col("quantity") > 0).select(F.col("quantity").cast("double").alias("v"))


def exact_percentiles(values: DataFrame, percents=PERCENTS) -> DataFrame:
    """Exact percentiles of column ``v``: (p, value), linear interpolation between neighbouring ranks.

    With n values ascending and counted from 0, percentile f sits at
    position (n - 1) x f.  The values are numbered in a distributed way and
    only the rows at the wanted positions are kept, so no task or buffer holds
    all values.  value is NULL when there are no values.
    """
    from .crosstab import number_within

    spark = values.sparkSession
    n_df = values.agg(F.count(F.lit(1)).alias("n"))
    wanted = spark.createDataFrame([(int(p), p / 100.0) for p in percents], "p int, f double")
    # one row of n times a handful of percents: both sides are bounded
    pos = wanted.crossJoin(F.broadcast(n_df)).select(
        "p", "f", "n", ((F.col("n") - 1) * F.col("f")).alias("at"),
    ).withColumns({"lo": F.floor("at").cast("long"), "frac": F.col("at") - F.floor("at")})
    ranks = pos.select("lo").union(pos.select((F.col("lo") + 1).alias("lo"))).distinct()
    numbered = number_within(values.select("v").withColumn("g", F.lit(0)), "g", [F.col("v").asc()])
    picked = numbered.select(F.col("v"), (F.col("position") - 1).alias("rank")).join(
        F.broadcast(ranks.withColumnRenamed("lo", "rank")), "rank"
    )
    lo = picked.select(F.col("rank").alias("lo"), F.col("v").alias("v_lo"))
    hi = picked.select((F.col("rank") - 1).alias("lo"), F.col("v").alias("v_hi"))
    out = pos.join(lo, "lo", "left").join(hi, "lo", "left")
    value = F.when(
        F.col("n") > 0, F.col("v_lo") + F.col("frac") * (F.coalesce(F.col("v_hi"), F.col("v_lo")) - F.col("v_lo"))
    )
    return out.select(F.col("p").cast("int").alias("p"), value.alias("value")).orderBy("p")


def entity_percentiles(entity_totals: DataFrame, percents=PERCENTS) -> DataFrame:
    """Exact linearly interpolated percentiles of entity totals above zero."""
    return exact_percentiles(_positive(entity_totals), percents)


def entity_percentiles_approx(entity_totals: DataFrame, percents=PERCENTS, accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles with a bounded sketch; rank error at most 1/accuracy of n."""
    fr = F.array(*[F.lit(p / 100.0) for p in percents])
    vals = _positive(entity_totals).agg(F.percentile_approx("v", fr, accuracy).alias("vals"))
    ps = F.array(*[F.lit(p) for p in percents])
    return vals.select(F.posexplode(ps).alias("i", "p"), "vals").select(
        F.col("p").cast("int").alias("p"), F.get(F.col("vals"), F.col("i")).alias("value")
    ).orderBy("p")


def box_stats(entity_totals: DataFrame) -> DataFrame:
    """Quartiles, mean, extremes, 1.5 x IQR whiskers and outlier count of entity totals above zero."""
    vals = _positive(entity_totals)
    quart = exact_percentiles(vals, (25, 50, 75)).agg(
        F.first(F.when(F.col("p") == 25, F.col("value")), ignorenulls=True).alias("q1"),
        F.first(F.when(F.col("p") == 50, F.col("value")), ignorenulls=True).alias("median"),
        F.first(F.when(F.col("p") == 75, F.col("value")), ignorenulls=True).alias("q3"),
    )
    base = vals.agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"))
    # both are single rows
    stats = base.crossJoin(quart).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # one statistics row broadcast back to the values
    fences = vals.crossJoin(F.broadcast(stats.select("q1", "q3", "iqr"))).agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
    )
    j = stats.crossJoin(fences)
    has = F.col("n") > 0
    return j.select(
        "n", "mean", "min", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.when(has, F.col("outliers")).alias("outliers"), "max",
    )


def grouped_percentiles(values: DataFrame, group: list[str], value: str, percents) -> DataFrame:
    """Exact percentiles of ``value`` within each group: the group's columns and p<percent> for each.

    Values are numbered within their group by slices, so a group of any size is spread
    over many tasks, and only the rows next to the wanted positions are kept.
    """
    from .crosstab import number_within

    rows = values.filter(F.col(value).isNotNull()).select(F.struct(*group).alias("g"), F.col(value).cast("double").alias("v"))
    numbered = number_within(rows, "g", [F.col("v").asc()])
    sizes = numbered.groupBy("g").agg(F.max("position").alias("n"))
    small, fits = measured_small(sizes)
    at = {p: (F.col("n") - 1) * F.lit(p / 100.0) for p in percents}
    rank = (F.col("position") - 1).cast("double")
    # A value counts by how near its rank is to the wanted position: 1 at it, 0 from the next rank on.
    weights = {p: F.greatest(F.lit(0.0), 1.0 - F.abs(rank - x)) for p, x in at.items()}
    picked = numbered.join(broadcast_if(small, fits), "g").filter(reduce(lambda a, b: a | b, [w > 0 for w in weights.values()]))
    return picked.groupBy("g").agg(*[F.sum(F.when(w > 0, w * F.col("v"))).alias(f"p{p}") for p, w in weights.items()]).select("g.*", *[f"p{p}" for p in percents])


def billing_outliers(panel: DataFrame) -> DataFrame:
    """Entity, category and month values whose amount per unit lies outside the category's usual range of that year.

    The range reaches 1.5 times the distance between the quartiles beyond them, the
    quartiles being taken over all entities and months of the category and year.
    """
    unit = F.col("amount").cast("double") / F.col("quantity").cast("double")
    rows = panel.filter((F.col("quantity") > 0) & F.col("amount").isNotNull()).withColumn("unit_amount", unit)
    quartiles, fits = measured_small(grouped_percentiles(rows, ["category", "year"], "unit_amount", (25, 75)))
    spread = 1.5 * (F.col("p75") - F.col("p25"))
    judged = rows.join(broadcast_if(quartiles, fits), ["category", "year"]).withColumns(
        {"low": F.col("p25") - spread, "high": F.col("p75") + spread}
    )
    return judged.filter((F.col("unit_amount") < F.col("low")) | (F.col("unit_amount") > F.col("high"))).select(
        "period", "entity_code", "entity_name", "category", "quantity", "amount", "unit_amount", "low", "high"
    )


def service_concentration(panel: DataFrame) -> DataFrame:
    """How unevenly production is spread over entities, per year and category and (category NULL) per year.

    Entities are codes; each with any row in the year counts, also those that produced
    nothing.  ``half_entities`` is how few of them make up half of the quantity.
    Entities are ranked and summed up in pieces, so a year's ranking never lies in one task.
    """
    from .crosstab import number_within

    coded = panel.filter(F.col("entity_code").isNotNull())
    cells = store(coded.groupBy("year", "category", "entity_code").agg(F.sum("quantity").alias("q")))
    whole = cells.groupBy("year", "entity_code").agg(F.sum("q").alias("q"))
    years = whole.groupBy("year").agg(F.count(F.lit(1)).alias("entities"))
    values = cells.select(F.struct("year", "category", F.lit(False).alias("whole")).alias("g"), "q").union(
        whole.select(F.struct("year", F.lit(None).cast("string").alias("category"), F.lit(True).alias("whole")), "q")
    )
    ranked = number_within(values.filter("q > 0"), "g", [F.col("q").desc()])
    ranked = store(ranked.select("g", "q", "position", F.floor((F.col("position") - 1) / RANKS_AT_ONCE).alias("piece")))

    pieces = ranked.groupBy("g", "piece").agg(
        F.sum("q").alias("sum"), F.count(F.lit(1)).alias("n"), F.max("q").alias("top"), F.sum(F.col("q").cast("decimal(38,0)") * F.col("position")).alias("weighted")
    )
    before = F.sum("sum").over(Window.partitionBy("g").orderBy("piece")) - F.col("sum")
    pieces = materialize(pieces.withColumns({"before": before, "total": F.sum("sum").over(Window.partitionBy("g"))}))
    # Half is reached within one piece of each group; only that one is summed up rank by rank.
    middle = pieces.filter("2 * before < total AND 2 * (before + sum) >= total").select("g", "piece", "before", "total")
    reached = F.col("before") + F.sum("q").over(Window.partitionBy("g", "piece").orderBy("position"))
    half = ranked.join(middle, ["g", "piece"]).withColumn("reached", reached).filter("2 * reached >= total").groupBy("g").agg(F.min("position").alias("half_entities"))

    groups = pieces.groupBy("g").agg(F.sum("n").alias("producing"), F.sum("sum").alias("quantity"), F.max("top").alias("top"), F.sum("weighted").alias("weighted"))
    joined = groups.join(half, "g").select("g.year", "g.category", "producing", "quantity", "top", "weighted", "half_entities").join(F.broadcast(years), "year")
    # With ranks from the largest down, the differences between all pairs add up to this.
    spread = (F.col("entities") + 1) * F.col("quantity").cast("decimal(38,0)") - 2 * F.col("weighted")
    return joined.select(
        "year", "category", "entities", "producing", "quantity", (100.0 * F.col("top") / F.col("quantity")).alias("top_pct"), "half_entities",
        (spread.cast("double") / (F.col("entities").cast("double") * F.col("quantity"))).alias("gini"),
    )
