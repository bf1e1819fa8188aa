"""Accept or reject URLs by rules and, where none fits, by character language models.

URLs that a rule accepts or rejects teach two Markov models of variable order how
accepted and rejected URLs are spelled.  Each model predicts a character from the
four before it, falling back on shorter contexts where it has seen little.  A URL
is judged by the difference of its log-likelihoods per character, against a
threshold calibrated on URLs that the models have not seen.

Both models are Spark tables of character runs that grow with the URLs.  What a
character adds to a URL's score depends only on the run that ends at it, so URLs are
scored by joining their runs to a table of distinct runs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

ORDERS = 5  # longest run of characters counted
STRENGTH = 2.0  # weight of the shorter context, in observations
CALIBRATION_SHARE = 5  # one in so many ruled URLs sets the threshold
END = b"\n"
UNIT = 1e9  # scores are added up as whole numbers of billionths, so their order does not matter

# Host, path and whether the rule accepts; the longest rule that fits a URL decides.
CORPUS_RULES = [
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
]


def url_host(url: Column) -> Column:
    """What follows the first "://", up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, bool]]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and whether it accepts; null where none fits."""
    text = accept = F.lit(None)
    for rule_host, rule_path, accepts in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, rule_host + rule_path).otherwise(text)
        accept = F.when(fits, accepts).otherwise(accept)
    return text.cast("string"), accept.cast("boolean")


@F.arrow_udf(T.ArrayType(T.LongType()))
def runs_of(texts: pa.Array) -> pa.Array:
    """The run of ORDERS bytes that ends at each byte of a text, as a number whose lowest byte is the last one.

    End marks stand before and after every text, so even an empty one has a run.
    """
    marked = [t.encode() + END for t in texts.to_pylist()]
    chars = np.frombuffer(b"".join(END * ORDERS + t for t in marked), np.uint8).astype(np.int64)
    lengths = np.array([len(t) for t in marked], np.int64)
    ends = np.cumsum(lengths)
    at = np.arange(lengths.sum()) + np.repeat(ORDERS * np.arange(1, len(lengths) + 1), lengths)
    runs = reduce(np.bitwise_or, (chars[at - k] << 8 * k for k in range(ORDERS)))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(runs))


def run_scores(runs: DataFrame) -> DataFrame:
    """What each run adds to a score: the log-probability of its last character if accepted, less that if rejected.

    ``runs`` has each distinct run once, with its counts in ``accepted`` and ``rejected`` URLs.
    """
    sides = ("accepted", "rejected")
    sums = [F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in sides]
    total = runs.agg(*sums).first()
    known = None
    for k in range(1, ORDERS + 1):
        counts = runs.groupBy(F.col("run").bitwiseAND(F.lit(256**k - 1)).alias("run")).agg(*sums)
        if known is None:
            chances = [((F.col(side) + STRENGTH / 256) / (total[side] + STRENGTH)).alias(f"p_{side}") for side in sides]
            known = counts.select("run", *chances)
            continue
        context = counts.groupBy(F.shiftright("run", 8).alias("context")).agg(*[F.sum(side).alias(f"all_{side}") for side in sides])
        shorter = known.withColumnRenamed("run", "shorter")
        keyed = counts.withColumns({"context": F.shiftright("run", 8), "shorter": F.col("run").bitwiseAND(F.lit(256 ** (k - 1) - 1))})
        chances = [((F.col(side) + STRENGTH * F.col(f"p_{side}")) / (F.col(f"all_{side}") + STRENGTH)).alias(f"p_{side}") for side in sides]
        if k <= 3:  # there are at most 256**2 runs of two bytes
            context, shorter = F.broadcast(context), F.broadcast(shorter)
        known = keyed.join(context, "context").join(shorter, "shorter").select("run", *chances)
    return known.select("run", F.round(UNIT * F.log(F.col("p_accepted") / F.col("p_rejected"))).cast("long").alias("adds"))


def score_texts(texts: DataFrame) -> tuple[DataFrame, float]:
    """text and score of the texts that no rule judges, and the calibrated threshold.

    ``texts`` has each text once, with accept (null where no rule fits) and its number of rows, n.
    The threshold makes equal shares of unseen accepted and rejected texts fall on
    the wrong side; it is 0 if either is missing.
    """
    unseen = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    learnt = F.col("accept").isNotNull() & ~unseen
    accepted, rejected = (F.when(learnt & (F.col("accept") == side), F.col("n")).otherwise(0) for side in (True, False))
    runs = texts.select(accepted.alias("accepted"), rejected.alias("rejected"), F.explode(runs_of("text")).alias("run"))
    adds = run_scores(materialize(runs.groupBy("run").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))))
    key = F.unhex(F.md5("text")).alias("key")
    judged = texts.where(~learnt)
    sums = judged.select(key, F.explode(runs_of("text")).alias("run")).join(adds, "run").groupBy("key").agg((F.sum("adds") / F.count("adds") / UNIT).alias("score"))
    scored = materialize(judged.select("text", "accept", key).join(sums, "key").drop("key"))
    shares = [i / 100 for i in range(101)]
    rows = scored.where("accept is not null").groupBy("accept").agg(F.percentile_approx("score", shares, 10_000).alias("at")).collect()
    at = {r["accept"]: np.array(r["at"]) for r in rows}
    threshold = 0.0
    if len(at) == 2:
        i = int(np.argmax(at[True] >= at[False][::-1]))  # share i of accepted lies below, share i of rejected above
        threshold = float((at[True][i] + at[False][::-1][i]) / 2)
    return scored.where("accept is null").select("text", "score"), threshold


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, bool]]) -> DataFrame:
    """page_id, host, path, rule, verdict ("allow" or "block") and score for the url of each page.

    ``rule`` is null where the language models decide; score is null where a rule
    does.  A null url or one without "://" has an empty host and path.  The models
    judge the whole url, query and fragment included, and a null one as empty.  Repeated rows each get a verdict.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce("url", F.lit("")).alias("text"))
    rule, accept = fitting_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("page_id", "host", "path", rule.alias("rule"), accept.alias("accept"), "text")
    scores, threshold = score_texts(materialize(parts.groupBy("text", "accept").agg(F.count("*").alias("n"))))
    judged = parts.where("accept is not null").withColumn("score", F.lit(None).cast("double"))
    judged = judged.unionByName(parts.where("accept is null").join(scores, "text"))
    allowed = F.coalesce("accept", F.col("score") >= threshold)
    return judged.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")


def judge_corpus_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every url of the pages table."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), CORPUS_RULES)
