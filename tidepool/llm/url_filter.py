"""Allow or block URLs by rules, and by boosted trees where no rule fits.

URLs that a rule decides are the labelled ones. Gradient-boosted trees learn
from their lexical features: lengths, depth, share of digits, entropy, query
parameters, and how often URLs with the same host or path suffix are blocked.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.rows import stored
from tidepool.runtime import read_table

CELLS = 1024  # of the table of suffix statistics


class Rule(NamedTuple):
    """``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule]) -> Column:
    """``(verdict, rule)`` of the longest rule that fits ``host`` and ``path``, else NULL."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def suffixes() -> dict[str, Column]:
    """The parts at the end of a URL whose past verdicts are counted."""
    return {"top": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2),
            "ending": F.regexp_extract("path", r"(\.[^./]*|/)$", 1)}


def cell(name: str, suffix: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(name), suffix), F.lit(CELLS)).cast("int")


def lexical_features(block_share: list[float]) -> dict[str, Column]:
    """Features of ``url``, ``host`` and ``path``; ``block_share`` holds the share of blocked URLs per suffix cell."""
    url, n = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    entropy = F.aggregate(counts, F.lit(0.0), lambda s, k: s - F.when(k > 0, k / n * F.log2(k / n)).otherwise(0.0))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    table = F.lit(block_share)
    return {
        "length": F.length(url), "host_length": F.length("host"), "labels": F.size(F.split("host", r"\.")),
        "depth": F.regexp_count("path", F.lit("/[^/]")), "digits": F.regexp_count(url, F.lit("[0-9]")) / n, "entropy": entropy,
        "parameters": F.when(query == "", 0).otherwise(F.regexp_count(query, F.lit("&")) + 1),
        **{f"{name}_blocked": F.get(table, cell(name, suffix)) for name, suffix in suffixes().items()},
    }


def judge_urls(urls: DataFrame, rules: list[Rule] = RULES, sample: int = 20_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """``urls`` rows (``page_id``, ``url``) with ``host``, ``path``, ``rule`` and ``verdict``.

    The trees are fitted on about ``sample`` URLs that rules decide; the suffix
    statistics cover all of them. If the rules decide nothing, the rest is
    allowed; if they give one verdict only, the rest gets it too. NULL URLs have
    an empty host and path.
    """
    parts = urls.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", longest_rule(rules)).withColumn("blocked", (F.col("found.verdict") == "block").cast("double"))
    known = ruled.where("found is not null")
    cells = F.explode(F.array(*[cell(name, suffix) for name, suffix in suffixes().items()]))
    totals = known.agg(F.count("*"), F.sum("blocked")).first()
    n, blocked = totals[0], totals[1] or 0.0
    if blocked in (0.0, float(n)):
        rest = F.lit("block" if n and blocked else "allow")
        return ruled.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", rest).alias("verdict"))
    share = [blocked / n] * CELLS
    for row in known.select(cells.alias("cell"), "blocked").groupBy("cell").agg(F.count("*").alias("n"), F.sum("blocked").alias("k")).collect():
        share[row.cell] = (row.k + 10 * blocked / n) / (row.n + 10)
    features = lexical_features(share)
    vector = VectorAssembler(inputCols=list(features), outputCol="features")
    picked = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(min(1.0, sample / n) * 1_000_000))
    learned = stored(picked.select("blocked", *[c.cast("double").alias(k) for k, c in features.items()]).coalesce(4), "urls")
    model = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1).fit(vector.transform(learned))
    judged = model.transform(vector.transform(ruled.withColumns({k: c.cast("double") for k, c in features.items()})))
    verdict = F.coalesce("found.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
