"""Filtering pages by their URL: fixed host rules first, then rules mined from labelled pages.

Frequent-pattern mining finds combinations of URL tokens that go with the label "reject".  Each
rule that is frequent and reliable enough is filed under its rarest token, so a page is compared
only with rules of which it holds that token.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import stored

_REJECT = "label=reject"


class HostRule(NamedTuple):
    """A verdict for a host with all its subdomains, below one path."""

    verdict: str
    host: str
    path: str = "/"


def url_parts() -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of column ``url``; both empty without '://'."""
    parts = r"^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract("url", "(?s)" + parts, 1)
    path = F.regexp_extract("url", "(?s)" + parts, 2)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def url_tokens() -> Column:
    """Distinct tokens of a URL: labels of the host, words of the path, names of the query's fields."""
    host = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host="), x))
    path = F.transform(F.split("path", r"[^\p{L}\p{N}_-]+"), lambda x: F.concat(F.lit("path="), x))
    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)\?([^#]*)", 1)
    query = F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query="), F.substring_index(x, "=", 1)))
    return F.filter(F.array_distinct(F.concat(host, path, query)), lambda x: ~x.endswith("="))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8, min_pages: int = 10) -> DataFrame:
    """Token combinations that predict rejection: ``tokens``, ``token`` (the rarest of them), ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and the boolean ``reject``; every labelled page counts.  A rule needs the
    share ``min_support`` of them and at least ``min_pages``, so that a single page is no rule.
    """
    items = F.when(F.col("reject"), F.array_append("tokens", F.lit(_REJECT))).otherwise(F.col("tokens"))
    baskets = labelled.select(items.alias("items")).where(F.size("items") > 0)
    n_pages = baskets.count()
    min_support = min(1.0, max(min_support, min_pages / max(n_pages, 1)))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.get("consequent", F.lit(0)) == _REJECT)
    rules = rules.where(F.col("support") * n_pages >= min_pages - 0.5)
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("token"), "freq")
    rarest = rules.select("*", F.explode("tokens").alias("token")).join(single, "token")
    return rarest.groupBy("tokens").agg(
        F.min_by("token", F.struct("freq", "token")).alias("token"),
        F.first("confidence").alias("confidence"),
        F.first("support").alias("support"),
    )


def judge_urls(pages: DataFrame, labels: DataFrame, host_rules: list[HostRule]) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and the boolean ``reject``.
    Of the host rules that fit a page the longest decides; else a page is blocked if a mined rule
    matches all its tokens, and allowed if none does.  Columns: ``page_id``, ``host``, ``path``,
    ``rule`` (the host rule as text), ``verdict``, ``confidence`` (of the best mined rule that
    matches).  A URL that is null or has no '://' has an empty host and path and is allowed.
    """
    host, path = url_parts()
    rows = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    rows = rows.select("page_id", "host", "path", url_tokens().alias("tokens"))
    labelled = rows.join(labels.where("reject is not null").groupBy("page_id").agg(F.max("reject").alias("reject")), "page_id")
    # Stored, the rules have a known size, and Spark broadcasts them only when they are small.
    rules = stored(mine_rules(labelled), "url-rules").withColumnRenamed("tokens", "needed")
    found = rows.select("page_id", "tokens", F.explode("tokens").alias("token")).join(rules, "token")
    found = found.where(F.size(F.array_except("needed", "tokens")) == 0)
    found = found.groupBy("page_id").agg(F.max("confidence").alias("confidence"))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    for fixed in sorted(host_rules, key=lambda r: len(r.host + r.path)):
        fits = (F.col("host") == fixed.host) | F.col("host").endswith("." + fixed.host)
        fits = fits & F.col("path").startswith(fixed.path)
        rule = F.when(fits, fixed.host + fixed.path).otherwise(rule)
        verdict = F.when(fits, fixed.verdict).otherwise(verdict)
    judged = rows.drop("tokens").join(found, "page_id", "left")
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "confidence")
