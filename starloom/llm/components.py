"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import stored


def root(above: dict[int, int], x: int) -> int:
    """The topmost id over ``x``, where ``above`` hangs each joined id under another."""
    while x in above:
        x = above[x]
    return x


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component``.

    ``links`` has two columns of ids.  Every round hangs each id's larger neighbours, then its
    smaller ones, onto the smallest; components become stars after a number of rounds that
    grows with the logarithm of their size.  Minima are taken before the shuffle, so a hub with
    very many links is no burden.  Ids without a link to another are absent.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id <> to").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        edges = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = edges.distinct()
        least = edges.groupBy("id").agg(F.min("to").alias("least"))
        joined = edges.join(least, "id")
        edges = joined.select("id", F.col("least").alias("to")).union(joined.select("to", "least").where("to <> least"))
        edges = stored(edges.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("id", F.col("to").alias("component"))
        before = now
