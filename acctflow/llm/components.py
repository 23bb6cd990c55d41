"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` (long) that isn't its component's smallest.

    Each round hangs larger neighbours on the smallest neighbour, then smaller ones, which
    halves path lengths; the rounds needed grow with the logarithm of the longest path. The
    links never outnumber those given, and a node with very many links is reduced to one
    row before the shuffle and split by adaptive execution where it is joined.
    """
    # Every link points from the larger node to the smaller.
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        # Large star: each node hands its larger neighbours to the smallest of its neighbourhood.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large)
        # Small star: each node hands its smaller neighbours, and itself, to the smallest of them.
        low = _lowest(large)
        moved = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = low.select("a", F.col("low").alias("b"))
        links = stored(moved.unionByName(own).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
