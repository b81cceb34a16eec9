"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.storage import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Per ``a``: ``least``, the smallest of ``a`` and what it is linked to."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for nodes that have links.

    ``links`` has the columns ``a`` and ``b``; direction does not matter.  In each round every node
    first links its larger neighbours, then its smaller ones, to the smallest node it knows; the
    links end as stars around the smallest nodes.  Each round's links are stored, and no round
    sends more links than the one before.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "component-links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("a", "b").union(links.select("b", "b")).distinct().toDF("node", "component")
        before = state
        both = links.union(links.select("b", "a"))
        larger = both.join(_to_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = _to_least(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(least.toDF("a", "b").union(smaller).distinct(), "component-links")
