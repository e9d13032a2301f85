"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.storage import discard, short_lived_shuffles, written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b): the smallest node it is linked with.

    Each round hangs every node's larger neighbours, then all its smaller
    ones, under the smallest of them, until every node hangs directly under
    the smallest of its component.  Minima are combined before the shuffle, so
    a node with very many links is no bottleneck.  No edges give no rows.
    """
    def hang(links: DataFrame, smaller: bool) -> DataFrame:
        both = links.select("a", "b")
        if not smaller:
            both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        joined = both.join(least, "a")
        hung = joined.where("b <> low" if smaller else "b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return hung.union(least.where("a <> low").select("a", F.col("low").alias("b"))).distinct()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    former = None
    while True:
        halfway = written(hang(links, False))  # one plan of both steps would derive the first one three times
        links = written(hang(halfway, True))
        discard(halfway)
        if former is not None:
            discard(former)
        uses = links.select(F.col("a").alias("node"), F.lit(True).alias("hangs")).union(links.select("b", F.lit(False)))
        # A node that hangs under another one and has a further link still has to move.
        moving = uses.groupBy("node").agg(F.max("hangs").alias("hangs"), F.count("*").alias("n")).where("hangs and n > 1")
        with short_lived_shuffles(links.sparkSession):
            if moving.isEmpty():
                break
        former = links
    lows = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(lows)
