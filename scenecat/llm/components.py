"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Stored


def components(links: DataFrame, run: Stored) -> DataFrame:
    """The smallest node that each linked node (long) reaches: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``; nulls and links to oneself count for nothing.
    In turn, every node's larger and smaller neighbours are linked to its smallest one,
    until all nodes hang on their component's smallest. A round never adds links, and
    rounds grow with the logarithm of the longest chain. Each round is stored.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = run.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a > b AND a IS NOT NULL AND b IS NOT NULL").distinct())
    now = state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(lowest, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        new = run.keep(smaller.where("a > b").distinct())
        after = state(new)
        run.drop(edges)
        edges = new
        if after == now:
            break
        now = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
