"""Connected components of a link table, by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratewise.llm import tables


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    ``links`` has columns a and b.  Every round ties each node's larger neighbours, then
    its smaller ones, to the smallest id it knows, until links form stars around the
    smallest id of each component.  A node's neighbours are never gathered: the minimum
    is an aggregation that combines before the shuffle.  Each round's links are written,
    so that a lost executor costs one round at most.
    """
    edges, mark = _settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        up = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        lowest = up.groupBy("a").agg(F.min("b").alias("to"))
        down = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        edges, now = _settled(down.union(lowest))
        if now == mark:
            break
        mark = now
    roots = edges.select("b").distinct()
    return edges.toDF("id", "component").union(roots.select("b", "b"))


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links as a written table, with a count and digest that show whether they changed."""
    seen = Observation("links")
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    links = links.where("a > b").distinct().observe(seen, F.count(F.lit(1)).alias("n"), digest.alias("digest"))
    return tables.stored(links, "links"), (seen.get["n"], seen.get["digest"])
