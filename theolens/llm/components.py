"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theolens.llm.storage import saved


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id for every id that has an edge.

    ``edges`` has two id columns ``a`` and ``b``; the result has ``id`` and
    ``root``, without the roots themselves.  Each pass links every node's
    larger neighbours, then its smaller ones, to the smallest neighbour, until
    only stars are left.  Minima are pre-aggregated and joined back, so a node
    with very many edges is never gathered in one task.  Loops and NULL ends
    are ignored.
    """
    edges = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    seen = _digest(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.distinct(), "large-star")
        low = large.groupBy("a").agg(F.min("b").alias("b"))
        small = large.join(low.withColumnRenamed("b", "m"), "a").filter("b <> m").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.unionByName(low).distinct(), "small-star")
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
