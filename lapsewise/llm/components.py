"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` has columns a and b. Each round hangs all neighbours of a node on the smallest one
    it can see, first the larger neighbours, then the smaller, until nothing moves. Only counts
    and checksums reach the Spark driver; rounds are written out, so lineage stays short.
    """
    edges = stored(_pointing_down(links), "links")
    before = None
    while (state := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                              F.bit_xor(F.xxhash64("b", "a"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = _pointing_down(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"),
                                                                            F.col("low").alias("b")))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(_pointing_down(edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                                      .union(lowest)), "links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
