"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of the undirected ``edges`` (``a``, ``b``, bigint) its component's smallest node.

    Returns ``node`` and ``component``. Each round hangs the larger neighbours
    of every node onto its smallest one, and then the node with its smaller
    neighbours onto the smallest of those, until every component is a star.
    The number of rounds grows with the logarithm of the longest path. Edges
    never outnumber those given, and each round is written to the shared folder.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while (now := _state(edges)) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")
        )
        edges = stored(small.select("edge.*").where("a > b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    digest = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(digest.cast("decimal(38,0)")), F.bit_xor(digest)).first())
