"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b), other than the roots; root is the least node it can reach.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its smaller
    ones, to the least node it knows. The number of links never grows, and a node with very many links is
    handled by a minimum per key and a join. The minima are written first: only then can Spark deal the links of
    one node to several tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m")), "least-neighbours")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.select("a", "m").union(small.select("b", "m").where("b <> m")).toDF("a", "b").distinct(), "links", replaces=edges)
        state = edges.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state
