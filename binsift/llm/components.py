"""Connected components of an edge table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node of its component) for all nodes of the edges (a, b).

    Alternating stars: first each node links its larger neighbours to its
    smallest one, then each node links its smaller neighbours and itself to
    the smallest of them. Hubs lose their edges to the root within a few
    rounds, so a component of any shape settles in rounds that grow with the
    log of its size. Every round is a written table. NULL ends and loops are
    left out; without edges the result is empty.
    """
    down = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = stored(down(edges), "edges")
    before, now = None, state(edges)
    while now[0] and now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(down(small.unionByName(least.select("a", F.col("m").alias("b")))), "edges")
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
