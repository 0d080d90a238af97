"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import cut_lineage


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the smallest ``b`` of each ``a`` as column ``least``, at most ``a`` itself.

    The minimum is combined before the shuffle, and the join back can be split
    where one ``a`` has very many pairs.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``edges`` (a, b).

    Alternates two star steps: every node hands its larger neighbours to its
    smallest one, then its smaller ones, until each component is a star around
    its root. Nodes are longs. Without edges the result is empty.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        stars = _to_smallest(larger)
        smaller = stars.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = cut_lineage(smaller.select("e.a", "e.b").filter("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
