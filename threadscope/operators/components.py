"""Connected components of a graph held as a table of edges.

The alternating large-star / small-star contraction: every round first points each node's
larger neighbours at the smallest node it knows, then does the same for its smaller ones.
A chain of n nodes collapses in about log n rounds, and rounds go on until the edges stop
changing, so no component is ever left half-joined. Smallest neighbours are found by
aggregation with a map-side partial step, and the join that follows has one row per node on
one side, which adaptive execution can split when a node has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.session import cut_lineage


def _stars(pairs: DataFrame) -> DataFrame:
    """One contraction round over edges ``u > v``."""
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (both.where(F.col("v") > F.col("u")).join(low, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = large.join(low, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a - b``.

    ``component`` is the smallest node of the component. Edges from a node to itself only
    make sure that the node is listed; edges with a null end are ignored.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = cut_lineage(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    alone = ends.where("u = v").select("u")
    pairs = ends.where("u > v")
    before = _fingerprint(pairs)
    while before[0]:
        pairs = cut_lineage(_stars(pairs))
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    stars = pairs.union(pairs.select("v", "v")).union(alone.select("u", "u"))
    return stars.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
