"""User graphs over the canonical message table: reply influence, communities, co-posting.

Iterative algorithms (PageRank, connected components) are loops of joins and aggregations
on DataFrames. Each round's result is checkpointed to the session's checkpoint folder, so
the plan stays one round deep and a lost executor recomputes at most one round. Only a
scalar per round (a convergence measure) reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.operators.components import connected_components
from threadscope.session import cut_lineage

DAMPING = 0.85


def reply_edges(canon: DataFrame) -> DataFrame:
    """``src, dst, w``: each post points to the author of the post before it in its topic."""
    prev = F.lag("author").over(Window.partitionBy("topic_id").orderBy("post_idx"))
    pairs = canon.select(F.col("author").alias("src"), prev.alias("dst"))
    return (pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                        & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10) -> DataFrame:
    """PageRank of a weighted graph ``src, dst, w``: ``node, rank`` summing to 1.

    Rank of nodes without out-edges is spread evenly over all nodes. Stops when the L1
    change of a round is below ``tol``. The first change is at most 2 and each round shrinks it
    by ``damping`` at least, so the number of rounds that can be needed is known beforehand.
    """
    spark = edges.sparkSession
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    nodes = cut_lineage(norm.select(F.col("src").alias("node"))
                        .union(norm.select(F.col("dst").alias("node"))).distinct()
                        .join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                              "node", "left")
                        .select("node", F.col("has_out").isNotNull().alias("has_out")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "author string, rank double")
    ranks = cut_lineage(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(math.ceil(math.log(tol / 2, damping)) + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (ranks.select(F.col("node").alias("src"), "rank").join(norm, "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = (ranks.select("node", "has_out", F.col("rank").alias("old"))
               .join(contrib, "node", "left")
               .select("node", "has_out", "old",
                       (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")))
        new = cut_lineage(new)
        delta, dangling = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))),
                                  F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
        dangling = dangling or 0.0
        ranks = new.drop("old")
        if delta < tol:
            break
    return ranks.select(F.col("node").alias("author"), "rank")


def author_rank(canon: DataFrame, damping: float = DAMPING) -> DataFrame:
    return pagerank(reply_edges(canon), damping)


def author_topics(canon: DataFrame) -> DataFrame:
    """Distinct ``(author, topic_id)`` of non-null authors."""
    return canon.where(F.col("author").isNotNull()).select("author", "topic_id").distinct()


def author_communities(canon: DataFrame) -> DataFrame:
    """Connected components of users who post in common topics, labelled by their smallest author.

    Each author is linked to the smallest author of every topic they post in, which joins the
    same users as linking all pairs would.
    """
    at = cut_lineage(author_topics(canon))
    first = at.groupBy("topic_id").agg(F.min("author").alias("first_author"))
    edges = at.join(first, "topic_id").select("author", "first_author")
    labels = connected_components(edges, "author", "first_author")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("author"), "component", "component_size")


def co_posting_author_pairs(canon: DataFrame, min_topics: int = 2) -> DataFrame:
    """Author pairs sharing at least ``min_topics`` topics.

    Only authors present in at least ``min_topics`` topics can qualify, so the others are
    removed before the pairs of each topic are formed; a topic holds at most 500 posts, which
    bounds its pairs, and pair counts are summed with a map-side partial aggregation. Pairs are
    counted by numbers that stand for the authors, as they are far more than the authors' names.
    """
    at = cut_lineage(author_topics(canon))
    active = cut_lineage(at.groupBy("author").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= min_topics)
                         .select("author", F.monotonically_increasing_id().alias("id")))
    kept = cut_lineage(at.join(active, "author").select("topic_id", "id"))
    pairs = (kept.withColumnRenamed("id", "a").join(kept.withColumnRenamed("id", "b"), "topic_id").where(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_topics")).where(F.col("n_topics") >= min_topics))
    named = (pairs.join(active.select(F.col("id").alias("a"), F.col("author").alias("_a")), "a")
             .join(active.select(F.col("id").alias("b"), F.col("author").alias("_b")), "b"))
    return named.select(F.least("_a", "_b").alias("author_a"), F.greatest("_a", "_b").alias("author_b"), "n_topics")


# ---- results stated as DuckDB SQL, over a view named post_rows ----

def _sql():
    from threadscope.operators.canonical import CANONICAL_POSTS_CTE
    return CANONICAL_POSTS_CTE


CO_POSTING_AUTHOR_PAIRS_SQL = f"""
WITH {_sql()}, ta AS (SELECT DISTINCT author, topic_id FROM canon WHERE author IS NOT NULL)
SELECT a.author AS author_a, b.author AS author_b, count(*)::BIGINT AS n_topics
FROM ta a JOIN ta b ON a.topic_id = b.topic_id AND a.author < b.author
GROUP BY ALL HAVING count(*) >= 2"""
