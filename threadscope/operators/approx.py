"""Cheap large-scale statistics: distinct users, top words and length quantiles.

Distinct counts use HyperLogLog sketches and quantiles Greenwald-Khanna summaries, both
merged map-side, so a board holding a tenth of all posts costs one small sketch per
partition. Top words are counted exactly with a partial aggregation and cut with a
per-partition top-k, which is no dearer than a sketch and has no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.text import message_words

SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_per_board(posts: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct authors per board from one HyperLogLog sketch each.

    A sketch starts as a plain set of hashes, so small boards come out exact; with
    ``2 ** sketch_bits`` registers the standard error of large ones is under one percent.
    """
    sketch = F.hll_sketch_agg("author", F.lit(sketch_bits))
    return posts.groupBy("platform", "board").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_authors_est"))


def approx_top_words(posts: DataFrame, k: int = 100) -> DataFrame:
    counts = (posts.select(F.explode(message_words(F.col("body"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("n_est")))
    return counts.orderBy(F.col("n_est").desc(), F.col("word")).limit(k)


def approx_post_length_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    length = F.length(F.coalesce(F.col("body"), F.lit("")))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (posts.groupBy("platform", "board")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("platform", "board", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99")))
