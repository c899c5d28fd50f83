"""Near-duplicate posts by MinHash with banded locality-sensitive hashing.

A post's shingles are its consecutive 3-word sequences (signature cut, lower-cased,
white-space split; posts of fewer than 5 words are left out). The plan:

1. identical shingle sets are grouped first, so copies of one text become one
   representative and never fill an LSH bucket; their pairs (Jaccard 1) come from the
   group itself;
2. each representative gets ``bands x rows`` min-hashes; a band's hash is the key of an
   equi-join of those that share it, so candidates meet only within a bucket;
3. every candidate pair gets its exact Jaccard index and is kept at or above the threshold;
4. representative pairs expand to all their member posts.

With 20 bands of 5 rows a pair of Jaccard 0.8 becomes a candidate with probability above
0.999, one of 0.3 with about 0.05.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.text import cut_signature, whitespace_tokens
from threadscope.session import cut_lineage

SHINGLE_WORDS = 3
MIN_WORDS = 5
BANDS = 20
ROWS = 5
THRESHOLD = 0.7


def shingle_words(body) -> F.Column:
    """The words shingles are made of: signature cut, lower-cased, white-space split."""
    return whitespace_tokens(F.lower(cut_signature(body)))


def shingles(words: F.Column) -> F.Column:
    """Distinct, sorted 3-word shingles of a word array (a column, so the lambda below reads
    the array rather than re-tokenizing the body for every position)."""
    n = F.size(words) - (SHINGLE_WORDS - 1)
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    grams = F.transform(idx, lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " "))
    return F.array_sort(F.array_distinct(grams))


def minhash_bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``node, h``: the hash of each band of ``rows`` min-hashes of a text, told apart by band.

    Shingles are exploded once and hashed once; the ``bands x rows`` min-hashes are plain
    ``min`` aggregates of re-seeded hashes, evaluated in generated code. Where ``sets`` comes
    from a grouping by ``text_id``, neither shingles nor min-hashes are moved.
    """
    per_shingle = sets.select("text_id", F.explode("sh").alias("s")).select(
        "text_id", F.xxhash64("s").alias("x"))
    sig = per_shingle.groupBy("text_id").agg(
        *[F.min(F.xxhash64(F.lit(i), F.col("x"))).alias(f"m{i}") for i in range(bands * rows)])
    return sig.select(F.xxhash64("text_id").alias("node"), F.explode(F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + r}") for r in range(rows)]) for b in range(bands)])).alias("h"))


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_posts(canon: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    posts = (canon.select("topic_id", "post_idx", shingle_words(F.col("body")).alias("w"))
             .where(F.size("w") >= MIN_WORDS)
             .select("topic_id", "post_idx", F.array_join("w", " ").alias("text"),
                     F.unhex(F.sha2(F.array_join(shingles(F.col("w")), "\n"), 256)).alias("text_id")))
    posts = cut_lineage(posts)
    sets = (posts.groupBy("text_id").agg(F.min("text").alias("text"), F.count(F.lit(1)).alias("copies"))
            .select("text_id", "copies", F.split("text", " ").alias("w"))
            .select("text_id", "copies", F.xxhash64("text_id").alias("node"), shingles(F.col("w")).alias("sh")))

    # most bands of most texts are theirs alone; only the others are joined
    shared = cut_lineage(minhash_bands(sets, bands, rows).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("h")))
                         .where(F.col("n") > 1).select("node", "h"))
    candidates = (shared.withColumnRenamed("node", "na").join(shared.withColumnRenamed("node", "nb"), "h")
                  .where(F.col("na") < F.col("nb")).select("na", "nb").distinct())
    sa = sets.select(F.col("node").alias("na"), F.col("text_id").alias("ta"), F.col("sh").alias("sa"))
    sb = sets.select(F.col("node").alias("nb"), F.col("text_id").alias("tb"), F.col("sh").alias("sb"))
    scored = (candidates.join(sa, "na").join(sb, "nb")
              .select("ta", "tb", jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
              .where(F.col("jaccard") >= threshold))

    members = posts.select("text_id", "topic_id", "post_idx")
    ma = members.select(F.col("text_id").alias("ta"), F.col("topic_id").alias("t1"), F.col("post_idx").alias("i1"))
    mb = members.select(F.col("text_id").alias("tb"), F.col("topic_id").alias("t2"), F.col("post_idx").alias("i2"))
    across = scored.join(ma, "ta").join(mb, "tb").select("t1", "i1", "t2", "i2", "jaccard")
    copied = members.join(sets.where("copies > 1").select("text_id"), "text_id", "left_semi")
    same = (copied.select(F.col("text_id").alias("ta"), F.col("topic_id").alias("t1"), F.col("post_idx").alias("i1"))
            .join(copied.select(F.col("text_id").alias("tb"), F.col("topic_id").alias("t2"), F.col("post_idx").alias("i2")),
                  F.col("ta") == F.col("tb"))
            .where(F.struct("t1", "i1") < F.struct("t2", "i2"))
            .select("t1", "i1", "t2", "i2", F.lit(1.0).alias("jaccard")))
    pairs = across.unionByName(same)
    first = F.struct("t1", "i1") < F.struct("t2", "i2")
    return pairs.select(
        F.when(first, F.col("t1")).otherwise(F.col("t2")).alias("topic_id_a"),
        F.when(first, F.col("i1")).otherwise(F.col("i2")).alias("post_idx_a"),
        F.when(first, F.col("t2")).otherwise(F.col("t1")).alias("topic_id_b"),
        F.when(first, F.col("i2")).otherwise(F.col("i1")).alias("post_idx_b"),
        F.col("jaccard").cast("double").alias("jaccard"),
    )
