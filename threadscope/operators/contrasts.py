"""What sets boards and months apart: keywords, rising words, shared users, signatures.

Posts are reduced to counts first; only counts are joined and ranked. Ranks are cut to their
first ``k`` rows in every partition before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.text import duck_message_words, message_words, signature_text
from threadscope.operators.canonical import CANONICAL_POSTS_CTE
from threadscope.session import cut_lineage

def _board() -> Column:
    """A board's key; equal where names are missing alike."""
    return F.struct("platform", "board")


def _month(time: str = "posted_at") -> Column:
    return F.trunc(time, "month")


def _top(rows: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def board_keywords(canon: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each board that are frequent there and rare on other boards."""
    words = canon.select(_board().alias("b"), F.explode(message_words(F.col("body"))).alias("word"))
    counts = cut_lineage(words.groupBy("b", "word").agg(F.count(F.lit(1)).alias("n")))
    boards = counts.groupBy("b").agg(F.sum("n").alias("n_words"))
    n_all = boards.count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_boards")).where(F.col("n_boards") < n_all)
    score = F.round(F.col("n") / F.col("n_words") * F.log(F.lit(float(n_all)) / F.col("n_boards")), 12)
    scored = counts.join(spread, "word").join(boards, "b").withColumn("score", score)
    return _top(scored, ["b"], [F.desc("score"), F.asc("word")], k).select(
        "b.platform", "b.board", "rank", "word", "n", "n_boards", "score")


def trending_words_per_month(canon: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each month whose share of all words rose most since the month before."""
    words = canon.where(F.col("posted_at").isNotNull()).select(_month().alias("month"), F.explode(message_words(F.col("body"))).alias("word"))
    counts = cut_lineage(words.groupBy("month", "word").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("month").agg(F.sum("n").alias("n_words"))
    shares = counts.join(totals, "month").select("month", "word", "n", (F.col("n") / F.col("n_words")).alias("share"))
    follows = F.add_months("month", 1).alias("month")
    before = shares.select(follows, "word", F.col("share").alias("share_before"))
    risen = (shares.join(totals.select(follows), "month", "left_semi").join(before, ["month", "word"], "left")
             .withColumn("rise", F.round(F.col("share") - F.coalesce("share_before", F.lit(0.0)), 12)).where("rise > 0"))
    return _top(risen, ["month"], [F.desc("rise"), F.asc("word")], k).select("month", "rank", "word", "n", "share", "rise")


def related_boards(canon: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` boards that share the largest part of their users with each board."""
    users = cut_lineage(canon.where(F.col("author").isNotNull()).select("author", _board().alias("b")).distinct())
    sizes = users.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    other = users.select("author", F.col("b").alias("o"))
    shared = (users.join(other, "author").where(F.col("b") < F.col("o"))
              .groupBy("b", "o").agg(F.count(F.lit(1)).alias("n_shared"))
              .join(sizes, "b").join(sizes.select(F.col("b").alias("o"), F.col("n").alias("n_other")), "o"))
    similarity = (F.col("n_shared") / (F.col("n") + F.col("n_other") - F.col("n_shared"))).alias("similarity")
    pairs = shared.select("b", "o", "n_shared", similarity)
    both = pairs.union(pairs.select("o", "b", "n_shared", "similarity"))
    return _top(both, ["b"], [F.desc("similarity"), F.desc("n_shared"), F.asc("o.platform"), F.asc("o.board")], k).select(
        "b.platform", "b.board", "rank", F.col("o.platform").alias("related_platform"),
        F.col("o.board").alias("related_board"), "n_shared", "similarity")


def signature_adoption_over_time(canon: DataFrame) -> DataFrame:
    """Per month, the posts that carry a signature and the distinct signatures in use."""
    # counted per signature first, so that a common one is not shuffled post by post
    counts = (canon.where(F.col("posted_at").isNotNull())
              .groupBy(_month().alias("month"), signature_text(F.col("body")).alias("signature")).agg(F.count(F.lit(1)).alias("n")))
    signed = F.coalesce(F.sum(F.when(F.col("signature").isNotNull(), F.col("n"))), F.lit(0))
    return (counts.groupBy("month").agg(F.sum("n").alias("n_posts"), signed.alias("n_signed"), F.count("signature").alias("n_signatures"))
            .select("month", "n_posts", "n_signed", (F.col("n_signed") / F.col("n_posts")).alias("share_signed"), "n_signatures"))


# ---- results stated as DuckDB SQL, over a view named post_rows ----

BOARD_KEYWORDS_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, c AS (
  SELECT platform, board, word, count(*) AS n FROM (SELECT platform, board, unnest({duck_message_words('body')}) AS word FROM canon) GROUP BY ALL
), s AS (SELECT *, sum(n) OVER (PARTITION BY platform, board) AS total, count(*) OVER (PARTITION BY word) AS n_boards FROM c),
b AS (SELECT count(*) AS b FROM (SELECT DISTINCT platform, board FROM c)),
r AS (SELECT platform, board, word, n, n_boards, round(n / total * ln(b / n_boards), 12) AS score FROM s, b WHERE n_boards < b)
SELECT platform, board, CAST(row_number() OVER (PARTITION BY platform, board ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, n_boards, score
FROM r QUALIFY rank <= 20"""

TRENDING_WORDS_PER_MONTH_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, c AS (
  SELECT month, word, count(*) AS n FROM (SELECT date_trunc('month', posted_at)::DATE AS month, unnest({duck_message_words('body')}) AS word
    FROM canon WHERE posted_at IS NOT NULL) GROUP BY ALL
), s AS (SELECT *, n / sum(n) OVER (PARTITION BY month) AS share FROM c),
r AS (SELECT s.month, s.word, s.n, s.share, round(s.share - coalesce(p.share, 0), 12) AS rise
      FROM s LEFT JOIN s p ON p.word = s.word AND p.month + INTERVAL 1 MONTH = s.month
      WHERE EXISTS (SELECT 1 FROM c q WHERE q.month + INTERVAL 1 MONTH = s.month))
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY rise DESC, word) AS INTEGER) AS rank, word, n, share, rise
FROM r WHERE rise > 0 QUALIFY rank <= 20"""

RELATED_BOARDS_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, u AS (SELECT DISTINCT platform, board, author FROM canon WHERE author IS NOT NULL),
n AS (SELECT platform, board, count(*) AS n FROM u GROUP BY ALL),
p AS (SELECT a.platform, a.board, b.platform AS rp, b.board AS rb, count(*) AS n_shared FROM u a JOIN u b USING (author)
      WHERE (a.platform, a.board) IS DISTINCT FROM (b.platform, b.board) GROUP BY ALL)
SELECT p.platform, p.board, CAST(row_number() OVER (PARTITION BY p.platform, p.board ORDER BY n_shared / (x.n + y.n - n_shared) DESC,
         n_shared DESC, rp, rb) AS INTEGER) AS rank, rp AS related_platform, rb AS related_board, n_shared, n_shared / (x.n + y.n - n_shared) AS similarity
FROM p JOIN n x ON x.platform = p.platform AND x.board = p.board JOIN n y ON y.platform = rp AND y.board = rb QUALIFY rank <= 10"""

SIGNATURE_ADOPTION_OVER_TIME_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, s AS (
  SELECT date_trunc('month', posted_at)::DATE AS month,
         CASE WHEN contains(body, '---') THEN nullif(trim(substr(body, strpos(body, '---') + 3), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '') END AS sig
  FROM canon WHERE posted_at IS NOT NULL)
SELECT month, count(*) AS n_posts, count(sig) AS n_signed, count(sig) / count(*) AS share_signed, count(DISTINCT sig) AS n_signatures
FROM s GROUP BY month"""
