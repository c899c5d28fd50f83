"""User and board profiles over the canonical message table.

Plan notes: counts per user or board aggregate with a map-side partial step, so the few
authors who write a tenth of all posts do not overload a task. Sessions are found per
(author, day) and stitched across days through a table of one row per active day, so a
prolific author spreads over as many tasks as they have posting days. Rankings window over
the aggregated (board, author) counts, never over raw posts, and keep only the top rows of
each board before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.operators.canonical import CANONICAL_POSTS_CTE
from threadscope.operators.ordering import running_total


def author_activity_summary(canon: DataFrame) -> DataFrame:
    return (canon.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("topic_id").alias("n_topics"),
        F.count(F.when(F.col("post_idx") == 0, F.lit(1))).alias("n_started"),
        F.countDistinct("platform", "board").alias("n_boards"),
        F.min("posted_at").alias("first_post_at"),
        F.max("posted_at").alias("last_post_at"),
    ))


def author_sessions(canon: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 86_400) -> DataFrame:
    """Posting sessions per user: a post more than ``gap`` after the user's previous post
    starts a new session (exactly ``gap`` continues it).

    A prolific user is not one task: posts are cut by day, sessions are found inside each
    (user, day) by comparing each post with the one before it, and a small per-day table
    (first and last post, local session count) decides which day's first session continues
    the previous active day's last one. Session numbers are running sums over that table,
    one row per active day of a user.
    """
    gap = gap_minutes * 60
    secs = F.unix_micros(F.col("posted_at").cast("timestamp"))
    timed = (canon.where(F.col("author").isNotNull() & F.col("posted_at").isNotNull())
             .select("author", "topic_id", "posted_at", secs.alias("_us"))
             .withColumn("_day", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000))))
    in_day = Window.partitionBy("author", "_day").orderBy("_us")
    new_session = (F.lag("_us").over(in_day).isNull()
                   | (F.col("_us") - F.lag("_us").over(in_day) > F.lit(gap * 1_000_000)))
    local = timed.withColumn("_local", F.sum(new_session.cast("int")).over(
        in_day.rowsBetween(Window.unboundedPreceding, 0)))
    days = local.groupBy("author", "_day").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                                               F.max("_local").alias("_n"))
    by_day = Window.partitionBy("author").orderBy("_day")
    continues = (F.col("_first") - F.lag("_last").over(by_day) <= F.lit(gap * 1_000_000))
    days = days.withColumn("_cont", F.coalesce(continues, F.lit(False)).cast("int"))
    days = days.withColumn("_before", F.coalesce(
        F.sum(F.col("_n") - F.col("_cont")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    numbered = (local.join(days.select("author", "_day", "_cont", "_before"), ["author", "_day"])
                .withColumn("session_no", (F.col("_before") + F.col("_local") - F.col("_cont")).cast("int")))
    return (numbered.groupBy("author", "session_no").agg(
        F.min("posted_at").alias("session_start"),
        F.max("posted_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("topic_id").alias("n_topics")))


def _author_months(canon: DataFrame) -> DataFrame:
    timed = canon.where(F.col("author").isNotNull() & F.col("posted_at").isNotNull())
    return timed.select("author", F.trunc(F.to_date("posted_at"), "month").alias("month")).distinct()


def monthly_new_authors(canon: DataFrame) -> DataFrame:
    months = _author_months(canon)
    first = months.groupBy("author").agg(F.min("month").alias("month"))
    active = months.groupBy("month").agg(F.count(F.lit(1)).alias("n_active"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("n_new"))
    return (active.join(new, "month", "left")
            .select("month", "n_active", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new")))


def author_retention_cohorts(canon: DataFrame) -> DataFrame:
    months = _author_months(canon)
    first = months.groupBy("author").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    counts = (months.join(first, "author").groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_authors")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_authors"))).over(
        Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("n_authors") / F.col("cohort_size")))


def board_activity_ranking(canon: DataFrame) -> DataFrame:
    """Boards ranked by posts (ties by platform, then board). The rank is a distributed
    running count over one row per board in that order."""
    boards = canon.groupBy("platform", "board").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("topic_id").alias("n_topics"),
        F.countDistinct("author").alias("n_authors"))
    order = [F.col("n_posts").desc(), F.col("platform").asc_nulls_first(), F.col("board").asc_nulls_first()]
    ranked = running_total(boards.withColumn("_one", F.lit(1).cast("long")), order, "_one")
    return ranked.select("platform", "board", "n_posts", "n_topics", "n_authors",
                         (F.col("before") + 1).cast("int").alias("rank"))


def top_authors_per_board(canon: DataFrame, k: int = 10) -> DataFrame:
    counts = (canon.where(F.col("author").isNotNull()).groupBy("platform", "board", "author")
              .agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("platform", "board").orderBy(F.col("n").desc(), F.col("author"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("platform", "board", "rank", "author", "n"))


# ---- results stated as DuckDB SQL, over a view named post_rows ----

AUTHOR_ACTIVITY_SUMMARY_SQL = f"""
WITH {CANONICAL_POSTS_CTE}
SELECT author, count(*)::BIGINT AS n_posts, count(DISTINCT topic_id)::BIGINT AS n_topics,
       count(*) FILTER (WHERE post_idx = 0)::BIGINT AS n_started,
       count(DISTINCT (platform, board))::BIGINT AS n_boards,
       min(posted_at) AS first_post_at, max(posted_at) AS last_post_at
FROM canon WHERE author IS NOT NULL GROUP BY author"""

AUTHOR_SESSIONS_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, t AS (
  SELECT author, topic_id, posted_at,
         CASE WHEN lag(posted_at) OVER w IS NULL
                OR posted_at - lag(posted_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM canon WHERE author IS NOT NULL AND posted_at IS NOT NULL
  WINDOW w AS (PARTITION BY author ORDER BY posted_at)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY author ORDER BY posted_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM t
)
SELECT author, CAST(session_no AS INTEGER) AS session_no, min(posted_at) AS session_start,
       max(posted_at) AS session_end, count(*)::BIGINT AS n_posts,
       count(DISTINCT topic_id)::BIGINT AS n_topics
FROM s GROUP BY author, session_no"""

_MONTHS_CTE = f"""{CANONICAL_POSTS_CTE}, am AS (
  SELECT DISTINCT author, CAST(date_trunc('month', posted_at) AS DATE) AS month
  FROM canon WHERE author IS NOT NULL AND posted_at IS NOT NULL
), firsts AS (SELECT author, min(month) AS cohort FROM am GROUP BY author)"""

MONTHLY_NEW_AUTHORS_SQL = f"""
WITH {_MONTHS_CTE}
SELECT month, count(*)::BIGINT AS n_active,
       count(*) FILTER (WHERE month = cohort)::BIGINT AS n_new
FROM am JOIN firsts USING (author) GROUP BY month"""

AUTHOR_RETENTION_COHORTS_SQL = f"""
WITH {_MONTHS_CTE}, c AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
         count(*)::BIGINT AS n_authors
  FROM am JOIN firsts USING (author) GROUP BY ALL
)
SELECT cohort, months_since, n_authors,
       max(n_authors) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS cohort_size,
       n_authors / max(n_authors) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS retention
FROM c"""

BOARD_ACTIVITY_RANKING_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, b AS (
  SELECT platform, board, count(*)::BIGINT AS n_posts, count(DISTINCT topic_id)::BIGINT AS n_topics,
         count(DISTINCT author)::BIGINT AS n_authors
  FROM canon GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY n_posts DESC, platform, board) AS INTEGER) AS rank FROM b"""

TOP_AUTHORS_PER_BOARD_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, c AS (
  SELECT platform, board, author, count(*)::BIGINT AS n FROM canon
  WHERE author IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, board ORDER BY n DESC, author) AS INTEGER) AS rank
  FROM c
)
SELECT platform, board, rank, author, n FROM r WHERE rank <= 10"""
