"""How many different users a board has, over any span of days.

Distinct counts of several days don't add up, so they are kept in forms that do: exactly, as the
spans in which each user counts, and approximately, as small sketches per board and day that merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.functions.timeparse import duck_post_time
from threadscope.operators.message_stats import with_post_time
from threadscope.sources.text import read_partitioned, write_table_by_partition

BOARD = ["platform", "board"]
#: Registers of a sketch, as a power of two: a standard error of 0.8%.
SKETCH_BITS = 14


def rolling_active_authors(posts: DataFrame, days: int = 28) -> DataFrame:
    """Distinct users per board on each day with posts, and in the ``days`` days up to it.

    A visit makes its user count from that day on, until the user's next visit takes over or the span
    ends. So each visit adds one on its day and takes one away on another, and a running sum over
    a board's days gives the exact number. Posts are read once, and no user is listed per span."""
    visits = (with_post_time(posts).where(F.col("posted_at").isNotNull() & F.col("author").isNotNull())
              .select(*BOARD, "author", F.to_date("posted_at").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy(*BOARD, "author").orderBy("day"))
    ends = F.least(F.date_add("day", days), following)  # the least of a null and a value is the value
    changes = visits.withColumn("_end", ends).select(*BOARD, F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("step"), F.lit(1).alias("here")),
        F.struct(F.col("_end").alias("day"), F.lit(-1).alias("step"), F.lit(0).alias("here")))))
    daily = changes.groupBy(*BOARD, "day").agg(F.sum("step").alias("step"), F.sum("here").alias("n_day"))
    running = F.sum("step").over(Window.partitionBy(*BOARD).orderBy("day"))
    return daily.withColumn("n_window", running).where(F.col("n_day") > 0).select(*BOARD, "day", "n_day", "n_window")


def summarize_days(posts: DataFrame, path: str) -> None:
    """Adds the days of ``posts`` to the summaries at ``path``; a day that is there already is replaced.

    A summary holds a board's number of posts on a day, a sketch of its users (HyperLogLog) and one of its
    posts' lengths in characters (KLL)."""
    dated = with_post_time(posts).where(F.col("posted_at").isNotNull())
    summaries = dated.groupBy(*BOARD, F.to_date("posted_at").cast("string").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.hll_sketch_agg("author", F.lit(SKETCH_BITS)).alias("authors"),
        F.kll_sketch_agg_bigint(F.length(F.coalesce("body", F.lit(""))).cast("long")).alias("lengths"))
    write_table_by_partition(summaries, path, ["day"])


def read_summaries(spark: SparkSession, path: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """The stored summaries of a span of days (``yyyy-MM-dd``, both included); other days aren't read."""
    days = read_partitioned(spark, path)
    return days.where((F.col("day") >= (since or "")) & (F.col("day") <= (until or "9999-12-31")))


def audience(summaries: DataFrame, *by) -> DataFrame:
    """Posts, distinct users and median length of posts from daily summaries, per board and ``by``."""
    return summaries.groupBy(*BOARD, *by).agg(
        F.sum("n_posts").alias("n_posts"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("authors")), F.lit(0)).cast("double").alias("n_authors_est"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("lengths"), F.lit(0.5)).alias("median_length_est"))


# ---- results stated as DuckDB SQL, over a view named post_rows ----

ROLLING_ACTIVE_AUTHORS_SQL = f"""
WITH v AS (SELECT DISTINCT platform, board, author, CAST({duck_post_time('post_date', 'post_time')} AS DATE) AS day FROM post_rows
           WHERE author IS NOT NULL),
d AS (SELECT platform, board, day, count(*) AS n_day FROM v WHERE day IS NOT NULL GROUP BY ALL)
SELECT d.platform, d.board, d.day, n_day, count(DISTINCT author) AS n_window
FROM d JOIN v ON v.platform = d.platform AND v.board = d.board AND v.day BETWEEN d.day - 27 AND d.day GROUP BY ALL"""
