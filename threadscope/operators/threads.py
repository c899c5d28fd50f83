"""Topic summaries and the full-thread study over the canonical message table.

A thread is *full* when it has a post numbered ``size`` (500 by default: the crawl stops at
50 pages of 10). Only its rows with ``post_no <= size`` count. ``N`` is the number of full
threads; every mean divides by ``N`` (missing positions and ranks count as 0), and with
``N = 0`` the means are null.

Plan: the canonical table is already hash-partitioned by ``topic_id`` for its numbering, so
the full-thread test, the thread's first post and the creator are windows over that same
partitioning (no extra exchange). Curves aggregate to at most ``size`` rows with map-side
partial aggregation, so one hot thread or board cannot overload a task. The ``0..size-1``
index comes from ``spark.range(size)``; its size is the parameter, never the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.operators.canonical import CANONICAL_POSTS_CTE
from threadscope.operators.ordering import running_total

FULL_SIZE = 500

FULL_THREAD_COLUMNS = ["topic_id", "post_idx", "platform", "board", "title", "author", "post_no",
                       "post_date", "post_time", "body", "task_id"]


def summarize_topics(canon: DataFrame) -> DataFrame:
    """Creator and first post by lowest ``post_no``, last post by highest; ties by body."""
    first_key = F.struct(F.col("post_idx"))
    last_key = F.struct((-F.col("post_no")).alias("p"), F.col("post_idx"))
    return canon.groupBy("topic_id").agg(
        F.min_by("platform", first_key).alias("platform"),
        F.min_by("board", first_key).alias("board"),
        F.min_by("title", first_key).alias("title"),
        F.min_by("author", first_key).alias("creator"),
        F.count(F.lit(1)).alias("n_posts"),
        F.min_by("posted_at", first_key).alias("created_at"),
        F.min_by("posted_at", last_key).alias("last_post_at"),
    )


def full_thread_rows(canon: DataFrame, size: int = FULL_SIZE) -> DataFrame:
    """Counted rows of full threads, with the thread's first post time and creator."""
    topic = Window.partitionBy("topic_id")
    flagged = canon.withColumn(
        "_full", F.max((F.col("post_no") == size).cast("int")).over(topic))
    rows = flagged.where((F.col("_full") == 1) & (F.col("post_no") <= size)).drop("_full")
    first = F.col("post_idx") == 0
    return (rows
            .withColumn("thread_start", F.max(F.when(first, F.col("posted_at"))).over(topic))
            .withColumn("creator", F.max(F.when(first, F.struct(F.col("author").alias("a"))))
                        .over(topic)))


def segmented_thread_rows(segmented: DataFrame) -> DataFrame:
    """Threads cut from message files (``thread, post_idx, board, author, posted_at``) in the
    shape the curves read: a thread's first post time and creator on every row."""
    thread = Window.partitionBy("topic_id")
    first = F.col("post_idx") == 0
    return (segmented.withColumn("topic_id", F.col("thread").cast("string"))
            .withColumn("thread_start", F.max(F.when(first, F.col("posted_at"))).over(thread))
            .withColumn("creator", F.max(F.when(first, F.struct(F.col("author").alias("a"))))
                        .over(thread)))


def thread_study(full: DataFrame, size: int = FULL_SIZE) -> DataFrame:
    """Pace and contributor-rank curves of full-thread rows as ``curve, idx, value``."""
    pace = thread_pace_curve(full, size).select(F.lit("pace").alias("curve"), "idx", "value")
    ranks = contributor_rank_curve(full, size).select(F.lit("contributors").alias("curve"), "idx", "value")
    return pace.unionByName(ranks)


def full_threads(canon: DataFrame, size: int = FULL_SIZE) -> DataFrame:
    return full_thread_rows(canon, size).select(*FULL_THREAD_COLUMNS)


def _index_scaffold(spark: SparkSession, size: int) -> DataFrame:
    return spark.range(size).select(F.col("id").cast("int").alias("idx"))


def _curve(spark: SparkSession, per_idx: DataFrame, n_threads_col: str, size: int) -> DataFrame:
    """Joins per-index sums to the 0..size-1 index and divides by N (bounded: size rows).
    Without a full thread every value is null."""
    n = F.max(F.col(n_threads_col)).over(Window.partitionBy())
    curve = _index_scaffold(spark, size).join(per_idx, "idx", "left")
    return curve.select("idx", F.try_divide(F.coalesce(F.col("total"), F.lit(0.0)), n).alias("value"))


def thread_pace_curve(threads: DataFrame, size: int = FULL_SIZE, tz: str | None = None) -> DataFrame:
    """Mean seconds since the thread's first post at each position ``post_idx``.

    Post times are clock times. With ``tz``, they are read as those of that time zone, whose clocks
    may have changed in between.

    With an ``is_full`` column (threads cut from files, trailing partial block kept), every
    row adds to the sums but only full threads count in ``N``, as the original study did.
    """
    spark = threads.sparkSession
    start, end = (F.convert_timezone(F.lit(tz), F.lit("UTC"), c) if tz else F.col(c) for c in ("thread_start", "posted_at"))
    elapsed = F.timestamp_diff("SECOND", start, end)
    counted = F.col("is_full") if "is_full" in threads.columns else F.lit(True)
    per_idx = (threads.where(F.col("post_idx") < size)
               .groupBy(F.col("post_idx").alias("idx"))
               .agg(F.sum(F.coalesce(elapsed, F.lit(0))).cast("double").alias("total"),
                    F.count(F.when(counted, 1)).alias("rows")))
    per_idx = per_idx.withColumn("n_threads", F.when(F.col("idx") == 0, F.col("rows")))
    return _curve(spark, per_idx, "n_threads", size)


def contributor_rank_curve(threads: DataFrame, size: int = FULL_SIZE) -> DataFrame:
    """Mean posts by each thread's k-th most active user (null authors are one user).
    Only full threads count (rows with ``is_full`` false are left out)."""
    spark = threads.sparkSession
    if "is_full" in threads.columns:
        threads = threads.where(F.col("is_full"))
    per_author = threads.groupBy("topic_id", "author").agg(F.count(F.lit(1)).alias("c"))
    ranked = per_author.withColumn(
        "k", (F.row_number().over(Window.partitionBy("topic_id").orderBy(F.col("c").desc())) - 1)
        .cast("int"))
    per_idx = (ranked.where(F.col("k") < size).groupBy(F.col("k").alias("idx"))
               .agg(F.sum("c").cast("double").alias("total"), F.count(F.lit(1)).alias("rows")))
    per_idx = per_idx.withColumn("n_threads", F.when(F.col("idx") == 0, F.col("rows")))
    return _curve(spark, per_idx, "n_threads", size)


def creator_posts_per_thread(threads: DataFrame) -> DataFrame:
    """Mean number of counted posts by the thread's creator (null author equals null)."""
    is_creator = F.col("author").eqNullSafe(F.col("creator.a"))
    return threads.agg(
        F.count(F.when(F.col("post_idx") == 0, F.lit(1))).alias("n_threads"),
        F.sum(is_creator.cast("long")).alias("c"),
    ).select("n_threads",
             F.when(F.col("n_threads") > 0, F.col("c") / F.col("n_threads")).alias("mean_posts"))


def full_threads_per_board(threads: DataFrame, literal: bool = False) -> DataFrame:
    """Full threads per board title, by the board of the thread's first post."""
    counts = (threads.where(F.col("post_idx") == 0).groupBy("board")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("n", F.col("n") - 1) if literal else counts


def thread_documents(canon: DataFrame) -> DataFrame:
    """One row per topic with its posts as an ordered array (a topic has at most 500)."""
    post = F.struct("post_idx", "post_no", "author", "posted_at", "body")
    first = F.min_by(F.struct("platform", "board", "title"), F.col("post_idx"))
    return (canon.groupBy("topic_id").agg(first.alias("f"), F.count(F.lit(1)).alias("n_posts"), F.array_sort(F.collect_list(post)).alias("posts"))
            .select("topic_id", "f.platform", "f.board", "f.title", "n_posts", "posts"))


def thread_lifetime_per_topic(canon: DataFrame, size: int = FULL_SIZE) -> DataFrame:
    first_key = F.struct(F.col("post_idx"))
    agg = canon.groupBy("topic_id").agg(
        F.min_by("platform", first_key).alias("platform"),
        F.min_by("board", first_key).alias("board"),
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("author").alias("n_authors"),
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"),
        F.max(F.col("post_no") == size).alias("is_full"),
    )
    return agg.select("topic_id", "platform", "board", "n_posts", "n_authors", "first_at",
                      "last_at", F.timestamp_diff("SECOND", "first_at", "last_at")
                      .alias("lifetime_seconds"), "is_full")


def post_number_gaps(canon: DataFrame) -> DataFrame:
    """Topics whose post numbers 1..max have holes, such as deleted posts."""
    first_key = F.struct(F.col("post_idx"))
    per_topic = canon.groupBy("topic_id").agg(
        F.min_by("platform", first_key).alias("platform"),
        F.min_by("board", first_key).alias("board"),
        F.max("post_no").alias("max_post_no"),
        F.countDistinct(F.when(F.col("post_no") >= 1, F.col("post_no"))).alias("n_present"),
    )
    return (per_topic
            .withColumn("n_missing", (F.col("max_post_no") - F.col("n_present")).cast("long"))
            .where(F.col("n_missing") > 0))


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median with linear interpolation, per key, from counts of distinct values.

    Values are counted per (key, value); a distributed running total over those counts in
    (key, value) order gives each value's rank range within its key, so no task ever holds
    all values of a key, however large the key.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counts, [*keys, value], "_c")
    per_key = ranked.groupBy(*keys).agg(F.min("before").alias("_start"), F.sum("_c").alias("_n"))
    placed = (ranked.join(per_key, keys)
              .withColumn("_lo_pos", F.col("before") - F.col("_start"))
              .withColumn("_hi_pos", F.col("_lo_pos") + F.col("_c")))
    pos = (F.col("_n") - 1) * 0.5
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)

    def holds(rank):
        return (F.col("_lo_pos") <= rank) & (rank < F.col("_hi_pos"))

    picked = placed.groupBy(*keys).agg(
        F.max(F.when(holds(lo_rank), F.col(value))).alias("_lo"),
        F.max(F.when(holds(hi_rank), F.col(value))).alias("_hv"),
        F.max(pos - lo_rank).alias("_f"))
    return picked.select(*keys, (F.col("_lo") + F.col("_f") * (F.col("_hv") - F.col("_lo")))
                         .cast("double").alias("median"))


def reply_gap_stats_per_board(canon: DataFrame) -> DataFrame:
    """Seconds between consecutive posts of a topic, summarized per (platform, board)."""
    prev = F.lag("posted_at").over(Window.partitionBy("topic_id").orderBy("post_idx"))
    gaps = (canon.select("platform", "board", F.timestamp_diff("SECOND", prev, F.col("posted_at"))
                         .alias("gap"))
            .where(F.col("gap").isNotNull()))
    stats = gaps.groupBy("platform", "board").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.avg("gap").alias("mean_gap"),
        F.avg((F.col("gap") < 0).cast("double")).alias("share_negative"))
    median = exact_median(gaps, ["platform", "board"], "gap").withColumnRenamed("median", "median_gap")
    return (stats.join(median, ["platform", "board"])
            .select("platform", "board", "n_gaps", "mean_gap", "median_gap", "share_negative"))


# ---- results stated as DuckDB SQL, over a view named post_rows ----

SUMMARIZE_TOPICS_SQL = f"""
WITH {CANONICAL_POSTS_CTE}
SELECT topic_id, arg_min_null(platform, post_idx) AS platform, arg_min_null(board, post_idx) AS board,
       arg_min_null(title, post_idx) AS title, arg_min_null(author, post_idx) AS creator,
       count(*)::BIGINT AS n_posts, arg_min_null(posted_at, post_idx) AS created_at,
       arg_min_null(posted_at, (-post_no, post_idx)) AS last_post_at
FROM canon GROUP BY topic_id"""


def _full_cte(size: int = FULL_SIZE) -> str:
    return f"""{CANONICAL_POSTS_CTE}, full_rows AS (
  SELECT * FROM canon
  WHERE topic_id IN (SELECT topic_id FROM canon WHERE post_no = {size}) AND post_no <= {size}
), starts AS (
  SELECT topic_id, posted_at AS thread_start, author AS creator FROM full_rows WHERE post_idx = 0
), nthreads AS (SELECT count(*) AS n FROM starts)"""


FULL_THREADS_SQL = f"""
WITH {_full_cte()}
SELECT topic_id, post_idx, platform, board, title, author, post_no, post_date, post_time, body, task_id
FROM full_rows"""

THREAD_PACE_CURVE_SQL = f"""
WITH {_full_cte()}, s AS (
  SELECT post_idx AS idx, sum(coalesce(date_diff('second', thread_start, posted_at), 0)) AS total
  FROM full_rows JOIN starts USING (topic_id) GROUP BY post_idx
)
SELECT CAST(i.idx AS INTEGER) AS idx,
       CASE WHEN (SELECT n FROM nthreads) > 0 THEN coalesce(s.total, 0) / (SELECT n FROM nthreads) END AS value
FROM range({FULL_SIZE}) i(idx) LEFT JOIN s ON s.idx = i.idx"""

CONTRIBUTOR_RANK_CURVE_SQL = f"""
WITH {_full_cte()}, c AS (
  SELECT topic_id, author, count(*) AS c FROM full_rows GROUP BY ALL
), r AS (
  SELECT row_number() OVER (PARTITION BY topic_id ORDER BY c DESC) - 1 AS k, c FROM c
), s AS (SELECT k, sum(c) AS total FROM r GROUP BY k)
SELECT CAST(i.idx AS INTEGER) AS idx,
       CASE WHEN (SELECT n FROM nthreads) > 0 THEN coalesce(s.total, 0) / (SELECT n FROM nthreads) END AS value
FROM range({FULL_SIZE}) i(idx) LEFT JOIN s ON s.k = i.idx"""

CREATOR_POSTS_PER_THREAD_SQL = f"""
WITH {_full_cte()}
SELECT (SELECT n FROM nthreads)::BIGINT AS n_threads,
       CASE WHEN (SELECT n FROM nthreads) > 0 THEN
         (SELECT count(*) FROM full_rows JOIN starts USING (topic_id)
          WHERE author IS NOT DISTINCT FROM creator) / (SELECT n FROM nthreads) END AS mean_posts"""

FULL_THREADS_PER_BOARD_SQL = f"""
WITH {_full_cte()}
SELECT board, count(*)::BIGINT AS n FROM full_rows WHERE post_idx = 0 GROUP BY board"""

THREAD_LIFETIME_PER_TOPIC_SQL = f"""
WITH {CANONICAL_POSTS_CTE}
SELECT topic_id, arg_min_null(platform, post_idx) AS platform, arg_min_null(board, post_idx) AS board,
       count(*)::BIGINT AS n_posts, count(DISTINCT author)::BIGINT AS n_authors,
       min(posted_at) AS first_at, max(posted_at) AS last_at,
       date_diff('second', min(posted_at), max(posted_at))::BIGINT AS lifetime_seconds,
       bool_or(post_no = {FULL_SIZE}) AS is_full
FROM canon GROUP BY topic_id"""

POST_NUMBER_GAPS_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, t AS (
  SELECT topic_id, arg_min_null(platform, post_idx) AS platform, arg_min_null(board, post_idx) AS board,
         max(post_no) AS max_post_no,
         count(DISTINCT post_no) FILTER (WHERE post_no >= 1)::BIGINT AS n_present
  FROM canon GROUP BY topic_id
)
SELECT topic_id, platform, board, max_post_no, n_present, (max_post_no - n_present)::BIGINT AS n_missing
FROM t WHERE max_post_no - n_present > 0"""

REPLY_GAP_STATS_PER_BOARD_SQL = f"""
WITH {CANONICAL_POSTS_CTE}, g AS (
  SELECT platform, board,
         date_diff('second', lag(posted_at) OVER (PARTITION BY topic_id ORDER BY post_idx), posted_at) AS gap
  FROM canon
)
SELECT platform, board, count(*)::BIGINT AS n_gaps, avg(gap) AS mean_gap,
       quantile_cont(gap, 0.5)::DOUBLE AS median_gap, avg(CASE WHEN gap < 0 THEN 1.0 ELSE 0.0 END) AS share_negative
FROM g WHERE gap IS NOT NULL GROUP BY ALL"""


FULL_THREAD_STUDY_SQL = f"""
SELECT 'pace' AS curve, * FROM ({THREAD_PACE_CURVE_SQL})
UNION ALL SELECT 'contributors', * FROM ({CONTRIBUTOR_RANK_CURVE_SQL})"""
