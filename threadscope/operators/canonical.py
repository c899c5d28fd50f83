"""The canonical message table, built from the raw output of crawl tasks.

Crawl output is dirty in three ways, each removed by one step:

1. a task rerun after a crash leaves its earlier partial output behind -> per
   ``(platform, task_id)`` only the rows of the latest ``written_at`` count;
2. some rows are written twice -> exact duplicates count once;
3. a topic listed on two board pages is written by two tasks -> each ``topic_id`` keeps
   only the rows of its bytewise-smallest ``task_id``.

Each topic's rows are then numbered ``post_idx`` 0, 1, ... by ``post_no``, then body, then
author (nulls last), with the remaining columns as final tie-breakers so the numbering is
deterministic.

Plan: the per-task maximum and the duplicate removal are aggregations with a map-side
partial step, so a task or a row repeated very often is collapsed before it is shuffled.
The topic owner and the numbering share one exchange on ``topic_id``; after steps 1-3 a
topic holds one copy of its at most 500 posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.timeparse import duck_post_time, parse_post_time

POST_COLUMNS = ["task_id", "platform", "board", "topic_id", "title", "author", "post_no",
                "post_date", "post_time", "body", "written_at"]

CANONICAL_COLUMNS = ["topic_id", "post_idx", "task_id", "platform", "board", "title", "author",
                     "post_no", "posted_at", "body"]


def latest_task_outputs(posts: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Rows of each task's latest output: a rerun replaces everything the task wrote before.

    ``rows`` can be a part of ``posts``; what is latest is always told from all of them."""
    latest = posts.groupBy("platform", "task_id").agg(F.max("written_at").alias("written_at"))
    return (posts if rows is None else rows).join(latest, ["platform", "task_id", "written_at"], "left_semi")


def post_order():
    """Ordering of a topic's rows that defines ``post_idx``."""
    return [F.col("post_no").asc_nulls_last(), F.col("body").asc_nulls_last(),
            F.col("author").asc_nulls_last(), F.col("post_date").asc_nulls_last(),
            F.col("post_time").asc_nulls_last(), F.col("title").asc_nulls_last(),
            F.col("board").asc_nulls_last(), F.col("platform").asc_nulls_last()]


def topics_reaching(posts: DataFrame, post_no: int) -> DataFrame:
    """Rows of the topics in which some row has the number ``post_no``."""
    reached = posts.where(F.col("post_no") == post_no).select(F.col("topic_id").alias("_reached")).distinct()
    return posts.join(reached, F.col("topic_id").eqNullSafe(F.col("_reached")), "left_semi")


def canonical_posts(posts: DataFrame, reaching: int | None = None) -> DataFrame:
    """All raw columns plus ``posted_at`` and ``post_idx``, one copy of each topic's posts.

    With ``reaching``, only topics that may hold a post of that number; they are chosen before
    any row is moved with its body."""
    posts = posts.select(*POST_COLUMNS)
    rows = None if reaching is None else topics_reaching(posts, reaching)
    kept = latest_task_outputs(posts, rows).dropDuplicates()
    by_topic = Window.partitionBy("topic_id")
    whole = by_topic.orderBy(*post_order()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    owned = (kept.withColumn("_owner", F.min("task_id").over(whole))  # in post order, so that rows are sorted once
             .where(F.col("task_id") == F.col("_owner")).drop("_owner"))
    return (owned
            .withColumn("posted_at", parse_post_time("post_date", "post_time"))
            .withColumn("post_idx", (F.row_number().over(by_topic.orderBy(*post_order())) - 1)
                        .cast("int")))


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """The canonical message table in its published columns."""
    return canonical_posts(posts).select(*CANONICAL_COLUMNS)


# ---- results stated as DuckDB SQL, over a view named post_rows ----

CANONICAL_POSTS_CTE = f"""
latest_rows AS (
  SELECT * FROM post_rows
  QUALIFY written_at = max(written_at) OVER (PARTITION BY platform, task_id)
), distinct_rows AS (
  SELECT DISTINCT * FROM latest_rows
), owned_rows AS (
  SELECT * FROM distinct_rows
  QUALIFY task_id = min(task_id) OVER (PARTITION BY topic_id)
), canon AS (
  SELECT *, {duck_post_time('post_date', 'post_time')} AS posted_at,
         CAST(row_number() OVER (PARTITION BY topic_id ORDER BY post_no NULLS LAST,
              body NULLS LAST, author NULLS LAST, post_date NULLS LAST, post_time NULLS LAST,
              title NULLS LAST, board NULLS LAST, platform NULLS LAST) - 1 AS INTEGER) AS post_idx
  FROM owned_rows
)"""

DEDUPE_POSTS_SQL = f"""
WITH {CANONICAL_POSTS_CTE}
SELECT topic_id, post_idx, task_id, platform, board, title, author, post_no, posted_at, body
FROM canon
"""
