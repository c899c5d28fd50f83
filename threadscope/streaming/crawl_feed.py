"""Streaming jobs over crawl output as it is written (message rows of crawl tasks)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.functions.timeparse import parse_post_time
from threadscope.streaming.sinks import upsert_sink
from threadscope.streaming.task_log import _start

BOARD_HOUR_SCHEMA = "platform string, board string, window_start timestamp_ntz, n bigint"
FULL_THREAD_SCHEMA = "topic_id string, platform string, board string, full_at timestamp_ntz"
POST_IDENTITY = ["topic_id", "post_no", "author", "post_date", "post_time", "body"]


def posts_per_board_hour(posts: DataFrame) -> DataFrame:
    """Distinct posts per board and posting hour.

    A post written again by another task counts once: posts are de-duplicated on a 128-bit
    digest of their identity (the state holds 16 bytes per post, not the post), and late
    rows are kept, since a rerun can repeat posts months later.
    """
    ident = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                    for c in POST_IDENTITY])
    timed = (posts.select("platform", "board", parse_post_time("post_date", "post_time").alias("posted_at"),
                          F.unhex(F.md5(ident)).alias("_digest"))
             .where(F.col("posted_at").isNotNull())
             .dropDuplicates(["_digest"]))
    return (timed.groupBy("platform", "board", F.date_trunc("hour", "posted_at").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def run_posts_per_board_hour(posts: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    return _start(posts_per_board_hour(posts),
                  upsert_sink(table_path, ["platform", "board", "window_start"]),
                  checkpoint, "update", trigger)


def new_full_threads(posts: DataFrame, size: int = 500) -> DataFrame:
    """Topics that reached post ``size``: platform and board of the earliest such row (by
    written_at, then task) and the time it was written. One state row per full topic."""
    full = posts.where(F.col("post_no") == size)
    first = F.min_by(F.struct("platform", "board"), F.struct("written_at", "task_id"))
    return (full.groupBy("topic_id").agg(first.alias("f"), F.min("written_at").alias("full_at"))
            .select("topic_id", F.col("f.platform").alias("platform"), F.col("f.board").alias("board"),
                    "full_at"))


def run_new_full_threads(posts: DataFrame, table_path: str, checkpoint: str, size: int = 500,
                         trigger: dict | None = None) -> StreamingQuery:
    return _start(new_full_threads(posts, size),
                  upsert_sink(table_path, ["topic_id"]),
                  checkpoint, "update", trigger)
