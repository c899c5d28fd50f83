"""Invariants of the statistics, single-scan plans, partition independence and a text
round trip of crawled messages."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_root
from threadscope.functions.timeparse import parse_post_time
from threadscope.operators import canonical, message_files, message_stats, threads, topics


def _posts(spark, name="odd"):
    return spark.read.parquet(f"{data_root()}/{name}/post_rows.parquet")


def _total(df, col="n"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_message_counts_sum_to_rows(spark):
    posts = _posts(spark)
    n = posts.count()
    for job in (message_stats.posts_per_board, message_stats.posts_per_board_date,
                message_stats.posts_per_date, message_stats.posts_per_hour_of_week,
                message_stats.posts_per_author, message_stats.message_length_histogram):
        assert _total(job(posts)) == n, job.__name__


def test_topic_counts_sum_to_topics(spark):
    table = topics.import_topic_rows(spark.read.parquet(f"{data_root()}/odd/topic_rows.parquet"))
    n = table.count()
    for job in (topics.topics_per_board, topics.topic_size_histogram, topics.topics_per_creator):
        assert _total(job(table)) == n, job.__name__


def test_curves_shape(spark):
    full = threads.full_thread_rows(canonical.canonical_posts(_posts(spark, "sf0.01")))
    ranks = [r.value for r in threads.contributor_rank_curve(full).orderBy("idx").collect()]
    pace = [r.value for r in threads.thread_pace_curve(full).orderBy("idx").collect()]
    assert len(ranks) == len(pace) == 500
    if ranks[0] is not None:
        assert all(a >= b for a, b in zip(ranks, ranks[1:]))
        assert pace[0] == 0


def _scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan")


def test_reports_scan_once(spark):
    assert _scans(message_stats.message_report(_posts(spark))) == 1
    table = topics.import_topic_rows(spark.read.parquet(f"{data_root()}/odd/topic_rows.parquet"))
    assert _scans(topics.topic_report(table)) == 1


def test_results_do_not_depend_on_partitioning(spark):
    posts = _posts(spark)
    shuffled = posts.repartition(5, F.rand(3))
    for job in (message_stats.message_report, canonical.dedupe_posts):
        a = Counter(tuple(r) for r in job(posts).collect())
        b = Counter(tuple(r) for r in job(shuffled).collect())
        assert a == b, job.__name__


def test_exported_text_reads_back_as_the_messages(spark):
    posts = _posts(spark)
    lines = (message_files.message_text_lines(posts)
             .select(F.col("task_id").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
                     "line"))
    parsed = message_files.parse_message_lines(lines)

    def blank(c):
        return F.when(F.col(c) != "", F.translate(F.col(c), "\t\r\n", "   "))

    want = posts.select(blank("platform").alias("platform"), blank("board").alias("board"),
                        blank("title").alias("title"), blank("author").alias("author"), "post_no",
                        parse_post_time("post_date", "post_time").alias("posted_at"),
                        F.translate("body", "\t\r\n", "   ").alias("body"))
    got = parsed.select("platform", "board", "title", "author", "post_no", "posted_at", "body")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def _unpartitioned_windows(df):
    """Window specs whose first argument is an ordering or the frame: no partition key."""
    import re
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"windowspecdefinition\((?:specifiedwindowframe|[^,()]*(?:ASC|DESC) NULLS)", plan)


def test_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    ranking = _posts(spark).withColumn("r", F.row_number().over(Window.orderBy("post_no")))
    assert len(_unpartitioned_windows(ranking)) == 1


def test_no_window_over_messages_lacks_a_partition_key(spark):
    from threadscope.operators import authors, lexicon
    posts = _posts(spark)
    canon = canonical.canonical_posts(posts)
    jobs = [message_stats.message_report(posts), message_stats.signature_usage(posts),
            message_stats.board_hour_of_week_profile(posts), lexicon.lexicon_rate_per_board(posts),
            canonical.dedupe_posts(posts), threads.summarize_topics(canon),
            threads.post_number_gaps(canon),
            authors.author_sessions(canon), authors.top_authors_per_board(canon),
            authors.author_retention_cohorts(canon), authors.monthly_new_authors(canon)]
    for df in jobs:
        assert _unpartitioned_windows(df) == []
