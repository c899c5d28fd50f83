"""Counts as the original jobs made them, catalog planning, written crawl snapshots and the forecast of topic growth."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tests.conftest import duck_views
from tests.test_extract import PAGE_SCHEMA
from threadscope.operators import frontier, message_stats, threads
from threadscope.plans import queries


def test_literal_report_holds_the_literal_counts(spark, odd):
    report = {}
    for row in queries.message_report_literal(spark, odd).collect():
        report.setdefault(row.tag, {})[row.key1] = row.n
    duck = duck_views(odd)
    for tag, sql in {"TIME": message_stats.POSTS_PER_HOUR_OF_WEEK_LITERAL_SQL, "TOTAL": message_stats.WORD_FREQUENCY_LITERAL_SQL,
                     "LENGTH": message_stats.MESSAGE_LENGTH_HISTOGRAM_LITERAL_SQL}.items():
        want = {None if key is None else str(key): n for key, n in duck.execute(sql).fetchall()}
        assert want and report[tag] == want, tag


def test_literal_ratios_and_thread_counts(spark, odd):
    stats = queries.crawl_stats_per_task_literal(spark, odd).collect()
    assert stats and all(r.pages_per_topic == r.n_pages // r.n_topics for r in stats)
    assert any(r.n_pages % r.n_topics for r in stats)
    posts = spark.createDataFrame([("a", 0), ("a", 1), ("a", 0), ("b", 0)], "board string, post_idx int")
    assert {tuple(r) for r in threads.full_threads_per_board(posts, literal=True).collect()} == {("a", 1), ("b", 0)}


def test_catalog_pages_reach_the_last_one_seen(spark):
    at = datetime.datetime(2012, 1, 1)
    rows = [(i, platform, None, kind, url, page, 1, at, 200, "", None) for i, (platform, kind, url, page) in enumerate([
        ("x", "catalog", "/x", 0), ("x", "catalog", "/x?page=2", 2), ("y", "catalog", "/y", 0), ("z", "board", "/z", 0)])]
    planned = frontier.catalog_pages(frontier.catalog_seeds(spark.createDataFrame(rows, PAGE_SCHEMA))).collect()
    assert sorted((r.platform, r.page, r.url) for r in planned) == [
        ("x", 0, "/x"), ("x", 1, "/x?page=1"), ("x", 2, "/x?page=2"), ("y", 0, "/y")]


def test_snapshot_is_written_per_task(spark, sf001, tmp_path):
    messages = queries.crawl_forum_snapshot(spark, sf001, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/messages").select(*messages.columns)
    assert messages.count() > 0
    assert written.exceptAll(messages).count() == messages.exceptAll(written).count() == 0
    topics = spark.read.parquet(f"{tmp_path}/topics")
    sizes = messages.groupBy("platform", "task_id", "topic_id").count()
    both = topics.join(sizes, ["platform", "task_id", "topic_id"], "full")
    assert both.where(~F.col("n_posts").eqNullSafe(F.col("count"))).count() == 0
