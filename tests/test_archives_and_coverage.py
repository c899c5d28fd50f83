"""Archives rebuild what they were made from, and every planned page is accounted for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from threadscope.operators import message_files
from threadscope.plans import queries

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_restored_messages_are_those_exported(spark, dataset):
    base = f"{data_root()}/{dataset}"
    got = queries.restore_messages_from_text(spark, base)
    text = ["board", "title", "author", "post_date", "post_time"]
    clean = {c: F.expr(f"nullif(translate({c}, '\\t\\r\\n', '   '), '')") for c in text}
    posts = spark.read.parquet(f"{base}/post_rows.parquet").withColumns(clean).withColumn(
        "body", F.coalesce(F.translate("body", "\t\r\n", "   "), F.lit(""))).select(*got.columns)
    assert got.count() == posts.count()
    assert got.exceptAll(posts).isEmpty()


@pytest.mark.parametrize("dataset", DATASETS)
def test_thread_documents_hold_every_post(spark, dataset):
    base = f"{data_root()}/{dataset}"
    documents = queries.export_thread_documents(spark, base)
    assert documents.where(F.col("n_posts") != F.size("posts")).isEmpty()
    posts = queries.dedupe_posts(spark, base).select("topic_id", "post_idx", "post_no", "author", "posted_at", "body")
    held = documents.select("topic_id", F.inline("posts"))
    assert held.exceptAll(posts).isEmpty() and posts.exceptAll(held).isEmpty()


def test_creators_of_threads_that_cross_files(spark):
    # made-up message lines for the test; file b is read first, then a, then b again
    def line(board, author):
        return "\t".join(["p", board, "t", author, "1", "1/2/2010", "1:00:00 PM", "x"])
    lines = spark.createDataFrame(
        [("a", 1, line("B1", "ann")), ("a", 2, "--"), ("a", 3, line("B2", "bob")), ("b", 1, line("B2", "bob"))],
        "file_name string, line_no long, line string")
    lists = spark.createDataFrame([("m", 1, "b"), ("m", 2, "a"), ("m", 3, "b"), ("m", 4, "none"), ("n", 1, "b")],
                                  "manifest string, line_no long, file_name string")
    for chunk in (1, 100):
        got = message_files.file_thread_creators(lines, lists, 2, chunk).collect()
        assert [tuple(r) for r in got] == [("m", "B2", 2, 3, 1.5)]
