"""Chunked ordered scans give the same answer as a plain scan, whatever the chunk size."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from threadscope.operators import authors, message_files
from threadscope.operators.canonical import canonical_posts


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(f"{data_root()}/odd/message_lines.parquet")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("chunk", [1, 3, 7])
def test_topic_sequence_independent_of_chunks(spark, lines, chunk):
    parsed = message_files.parse_message_lines(lines).where(F.col("reject_reason").isNull())
    whole = message_files.topic_sequence(parsed)
    cut = message_files.topic_sequence(parsed, chunk_lines=chunk)
    cols = ["file_name", "line_no", "topic_seq"]
    assert _rows(whole, cols) == _rows(cut, cols)


@pytest.mark.parametrize("chunk", [1, 5])
def test_global_index_is_a_dense_order(spark, lines, chunk):
    parsed = message_files.parse_message_lines(lines).select("file_name", "line_no")
    got = message_files.global_line_index(parsed, chunk_lines=chunk).collect()
    order = sorted(got, key=lambda r: (r.file_name.encode(), r.line_no))
    assert [r.i for r in order] == list(range(len(order)))
    assert {r.n_total for r in got} == {len(order)}


def test_lines_before_match_against_brute_force(spark):
    # made-up message-file lines for the test: hits in inner fields only count
    rows = [("f", i, "\t".join(["p", "b", "500" if i in (4, 9) else "t", "a", str(i), "d", "t", "x"]))
            for i in range(1, 15)]
    rows += [("g", 1, "500\tb\tt\ta\t1\td\tt\tx"), ("g", 2, "p\tb\tt\ta\t1\td\tt\t500")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = _rows(message_files.lines_before_match(df, "500", 2), ["file_name", "line_no"])
    assert got == [("f", 2), ("f", 3), ("f", 4), ("f", 7), ("f", 8), ("f", 9)]


def test_sessions_stitch_across_days(spark):
    base = datetime.datetime(2010, 3, 1, 23, 40)
    # made-up posting times: a session crossing midnight (a gap of exactly 30 minutes
    # continues it, 31 does not), two single posts, then a pair
    minutes = [0, 15, 45, 76, 200, 1000, 1010]
    rows = [("t1", i, "ann", base + datetime.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    canon = spark.createDataFrame(rows, "topic_id string, post_idx int, author string, posted_at timestamp_ntz")
    got = authors.author_sessions(canon).orderBy("session_no").collect()
    assert [(r.session_no, r.n_posts) for r in got] == [(1, 3), (2, 1), (3, 1), (4, 2)]
    small = authors.author_sessions(canon, bucket_seconds=600).orderBy("session_no").collect()
    assert [(r.session_no, r.n_posts) for r in small] == [(1, 3), (2, 1), (3, 1), (4, 2)]


def test_sessions_independent_of_buckets(spark):
    canon = canonical_posts(spark.read.parquet(f"{data_root()}/odd/post_rows.parquet"))
    cols = ["author", "session_no", "session_start", "session_end", "n_posts", "n_topics"]
    assert (_rows(authors.author_sessions(canon), cols)
            == _rows(authors.author_sessions(canon, bucket_seconds=3_600), cols))


def test_literal_threads_count_the_partial_block_in_pace_only(spark):
    from threadscope.operators import threads
    # made-up message-file lines for the test: 8 usable lines, threads of 3, a partial block of 2
    times = ["1:00:00 PM", "1:00:10 PM", "1:00:30 PM", "2:00:00 PM", "2:00:05 PM", "2:00:06 PM",
             "3:00:00 PM", "3:00:40 PM"]
    authors = ["a", "b", "a", "c", "c", "d", "e", "f"]
    rows = [("f1", i + 1, "\t".join(["p", "b", "t", authors[i], str(i + 1), "1/2/2010", times[i], "x"]))
            for i in range(8)]
    rows.append(("f1", 9, "--"))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    seg = message_files.segment_threads(lines, 3, literal=True)
    assert sorted((r.thread, r.post_idx, r.is_full) for r in seg.collect())[-2:] == [(2, 0, False), (2, 1, False)]
    study = {(r.curve, r.idx): r.value
             for r in threads.thread_study(threads.segmented_thread_rows(seg), 3).collect()}
    assert study[("pace", 0)] == 0
    assert study[("pace", 1)] == (10 + 5 + 40) / 2
    assert study[("pace", 2)] == (30 + 6) / 2
    assert study[("contributors", 0)] == (2 + 2) / 2
    assert study[("contributors", 1)] == (1 + 1) / 2
    strict = message_files.segment_threads(lines, 3)
    assert strict.count() == 6
