"""Jobs that go over their input again and again prepare it once."""

from __future__ import annotations

import datetime

import pytest

from threadscope.operators import graph


@pytest.mark.parametrize("learn", [ graph.co_posting_author_pairs])
def test_messages_are_read_once(spark, learn):
    start = datetime.datetime(2012, 1, 1)
    rows = [(f"t{t}", i, "p", "b", f"a{(t * 7 + i) % 23}", 500 if t % 3 == 0 and i == 3 else i + 1, start + datetime.timedelta(hours=t * 5 + i))
            for t in range(40) for i in range(4)]
    posts = spark.createDataFrame(rows, "topic_id string, post_idx int, platform string, board string, author string, post_no int, posted_at timestamp")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert learn(posts.mapInArrow(count, posts.schema)).count() > 0
    assert read.value == len(rows)
