"""Looking up words without reading the whole index, and the pages that are due for another fetch."""

from __future__ import annotations

import datetime

from threadscope.operators import search_index


def test_a_look_up_reads_one_folder(spark, tmp_path):
    posts = spark.createDataFrame([("t1", 0, "I hate it"), ("t1", 1, "It is, it is!"), ("t2", 0, "hate --- it"), (None, 0, "it"), ("t3", 0, "")],
                                  "topic_id string, post_idx int, body string")
    search_index.write_index(search_index.index_words(posts), str(tmp_path))
    found = search_index.find_word(spark, str(tmp_path), "it")
    assert sorted(map(tuple, found.collect()), key=str) == [("it", "t1", 3, [0, 1]), ("it", None, 1, [0])]
    scanned = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in scanned and "(folder" in scanned
    assert search_index.find_word(spark, str(tmp_path), "absent").count() == 0
