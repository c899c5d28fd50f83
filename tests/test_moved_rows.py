"""Searches that move no more rows between tasks than they need."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from threadscope.operators import search_index, similarity


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_min_hashes_stay_where_texts_were_grouped(spark):
    texts = spark.createDataFrame([("a", "x y z"), ("b", "x y w")], "text_id string, text string")
    sets = texts.groupBy("text_id").agg(F.min("text").alias("text")).select("text_id", F.split("text", " ").alias("sh"))
    bands = similarity.minhash_bands(sets, bands=4, rows=2)
    assert plan(bands).count("Exchange hashpartitioning") == 1
    assert bands.count() == 8 and bands.select("h").distinct().count() >= 4


@pytest.mark.parametrize("at_once", [1, 3, 10_000])
def test_words_are_indexed_topic_by_topic(spark, at_once):
    bodies = ["the cat", "cat cat the end", "", "end", None, "the"]
    rows = [(f"t{t}" if t else None, i, bodies[(t + i) % 6]) for t in range(5) for i in range(7)]
    want = defaultdict(list)
    for topic, post, body in rows:
        for word in (body or "").split():
            want[word, topic].append(post)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, at_once)
    try:
        index = search_index.index_words(spark.createDataFrame(rows, "topic_id string, post_idx int, body string"))
        got = [(r.word, r.topic_id, r.n_hits, r.posts) for r in index.collect()]
    finally:
        spark.conf.set(setting, before)
    key = str
    assert sorted(got, key=key) == sorted(((w, t, len(p), sorted(set(p))) for (w, t), p in want.items()), key=key)
    assert "Aggregate" not in plan(index)
