"""Task outputs in versions: reruns with and without rows, earlier times, and writers that stop halfway."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck_views
from threadscope.operators import crawl_output
from threadscope.operators.task_versions import read_outputs, store_outputs
from threadscope.plans import queries

SCHEMA = "platform string, task_id string, written_at timestamp_ntz, body string"


def day(n):
    return datetime.datetime(2012, 1, n)


def bodies(df):
    return sorted(r.body for r in df.collect())


def test_reruns_replace_and_empty_their_task(spark, tmp_path):
    path = str(tmp_path)
    first = spark.createDataFrame([("p", "1", day(1), "a"), ("p", "1", day(1), "a"), ("p", "2", day(1), "b"), ("q", None, day(1), "c")], SCHEMA)
    store_outputs(first, path)
    assert bodies(read_outputs(spark, path)) == ["a", "a", "b", "c"]
    rerun = spark.createDataFrame([("p", "2", day(3), "new")], SCHEMA)
    both = spark.createDataFrame([("p", "1", day(3), None), ("p", "2", day(3), None), ("q", None, day(4), None)], SCHEMA)
    store_outputs(rerun, path, outputs=both)
    assert bodies(read_outputs(spark, path)) == ["new"]
    assert bodies(read_outputs(spark, path, day(3))) == ["c", "new"]
    assert bodies(read_outputs(spark, path, "2012-01-02 00:00:00")) == ["a", "a", "b", "c"]
    assert bodies(read_outputs(spark, path, day(1) - datetime.timedelta(1))) == []
    store_outputs(first, path)  # again, and late: nothing changes
    assert bodies(read_outputs(spark, path)) == ["new"]
    assert bodies(read_outputs(spark, path, day(2))) == ["a", "a", "b", "c"]


def test_half_a_rerun_is_never_seen(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    store_outputs(spark.createDataFrame([("p", "1", day(1), "old")], SCHEMA), path)
    rerun = spark.createDataFrame([("p", "1", day(2), "new")], SCHEMA)
    fails = F.udf(lambda: 1 / 0, "string")()
    with pytest.raises(Exception):
        store_outputs(rerun, path, outputs=rerun.withColumn("task_id", fails))
    assert bodies(read_outputs(spark, path)) == ["old"]


def test_latest_time_equals_the_upserted_table(spark):
    base = f"{data_root()}/odd"
    got = queries.read_messages_as_of(spark, base, "2100-01-01 00:00:00")
    assert_same_rows(got, duck_views(base).execute(crawl_output.UPSERT_CRAWL_OUTPUT_SQL).df())
