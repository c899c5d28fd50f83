"""Plain message files: exact round trips, however Spark cuts the files for reading."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from threadscope.plans import queries

NAMES = ["part-r-00000", "", "a b", "a/b", "../up", "._hidden", "_x", "50%", "%25", "1+1", "x.txt.gz", "é🙂", "{a,b}*?[c]", "a:b\\c\n", "%", "-"]
LINE = "file_name string, line_no bigint, line string"


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_numbered_file_is_written(spark, tmp_path):
    lines = ["b", "a", "b", "é"] + ["often"] * 200_000 + [""]
    spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], LINE).write.parquet(f"{tmp_path}/in/message_lines.parquet")
    got = queries.compact_message_files(spark, f"{tmp_path}/in", n_files=8, out_path=f"{tmp_path}/out")
    rows = got.collect()
    assert Counter(r.line for r in rows) == Counter(lines)
    assert sorted(os.listdir(f"{tmp_path}/out")) == [f"part-{k:05d}" for k in range(8)]
    for k in range(8):
        with open(f"{tmp_path}/out/part-{k:05d}", encoding="utf-8") as file:
            assert file.read().split("\n")[:-1] == sorted(r.line for r in rows if r.file_no == k)
    nothing = spark.createDataFrame([], LINE)
    nothing.write.parquet(f"{tmp_path}/none/message_lines.parquet")
    assert queries.compact_message_files(spark, f"{tmp_path}/none", out_path=f"{tmp_path}/empty").count() == 0
    assert len(os.listdir(f"{tmp_path}/empty")) == 8
