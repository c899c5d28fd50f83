"""Tables kept in one folder per partition value: every value, reruns, and folders of other writers."""

from __future__ import annotations

import glob
import os

import pytest

from threadscope.sources import text

KEYS = ["platform", "task_id"]
# made-up names with everything that folder names have to encode
VALUES = ["1-0", "", None, "a b", "a/b", "50%", "%25", "1+1", "é🙂", "{a}*?[c]^", "a:b\\c\n", "k=v", "#'\"", "..", "007"]


def _lines(spark, tasks, word, n=5):
    return spark.createDataFrame([("p", t, f"{word} {i}" if i else "") for t in tasks for i in range(n)],
                                 "platform string, task_id string, line string")


def _stored(spark, path):
    return sorted((r.task_id or "", r.value) for r in text.read_lines_by_partition(spark, path).collect())


def _rows(df):
    return sorted((r.task_id or "", r.line) for r in df.collect())


@pytest.fixture
def small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(name)
    spark.conf.set(name, "3")
    yield
    spark.conf.set(name, previous)


def test_lines_of_any_task_name_come_back(spark, tmp_path, small_batches):
    lines, path = _lines(spark, VALUES, "é "), str(tmp_path / "t")
    text.write_lines_by_partition(lines, path, KEYS)
    assert _stored(spark, path) == _rows(lines)


def test_a_rerun_writes_the_same_one_file_per_task_and_leaves_other_tasks(spark, tmp_path):
    path = str(tmp_path / "t")
    first, again = _lines(spark, ["a", "b", "c"], "first"), _lines(spark, ["b"], "again", n=2)
    text.write_lines_by_partition(first, path, KEYS)
    names = sorted(glob.glob(f"{path}/platform=p/task_id=*/*"))
    text.write_lines_by_partition(again, path, KEYS)
    assert len(names) == 3 and sorted(glob.glob(f"{path}/platform=p/task_id=*/*")) == names
    assert _stored(spark, path) == sorted(_rows(first.where("task_id != 'b'")) + _rows(again))
    text.write_lines_by_partition(again, path, KEYS, keep_others=False)
    assert _stored(spark, path) == _rows(again)


def test_folders_of_other_writers_are_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    first, again = _lines(spark, ["a", "b", ""], "first"), _lines(spark, ["b", "", "d"], "again")
    first.withColumnRenamed("line", "value").write.partitionBy(*KEYS).text(path)
    text.write_lines_by_partition(again, path, KEYS)
    assert _stored(spark, path) == sorted(_rows(first.where("task_id = 'a'")) + _rows(again))


def test_a_table_keeps_its_types_and_replaces_single_tasks(spark, tmp_path, small_batches):
    path = str(tmp_path / "t")
    table = spark.range(40).selectExpr(
        "'p' AS platform", "CAST(id % 4 AS string) AS task_id", "id", "CAST(id AS int) AS n", "IF(id % 3 = 0, NULL, 'x') AS author",
        "TIMESTAMP_NTZ'2012-02-16 18:04:33.123456' AS written_at", "TIMESTAMP'2012-02-16 18:04:33' AS seen_at",
        "array(id, NULL) AS ids", "CAST('é' AS binary) AS raw")
    again = table.where("task_id = '2' AND id > 20")
    text.write_table_by_partition(table, path, KEYS)
    files = sorted(glob.glob(f"{path}/platform=p/task_id=*/*"))
    text.write_table_by_partition(again, path, KEYS)
    got, want = text.read_partitioned(spark, path), table.where("task_id != '2' OR id > 20")
    assert sorted(glob.glob(f"{path}/platform=p/task_id=*/*")) == files and len(files) == 4
    assert {f.name: f.dataType for f in got.schema} == {f.name: f.dataType for f in want.schema}
    assert sorted(got.select(want.columns).collect(), key=lambda r: r.id) == sorted(want.collect(), key=lambda r: r.id)


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    path, context = str(tmp_path / "t"), spark.sparkContext
    for k in range(200):
        os.makedirs(f"{path}/task_id={k}")
        with open(f"{path}/task_id={k}/part-0.txt", "w", encoding="utf-8") as file:
            file.write("x\n")
    context.setJobGroup("listing", "listing")
    try:
        lines = text.read_lines_by_partition(spark, path)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    assert lines.count() == 200
