"""Reports and work lists as they stand in the written files, and the jobs that read them again."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_root
from threadscope.plans import queries
from threadscope.sources.text import read_work_list


def written(spark, path):
    return Counter(r.value for r in spark.read.text(str(path)).collect())


def test_reports_hold_their_rows_as_lines(spark, tmp_path):
    base = f"{data_root()}/odd"
    report = queries.message_report(spark, base, out_path=f"{tmp_path}/messages").collect()
    want = Counter("\t".join([r.tag, r.key1 or "", *([r.key2 or ""] if r.tag == "DATE" else []), str(r.n)]) for r in report)
    assert written(spark, f"{tmp_path}/messages") == want and report
    for name, tag in (("lexicon_report", "SINGLE\t"), ("topic_report", "")):
        rows = getattr(queries, name)(spark, base, out_path=f"{tmp_path}/{name}").collect()
        assert written(spark, f"{tmp_path}/{name}") == Counter(tag + "\t".join("" if v is None else str(v) for v in r) for r in rows)


def test_work_lists_are_read_as_they_were_planned(spark, tmp_path):
    base = f"{data_root()}/odd"
    boards = queries.build_board_list(spark, base, out_path=f"{tmp_path}/boards")
    read = read_work_list(spark, f"{tmp_path}/boards", "boards").select(*boards.columns)
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, boards.collect()))
    pending = queries.resume_pending_tasks(spark, base, out_path=f"{tmp_path}/tasks")
    read = read_work_list(spark, f"{tmp_path}/tasks", "tasks")
    assert sorted(map(tuple, read.select("task_id", "url", "platform").collect())) == sorted(
        map(tuple, pending.select("task_id", "url", "platform").collect()))
    assert read.where(F.concat("link", F.lit("?page="), "page") != F.col("url")).count() == 0


def test_pace_follows_the_clocks_of_a_zone(spark):
    from threadscope.operators.threads import thread_pace_curve
    rows = spark.sql("""SELECT 't' AS topic_id, id AS post_idx, TIMESTAMP_NTZ '2011-03-13 01:30:00' AS thread_start,
                        TIMESTAMP_NTZ '2011-03-13 01:30:00' + make_dt_interval(0, id * 2) AS posted_at FROM range(2)""")
    plain, zoned = (thread_pace_curve(rows.withColumn("post_idx", F.col("post_idx").cast("int")), 2, **zone).orderBy("idx").collect()
                    for zone in ({}, {"tz": "America/New_York"}))
    assert [r.value for r in plain] == [0, 7200]
    assert [r.value for r in zoned] == [0, 3600]  # clocks went forward at two
