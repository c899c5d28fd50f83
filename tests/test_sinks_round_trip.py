"""Written outputs read back exactly: work lists, shards, compacted files, per-task text."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_root
from threadscope.plans import queries


def _base():
    return f"{data_root()}/odd"


def test_board_list_round_trip(spark, tmp_path):
    out = str(tmp_path / "boards")
    got = queries.build_board_list(spark, _base(), out_path=out)
    lines = [l.rstrip("\n") for f in glob.glob(f"{out}/part-*") for l in open(f, encoding="utf-8")]
    rows = {(r.platform, r.board_id, r.link) for r in got.collect()}
    assert {tuple(l.split(" ")) for l in lines} == {(str(b), k, p) for p, b, k in rows}
    per_platform = Counter(p for p, _, _ in rows)
    for platform, n in per_platform.items():
        assert sorted(b for p, b, _ in rows if p == platform) == list(range(1, n + 1))


def test_shards_are_whole_and_stable(spark, tmp_path):
    a = queries.shard_crawl_tasks(spark, _base(), out_path=str(tmp_path / "a"))
    b = queries.shard_crawl_tasks(spark, _base(), out_path=str(tmp_path / "b"))
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect())
    tasks = spark.read.parquet(f"{_base()}/crawl_tasks.parquet").select("task_id", "url", "platform")
    assert sorted(r[:3] for r in ra) == sorted(tuple(r) for r in tasks.distinct().collect())
    for folder in glob.glob(str(tmp_path / "a" / "shard=*")):
        assert len(glob.glob(f"{folder}/part-*")) == 1


def test_compaction_keeps_every_line_sorted(spark, tmp_path):
    out = str(tmp_path / "compact")
    got = queries.compact_message_files(spark, _base(), n_files=4, out_path=out)
    files = sorted(glob.glob(f"{out}/part-*"))
    assert len(files) == 4
    source = Counter(r.line for r in spark.read.parquet(f"{_base()}/message_lines.parquet").collect())
    written = Counter()
    by_no = {k: sorted(r.line for r in got.where(F.col("file_no") == k).collect()) for k in range(4)}
    for path in files:
        with open(path, encoding="utf-8", newline="") as fh:
            lines = fh.read().split("\n")[:-1]
        assert [l.encode() for l in lines] == sorted(l.encode() for l in lines)
        written.update(lines)
        assert any(lines == sorted(v, key=str.encode) for v in by_no.values())
    assert written == source


def test_exported_lines_have_eight_fields(spark, tmp_path):
    out = str(tmp_path / "text")
    got = queries.export_message_text(spark, _base(), out_path=out)
    assert got.where(F.size(F.split("line", "\t", -1)) != 8).count() == 0
    posts = spark.read.parquet(f"{_base()}/post_rows.parquet")
    assert got.count() == posts.count()
    written = sum(1 for f in glob.glob(f"{out}/platform=*/task_id=*/part-*")
                  for _ in open(f, encoding="utf-8", newline="\n"))
    assert written == posts.count()
    assert os.path.isdir(out)


def test_upsert_in_any_grouping_gives_latest_outputs(spark, tmp_path):
    from tests.conftest import assert_same_rows, duck_views
    from threadscope.operators import crawl_output
    posts = spark.read.parquet(f"{_base()}/post_rows.parquet")
    # whole task outputs (platform, task_id, written_at) split into two groups
    side = F.pmod(F.xxhash64("platform", "task_id", "written_at"), F.lit(2))
    early, late = posts.where(side == 0), posts.where(side == 1)
    want = duck_views(_base()).execute(crawl_output.UPSERT_CRAWL_OUTPUT_SQL).df()
    for name, batches in (("forward", [early, late]), ("reverse", [late, early]), ("twice", [posts, posts])):
        path = str(tmp_path / name)
        for batch in batches:
            crawl_output.upsert_task_outputs(spark, batch, path)
        assert_same_rows(crawl_output.read_messages(spark, path), want)
