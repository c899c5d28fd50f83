"""Late events are judged one by one, whatever the micro-batches they come in."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from threadscope.streaming import task_log

SCHEMA = "event_id bigint, platform string, event string, logged_at timestamp_ntz, received_at timestamp_ntz"
START = datetime.datetime(2012, 1, 1)


def made_up_log(n=400):
    draw, rows = random.Random(4), []
    for i in range(n):
        received = START + datetime.timedelta(minutes=20 * i, seconds=draw.randrange(60))
        behind = draw.choice([0, 0, 1, 5, 47, 48, 49, 59.5, 200])
        rows.append((i, draw.choice("ab"), draw.choice(["start", "finish"]), received - datetime.timedelta(hours=behind), received))
    return sorted(rows + rows[::7], key=lambda r: (r[4], r[0]))  # some are delivered twice


def counted(rows):
    newest, kept = None, {}
    for event_id, platform, event, logged, _ in rows:
        if event == "finish" and (newest is None or logged >= newest - datetime.timedelta(hours=48)):
            kept[event_id] = (platform, logged - datetime.timedelta(minutes=logged.minute % 10, seconds=logged.second))
        newest = max(logged, newest or logged)
    return Counter(kept.values())


@pytest.mark.parametrize("batches", [1, 3, 8])
def test_lateness_does_not_depend_on_batches(spark, tmp_path, batches):
    rows = made_up_log()
    cuts = [len(rows) * k // batches for k in range(batches + 1)]
    for a, b in zip(cuts, cuts[1:]):  # the stream stops after each batch and starts again from its checkpoint
        spark.createDataFrame(rows[a:b], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/log")
        task_log.run_task_completions(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()
    got = task_log.completions_of(spark, f"{tmp_path}/table").collect()
    assert {(r.platform, r.window_start): r.n_finished for r in got} == counted(rows)
    assert all(r.window_end - r.window_start == datetime.timedelta(minutes=10) for r in got)
