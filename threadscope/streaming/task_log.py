"""Streaming jobs over the crawl task log (start, finish and fail events of crawl tasks).

Every job takes a streaming DataFrame of task events, whatever its source, and returns a
started query. Repeated deliveries of an event are identical rows, so de-duplication is by
``event_id`` within a watermark on arrival time, which keeps that state bounded. State and
source offsets live in the checkpoint folder, so a restarted job resumes after the last
processed batch and the keyed-upsert sinks make re-processed batches harmless.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.sources.tables import read_or_empty
from threadscope.streaming.sinks import upsert_sink

ARRIVAL_DEDUPE_DELAY = "1 hour"
LATENESS = datetime.timedelta(hours=48)
TASK_KEYS = ["platform", "task_id"]
STATUS_SCHEMA = ("platform string, task_id string, status string, attempt int, host string, url string, "
                 "updated_at timestamp_ntz, n_events bigint")


def _start(df: DataFrame, sink, checkpoint: str, output_mode: str, trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def event_time(df: DataFrame, column: str, delay: str) -> DataFrame:
    """Adds ``_<column>_ts``, the wall-clock column as a session-zone (UTC) timestamp, and
    declares it the watermark: Spark keeps watermarks on zoned timestamps only."""
    ts = f"_{column}_ts"
    return df.withColumn(ts, F.col(column).cast("timestamp")).withWatermark(ts, delay)


def deduped_events(events: DataFrame) -> DataFrame:
    """Events once per ``event_id``; copies arrive with identical rows, so a watermark on
    ``received_at`` bounds the de-duplication state."""
    return (event_time(events, "received_at", ARRIVAL_DEDUPE_DELAY)
            .dropDuplicatesWithinWatermark(["event_id"]).drop("_received_at_ts"))


def dedupe_task_events(events: DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Appends each event once to a Parquet table (the file sink commits exactly once)."""
    return (deduped_events(events).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", table_path)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def task_status(events: DataFrame) -> DataFrame:
    """Per task: its latest event by (logged_at, event_id) and its number of events.

    A streaming aggregation keeps one state row per task; a late event changes the row only
    when it is later than the stored latest event, since ``max_by`` compares event times.
    """
    latest = F.max_by(F.struct("event", "attempt", "host", "url", "logged_at", "event_id"),
                      F.struct("logged_at", "event_id"))
    return (deduped_events(events).groupBy(*TASK_KEYS)
            .agg(latest.alias("e"), F.count(F.lit(1)).alias("n_events"))
            .select(*TASK_KEYS, F.col("e.event").alias("status"), F.col("e.attempt").alias("attempt"),
                    F.col("e.host").alias("host"), F.col("e.url").alias("url"),
                    F.col("e.logged_at").alias("updated_at"), "n_events"))


def run_task_status(events: DataFrame, table_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Upserts each batch's changed task rows into the status table."""
    return _start(task_status(events), upsert_sink(table_path, TASK_KEYS),
                  checkpoint, "update", trigger)


def with_newest_before(events: DataFrame, newest: datetime.datetime | None) -> DataFrame:
    """Adds ``newest_before``, the largest ``logged_at`` of all events received earlier.

    ``newest`` is that of the events before these. Events are compared within their minute of arrival; a
    table with one row per minute carries the maximum from each minute to the next.
    """
    received = events.withColumn("_minute", F.date_trunc("minute", "received_at"))
    minutes = received.groupBy("_minute").agg(F.max("logged_at").alias("_newest"))
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select(F.col("_minute").alias("_m"), F.max("_newest").over(earlier).alias("_carried"))
    in_minute = Window.partitionBy("_minute").orderBy("received_at", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    return (received.join(carried, F.col("_minute").eqNullSafe(F.col("_m")))
            .withColumn("newest_before", F.greatest(F.lit(newest).cast("timestamp_ntz"), "_carried", F.max("logged_at").over(in_minute)))
            .drop("_minute", "_m", "_carried"))


def run_task_completions(events: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                         lateness: datetime.timedelta = LATENESS) -> StreamingQuery:
    """Keeps the finish events that arrive in time; :func:`completions_of` counts them.

    An event is late if it was logged more than ``lateness`` before the newest event received until
    then. Spark's watermark moves once per micro-batch, so what it drops depends on how events are
    batched. Here each event is judged by those before it, whatever the batches. A batch writes
    its finish events and its newest time under its own number, so one that runs again replaces itself.
    """
    def keep_timely(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        times = read_or_empty(spark, f"{table_path}/newest", "newest timestamp_ntz, batch bigint")
        before = times.where(F.col("batch") < batch_id).agg(F.max("newest")).first()[0]
        limit = F.make_dt_interval(secs=F.lit(lateness.total_seconds()))
        late = F.coalesce(F.col("logged_at") < F.col("newest_before") - limit, F.lit(False))
        kept = with_newest_before(batch, before).where((F.col("event") == "finish") & ~late)
        kept.select("event_id", "platform", "logged_at").write.mode("overwrite").parquet(f"{table_path}/finished/batch={batch_id}")
        batch.agg(F.max("logged_at").cast("timestamp_ntz").alias("newest")).write.mode("overwrite").parquet(f"{table_path}/newest/batch={batch_id}")

    return _start(events, keep_timely, checkpoint, "append", trigger)


def completions_of(spark: SparkSession, table_path: str, window: str = "10 minutes") -> DataFrame:
    """Finished tasks per platform and window of event time; an event that was delivered
    repeatedly counts once."""
    finished = read_or_empty(spark, f"{table_path}/finished", "event_id bigint, platform string, logged_at timestamp_ntz")
    return (finished.dropDuplicates(["event_id"]).groupBy("platform", F.window("logged_at", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_finished"))
            .select("platform", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_finished"))


ALERT_SCHEMA = ("platform string, task_id string, attempt int, "
                "starts array<struct<started_at: timestamp_ntz, host: string>>, ends array<timestamp_ntz>")


def attempt_logs(events: DataFrame) -> DataFrame:
    """Per attempt of a task, when it was started and when it finished or failed.

    An attempt has a handful of events, and repeated deliveries collapse in the sets. No
    watermark drops anything: an end counts whenever it arrives.
    """
    start = F.when(F.col("event") == "start", F.struct(F.col("logged_at").cast("timestamp_ntz").alias("started_at"), "host"))
    end = F.when(F.col("event").isin("finish", "fail"), F.col("logged_at").cast("timestamp_ntz"))
    return events.groupBy("platform", "task_id", "attempt").agg(
        F.collect_set(start).alias("starts"), F.collect_set(end).alias("ends"))


def run_stalled_task_alerts(events: DataFrame, table_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    return _start(attempt_logs(events), upsert_sink(table_path, ["platform", "task_id", "attempt"]),
                  checkpoint, "update", trigger)


def alerts_of(table: DataFrame, timeout: datetime.timedelta = datetime.timedelta(hours=2)) -> DataFrame:
    """Starts that alert over the stream so far: no end of the attempt was logged within
    ``timeout`` after them."""
    limit = F.make_dt_interval(secs=F.lit(timeout.total_seconds()))
    starts = table.select("platform", "task_id", "attempt", "ends", F.inline("starts"))
    ended = F.exists("ends", lambda e: (e >= F.col("started_at")) & (e <= F.col("started_at") + limit))
    return starts.where(~ended).select("platform", "task_id", "attempt", "host", "started_at")
