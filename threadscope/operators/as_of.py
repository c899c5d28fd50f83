"""As-of joins: for each row, the last row of another table at or before its time.

Both tables are put under each other and read in order of time. Rows of one key are cut into stretches
of time that different tasks read; a small table with one row per stretch carries the last value
from each to the next. So a key with very many rows is no one task's work, and no pair of rows is formed
that the answer doesn't need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str, stretch: str = "day") -> DataFrame:
    """Adds ``name``: the last non-null ``value`` among the earlier rows with the same keys.

    ``order`` begins with a time, which is cut into stretches of ``stretch`` (as ``date_trunc`` names
    them), and must leave no ties that matter. Null keys are equal; rows without a time come first."""
    cut = rows.select("*", F.struct(*keys).alias("_key"), F.date_trunc(stretch, order[0]).alias("_at"), value.alias("_value"))
    cut = cut.withColumn("_stretch", F.struct("_key", "_at"))
    latest = cut.groupBy("_stretch").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_last"))
    carried = latest.select("_stretch", F.last("_last", ignorenulls=True).over(
        Window.partitionBy("_stretch._key").orderBy("_stretch._at").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    within = F.last("_value", ignorenulls=True).over(
        Window.partitionBy("_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(carried, "_stretch").withColumn(name, F.coalesce(within, F.col("_carried")))
            .drop("_stretch", "_key", "_at", "_value", "_carried"))


def join_as_of(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_order: Sequence[str],
               name: str, stretch: str = "day") -> DataFrame:
    """``left`` with the column ``name``: the row of ``right`` (without its keys) that is last, by ``right_order``, among
    those with the same keys and a time at or before ``left_time``; null if there is none.

    ``right_order`` begins with the time and then names what decides among equal times."""
    taken = F.struct(*[c for c in right.columns if c not in keys])
    asked = left.select(*keys, F.col(left_time).alias("_time"), F.struct("*").alias("_left"))
    known = right.select(*keys, F.col(right_order[0]).alias("_time"), F.struct(*right_order).alias("_rank"), taken.alias("_right"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_asks", F.col("_left").isNotNull())
    found = last_before(both, keys, ["_time", "_asks", "_rank"], F.col("_right"), name, stretch)
    return found.where("_asks").select("_left.*", name)


def trace_output_to_attempts(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Each stored task output with the crawl attempt that ran when it was written, and how it ended.

    That attempt is the task's last start at or before the time of writing. Its outcome is the task's next event,
    if that is a finish or a fail. Repeated deliveries of an event count once."""
    task = ["platform", "task_id"]
    once = events.groupBy("event_id").agg(F.first(F.struct(*task, "event", "host", "attempt", "logged_at")).alias("e")).select("event_id", "e.*")
    followed = last_before(once, task, ["logged_at", "event_id"], F.struct("event", "event_id"), "before", stretch="month")
    ends = followed.where(F.col("event").isin("finish", "fail") & (F.col("before.event") == "start")).select(
        F.col("before.event_id").alias("event_id"), F.col("event").alias("outcome"))
    starts = once.where(F.col("event") == "start").join(ends, "event_id", "left").select(*task, "logged_at", "event_id", "host", "attempt", "outcome")
    outputs = posts.groupBy(*task, "written_at").agg(F.count(F.lit(1)).alias("n_rows"))
    return join_as_of(outputs, starts, task, "written_at", ["logged_at", "event_id"], "s", stretch="month").select(
        *task, "written_at", "n_rows", "s.host", "s.attempt", F.col("s.logged_at").alias("started_at"), "s.outcome")


# ---- results stated as DuckDB SQL, over views named after the tables ----

TRACE_OUTPUT_TO_ATTEMPTS_SQL = """
WITH e AS (SELECT *, lead(event) OVER (PARTITION BY platform, task_id ORDER BY logged_at, event_id) AS next
           FROM (SELECT DISTINCT * FROM task_events)),
o AS (SELECT platform, task_id, written_at, count(*) AS n_rows FROM post_rows GROUP BY ALL)
SELECT o.*, host, attempt, logged_at AS started_at, CASE WHEN next IN ('finish', 'fail') THEN next END AS outcome
FROM o LEFT JOIN e ON e.platform = o.platform AND e.task_id = o.task_id AND event = 'start' AND logged_at <= written_at
QUALIFY row_number() OVER (PARTITION BY o.platform, o.task_id, written_at ORDER BY logged_at DESC NULLS LAST, event_id DESC) = 1"""
