"""Task outputs kept in versions: which output of a task is current, now or at any earlier time.

A table's folder holds three parts, written in this order: the ``rows`` of a batch of outputs, a record
of each of its ``outputs`` (platform, task and time of writing, for outputs without rows too), and
one line in ``commits`` that names the batch. Nothing is ever replaced. A reader takes the latest recorded
output of each task among committed batches, so it sees a rerun whole or not at all, a rerun
without rows empties its task, and a writer that was lost halfway leaves nothing to be seen.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.sources.text import read_partitioned

OUTPUT = ["platform", "task_id", "written_at"]
BATCH = "stored_in"


def store_outputs(rows: DataFrame, path: str, outputs: DataFrame | None = None) -> None:
    """Adds task outputs to the table at ``path``.

    ``rows`` have the columns ``platform, task_id, written_at``; those with equal values form one output.
    ``outputs`` lists all outputs by these columns and is needed where some may have no rows. Storing
    an output again changes nothing.
    """
    spark, batch = rows.sparkSession, uuid.uuid4().hex
    rows.write.parquet(f"{path}/rows/{BATCH}={batch}")
    (rows if outputs is None else outputs).select(*OUTPUT).distinct().write.parquet(f"{path}/outputs/{BATCH}={batch}")
    # a single file appears at once, and with it the whole batch
    spark.createDataFrame([(batch,)], f"{BATCH} string").coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_outputs(spark: SparkSession, path: str, as_of: datetime | str | None = None) -> DataFrame:
    """The rows of each task's latest output, or of the latest one written at or before ``as_of``."""
    committed = spark.read.parquet(f"{path}/commits")  # first, so that their rows are there to be listed
    outputs = read_partitioned(spark, f"{path}/outputs").join(committed, BATCH, "left_semi")
    if as_of is not None:
        outputs = outputs.where(F.col("written_at") <= F.lit(as_of).cast(outputs.schema["written_at"].dataType))
    latest = outputs.groupBy("platform", "task_id").agg(F.max(F.struct("written_at", BATCH)).alias("o")).select(
        F.col("platform").alias("_platform"), F.col("task_id").alias("_task_id"),
        F.col("o.written_at").alias("_written_at"), F.col(f"o.{BATCH}").alias(f"_{BATCH}"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [BATCH, *OUTPUT]))
    return read_partitioned(spark, f"{path}/rows").join(latest, same, "left_semi").drop(BATCH)


# ---- results stated as DuckDB SQL, over a view named post_rows ----

READ_MESSAGES_AS_OF_SQL = """
SELECT * FROM post_rows WHERE written_at <= TIMESTAMP '2012-02-15 00:00:00'
QUALIFY written_at = max(written_at) OVER (PARTITION BY platform, task_id)"""
