"""Running totals in a global order, computed across many tasks.

A window with an ORDER BY and no PARTITION BY runs in a single task. Here the rows are
range-partitioned on the ordering columns instead, so each task holds one contiguous slice
of the order; each task sums its slice in order, a table of one row per task gives each
slice its starting offset, and the offsets are joined back (that table is as small as the
number of tasks, so it is broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.session import cut_lineage


def running_total(df: DataFrame, order_cols: Sequence[str | Column], value_col: str,
                  n_slices: int | None = None) -> DataFrame:
    """Adds ``before`` (sum of ``value_col`` over all rows earlier in the order, which must be
    strict: ties are ordered arbitrarily) and ``total`` (the sum over all rows)."""
    spark = df.sparkSession
    slices = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(slices, *order_cols).sortWithinPartitions(*order_cols)
    schema = T.StructType(df.schema.fields + [T.StructField("_slice", T.IntegerType()),
                                              T.StructField("_local", T.LongType())])

    def scan(batches):
        slice_id = TaskContext.get().partitionId()
        acc = 0
        for pdf in batches:
            values = pdf[value_col].to_numpy(dtype=np.int64)
            pdf["_slice"] = np.int32(slice_id)
            pdf["_local"] = np.cumsum(values) - values + acc
            acc += int(values.sum())
            yield pdf

    scanned = cut_lineage(ranged.mapInPandas(scan, schema))
    per_slice = scanned.groupBy("_slice").agg(F.sum(value_col).alias("_n"))
    ordered = Window.orderBy("_slice")
    offsets = per_slice.select(
        "_slice",
        F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("total"))
    return (scanned.join(F.broadcast(offsets), "_slice")
            .withColumn("before", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_slice", "_local", "_offset"))
