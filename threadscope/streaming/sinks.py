"""Keyed upsert of micro-batches into a Parquet table, for streaming state tables.

The table is split into a fixed number of hash buckets of its key. Each micro-batch
rewrites only the buckets its rows touch (dynamic partition overwrite), after merging the
batch with those buckets' stored rows, so a batch costs in proportion to the buckets it
touches rather than to the table. Re-running a batch after a restart writes the same rows
again, so the sink is idempotent and the stream's checkpoint makes it exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.session import cut_lineage
from threadscope.sources.tables import is_missing

BUCKET_COL = "_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(keys: Sequence[str], n_buckets: int):
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def upsert_batch(batch: DataFrame, path: str, keys: Sequence[str],
                 n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merges ``batch`` (at most one row per key) into the table at ``path``: a key's new row
    replaces its stored row. Streaming aggregations in update mode emit a key's whole
    current state, so the newest row is always the right one."""
    spark = batch.sparkSession
    incoming = batch.withColumn(BUCKET_COL, bucket_of(keys, n_buckets))
    try:
        stored = spark.read.parquet(path)
        touched = incoming.select(BUCKET_COL).distinct()
        kept = (stored.join(touched, BUCKET_COL, "left_semi")
                .join(incoming.select(*keys), list(keys), "left_anti")
                .select(*incoming.columns))
        merged = kept.unionByName(incoming)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        merged = incoming
    staged = cut_lineage(merged)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (staged.repartition(BUCKET_COL)
         .write.mode("overwrite").partitionBy(BUCKET_COL).parquet(path))
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        else:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def upsert_sink(path: str, keys: Sequence[str],
                n_buckets: int = DEFAULT_BUCKETS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into ``path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, path, keys, n_buckets)
    return sink


def read_upserted(spark, path: str, schema: str | None = None) -> DataFrame:
    """The upserted table; an empty one of ``schema`` when no batch has written rows yet."""
    try:
        return spark.read.parquet(path).drop(BUCKET_COL)
    except AnalysisException as error:
        if schema is None or not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
