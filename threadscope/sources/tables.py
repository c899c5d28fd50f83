"""Named Parquet tables of a crawl: ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CRAWL_TABLES = ("post_rows", "topic_rows", "message_lines", "crawl_tasks", "task_events",
                "fetched_pages", "thread_files", "manifests")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one crawl table stored as Parquet below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def is_missing(error: AnalysisException) -> bool:
    """Whether reading failed because no table has been written yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of ``schema`` if none has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
