"""Text sinks: the delimited line layouts the crawl and analysis jobs exchange.

Nothing here quotes or escapes: lines are built with ``concat_ws`` and written with the text
writer, so a field can never carry its delimiter (callers replace tabs and line breaks first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.sources.partition_folders import write_partitions


def one_line(c) -> Column:
    """The field with every tab, carriage return and newline replaced by one space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, "\t\r\n", "   ")


def write_work_list(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite") -> None:
    """Writes rows as single-space separated lines (board and task lists).

    ``mode='append'`` adds to an existing list, as reruns of the planning scripts did.
    """
    line = F.concat_ws(" ", *[F.col(c).cast("string") for c in columns]).alias("value")
    df.select(line).write.mode(mode).text(path)


def write_tagged_report(df: DataFrame, path: str, columns: Sequence[str],
                        sort_keys: Sequence[str] | None = None, n_files: int | None = None,
                        used_by: dict[str, Sequence[str]] | None = None) -> None:
    """Writes tab-separated report lines, hash-partitioned and sorted by key within each file.

    A null field is written as an empty one. ``used_by`` names, for a column that only some
    tags use, those tags; lines of other tags leave the field out.
    """
    keys = list(sort_keys or columns[:-1])
    out = df
    if n_files:
        out = out.repartition(n_files, *keys)
    out = out.sortWithinPartitions(*keys)
    fields = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns}
    for column, tags in (used_by or {}).items():
        fields[column] = F.when(F.col("tag").isin(*tags), fields[column])  # concat_ws skips nulls
    line = F.concat_ws("\t", *fields.values()).alias("value")
    out.select(line).write.mode("overwrite").text(path)


def write_lines_by_partition(df: DataFrame, path: str, partition_cols: Sequence[str],
                             line_col: str = "line", keep_others: bool = True) -> None:
    """Writes one text file per partition value; a rerun replaces only its partitions, or
    everything without ``keep_others``."""
    lines = df.select(*partition_cols, F.col(line_col).alias("value"))
    if not keep_others:
        (lines.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_cols).text(path))
    write_partitions(lines, path, partition_cols, "text")


def write_table_by_partition(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Parquet table partitioned by the given columns; a rerun replaces only its partitions."""
    write_partitions(df, path, partition_cols, "parquet")


def read_lines_by_partition(spark, path: str) -> DataFrame:
    """The lines of text files kept per partition value, as ``value`` beside those values."""
    return read_partitioned(spark, path, lambda: spark.read.option("lineSep", "\n").text(path))


def read_partitioned(spark, path: str, read=None) -> DataFrame:
    """A table kept in folders per partition value, with those values read as the text they are.

    ``read`` opens it; by default it is a Parquet table. Its folders are listed by a few tasks per
    core, as one task per folder would take longer to start than to run."""
    settings = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false",
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism)}
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return read() if read else spark.read.parquet(path)
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def read_work_list(spark, path: str, kind: str) -> DataFrame:
    """Reads a board list (``board_id link platform``) or task list (``task_id url platform``).

    For tasks the board link and page number are recovered from the url.
    """
    parts = F.split(F.col("value"), " ")
    lines = spark.read.text(path).where(F.length("value") > 0)
    if kind == "boards":
        return lines.select(parts.getItem(2).alias("platform"),
                            parts.getItem(0).try_cast("int").alias("board_id"),
                            parts.getItem(1).alias("link"))
    if kind == "tasks":
        url = parts.getItem(1)
        return lines.select(parts.getItem(0).alias("task_id"), url.alias("url"),
                            parts.getItem(2).alias("platform"),
                            F.regexp_replace(url, r"\?page=\d+$", "").alias("link"),
                            F.regexp_extract(url, r"\?page=(\d+)$", 1).try_cast("int").alias("page"))
    raise ValueError(f"unknown work list kind: {kind}")


def write_shards(df: DataFrame, path: str, columns: Sequence[str], shard_col: str,
                 n_shards: int) -> None:
    """Writes each shard's lines into its own folder ``<shard_col>=<k>`` as one file.

    The shard number is the partition key of the exchange, so each shard's lines meet in one
    task and land in one file: a worker takes one folder as its unit of work.
    """
    line = F.concat_ws(" ", *[F.col(c).cast("string") for c in columns]).alias("value")
    (df.repartition(n_shards, shard_col)
     .select(shard_col, line)
     .write.mode("overwrite").partitionBy(shard_col).text(path))


def read_shards(spark, path: str, shard_col: str) -> DataFrame:
    """Reads shard folders written by :func:`write_shards` back as task rows and shard."""
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(
        parts.getItem(0).alias("task_id"), parts.getItem(1).alias("url"),
        parts.getItem(2).alias("platform"), F.col(shard_col).cast("int").alias(shard_col))
