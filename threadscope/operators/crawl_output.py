"""Crawl output kept by task: the whole crawl over stored pages, and the upsert of reruns.

The message table lives in Parquet partitioned by ``platform`` and ``task_id``. Writes use
dynamic partition overwrite, so writing a task's output replaces exactly that task's
folder and leaves every other task intact: a rerun of a task replaces its earlier output,
and applying the same outputs again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from threadscope.operators import extract
from threadscope.operators.canonical import POST_COLUMNS, latest_task_outputs
from threadscope.session import cut_lineage
from threadscope.sources.tables import is_missing
from threadscope.sources.text import read_partitioned, write_table_by_partition

TASK_KEYS = ["platform", "task_id"]


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_partitioned(spark, path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def task_topic_summaries(messages: DataFrame) -> DataFrame:
    """Crawl-form topic rows per task: creator and first post by lowest ``post_no``, last
    post by highest, and the number of posts the task holds for the topic."""
    first = F.struct(F.col("post_no"), F.col("post_date"), F.col("post_time"), F.col("author"))
    last = F.struct(F.col("post_no"), F.col("post_date"), F.col("post_time"))
    agg = messages.groupBy("platform", "task_id", "topic_id").agg(
        F.min_by(F.struct("board", "title", "author", "post_date", "post_time"), first).alias("f"),
        F.max_by(F.struct("post_date", "post_time"), last).alias("l"),
        F.count(F.lit(1)).alias("n"))
    return agg.select("task_id", "platform", F.col("f.board").alias("board"),
                      F.col("f.author").alias("creator"), F.col("f.title").alias("title"),
                      F.col("n").cast("string").alias("n_posts"),
                      F.col("f.post_date").alias("first_date"), F.col("f.post_time").alias("first_time"),
                      F.col("l.post_date").alias("last_date"), F.col("l.post_time").alias("last_time"),
                      "topic_id", F.lit("crawl").alias("source"))


def upsert_task_outputs(spark: SparkSession, outputs: DataFrame, path: str) -> None:
    """Applies task outputs to the table at ``path`` (``messages/`` and ``topics/``).

    Per task only its latest output counts, and an output older than the one already
    stored for the task is ignored, so outputs may arrive in any grouping and order. The
    rows to write are checkpointed first, so the write never reads the folders it replaces.
    """
    latest = latest_task_outputs(outputs.select(*POST_COLUMNS))
    stored = _read_if_present(spark, f"{path}/messages")
    if stored is not None:
        newest = stored.groupBy(*TASK_KEYS).agg(F.max("written_at").alias("_stored_at"))
        latest = (latest.join(newest, TASK_KEYS, "left")
                  .where(F.col("_stored_at").isNull() | (F.col("written_at") >= F.col("_stored_at")))
                  .drop("_stored_at"))
    staged = cut_lineage(latest)
    write_table_by_partition(staged, f"{path}/messages", TASK_KEYS)
    write_table_by_partition(task_topic_summaries(staged), f"{path}/topics", TASK_KEYS)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message table kept by :func:`upsert_task_outputs`, in the crawl's column order."""
    return read_partitioned(spark, f"{path}/messages").select(*POST_COLUMNS)


#: More topic links than any page can hold.
ALL_LINKS = (1 << 31) - 1


def crawl_snapshot_messages(pages: DataFrame, link_limit: int = ALL_LINKS) -> DataFrame:
    """Message rows of a whole crawl over stored pages.

    Board pages give each task its topic links; a task's topics are those linked from its
    board page whose every attempted page was fetched and valid; their pages are paired
    into messages numbered by page and position.
    """
    links = (extract.extract_topic_links(pages, link_limit)
             .select("platform", "task_id", "topic_id").distinct())
    complete = extract.complete_topic_pages(pages).join(
        links, ["platform", "task_id", "topic_id"], "left_semi")
    return extract.assemble_messages(complete)


def crawl_forum_snapshot(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Runs the crawl over stored pages and writes messages and topics per task.

    Returns the messages, as written (``post_idx`` included).
    """
    messages = cut_lineage(crawl_snapshot_messages(pages)
                           .withColumn("written_at", F.localtimestamp()))
    write_table_by_partition(messages, f"{path}/messages", TASK_KEYS)
    write_table_by_partition(task_topic_summaries(messages), f"{path}/topics", TASK_KEYS)
    return messages.select("platform", "task_id", "topic_id", "post_idx", "board", "title", "author",
                           "post_no", "post_date", "post_time", "body")


# ---- results stated as DuckDB SQL, over a view named post_rows ----

UPSERT_CRAWL_OUTPUT_SQL = """
SELECT * FROM post_rows QUALIFY written_at = max(written_at) OVER (PARTITION BY platform, task_id)"""
