"""Topic summaries from crawl tasks and board listings: one typed table and its statistics.

Crawled rows carry first and last post times; listing rows keep the page's indentation and
carry only creator, title and count. Both are trimmed, typed and de-duplicated here, so
the statistics count a topic read twice from the same board page once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.html import trim_ws
from threadscope.functions.text import WHITESPACE_CLASS, title_words
from threadscope.functions.timeparse import duck_post_time, parse_post_time

STRING_COLUMNS = ["task_id", "platform", "board", "creator", "title", "n_posts", "first_date",
                  "first_time", "last_date", "last_time", "topic_id", "source"]
TOPIC_COLUMNS = ["task_id", "platform", "board", "creator", "title", "n_posts", "created_at",
                 "last_post_at", "topic_id", "source"]


def _clean(c: str):
    t = trim_ws(F.col(c))
    return F.when(t != "", t)


def import_topic_rows(topics: DataFrame) -> DataFrame:
    """Trimmed (empty to null), typed topic rows, identical rows kept once."""
    cleaned = topics.select(*[_clean(c).alias(c) for c in STRING_COLUMNS])
    typed = cleaned.select(
        "task_id", "platform", "board", "creator", "title",
        F.regexp_extract(F.col("n_posts"), r"^[+-]?\d+$", 0).try_cast("bigint").alias("n_posts"),
        parse_post_time("first_date", "first_time").alias("created_at"),
        parse_post_time("last_date", "last_time").alias("last_post_at"),
        "topic_id", "source")
    return typed.dropDuplicates()


def topics_per_board(topics: DataFrame) -> DataFrame:
    return topics.groupBy("board").agg(F.count(F.lit(1)).alias("n"))


def topic_size_histogram(topics: DataFrame) -> DataFrame:
    return topics.groupBy("n_posts").agg(F.count(F.lit(1)).alias("n"))


def topics_per_creator(topics: DataFrame) -> DataFrame:
    return topics.groupBy("creator").agg(F.count(F.lit(1)).alias("n"))


def title_word_frequency(topics: DataFrame) -> DataFrame:
    return (topics.select(F.explode(title_words(F.col("title"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def topic_report(topics: DataFrame) -> DataFrame:
    """GAME, POSTS, TOPICSBY and FREQ counts from one scan, as ``tag, key, n``."""
    def key(tag, k):
        return F.struct(F.lit(tag).alias("tag"), k.cast("string").alias("key"))

    fixed = F.array(key("GAME", F.col("board")), key("POSTS", F.col("n_posts")),
                    key("TOPICSBY", F.col("creator")))
    words = F.transform(F.coalesce(title_words(F.col("title")), F.array().cast("array<string>")),
                        lambda w: key("FREQ", w))
    return (topics.select(F.inline(F.concat(fixed, words)))
            .groupBy("tag", "key").agg(F.count(F.lit(1)).alias("n")))


# ---- results stated as DuckDB SQL, over a view named topic_rows ----

def _duck_clean(c: str) -> str:
    t = f"regexp_replace({c}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
    return f"CASE WHEN {t} <> '' THEN {t} END"


IMPORT_TOPIC_ROWS_SQL = f"""
WITH c AS (
  SELECT {', '.join(_duck_clean(c) + ' AS ' + c for c in STRING_COLUMNS)} FROM topic_rows
)
SELECT DISTINCT task_id, platform, board, creator, title,
       TRY_CAST(CASE WHEN regexp_full_match(n_posts, '[+-]?\\d+') THEN n_posts END AS BIGINT) AS n_posts,
       {duck_post_time('first_date', 'first_time')} AS created_at,
       {duck_post_time('last_date', 'last_time')} AS last_post_at, topic_id, source
FROM c"""

TOPIC_REPORT_SQL = f"""
WITH t AS ({IMPORT_TOPIC_ROWS_SQL})
SELECT 'GAME' AS tag, board AS key, count(*)::BIGINT AS n FROM t GROUP BY ALL
UNION ALL SELECT 'POSTS', CAST(n_posts AS VARCHAR), count(*)::BIGINT FROM t GROUP BY ALL
UNION ALL SELECT 'TOPICSBY', creator, count(*)::BIGINT FROM t GROUP BY ALL
UNION ALL SELECT 'FREQ', w, count(*)::BIGINT
  FROM (SELECT unnest(regexp_extract_all(lower(replace(title, 'İ', 'i' || chr(775))),
                                         '[^{WHITESPACE_CLASS[1:]}+')) AS w FROM t) GROUP BY ALL"""

TOPICS_PER_BOARD_SQL = f"SELECT board, count(*)::BIGINT AS n FROM ({IMPORT_TOPIC_ROWS_SQL}) GROUP BY board"
TOPIC_SIZE_HISTOGRAM_SQL = f"SELECT n_posts, count(*)::BIGINT AS n FROM ({IMPORT_TOPIC_ROWS_SQL}) GROUP BY n_posts"
TOPICS_PER_CREATOR_SQL = f"SELECT creator, count(*)::BIGINT AS n FROM ({IMPORT_TOPIC_ROWS_SQL}) GROUP BY creator"
TITLE_WORD_FREQUENCY_SQL = f"""
SELECT key AS word, n FROM ({TOPIC_REPORT_SQL}) WHERE tag = 'FREQ'"""
