"""Message statistics over crawl output: every row counts, as the analysis jobs count lines.

The seven base statistics (posts per board, per board and day, per day, per hour of the
week, per author, word frequency and message length) can run one at a time or together from
a single scan in :func:`message_report`. Boards are keyed by title alone here, so
same-titled boards of different platforms merge; board and author names are case-sensitive.

``literal=True`` reproduces the original job's counting where it differs from the
documented meaning: it counts the hour of a post with a body twice, never cuts signatures,
and its punctuation class is the byte range ``!`` to ``?`` (digits and most symbols
included), which also turns periods into spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.text import (
    TOKEN_PATTERN, WHITESPACE_CLASS, cut_signature, duck_cut, duck_lower, duck_message_length,
    duck_message_words, message_length, message_words, signature_text, whitespace_tokens,
)
from threadscope.functions.timeparse import duck_post_time, hour_of_week, parse_post_time


def with_post_time(df: DataFrame) -> DataFrame:
    """Adds ``posted_at`` parsed from ``post_date`` and ``post_time``."""
    return df.withColumn("posted_at", parse_post_time("post_date", "post_time"))


def literal_words(body) -> F.Column:
    """Words as the original job split them: no signature cut, ``[!-?]`` to spaces."""
    text = F.regexp_replace(F.lower(body), r"[\x21-\x3F]", " ")
    return whitespace_tokens(text)


def literal_length(body) -> F.Column:
    return F.aggregate(literal_words(body), F.lit(0).cast("long"),
                       lambda acc, w: acc + F.length(w).cast("long") + 1)


def _words(literal: bool):
    return literal_words(F.col("body")) if literal else message_words(F.col("body"))


def _deleted_periods(body) -> F.Column:
    cut = cut_signature(body)
    return (F.length(cut) - F.length(F.replace(cut, F.lit("."), F.lit("")))).cast("long")


def _length(literal: bool):
    return literal_length(F.col("body")) if literal else message_length(F.col("body"))


def posts_per_board(posts: DataFrame) -> DataFrame:
    return posts.groupBy("board").agg(F.count(F.lit(1)).alias("n"))


def posts_per_board_date(posts: DataFrame) -> DataFrame:
    return (with_post_time(posts).groupBy("board", F.to_date("posted_at").alias("post_date"))
            .agg(F.count(F.lit(1)).alias("n")))


def posts_per_date(posts: DataFrame) -> DataFrame:
    return (with_post_time(posts).groupBy(F.to_date("posted_at").alias("post_date"))
            .agg(F.count(F.lit(1)).alias("n")))


def posts_per_hour_of_week(posts: DataFrame, literal: bool = False) -> DataFrame:
    weight = (F.when(F.col("body") != "", 2).otherwise(1) if literal else F.lit(1)).cast("long")
    return (with_post_time(posts).groupBy(hour_of_week("posted_at").alias("hour_of_week"))
            .agg(F.sum(weight).alias("n")))


def posts_per_author(posts: DataFrame) -> DataFrame:
    return posts.groupBy("author").agg(F.count(F.lit(1)).alias("n"))


def message_tokens(posts: DataFrame) -> DataFrame:
    """One row per counted word of each body, with its position among the body's words."""
    return posts.select("task_id", "topic_id", "post_no",
                        F.posexplode(message_words(F.col("body"))).alias("pos", "word"))


def word_frequency(posts: DataFrame, literal: bool = False) -> DataFrame:
    return (posts.select(F.explode(_words(literal)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def message_length_histogram(posts: DataFrame, literal: bool = False) -> DataFrame:
    return (posts.select(_length(literal).alias("length"))
            .groupBy("length").agg(F.count(F.lit(1)).alias("n")))


def message_report(posts: DataFrame, literal: bool = False) -> DataFrame:
    """All seven statistics from one scan, as tagged counts ``tag, key1, key2, n``.

    Every row emits its tagged keys (one per statistic, one per word) into a single
    aggregation, so there is one scan, one partial aggregate and one exchange.
    """
    null = F.lit(None).cast("string")
    # tokens and the post time are computed once per row, then every statistic reads them
    prepared = posts.select(
        "board", "author", parse_post_time("post_date", "post_time").alias("_ts"),
        _words(literal).alias("_w"),
        (F.lit(0).cast("long") if literal else _deleted_periods(F.col("body"))).alias("_p"),
        (F.col("body") != "").alias("_has_body"))
    ts = F.col("_ts")
    day = F.date_format(F.to_date(ts), "yyyy-MM-dd")
    how = hour_of_week(ts).cast("string")
    weight_time = F.when(F.col("_has_body"), 2).otherwise(1) if literal else F.lit(1)
    length = F.aggregate(F.col("_w"), F.col("_p"), lambda acc, w: acc + F.length(w).cast("long") + 1)

    def key(tag, k1, k2=null, w=F.lit(1)):
        return F.struct(F.lit(tag).alias("tag"), k1.alias("key1"), k2.alias("key2"),
                        w.cast("long").alias("w"))

    fixed = F.array(
        key("GAME", F.col("board")),
        key("DATE", F.col("board"), day),
        key("ALLDATE", day),
        key("TIME", how, null, weight_time),
        key("POSTCOUNT", F.col("author")),
        key("LENGTH", length.cast("string")),
    )
    words = F.transform(F.col("_w"), lambda w: key("TOTAL", w))
    return (prepared.select(F.inline(F.concat(fixed, words)))
            .groupBy("tag", "key1", "key2").agg(F.sum("w").alias("n")))


def strip_post_signatures(posts: DataFrame, delimiter: str = "---") -> DataFrame:
    return posts.select("task_id", "topic_id", "post_no", "author",
                        F.substring_index("body", delimiter, 1).alias("body"))


def board_hour_of_week_profile(posts: DataFrame) -> DataFrame:
    """Posts per (platform, board, hour of week) and that hour's share of the board."""
    counts = (with_post_time(posts).where(F.col("posted_at").isNotNull())
              .groupBy("platform", "board", hour_of_week("posted_at").alias("hour_of_week"))
              .agg(F.count(F.lit(1)).alias("n")))
    board = Window.partitionBy("platform", "board")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(board))


def daily_active_authors_per_board(posts: DataFrame) -> DataFrame:
    return (with_post_time(posts).where(F.col("posted_at").isNotNull())
            .groupBy("platform", "board", F.to_date("posted_at").alias("post_date"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.countDistinct("author").alias("n_authors")))


def cross_platform_boards(posts: DataFrame) -> DataFrame:
    """Board titles found on two or more platforms, with their merged post count."""
    per_platform = posts.groupBy("board", "platform").agg(F.count(F.lit(1)).alias("n"))
    return (per_platform.groupBy("board")
            .agg(F.count(F.lit(1)).alias("n_platforms"),
                 F.sort_array(F.collect_list("platform")).alias("platforms"),
                 F.sum("n").alias("n_posts"))
            .where(F.col("n_platforms") >= 2))


def signature_usage(posts: DataFrame) -> DataFrame:
    """Per author: posts with a signature, distinct signatures and the most used one."""
    signed = (posts.where(F.col("author").isNotNull())
              .select("author", signature_text(F.col("body")).alias("signature"))
              .where(F.col("signature").isNotNull()))
    per_sig = signed.groupBy("author", "signature").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_sig.withColumn(
        "r", F.row_number().over(Window.partitionBy("author")
                                 .orderBy(F.col("n").desc(), F.col("signature").asc())))
    return (ranked.groupBy("author")
            .agg(F.sum("n").alias("n_signed"), F.count(F.lit(1)).alias("n_distinct"),
                 F.min(F.when(F.col("r") == 1, F.col("signature"))).alias("top_signature")))


# ---- results stated as DuckDB SQL, over a view named post_rows ----

_TS = duck_post_time("post_date", "post_time")

POSTS_PER_BOARD_SQL = "SELECT board, count(*)::BIGINT AS n FROM post_rows GROUP BY board"

POSTS_PER_BOARD_DATE_SQL = f"""
SELECT board, CAST({_TS} AS DATE) AS post_date, count(*)::BIGINT AS n
FROM post_rows GROUP BY ALL"""

POSTS_PER_DATE_SQL = f"""
SELECT CAST({_TS} AS DATE) AS post_date, count(*)::BIGINT AS n FROM post_rows GROUP BY ALL"""

POSTS_PER_HOUR_OF_WEEK_SQL = f"""
SELECT CAST(dayofweek({_TS}) * 24 + hour({_TS}) AS INTEGER) AS hour_of_week, count(*)::BIGINT AS n
FROM post_rows GROUP BY ALL"""

POSTS_PER_AUTHOR_SQL = "SELECT author, count(*)::BIGINT AS n FROM post_rows GROUP BY author"

WORD_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({duck_message_words('body')}) AS word FROM post_rows) GROUP BY word"""

MESSAGE_LENGTH_HISTOGRAM_SQL = f"""
SELECT {duck_message_length('body')} AS length, count(*)::BIGINT AS n FROM post_rows GROUP BY ALL"""

MESSAGE_TOKENS_SQL = f"""
SELECT task_id, topic_id, post_no, CAST(pos - 1 AS INTEGER) AS pos, word
FROM (SELECT task_id, topic_id, post_no, unnest(ws) AS word,
             unnest(generate_series(1, len(ws))) AS pos
      FROM (SELECT *, {duck_message_words('body')} AS ws FROM post_rows))"""

MESSAGE_REPORT_SQL = f"""
WITH p AS (SELECT *, {_TS} AS ts, strftime(CAST({_TS} AS DATE), '%Y-%m-%d') AS d FROM post_rows)
SELECT 'GAME' AS tag, board AS key1, NULL::VARCHAR AS key2, count(*)::BIGINT AS n FROM p GROUP BY ALL
UNION ALL SELECT 'DATE', board, d, count(*)::BIGINT FROM p GROUP BY ALL
UNION ALL SELECT 'ALLDATE', d, NULL, count(*)::BIGINT FROM p GROUP BY ALL
UNION ALL SELECT 'TIME', CAST(dayofweek(ts) * 24 + hour(ts) AS VARCHAR), NULL, count(*)::BIGINT FROM p GROUP BY ALL
UNION ALL SELECT 'POSTCOUNT', author, NULL, count(*)::BIGINT FROM p GROUP BY ALL
UNION ALL SELECT 'TOTAL', word, NULL, count(*)::BIGINT
          FROM (SELECT unnest({duck_message_words('body')}) AS word FROM p) GROUP BY ALL
UNION ALL SELECT 'LENGTH', CAST({duck_message_length('body')} AS VARCHAR), NULL, count(*)::BIGINT FROM p GROUP BY ALL
"""

STRIP_POST_SIGNATURES_SQL = f"""
SELECT task_id, topic_id, post_no, author, {duck_cut('body')} AS body FROM post_rows"""

BOARD_HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH c AS (
  SELECT platform, board, CAST(dayofweek({_TS}) * 24 + hour({_TS}) AS INTEGER) AS hour_of_week,
         count(*)::BIGINT AS n
  FROM post_rows WHERE {_TS} IS NOT NULL GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY platform, board) AS share FROM c"""

DAILY_ACTIVE_AUTHORS_PER_BOARD_SQL = f"""
SELECT platform, board, CAST({_TS} AS DATE) AS post_date, count(*)::BIGINT AS n_posts,
       count(DISTINCT author)::BIGINT AS n_authors
FROM post_rows WHERE {_TS} IS NOT NULL GROUP BY ALL"""

CROSS_PLATFORM_BOARDS_SQL = """
SELECT board, count(DISTINCT platform)::BIGINT AS n_platforms,
       list_sort(list(DISTINCT platform)) AS platforms, count(*)::BIGINT AS n_posts
FROM post_rows GROUP BY board HAVING count(DISTINCT platform) >= 2"""

_WS = WHITESPACE_CLASS
SIGNATURE_USAGE_SQL = f"""
WITH s AS (
  SELECT author,
         regexp_replace(CASE WHEN strpos(body, '---') > 0 THEN substr(body, strpos(body, '---') + 3) END,
                        '^{_WS}+|{_WS}+$', '', 'g') AS signature
  FROM post_rows WHERE author IS NOT NULL
), c AS (
  SELECT author, signature, count(*)::BIGINT AS n FROM s
  WHERE signature IS NOT NULL AND length(signature) > 0 GROUP BY ALL
)
SELECT author, sum(n)::BIGINT AS n_signed, count(*)::BIGINT AS n_distinct,
       arg_min(signature, (-n, signature)) AS top_signature
FROM c GROUP BY author"""


_LITERAL_WORDS = (f"regexp_extract_all(regexp_replace({duck_lower('body')}, '[\\x21-\\x3F]', ' ', 'g'), "
                  f"'{TOKEN_PATTERN}')")

POSTS_PER_HOUR_OF_WEEK_LITERAL_SQL = f"""
SELECT CAST(dayofweek({_TS}) * 24 + hour({_TS}) AS INTEGER) AS hour_of_week,
       sum(CASE WHEN body <> '' THEN 2 ELSE 1 END)::BIGINT AS n
FROM post_rows GROUP BY ALL"""

WORD_FREQUENCY_LITERAL_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({_LITERAL_WORDS}) AS word FROM post_rows) GROUP BY word"""

MESSAGE_LENGTH_HISTOGRAM_LITERAL_SQL = f"""
SELECT CAST(coalesce(list_sum(list_transform({_LITERAL_WORDS}, lambda w: length(w) + 1)), 0) AS BIGINT) AS length,
       count(*)::BIGINT AS n
FROM post_rows GROUP BY ALL"""
