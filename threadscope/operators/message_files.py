"""Message files as text: import, ordered scans, search, segmentation, compaction and export.

Message files hold one message per line with eight tab-separated fields: platform, board,
title, author, post number, date, time and body. A file is one crawl task's output (posts of
each thread in order) or a merged file of shuffled lines, which can be very large.

Ordered scans over a file (the previous line, a running count) are never a window over a
whole file: lines are cut into chunks of consecutive line numbers, each chunk is scanned in
its own task, and a small per-chunk table carries what crosses a chunk boundary (the last
line of the chunk before, the running total so far). A file of any size therefore spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.timeparse import parse_post_time
from threadscope.operators.ordering import running_total
from threadscope.sources.plain_files import write_plain_files
from threadscope.sources.text import one_line

FIELD_NAMES = ["platform", "board", "title", "author", "post_no", "post_date", "post_time", "body"]
CHUNK_LINES = 1 << 16
FULL_SIZE = 500


def fields(line="line") -> Column:
    """The tab-separated fields of a line (trailing empty fields kept)."""
    return F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def parse_message_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a reject reason (``short``, ``bad_time`` or null) for every line."""
    f = fields("line")
    get = [f.getItem(i) for i in range(8)]
    posted_at = parse_post_time(get[5], get[6])
    reason = (F.when(F.size(f) < 8, F.lit("short"))
              .when(posted_at.isNull(), F.lit("bad_time")))
    return lines.select(
        "file_name", "line_no", "line",
        _null_if_empty(get[0]).alias("platform"), _null_if_empty(get[1]).alias("board"),
        _null_if_empty(get[2]).alias("title"), _null_if_empty(get[3]).alias("author"),
        get[4].try_cast("int").alias("post_no"), posted_at.alias("posted_at"),
        get[7].alias("body"), reason.alias("reject_reason"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: unusable lines with the reason they were set aside."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("file_name", "line_no", "line", F.col("reject_reason").alias("reason")))


def _chunked(df: DataFrame, chunk_lines: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))


def topic_sequence(rows: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Adds ``topic_seq``: a file's rows in line order form a new topic at its first row and
    whenever board or title changes or ``post_no`` does not rise.

    Chunked scan: the row before the first row of a chunk is the last row of the nearest
    earlier chunk; topic numbers continue from the chunk totals before it.
    """
    rows = _chunked(rows, chunk_lines)
    key = F.struct("board", "title", "post_no")
    per_file = Window.partitionBy("file_name").orderBy("_chunk")
    chunk_last = (rows.groupBy("file_name", "_chunk")
                  .agg(F.max_by(key, F.col("line_no")).alias("_last"))
                  .select("file_name", "_chunk", F.lag("_last").over(per_file).alias("_carry")))
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    prev = F.coalesce(F.lag(key).over(in_chunk), F.col("_carry"))
    flagged = (rows.join(chunk_last, ["file_name", "_chunk"])
               .withColumn("_prev", prev)
               .withColumn("_new", (F.col("_prev").isNull()
                                    | ~F.col("board").eqNullSafe(F.col("_prev.board"))
                                    | ~F.col("title").eqNullSafe(F.col("_prev.title"))
                                    | ~F.coalesce(F.col("post_no") > F.col("_prev.post_no"),
                                                  F.lit(False))).cast("int")))
    running = F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    with_running = flagged.withColumn("_run", running)
    before = (flagged.groupBy("file_name", "_chunk").agg(F.sum("_new").alias("_n"))
              .select("file_name", "_chunk",
                      F.coalesce(F.sum("_n").over(per_file.rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("_offset")))
    return (with_running.join(before, ["file_name", "_chunk"])
            .withColumn("topic_seq", (F.col("_offset") + F.col("_run")).cast("int"))
            .drop("_chunk", "_carry", "_prev", "_new", "_run", "_offset"))


MESSAGE_COLUMNS = ["file_name", "line_no", "topic_seq", "platform", "board", "title", "author",
                   "post_no", "posted_at", "body"]


def import_message_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed messages, quarantined lines) from message file lines."""
    parsed = parse_message_lines(lines)
    kept = parsed.where(F.col("reject_reason").isNull())
    return topic_sequence(kept).select(*MESSAGE_COLUMNS), rejected_lines(parsed)


def global_line_index(rows: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Adds ``i``, the 0-based position of each row in (file_name, line_no) order, and
    ``n_total``, the number of rows.

    Rows are counted per chunk of consecutive lines; a distributed running total over the
    chunk counts (one row per chunk) gives each chunk's first index, and a row number inside
    each chunk the rest.
    """
    rows = _chunked(rows, chunk_lines)
    counts = rows.groupBy("file_name", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = (running_total(counts, ["file_name", "_chunk"], "_n")
               .select("file_name", "_chunk", F.col("before").alias("_offset"),
                       F.col("total").alias("n_total")))
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    return (rows.join(offsets, ["file_name", "_chunk"])
            .withColumn("i", F.col("_offset") + F.row_number().over(in_chunk) - 1)
            .drop("_chunk", "_offset"))


def segment_threads(lines: DataFrame, size: int = FULL_SIZE, literal: bool = False) -> DataFrame:
    """Usable lines in (file_name, line_no) order cut into consecutive threads of ``size``.

    The trailing block of fewer than ``size`` lines is dropped; ``literal=True`` keeps it
    and marks every row with ``is_full``, as the original study read it.
    """
    usable = parse_message_lines(lines).where(F.col("reject_reason").isNull())
    indexed = global_line_index(usable.select("file_name", "line_no", "board", "author", "posted_at"))
    complete = F.floor(F.col("n_total") / size) * size
    columns = [F.floor(F.col("i") / size).cast("bigint").alias("thread"),
               F.pmod(F.col("i"), F.lit(size)).cast("int").alias("post_idx"),
               "file_name", "line_no", "board", "author", "posted_at"]
    if literal:
        return indexed.select(*columns, (F.col("i") < complete).alias("is_full"))
    return indexed.where(F.col("i") < complete).select(*columns)


def lines_before_match(lines: DataFrame, value: str = "500", before: int = 499) -> DataFrame:
    """Lines with an inner field equal to ``value``, plus the ``before`` lines ahead of each.

    A range semi-join: every hit covers ``[h - before, h]``; lines and hits meet on
    ``(file_name, bucket)`` with buckets of ``before + 1`` lines, each hit listed under the
    (at most two) buckets its range touches, so a file with many hits still spreads over
    many tasks and each line appears once.
    """
    width = before + 1
    f = fields("line")
    inner = F.slice(f, 2, F.greatest(F.size(f) - 2, F.lit(0)))
    hits = (lines.where(F.array_contains(inner, value))
            .select("file_name", F.col("line_no").alias("h")))
    hit_buckets = hits.select(
        "file_name", "h",
        F.explode(F.array_distinct(F.array(F.floor((F.col("h") - before) / width),
                                           F.floor(F.col("h") / width)))).alias("_b"))
    candidates = lines.withColumn("_b", F.floor(F.col("line_no") / width))
    cond = ((candidates["file_name"] == hit_buckets["file_name"])
            & (candidates["_b"] == hit_buckets["_b"])
            & candidates["line_no"].between(hit_buckets["h"] - before, hit_buckets["h"]))
    return candidates.join(hit_buckets, cond, "left_semi").select("file_name", "line_no", "line")


def counted_lines(lines: DataFrame, n_files: int = 8) -> DataFrame:
    """Each different line with its file and how often it occurs: ``file_no, line, times``.

    ``file_no`` depends on the line's text alone. Equal lines are counted where they are read, so one
    that occurs everywhere moves as one row of each task.
    """
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    return counted.select(F.pmod(F.hash("line"), F.lit(n_files)).cast("int").alias("file_no"), "line", "times")


def repeated_lines(counted: DataFrame, at_once: int = 1 << 16) -> DataFrame:
    """Every line as often as it occurs, in the order of files and lines (two steps of repeating
    keep each short)."""
    blocks = counted.orderBy("file_no", "line").select("file_no", "line", "times", F.explode(
        F.sequence(F.lit(0), F.col("times") - 1, F.lit(at_once))).alias("_from"))
    return blocks.select("file_no", "line", F.explode(F.sequence(
        F.lit(1), F.least(F.col("times") - F.col("_from"), F.lit(at_once)))).alias("_")).drop("_")


def compact_files(counted: DataFrame, folder: str, n_files: int = 8) -> None:
    """Writes the lines of :func:`counted_lines` as the files ``part-00000`` and so on, each sorted.

    All ``n_files`` are written, those without lines too."""
    every_file = counted.sparkSession.range(n_files).select(
        F.col("id").cast("int").alias("file_no"), F.lit(None).cast("string").alias("line"), F.lit(0).cast("long").alias("times"))
    named = counted.unionByName(every_file).withColumn("file_name", F.format_string("part-%05d", "file_no"))
    write_plain_files(named, folder, order="line")


def message_text_lines(posts: DataFrame) -> DataFrame:
    """Crawled messages as 8-field tab-separated lines, one per row, nulls as ''."""
    def field(c):
        return F.coalesce(one_line(F.col(c).cast("string")), F.lit(""))
    line = F.concat_ws("\t", *[field(c) for c in FIELD_NAMES])
    return posts.select("platform", "task_id", line.alias("line"))


def read_message_text(lines: DataFrame) -> DataFrame:
    """Messages from exported text lines (``platform, task_id, value``). Empty fields become
    null, but an empty body stays."""
    f = fields("value")
    names = {"board": 1, "title": 2, "author": 3, "post_no": 4, "post_date": 5, "post_time": 6}
    columns = [_null_if_empty(f.getItem(at)).alias(name) for name, at in names.items()]
    return (lines.select("platform", "task_id", *columns, f.getItem(7).alias("body"))
            .withColumn("post_no", F.col("post_no").try_cast("int")))


def file_thread_creators(lines: DataFrame, manifests: DataFrame, size: int = FULL_SIZE,
                         chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Per manifest and board, the threads of ``size`` usable lines and their creators' lines.

    A manifest's files follow each other in its own order. Lines are numbered through a running
    total over chunks, so neither a manifest nor a file has to fit in one task.
    """
    usable = parse_message_lines(lines).where(F.col("reject_reason").isNull()).select("file_name", "line_no", "board", "author")
    listed = manifests.select("manifest", F.col("line_no").alias("place"), "file_name")
    rows = _chunked(usable.join(listed, "file_name"), chunk_lines)
    chunk = ["manifest", "place", "_chunk"]
    totals = running_total(rows.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_n")), chunk, "_n")
    starts = totals.groupBy("manifest").agg(F.min("before").alias("_start"))
    offsets = totals.join(starts, "manifest").select(*chunk, (F.col("before") - F.col("_start")).alias("_offset"))
    number = F.col("_offset") + F.row_number().over(Window.partitionBy(*chunk).orderBy("line_no")) - 1
    numbered = rows.join(offsets, chunk).withColumn("i", number)
    per_thread = numbered.groupBy("manifest", F.floor(F.col("i") / size).alias("thread")).agg(
        F.min_by(F.struct("board", "author"), "i").alias("f"), F.count(F.lit(1)).alias("n"),
        F.collect_list(F.struct("author")).alias("authors")).where(F.col("n") == size)
    own = F.size(F.filter("authors", lambda a: a["author"].eqNullSafe(F.col("f.author"))))
    return (per_thread.select("manifest", "f.board", own.cast("long").alias("own"))
            .groupBy("manifest", "board").agg(F.count(F.lit(1)).alias("n_threads"), F.sum("own").alias("creator_posts"))
            .withColumn("mean_creator_posts", F.col("creator_posts") / F.col("n_threads")))


def manifest_files(lines: DataFrame, thread_lines: DataFrame) -> DataFrame:
    """The lines of all message files. They lie in two tables; where both hold a file name,
    ``thread_lines`` counts."""
    columns = ["file_name", "line_no", "line"]
    others = lines.select(*columns).join(thread_lines.select("file_name").distinct(), "file_name", "left_anti")
    return thread_lines.select(*columns).unionByName(others)


def read_manifest(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of every file that a manifest names, in the manifest's order, then line order.

    Files on no manifest are left out before anything is sorted.
    """
    named = manifests.select("manifest", F.col("line_no").alias("file_no"), "file_name")
    return (files.join(named, "file_name").select("manifest", "file_no", "file_name", "line_no", "line")
            .orderBy("manifest", "file_no", "line_no"))


# ---- results stated as DuckDB SQL, over views named after the tables ----

def _duck_parsed() -> str:
    from threadscope.functions.timeparse import duck_post_time
    f = "string_split(line, chr(9))"
    ts = duck_post_time(f"{f}[6]", f"{f}[7]")
    return f"""parsed AS (
  SELECT file_name, line_no, line, len({f}) AS nf,
         nullif({f}[1], '') AS platform, nullif({f}[2], '') AS board, nullif({f}[3], '') AS title,
         nullif({f}[4], '') AS author, TRY_CAST({f}[5] AS INTEGER) AS post_no,
         CASE WHEN len({f}) >= 8 THEN {ts} END AS posted_at, {f}[8] AS body
  FROM message_lines
), usable AS (SELECT * FROM parsed WHERE nf >= 8 AND posted_at IS NOT NULL)"""


IMPORT_MESSAGE_LINES_SQL = f"""
WITH {_duck_parsed()}, flagged AS (
  SELECT *, CASE WHEN lag(line_no) OVER w IS NULL
                   OR board IS DISTINCT FROM lag(board) OVER w
                   OR title IS DISTINCT FROM lag(title) OVER w
                   OR NOT coalesce(post_no > lag(post_no) OVER w, false) THEN 1 ELSE 0 END AS new_topic
  FROM usable WINDOW w AS (PARTITION BY file_name ORDER BY line_no)
)
SELECT file_name, line_no,
       CAST(sum(new_topic) OVER (PARTITION BY file_name ORDER BY line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS topic_seq,
       platform, board, title, author, post_no, posted_at, body
FROM flagged"""

SEGMENT_THREADS_SQL = f"""
WITH {_duck_parsed()}, numbered AS (
  SELECT *, row_number() OVER (ORDER BY file_name COLLATE "C", line_no) - 1 AS i,
         count(*) OVER () AS n FROM usable
)
SELECT CAST(i // 500 AS BIGINT) AS thread, CAST(i % 500 AS INTEGER) AS post_idx, file_name, line_no,
       board, author, posted_at
FROM numbered WHERE i < (n // 500) * 500"""

LINES_BEFORE_MATCH_SQL = """
WITH f AS (SELECT file_name, line_no, line, string_split(line, chr(9)) AS fs FROM message_lines),
hits AS (SELECT file_name, line_no AS h FROM f
         WHERE len(fs) >= 3 AND list_contains(fs[2:len(fs) - 1], '500'))
SELECT file_name, line_no, line FROM message_lines l
WHERE EXISTS (SELECT 1 FROM hits WHERE hits.file_name = l.file_name AND l.line_no BETWEEN h - 499 AND h)"""

READ_MANIFEST_FILES_SQL = """
WITH files AS (SELECT * FROM thread_files UNION ALL
               SELECT * FROM message_lines WHERE file_name NOT IN (SELECT file_name FROM thread_files WHERE file_name IS NOT NULL))
SELECT manifest, m.line_no AS file_no, file_name, f.line_no, line FROM manifests m JOIN files f USING (file_name)"""

EXPORT_MESSAGE_TEXT_SQL = """
SELECT platform, task_id, concat_ws(chr(9),
  coalesce(translate(platform, chr(9) || chr(13) || chr(10), '   '), ''),
  coalesce(translate(board, chr(9) || chr(13) || chr(10), '   '), ''),
  coalesce(translate(title, chr(9) || chr(13) || chr(10), '   '), ''),
  coalesce(translate(author, chr(9) || chr(13) || chr(10), '   '), ''),
  coalesce(CAST(post_no AS VARCHAR), ''),
  coalesce(translate(post_date, chr(9) || chr(13) || chr(10), '   '), ''),
  coalesce(translate(post_time, chr(9) || chr(13) || chr(10), '   '), ''),
  coalesce(translate(body, chr(9) || chr(13) || chr(10), '   '), '')) AS line
FROM post_rows"""

_SEGMENTED_NEAR_MATCH_SQL = SEGMENT_THREADS_SQL.replace(
    "FROM message_lines", f"FROM ({LINES_BEFORE_MATCH_SQL})")

THREAD_STUDY_FROM_FILES_SQL = f"""
WITH seg AS ({_SEGMENTED_NEAR_MATCH_SQL}),
starts AS (SELECT thread, posted_at AS t0 FROM seg WHERE post_idx = 0),
n AS (SELECT count(*) AS n FROM starts),
pace AS (
  SELECT post_idx AS idx, sum(coalesce(date_diff('second', t0, posted_at), 0)) AS total
  FROM seg JOIN starts USING (thread) GROUP BY post_idx
), c AS (SELECT thread, author, count(*) AS c FROM seg GROUP BY ALL),
r AS (SELECT row_number() OVER (PARTITION BY thread ORDER BY c DESC) - 1 AS k, c FROM c),
ranks AS (SELECT k AS idx, sum(c) AS total FROM r GROUP BY k)
SELECT 'pace' AS curve, CAST(i.idx AS INTEGER) AS idx,
       CASE WHEN (SELECT n FROM n) > 0 THEN coalesce(pace.total, 0) / (SELECT n FROM n) END AS value
FROM range(500) i(idx) LEFT JOIN pace ON pace.idx = i.idx
UNION ALL
SELECT 'contributors', CAST(i.idx AS INTEGER),
       CASE WHEN (SELECT n FROM n) > 0 THEN coalesce(ranks.total, 0) / (SELECT n FROM n) END
FROM range(500) i(idx) LEFT JOIN ranks ON ranks.idx = i.idx"""
