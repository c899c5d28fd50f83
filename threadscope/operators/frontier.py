"""The crawl frontier as tables: board lists, task lists, shards, resumption and audit.

A crawl is planned and resumed entirely from stored data: catalog pages give the board
list, probe pages give each board's page count, the task log says which tasks finished.
Every step is a relational job (distinct, semi/anti join, window, aggregation), so planning
a crawl of millions of board pages is an ordinary Spark job and never a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions import html as H

DEFAULT_SHARDS = 16


def board_list(pages: DataFrame) -> DataFrame:
    """Each platform's distinct board links from catalog pages, numbered 1.. in byte order.

    The catalog has a fixed, small number of pages, so the numbering window (one partition
    per platform) sorts only board links.
    """
    links = (pages.where((F.col("kind") == "catalog") & F.col("html").isNotNull())
             .select("platform", F.explode(H.catalog_board_links("html")).alias("link"))
             .distinct())
    number = F.row_number().over(Window.partitionBy("platform").orderBy("link"))
    return links.select("platform", number.cast("int").alias("board_id"), "link")


def probe_page_counts(pages: DataFrame) -> DataFrame:
    """``platform, link, n_pages`` from the latest good probe of each board that has a count."""
    probes = (pages.where((F.col("kind") == "probe") & (F.col("status") == 200)
                          & F.col("html").isNotNull())
              .select("platform", F.col("url").alias("link"), "fetched_at", "page_id",
                      H.count_after_first("html").alias("n_pages"))
              .where(F.col("n_pages").isNotNull()))
    return probes.groupBy("platform", "link").agg(
        F.max_by("n_pages", F.struct("fetched_at", "page_id")).alias("n_pages"))


def plan_board_tasks(boards: DataFrame, counts: DataFrame) -> DataFrame:
    """One task per board page ``0..N-1``; boards without a count or with ``N = 0`` give none."""
    joined = boards.join(counts, ["platform", "link"]).where(F.col("n_pages") > 0)
    pages = joined.select("platform", "board_id", "link",
                          F.explode(F.sequence(F.lit(0), F.col("n_pages") - 1)).alias("page"))
    return pages.select(
        "platform",
        F.concat_ws("-", F.col("board_id").cast("string"), F.col("page").cast("string")).alias("task_id"),
        H.page_url("link", "page").alias("url"),
        F.col("page").cast("int").alias("page"))


def shard_tasks(tasks: DataFrame, n_shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Distinct task lines with a stable shard number from a hash of the three values."""
    distinct = tasks.select("task_id", "url", "platform").distinct()
    shard = F.pmod(F.xxhash64("task_id", "url", "platform"), F.lit(n_shards)).cast("int")
    return distinct.withColumn("shard", shard)


def finished_tasks(events: DataFrame) -> DataFrame:
    """``platform, task_id`` of every task with at least one ``finish`` event."""
    return events.where(F.col("event") == "finish").select("platform", "task_id").distinct()


def pending_tasks(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Task lines whose task never finished; repeated lines stay repeated."""
    return (tasks.select("task_id", "url", "platform")
            .join(finished_tasks(events), ["platform", "task_id"], "left_anti")
            .select("task_id", "url", "platform"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: repeated deliveries of an event are identical copies."""
    return events.dropDuplicates(["event_id"])


def stalled_tasks(events: DataFrame) -> DataFrame:
    """Starts whose next event of the same task (by log time, then id) is not an end."""
    order = Window.partitionBy("platform", "task_id").orderBy("logged_at", "event_id")
    nxt = F.lead("event").over(order)
    marked = distinct_events(events).withColumn("_next", nxt)
    return (marked.where((F.col("event") == "start")
                         & (F.col("_next").isNull() | ~F.col("_next").isin("finish", "fail")))
            .select("platform", "task_id", "url", "host", "attempt",
                    F.col("logged_at").alias("started_at")))


def crawl_stats_per_task(pages: DataFrame, literal: bool = False) -> DataFrame:
    """Topics and topic pages attempted per task, failures and refetches included.

    ``literal=True`` floors the ratio, as the original job's integer division did.
    """
    topics = pages.where((F.col("kind") == "topic") & F.col("task_id").isNotNull())
    stats = topics.groupBy("platform", "task_id").agg(
        F.countDistinct(H.topic_of_url("url")).alias("n_topics"),
        F.count(F.lit(1)).alias("n_pages"))
    ratio = F.col("n_pages") / F.col("n_topics")
    if literal:
        ratio = F.floor(ratio).cast("double")
    return stats.withColumn("pages_per_topic", ratio.cast("double"))


def crawl_progress_by_platform(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Listed tasks per platform split by their furthest state: finished, failed, started."""
    listed = tasks.select("platform", "task_id").distinct()
    state = events.groupBy("platform", "task_id").agg(
        F.max((F.col("event") == "finish").cast("int")).alias("fin"),
        F.max((F.col("event") == "fail").cast("int")).alias("fail"),
        F.max((F.col("event") == "start").cast("int")).alias("start"))
    per_task = listed.join(state, ["platform", "task_id"], "left")
    fin = F.coalesce(F.col("fin"), F.lit(0)) == 1
    fail = ~fin & (F.coalesce(F.col("fail"), F.lit(0)) == 1)
    started = ~fin & ~fail & (F.coalesce(F.col("start"), F.lit(0)) == 1)
    untouched = ~fin & ~fail & ~started
    out = per_task.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count(F.when(fin, 1)).alias("n_finished"),
        F.count(F.when(fail, 1)).alias("n_failed"),
        F.count(F.when(started, 1)).alias("n_started"),
        F.count(F.when(untouched, 1)).alias("n_untouched"))
    return out.withColumn("done_share", (F.col("n_finished") / F.col("n_tasks")).cast("double"))


def task_durations(events: DataFrame) -> DataFrame:
    """Each finish with its duration since the latest start of the same attempt before it.

    One window per attempt carries the last start time forward (starts sort before a finish
    logged at the same instant), so no join is needed.
    """
    is_start = F.col("event") == "start"
    order = (Window.partitionBy("platform", "task_id", "attempt")
             .orderBy(F.col("logged_at"), F.when(is_start, 0).otherwise(1), F.col("event_id"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_start = F.last(F.when(is_start, F.col("logged_at")), ignorenulls=True).over(order)
    marked = distinct_events(events).withColumn("_start", last_start)
    return (marked.where((F.col("event") == "finish") & F.col("_start").isNotNull())
            .select("platform", "task_id", "attempt", "host",
                    (F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("logged_at")) / 1e6)
                    .alias("seconds")))


def task_duration_stats(events: DataFrame) -> DataFrame:
    return task_durations(events).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_finished"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.sum("seconds").alias("total_seconds"))


def fetch_failure_summary(pages: DataFrame) -> DataFrame:
    """Fetches, failures, urls and lost urls per platform and page kind.

    Pre-aggregated per url first, so the second aggregation sees one row per url.
    """
    failed = F.col("status").isNull() | (F.col("status") != 200) | F.col("html").isNull()
    per_url = pages.select("platform", "kind", "url", failed.alias("failed")).groupBy(
        "platform", "kind", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("failed").cast("long")).alias("n_failed"),
        F.min(F.col("failed").cast("int")).alias("all_failed"))
    out = per_url.groupBy("platform", "kind").agg(
        F.sum("n").alias("n_fetches"),
        F.sum("n_failed").alias("n_failed"),
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("all_failed").cast("long").alias("n_urls_lost"))
    return out.withColumn("failure_rate", (F.col("n_failed") / F.col("n_fetches")).cast("double"))


# ---- results stated as DuckDB SQL, over views named after the tables ----

_DISTINCT_EVENTS = "(SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)"

BOARD_LIST_SQL = r"""
WITH lines AS (
  SELECT platform, page_id, l.line, l.i
  FROM fetched_pages, LATERAL (SELECT unnest(string_split(html, chr(10))) AS line,
                                      generate_subscripts(string_split(html, chr(10)), 1) AS i) l
  WHERE kind = 'catalog' AND html IS NOT NULL AND contains(l.line, '/boards/')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY i) AS k FROM lines
), links AS (
  SELECT DISTINCT platform, regexp_extract(line, '"([^"]*)"', 1) AS link FROM ranked
  WHERE k > 1 AND regexp_extract(line, '^\s*(\S+)', 1) = '<td><a' AND regexp_matches(line, '"[^"]*"')
)
SELECT platform, CAST(row_number() OVER (PARTITION BY platform ORDER BY link COLLATE "C") AS INTEGER) AS board_id, link
FROM links"""

PLAN_BOARD_TASKS_SQL = f"""
WITH boards AS ({BOARD_LIST_SQL}),
probes AS (
  SELECT platform, url AS link,
         TRY_CAST(regexp_extract(substr(html, strpos(html, 'Page 1 of ') + 10, 24), '^(\\d+)', 1) AS INTEGER) AS n,
         fetched_at, page_id
  FROM fetched_pages WHERE kind = 'probe' AND status = 200 AND html IS NOT NULL
       AND strpos(html, 'Page 1 of ') > 0
), counts AS (
  SELECT platform, link, arg_max(n, (fetched_at, page_id)) AS n FROM probes WHERE n IS NOT NULL GROUP BY ALL
)
SELECT platform, board_id || '-' || p AS task_id, link || '?page=' || p AS url, CAST(p AS INTEGER) AS page
FROM boards JOIN counts USING (platform, link), range(n) r(p)
WHERE n > 0"""

RESUME_PENDING_TASKS_SQL = """
SELECT task_id, url, platform FROM crawl_tasks t
WHERE NOT EXISTS (SELECT 1 FROM task_events e WHERE e.event = 'finish'
                  AND e.platform = t.platform AND e.task_id = t.task_id)"""

STALLED_TASKS_SQL = f"""
WITH e AS (
  SELECT *, lead(event) OVER (PARTITION BY platform, task_id ORDER BY logged_at, event_id) AS nxt
  FROM {_DISTINCT_EVENTS}
)
SELECT platform, task_id, url, host, attempt, logged_at AS started_at FROM e
WHERE event = 'start' AND (nxt IS NULL OR nxt NOT IN ('finish', 'fail'))"""

CRAWL_STATS_PER_TASK_SQL = r"""
SELECT platform, task_id, count(DISTINCT regexp_replace(url, '\?page=\d+$', ''))::BIGINT AS n_topics,
       count(*)::BIGINT AS n_pages,
       count(*) / count(DISTINCT regexp_replace(url, '\?page=\d+$', '')) AS pages_per_topic
FROM fetched_pages WHERE kind = 'topic' AND task_id IS NOT NULL GROUP BY ALL"""

CRAWL_PROGRESS_BY_PLATFORM_SQL = """
WITH t AS (SELECT DISTINCT platform, task_id FROM crawl_tasks),
s AS (
  SELECT t.platform,
         CASE WHEN bool_or(e.event = 'finish') THEN 'finished'
              WHEN bool_or(e.event = 'fail') THEN 'failed'
              WHEN bool_or(e.event = 'start') THEN 'started' ELSE 'untouched' END AS state
  FROM t LEFT JOIN task_events e USING (platform, task_id) GROUP BY t.platform, t.task_id
)
SELECT platform, count(*)::BIGINT AS n_tasks,
       count(*) FILTER (WHERE state = 'finished')::BIGINT AS n_finished,
       count(*) FILTER (WHERE state = 'failed')::BIGINT AS n_failed,
       count(*) FILTER (WHERE state = 'started')::BIGINT AS n_started,
       count(*) FILTER (WHERE state = 'untouched')::BIGINT AS n_untouched,
       count(*) FILTER (WHERE state = 'finished') / count(*) AS done_share
FROM s GROUP BY platform"""

TASK_DURATION_STATS_SQL = f"""
WITH e AS {_DISTINCT_EVENTS},
d AS (
  SELECT f.host, epoch_us(f.logged_at) - max(epoch_us(s.logged_at)) AS us
  FROM e f JOIN e s ON s.platform = f.platform AND s.task_id = f.task_id AND s.attempt = f.attempt
       AND s.event = 'start' AND s.logged_at <= f.logged_at
  WHERE f.event = 'finish' GROUP BY f.event_id, f.host, f.logged_at
)
SELECT host, count(*)::BIGINT AS n_finished, avg(us / 1e6) AS mean_seconds, max(us / 1e6) AS max_seconds,
       sum(us / 1e6) AS total_seconds
FROM d GROUP BY host"""

FETCH_FAILURE_SUMMARY_SQL = """
WITH f AS (
  SELECT platform, kind, url, (status IS NULL OR status <> 200 OR html IS NULL) AS failed FROM fetched_pages
), u AS (
  SELECT platform, kind, url, count(*) AS n, count(*) FILTER (WHERE failed) AS nf, bool_and(failed) AS lost
  FROM f GROUP BY ALL
)
SELECT platform, kind, sum(n)::BIGINT AS n_fetches, sum(nf)::BIGINT AS n_failed, count(*)::BIGINT AS n_urls,
       count(*) FILTER (WHERE lost)::BIGINT AS n_urls_lost, sum(nf) / sum(n) AS failure_rate
FROM u GROUP BY ALL"""


def catalog_pages(seeds: DataFrame) -> DataFrame:
    """One url per catalog page ``0..n_pages-1`` of each seed ``platform, catalog, n_pages``.

    Page 0 is the bare catalog link; the others end in ``?page=N``. Seeds without pages give
    no rows.
    """
    pages = (seeds.where(F.col("n_pages") > 0)
             .select("platform", "catalog",
                     F.explode(F.sequence(F.lit(0), F.col("n_pages") - 1)).alias("page")))
    return pages.select("platform", F.col("page").cast("int").alias("page"),
                        F.when(F.col("page") == 0, F.col("catalog"))
                        .otherwise(H.page_url("catalog", "page")).alias("url"))


def catalog_seeds(pages: DataFrame) -> DataFrame:
    """Seeds from stored catalog fetches: per platform its catalog link and the number of
    catalog pages it has been seen to have (highest page number fetched, plus one)."""
    catalog = pages.where(F.col("kind") == "catalog")
    return catalog.groupBy("platform").agg(
        F.min(H.topic_of_url("url")).alias("catalog"),
        (F.max("page_no") + 1).alias("n_pages"))
