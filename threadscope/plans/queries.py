"""One job per published query: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the crawl tables as ``<name>.parquet``. Jobs that publish
files (reports, work lists, tables) write them to a new folder below the session's output
root (see :mod:`threadscope.session`) and return the published rows.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from threadscope.operators import (approx, as_of, audiences, authors, canonical, contrasts, crawl_output, fetching, frontier,
                                   graph, lexicon, lookalikes, message_files, message_stats, search_index, similarity,
                                   task_versions, threads, topics)
from threadscope.session import cut_lineage, new_output_dir, output_dir, prepare_session
from threadscope.sources import text
from threadscope.sources.tables import read_table


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "post_rows")


def _canon(spark: SparkSession, base_dir: str) -> DataFrame:
    return canonical.canonical_posts(_posts(spark, base_dir))


# ---- message statistics --------------------------------------------------------------------

def posts_per_board(spark, base_dir):
    return message_stats.posts_per_board(_posts(spark, base_dir))


def posts_per_board_date(spark, base_dir):
    return message_stats.posts_per_board_date(_posts(spark, base_dir))


def posts_per_date(spark, base_dir):
    return message_stats.posts_per_date(_posts(spark, base_dir))


def posts_per_hour_of_week(spark, base_dir):
    return message_stats.posts_per_hour_of_week(_posts(spark, base_dir))


def posts_per_hour_of_week_literal(spark, base_dir):
    return message_stats.posts_per_hour_of_week(_posts(spark, base_dir), literal=True)


def posts_per_author(spark, base_dir):
    return message_stats.posts_per_author(_posts(spark, base_dir))


def word_frequency(spark, base_dir):
    return message_stats.word_frequency(_posts(spark, base_dir))


def word_frequency_literal(spark, base_dir):
    return message_stats.word_frequency(_posts(spark, base_dir), literal=True)


def message_length_histogram(spark, base_dir):
    return message_stats.message_length_histogram(_posts(spark, base_dir))


def message_length_histogram_literal(spark, base_dir):
    return message_stats.message_length_histogram(_posts(spark, base_dir), literal=True)


def message_tokens(spark, base_dir):
    return message_stats.message_tokens(_posts(spark, base_dir))


def strip_post_signatures(spark, base_dir):
    return message_stats.strip_post_signatures(_posts(spark, base_dir))


def board_hour_of_week_profile(spark, base_dir):
    return message_stats.board_hour_of_week_profile(_posts(spark, base_dir))


def daily_active_authors_per_board(spark, base_dir):
    return message_stats.daily_active_authors_per_board(_posts(spark, base_dir))


def cross_platform_boards(spark, base_dir):
    return message_stats.cross_platform_boards(_posts(spark, base_dir))


def signature_usage(spark, base_dir):
    return message_stats.signature_usage(_posts(spark, base_dir))


# ---- lexicon --------------------------------------------------------------------------------

def lexicon_author_totals(spark, base_dir):
    return lexicon.lexicon_author_totals(_posts(spark, base_dir))


def lexicon_author_words(spark, base_dir):
    return lexicon.lexicon_author_words(_posts(spark, base_dir))


def lexicon_rate_per_board(spark, base_dir):
    return lexicon.lexicon_rate_per_board(_posts(spark, base_dir))


# ---- canonical messages ---------------------------------------------------------------------

def dedupe_posts(spark, base_dir, out_path: str | None = None):
    """Writes the canonical message table, replacing an earlier one, and returns it as stored."""
    out_path = out_path or output_dir(spark, "canonical_messages", base_dir)
    canonical.dedupe_posts(_posts(spark, base_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _long_topics(spark, base_dir, size: int = threads.FULL_SIZE):
    """Canonical posts of the topics that may be full threads."""
    return canonical.canonical_posts(_posts(spark, base_dir), reaching=size)


def summarize_topics(spark, base_dir):
    return threads.summarize_topics(_canon(spark, base_dir))


# ---- full-thread study and topic profiles --------------------------------------------------

def full_threads(spark, base_dir):
    return threads.full_threads(_long_topics(spark, base_dir))


def thread_pace_curve(spark, base_dir, tz: str | None = None):
    return threads.thread_pace_curve(threads.full_thread_rows(_long_topics(spark, base_dir)), tz=tz)


def contributor_rank_curve(spark, base_dir):
    return threads.contributor_rank_curve(threads.full_thread_rows(_long_topics(spark, base_dir)))


def creator_posts_per_thread(spark, base_dir):
    return threads.creator_posts_per_thread(threads.full_thread_rows(_long_topics(spark, base_dir)))


def full_threads_per_board(spark, base_dir):
    return threads.full_threads_per_board(threads.full_thread_rows(_long_topics(spark, base_dir)))


def thread_lifetime_per_topic(spark, base_dir):
    return threads.thread_lifetime_per_topic(_canon(spark, base_dir))


def post_number_gaps(spark, base_dir):
    return threads.post_number_gaps(_canon(spark, base_dir))


def reply_gap_stats_per_board(spark, base_dir):
    return threads.reply_gap_stats_per_board(_canon(spark, base_dir))


# ---- user and board profiles ---------------------------------------------------------------

def author_activity_summary(spark, base_dir):
    return authors.author_activity_summary(_canon(spark, base_dir))


def author_sessions(spark, base_dir):
    return authors.author_sessions(_canon(spark, base_dir))


def monthly_new_authors(spark, base_dir):
    return authors.monthly_new_authors(_canon(spark, base_dir))


def author_retention_cohorts(spark, base_dir):
    return authors.author_retention_cohorts(_canon(spark, base_dir))


def board_activity_ranking(spark, base_dir):
    return authors.board_activity_ranking(_canon(spark, base_dir))


def top_authors_per_board(spark, base_dir):
    return authors.top_authors_per_board(_canon(spark, base_dir))


# ---- crawl planning, resumption and audit --------------------------------------------------

def _pages(spark, base_dir):
    prepare_session(spark)
    return read_table(spark, base_dir, "fetched_pages")


def _tasks(spark, base_dir):
    prepare_session(spark)
    return read_table(spark, base_dir, "crawl_tasks")


def _events(spark, base_dir):
    prepare_session(spark)
    return read_table(spark, base_dir, "task_events")


def build_board_list(spark, base_dir, out_path: str | None = None):
    """Writes each platform's numbered board list as ``board_id link platform`` lines and
    returns the list."""
    out_path = out_path or output_dir(spark, "board_list", base_dir)
    boards = frontier.board_list(_pages(spark, base_dir))
    boards = cut_lineage(boards)
    text.write_work_list(boards, out_path, ["board_id", "link", "platform"])
    return boards.select("platform", "board_id", "link")


def plan_board_tasks(spark, base_dir, out_path: str | None = None):
    """Writes one ``task_id url platform`` line per board page and returns the task rows."""
    out_path = out_path or output_dir(spark, "task_list", base_dir)
    pages = _pages(spark, base_dir)
    tasks = frontier.plan_board_tasks(frontier.board_list(pages), frontier.probe_page_counts(pages))
    tasks = cut_lineage(tasks)
    text.write_work_list(tasks, out_path, ["task_id", "url", "platform"])
    return tasks.select("platform", "task_id", "url", "page")


def shard_crawl_tasks(spark, base_dir, n_shards: int = frontier.DEFAULT_SHARDS,
                      out_path: str | None = None):
    """Writes each shard's distinct task lines as its own file set (one unit of work per
    shard folder) and returns ``task_id, url, platform, shard``."""
    out_path = out_path or output_dir(spark, "task_shards", base_dir)
    sharded = frontier.shard_tasks(_tasks(spark, base_dir), n_shards)
    sharded = cut_lineage(sharded)
    text.write_shards(sharded, out_path, ["task_id", "url", "platform"], "shard", n_shards)
    return sharded.select("task_id", "url", "platform", "shard")


def resume_pending_tasks(spark, base_dir, out_path: str | None = None):
    """Writes the tasks without a finish event as the next task list and returns them."""
    out_path = out_path or output_dir(spark, "pending_tasks", base_dir)
    pending = frontier.pending_tasks(_tasks(spark, base_dir), _events(spark, base_dir))
    pending = cut_lineage(pending)
    text.write_work_list(pending, out_path, ["task_id", "url", "platform"])
    return pending.select("task_id", "url", "platform")


def stalled_tasks(spark, base_dir):
    return frontier.stalled_tasks(_events(spark, base_dir))


def crawl_stats_per_task(spark, base_dir):
    return frontier.crawl_stats_per_task(_pages(spark, base_dir))


def crawl_stats_per_task_literal(spark, base_dir):
    return frontier.crawl_stats_per_task(_pages(spark, base_dir), literal=True)


def crawl_progress_by_platform(spark, base_dir):
    return frontier.crawl_progress_by_platform(_tasks(spark, base_dir), _events(spark, base_dir))


def task_duration_stats(spark, base_dir):
    return frontier.task_duration_stats(_events(spark, base_dir))


def fetch_failure_summary(spark, base_dir):
    return frontier.fetch_failure_summary(_pages(spark, base_dir))


# ---- extraction from stored pages ----------------------------------------------------------


def read_messages_as_of(spark, base_dir, as_of: str = "2012-02-15 00:00:00", out_path: str | None = None):
    """Stores the crawl output in versions and returns the messages that were current at ``as_of``."""
    out_path = out_path or new_output_dir(spark, "message_versions", base_dir)
    task_versions.store_outputs(_posts(spark, base_dir), out_path)
    return task_versions.read_outputs(spark, out_path, as_of).select(*canonical.POST_COLUMNS)


def fetch_pages_with_retries(spark, base_dir, max_tries: int = 3, store: str | None = None):
    """Fetches every planned or stored request, answered from the stored fetches, and returns one
    page or failure for each. A run over an earlier ``store`` goes on where that one stopped."""
    pages = _pages(spark, base_dir)
    requests = fetching.replayed_requests(_tasks(spark, base_dir), pages, max_tries)
    return fetching.fetch_pages(requests, fetching.replayed_fetch, store or new_output_dir(spark, "fetches", base_dir),
                                max_tries, pause=0)


# ---- message files, topic summaries and reports --------------------------------------------

def _lines(spark, base_dir):
    prepare_session(spark)
    return read_table(spark, base_dir, "message_lines")


def _topic_rows(spark, base_dir):
    prepare_session(spark)
    return read_table(spark, base_dir, "topic_rows")


def import_message_lines(spark, base_dir, out_path: str | None = None):
    """Writes the typed message table and the quarantined lines (``messages/`` and
    ``rejected/`` below the output folder) and returns the typed messages."""
    out_path = out_path or output_dir(spark, "imported_messages", base_dir)
    messages, rejected = message_files.import_message_lines(_lines(spark, base_dir))
    messages.write.mode("overwrite").parquet(f"{out_path}/messages")
    rejected.write.mode("overwrite").parquet(f"{out_path}/rejected")
    return spark.read.parquet(f"{out_path}/messages")


def import_topic_rows(spark, base_dir, out_path: str | None = None):
    """Writes the typed topic table and returns it as read back."""
    out_path = out_path or output_dir(spark, "topics", base_dir)
    topics_df = topics.import_topic_rows(_topic_rows(spark, base_dir))
    topics_df.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def compact_message_files(spark, base_dir, n_files: int = 8, out_path: str | None = None):
    """Writes the lines as ``n_files`` text files (file ``k`` holds ``file_no = k``), sorted by
    line within each, and returns ``file_no, line``."""
    out_path = out_path or new_output_dir(spark, "compacted", base_dir)
    counted = cut_lineage(message_files.counted_lines(_lines(spark, base_dir), n_files))
    message_files.compact_files(counted, out_path, n_files)
    return message_files.repeated_lines(counted)


def export_message_text(spark, base_dir, out_path: str | None = None):
    """Writes one text file set per (platform, task_id) folder; a rerun replaces only the
    folders of the tasks it exports. Returns ``platform, task_id, line``."""
    out_path = out_path or output_dir(spark, "message_text", base_dir)
    lines = cut_lineage(message_files.message_text_lines(_posts(spark, base_dir)))
    text.write_lines_by_partition(lines, out_path, ["platform", "task_id"])
    return lines


def upsert_crawl_output(spark, base_dir, out_path: str | None = None):
    """Applies the crawl output to a message table kept by task and returns the table."""
    out_path = out_path or output_dir(spark, "crawl_output", base_dir)
    crawl_output.upsert_task_outputs(spark, _posts(spark, base_dir), out_path)
    return crawl_output.read_messages(spark, out_path)


def lexicon_report(spark, base_dir, out_path: str | None = None):
    """Writes ``SINGLE word n`` lines and returns ``word, n``."""
    out_path = out_path or output_dir(spark, "lexicon_report", base_dir)
    counts = cut_lineage(lexicon.lexicon_word_counts(_posts(spark, base_dir)))
    text.write_tagged_report(counts.select(F.lit("SINGLE").alias("tag"), "word", "n"), out_path,
                             ["tag", "word", "n"])
    return counts


def topic_report(spark, base_dir, out_path: str | None = None):
    """Writes ``TAG key n`` lines and returns ``tag, key, n``."""
    out_path = out_path or output_dir(spark, "topic_report", base_dir)
    report = cut_lineage(topics.topic_report(topics.import_topic_rows(_topic_rows(spark, base_dir))))
    text.write_tagged_report(report, out_path, ["tag", "key", "n"])
    return report


def message_report(spark, base_dir, out_path: str | None = None):
    """Writes ``TAG key1 [key2] n`` lines sorted by key within each file; returns the rows."""
    out_path = out_path or output_dir(spark, "message_report", base_dir)
    report = cut_lineage(message_stats.message_report(_posts(spark, base_dir)))
    text.write_tagged_report(report, out_path, ["tag", "key1", "key2", "n"], used_by={"key2": ["DATE"]})
    return report


def message_report_literal(spark, base_dir):
    return message_stats.message_report(_posts(spark, base_dir), literal=True)


def lines_before_match(spark, base_dir, value: str = "500", before: int = 499):
    return message_files.lines_before_match(_lines(spark, base_dir), value, before)


def segment_threads(spark, base_dir, size: int = message_files.FULL_SIZE):
    return message_files.segment_threads(_lines(spark, base_dir), size)


def _manifest_files(spark, base_dir):
    return message_files.manifest_files(_lines(spark, base_dir), read_table(spark, base_dir, "thread_files"))


def read_manifest_files(spark, base_dir):
    """Lines of only the message files that manifests name, in manifest order, then line order."""
    return message_files.read_manifest(read_table(spark, base_dir, "manifests"), _manifest_files(spark, base_dir))


def full_thread_study(spark, base_dir, size: int = threads.FULL_SIZE, out_path: str | None = None):
    """The full-thread study in one job: full threads are selected first, then the pace and
    contributor-rank curves are written as ``idx value`` lines (``pace/``,
    ``contributors/``) beside the creator-posts figure and full threads per board.
    Returns ``curve, idx, value``."""
    out_path = out_path or output_dir(spark, "full_thread_study", base_dir)
    full = cut_lineage(threads.full_thread_rows(_long_topics(spark, base_dir, size), size).drop("body"))
    pace = threads.thread_pace_curve(full, size)
    ranks = threads.contributor_rank_curve(full, size)
    curves = cut_lineage(pace.select(F.lit("pace").alias("curve"), "idx", "value")
                         .unionByName(ranks.select(F.lit("contributors").alias("curve"), "idx", "value")))
    for name in ("pace", "contributors"):
        text.write_tagged_report(curves.where(F.col("curve") == name).select("idx", "value"),
                                 f"{out_path}/{name}", ["idx", "value"], n_files=1)
    threads.creator_posts_per_thread(full).write.mode("overwrite").parquet(f"{out_path}/creator_posts")
    threads.full_threads_per_board(full).write.mode("overwrite").parquet(f"{out_path}/threads_per_board")
    return curves


def crawl_forum_snapshot(spark, base_dir, out_path: str | None = None):
    """The whole crawl over stored pages: messages and topics written per task; returns the
    messages."""
    out_path = out_path or output_dir(spark, "crawl_snapshot", base_dir)
    return crawl_output.crawl_forum_snapshot(spark, _pages(spark, base_dir), out_path)


# ---- graphs, sketches, similarity and models -----------------------------------------------

def author_rank(spark, base_dir):
    return graph.author_rank(_canon(spark, base_dir))


def author_communities(spark, base_dir):
    return graph.author_communities(_canon(spark, base_dir))


def co_posting_author_pairs(spark, base_dir, min_topics: int = 2):
    return graph.co_posting_author_pairs(_canon(spark, base_dir), min_topics)


def approx_distinct_authors_per_board(spark, base_dir):
    return approx.approx_distinct_authors_per_board(_posts(spark, base_dir))


def approx_top_words(spark, base_dir, k: int = 100):
    return approx.approx_top_words(_posts(spark, base_dir), k)


def approx_post_length_quantiles(spark, base_dir):
    return approx.approx_post_length_quantiles(_posts(spark, base_dir))


def near_duplicate_posts(spark, base_dir):
    return similarity.near_duplicate_posts(_canon(spark, base_dir))


# ---- single topic statistics, catalog planning and the literal thread count --------------

def topics_per_board(spark, base_dir):
    return topics.topics_per_board(topics.import_topic_rows(_topic_rows(spark, base_dir)))


def topic_size_histogram(spark, base_dir):
    return topics.topic_size_histogram(topics.import_topic_rows(_topic_rows(spark, base_dir)))


def topics_per_creator(spark, base_dir):
    return topics.topics_per_creator(topics.import_topic_rows(_topic_rows(spark, base_dir)))


def title_word_frequency(spark, base_dir):
    return topics.title_word_frequency(topics.import_topic_rows(_topic_rows(spark, base_dir)))


def plan_catalog_pages(spark, base_dir):
    """The catalog pages to fetch for each platform, seeded from the stored catalog fetches."""
    return frontier.catalog_pages(frontier.catalog_seeds(_pages(spark, base_dir)))


def full_threads_per_board_literal(spark, base_dir):
    return threads.full_threads_per_board(threads.full_thread_rows(_long_topics(spark, base_dir)), literal=True)


def thread_study_from_files(spark, base_dir, size: int = threads.FULL_SIZE):
    """The full-thread study over message files: the lines up to each post numbered ``size``
    are selected, cut into consecutive threads of ``size`` usable lines, and summarized as
    pace and contributor-rank curves (``curve, idx, value``)."""
    near = message_files.lines_before_match(_lines(spark, base_dir), str(size), size - 1)
    segmented = message_files.segment_threads(near, size)
    return threads.thread_study(threads.segmented_thread_rows(segmented), size)


def segment_threads_literal(spark, base_dir, size: int = message_files.FULL_SIZE):
    return message_files.segment_threads(_lines(spark, base_dir), size, literal=True)


def thread_study_from_files_literal(spark, base_dir, size: int = threads.FULL_SIZE):
    """The file-based study as originally computed: the trailing partial thread adds to the
    pace sums but not to the number of threads or the rank curve."""
    near = message_files.lines_before_match(_lines(spark, base_dir), str(size), size - 1)
    segmented = message_files.segment_threads(near, size, literal=True)
    return threads.thread_study(threads.segmented_thread_rows(segmented), size)


# ---- coverage of the crawl, contrasts between boards and months, archives ------------------


def board_keywords(spark, base_dir, k: int = 20):
    return contrasts.board_keywords(_canon(spark, base_dir), k)


def trending_words_per_month(spark, base_dir, k: int = 20):
    return contrasts.trending_words_per_month(_canon(spark, base_dir), k)


def related_boards(spark, base_dir, k: int = 10):
    return contrasts.related_boards(_canon(spark, base_dir), k)


def signature_adoption_over_time(spark, base_dir):
    return contrasts.signature_adoption_over_time(_canon(spark, base_dir))


def export_thread_documents(spark, base_dir, out_path: str | None = None):
    """Writes each topic as one JSON document with its posts in order, and returns them."""
    out_path = out_path or output_dir(spark, "thread_documents", base_dir)
    documents = cut_lineage(threads.thread_documents(_canon(spark, base_dir)))
    documents.write.mode("overwrite").option("ignoreNullFields", "false").json(out_path)
    return documents


def restore_messages_from_text(spark, base_dir, out_path: str | None = None):
    """Writes the message text files per platform and task, then rebuilds the messages from
    these files alone."""
    out_path = out_path or output_dir(spark, "restored_text", base_dir)
    text.write_lines_by_partition(message_files.message_text_lines(_posts(spark, base_dir)), out_path,
                                  ["platform", "task_id"], keep_others=False)
    return message_files.read_message_text(text.read_lines_by_partition(spark, out_path))


def trace_output_to_attempts(spark, base_dir):
    return as_of.trace_output_to_attempts(_posts(spark, base_dir), _events(spark, base_dir))


def rolling_active_authors_per_board(spark, base_dir, days: int = 28):
    return audiences.rolling_active_authors(_posts(spark, base_dir), days)


def audience_from_daily_summaries(spark, base_dir, out_path: str | None = None):
    """Stores a summary per board and day, then answers from these alone how many posts and users
    each board had in each month."""
    out_path = out_path or new_output_dir(spark, "daily_summaries", base_dir)
    audiences.summarize_days(_posts(spark, base_dir), out_path)
    month = F.trunc(F.col("day").cast("date"), "month").alias("month")
    return audiences.audience(audiences.read_summaries(spark, out_path), month).select("platform", "board", "month", "n_posts", "n_authors_est")


def lookalike_authors(spark, base_dir, max_edits: int = 2):
    return lookalikes.lookalike_authors(_posts(spark, base_dir), max_edits)


def message_search_index(spark, base_dir, out_path: str | None = None):
    """Writes the word index over the canonical messages and returns it as read back."""
    out_path = out_path or output_dir(spark, "search_index", base_dir)
    search_index.write_index(search_index.index_words(_canon(spark, base_dir)), out_path)
    return spark.read.parquet(out_path).drop("folder")


def file_thread_creators_per_board(spark, base_dir, size: int = threads.FULL_SIZE):
    """Full threads per board and their creators' posts, from the files that each manifest names."""
    prepare_session(spark)
    return message_files.file_thread_creators(read_table(spark, base_dir, "thread_files"),
                                              read_table(spark, base_dir, "manifests"), size)
