"""DuckDB SQL stating what each job returns, keyed by job name (views named after tables).

The SQL lives beside each operator; this module only gathers it for the tests.
"""

from __future__ import annotations

from threadscope.operators import (as_of, audiences, authors, canonical, contrasts, crawl_output, fetching, frontier, graph, lexicon, message_files,
                                   message_stats, search_index, task_versions, threads, topics)

ORACLE_SQL: dict[str, str] = {
    "read_manifest_files": message_files.READ_MANIFEST_FILES_SQL,
    "fetch_pages_with_retries": fetching.FETCH_PAGES_WITH_RETRIES_SQL,
    "read_messages_as_of": task_versions.READ_MESSAGES_AS_OF_SQL,
    "trace_output_to_attempts": as_of.TRACE_OUTPUT_TO_ATTEMPTS_SQL,
    "rolling_active_authors_per_board": audiences.ROLLING_ACTIVE_AUTHORS_SQL,
    "message_search_index": search_index.MESSAGE_SEARCH_INDEX_SQL,
    "board_keywords": contrasts.BOARD_KEYWORDS_SQL,
    "trending_words_per_month": contrasts.TRENDING_WORDS_PER_MONTH_SQL,
    "related_boards": contrasts.RELATED_BOARDS_SQL,
    "signature_adoption_over_time": contrasts.SIGNATURE_ADOPTION_OVER_TIME_SQL,
    "posts_per_board": message_stats.POSTS_PER_BOARD_SQL,
    "posts_per_board_date": message_stats.POSTS_PER_BOARD_DATE_SQL,
    "posts_per_date": message_stats.POSTS_PER_DATE_SQL,
    "posts_per_hour_of_week": message_stats.POSTS_PER_HOUR_OF_WEEK_SQL,
    "posts_per_author": message_stats.POSTS_PER_AUTHOR_SQL,
    "word_frequency": message_stats.WORD_FREQUENCY_SQL,
    "message_length_histogram": message_stats.MESSAGE_LENGTH_HISTOGRAM_SQL,
    "message_tokens": message_stats.MESSAGE_TOKENS_SQL,
    "strip_post_signatures": message_stats.STRIP_POST_SIGNATURES_SQL,
    "board_hour_of_week_profile": message_stats.BOARD_HOUR_OF_WEEK_PROFILE_SQL,
    "daily_active_authors_per_board": message_stats.DAILY_ACTIVE_AUTHORS_PER_BOARD_SQL,
    "cross_platform_boards": message_stats.CROSS_PLATFORM_BOARDS_SQL,
    "signature_usage": message_stats.SIGNATURE_USAGE_SQL,
    "lexicon_author_totals": lexicon.LEXICON_AUTHOR_TOTALS_SQL,
    "lexicon_author_words": lexicon.LEXICON_AUTHOR_WORDS_SQL,
    "lexicon_rate_per_board": lexicon.LEXICON_RATE_PER_BOARD_SQL,
    "dedupe_posts": canonical.DEDUPE_POSTS_SQL,
    "summarize_topics": threads.SUMMARIZE_TOPICS_SQL,
    "full_threads": threads.FULL_THREADS_SQL,
    "thread_pace_curve": threads.THREAD_PACE_CURVE_SQL,
    "contributor_rank_curve": threads.CONTRIBUTOR_RANK_CURVE_SQL,
    "creator_posts_per_thread": threads.CREATOR_POSTS_PER_THREAD_SQL,
    "full_threads_per_board": threads.FULL_THREADS_PER_BOARD_SQL,
    "thread_lifetime_per_topic": threads.THREAD_LIFETIME_PER_TOPIC_SQL,
    "post_number_gaps": threads.POST_NUMBER_GAPS_SQL,
    "reply_gap_stats_per_board": threads.REPLY_GAP_STATS_PER_BOARD_SQL,
    "author_activity_summary": authors.AUTHOR_ACTIVITY_SUMMARY_SQL,
    "author_sessions": authors.AUTHOR_SESSIONS_SQL,
    "monthly_new_authors": authors.MONTHLY_NEW_AUTHORS_SQL,
    "author_retention_cohorts": authors.AUTHOR_RETENTION_COHORTS_SQL,
    "board_activity_ranking": authors.BOARD_ACTIVITY_RANKING_SQL,
    "top_authors_per_board": authors.TOP_AUTHORS_PER_BOARD_SQL,
    "build_board_list": frontier.BOARD_LIST_SQL,
    "plan_board_tasks": frontier.PLAN_BOARD_TASKS_SQL,
    "resume_pending_tasks": frontier.RESUME_PENDING_TASKS_SQL,
    "stalled_tasks": frontier.STALLED_TASKS_SQL,
    "crawl_stats_per_task": frontier.CRAWL_STATS_PER_TASK_SQL,
    "crawl_progress_by_platform": frontier.CRAWL_PROGRESS_BY_PLATFORM_SQL,
    "task_duration_stats": frontier.TASK_DURATION_STATS_SQL,
    "fetch_failure_summary": frontier.FETCH_FAILURE_SUMMARY_SQL,
    "import_message_lines": message_files.IMPORT_MESSAGE_LINES_SQL,
    "segment_threads": message_files.SEGMENT_THREADS_SQL,
    "lines_before_match": message_files.LINES_BEFORE_MATCH_SQL,
    "export_message_text": message_files.EXPORT_MESSAGE_TEXT_SQL,
    "import_topic_rows": topics.IMPORT_TOPIC_ROWS_SQL,
    "topic_report": topics.TOPIC_REPORT_SQL,
    "lexicon_report": lexicon.LEXICON_REPORT_SQL,
    "message_report": message_stats.MESSAGE_REPORT_SQL,
    "upsert_crawl_output": crawl_output.UPSERT_CRAWL_OUTPUT_SQL,
    "full_thread_study": threads.FULL_THREAD_STUDY_SQL,
    "co_posting_author_pairs": graph.CO_POSTING_AUTHOR_PAIRS_SQL,
    "topics_per_board": topics.TOPICS_PER_BOARD_SQL,
    "topic_size_histogram": topics.TOPIC_SIZE_HISTOGRAM_SQL,
    "topics_per_creator": topics.TOPICS_PER_CREATOR_SQL,
    "title_word_frequency": topics.TITLE_WORD_FREQUENCY_SQL,
    "thread_study_from_files": message_files.THREAD_STUDY_FROM_FILES_SQL,
    "posts_per_hour_of_week_literal": message_stats.POSTS_PER_HOUR_OF_WEEK_LITERAL_SQL,
    "word_frequency_literal": message_stats.WORD_FREQUENCY_LITERAL_SQL,
    "message_length_histogram_literal": message_stats.MESSAGE_LENGTH_HISTOGRAM_LITERAL_SQL,
}
