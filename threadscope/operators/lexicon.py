"""Negative-word (lexicon) statistics.

A hit is a token of the signature-cut, lower-cased body, split on white space, that equals
a lexicon word. Punctuation is not removed, so ``stupid!`` and ``crappy`` are no hits.
Every occurrence counts and every input row counts, repeats included.

The lexicon is small and fixed by the caller, so it is matched inline (``array_contains``
on a literal array) and never joined; hits are filtered before the aggregation's exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.text import DEFAULT_LEXICON, duck_lexicon_tokens, lexicon_text_tokens


def _lexicon_array(lexicon: Sequence[str]):
    return F.array(*[F.lit(w) for w in lexicon])


def lexicon_hits(posts: DataFrame, lexicon: Sequence[str] = DEFAULT_LEXICON,
                 keep: Sequence[str] = ("author",)) -> DataFrame:
    """One row per hit: the ``keep`` columns and the matched ``word``."""
    words = _lexicon_array(lexicon)
    hits = F.filter(lexicon_text_tokens(F.col("body")), lambda t: F.array_contains(words, t))
    return posts.select(*keep, F.explode(hits).alias("word"))


def lexicon_word_counts(posts: DataFrame, lexicon: Sequence[str] = DEFAULT_LEXICON) -> DataFrame:
    return (lexicon_hits(posts, lexicon, keep=()).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def lexicon_author_totals(posts: DataFrame, lexicon: Sequence[str] = DEFAULT_LEXICON) -> DataFrame:
    return lexicon_hits(posts, lexicon).groupBy("author").agg(F.count(F.lit(1)).alias("n"))


def lexicon_author_words(posts: DataFrame, lexicon: Sequence[str] = DEFAULT_LEXICON) -> DataFrame:
    return (lexicon_hits(posts, lexicon).groupBy("author", "word")
            .agg(F.count(F.lit(1)).alias("n")))


def lexicon_rate_per_board(posts: DataFrame, lexicon: Sequence[str] = DEFAULT_LEXICON) -> DataFrame:
    """Tokens, hits and hits per thousand tokens for each (platform, board)."""
    words = _lexicon_array(lexicon)
    tokens = lexicon_text_tokens(F.col("body"))
    per_post = posts.select(
        "platform", "board", F.size(tokens).cast("long").alias("t"),
        F.size(F.filter(tokens, lambda t: F.array_contains(words, t))).cast("long").alias("h"))
    return (per_post.groupBy("platform", "board")
            .agg(F.sum("t").alias("n_tokens"), F.sum("h").alias("n_hits"))
            .withColumn("hits_per_1000",
                        F.when(F.col("n_tokens") > 0, 1000.0 * F.col("n_hits") / F.col("n_tokens"))))


# ---- results stated as DuckDB SQL, over a view named post_rows ----

_LEX = ", ".join(f"'{w}'" for w in DEFAULT_LEXICON)
_HITS = f"""(SELECT author, platform, board, unnest(list_filter({duck_lexicon_tokens('body')},
              lambda t: t IN ({_LEX}))) AS word FROM post_rows)"""

LEXICON_REPORT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM {_HITS} GROUP BY word"
LEXICON_AUTHOR_TOTALS_SQL = f"SELECT author, count(*)::BIGINT AS n FROM {_HITS} GROUP BY author"
LEXICON_AUTHOR_WORDS_SQL = (f"SELECT author, word, count(*)::BIGINT AS n FROM {_HITS} "
                            "GROUP BY author, word")
LEXICON_RATE_PER_BOARD_SQL = f"""
WITH t AS (SELECT platform, board, {duck_lexicon_tokens('body')} AS toks FROM post_rows)
SELECT platform, board, sum(len(toks))::BIGINT AS n_tokens,
       sum(len(list_filter(toks, lambda t: t IN ({_LEX}))))::BIGINT AS n_hits,
       CASE WHEN sum(len(toks)) > 0
            THEN 1000.0 * sum(len(list_filter(toks, lambda t: t IN ({_LEX})))) / sum(len(toks)) END
         AS hits_per_1000
FROM t GROUP BY ALL"""
