"""A word index over all messages: which posts of which topics hold a word.

The index is a table kept in folders by a hash of the word and sorted by word within them, so a look-up
opens one folder and, in it, only the blocks whose range of words holds the one asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.functions.text import duck_message_words, message_words
from threadscope.operators.canonical import CANONICAL_POSTS_CTE

FOLDERS = 256
ROWS_AT_ONCE = 1 << 16


def _folder(word: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def _index_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of posts that arrive topic by topic; the last topic of a batch may go on in the next."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        topics = batch["topic_id"]
        last = pc.fill_null(pc.equal(topics, topics[-1]), False) if topics[-1].is_valid else pc.is_null(topics)
        start = pc.index(last, True).as_py()
        if start or (held and not held[-1]["topic_id"][-1].equals(topics[0])):
            yield from _index_rows(pa.concat_tables([*held, pa.Table.from_batches([batch.slice(0, start)])]))
            held = []
        held.append(pa.Table.from_batches([batch.slice(start)]))
    if held:
        yield from _index_rows(pa.concat_tables(held))


def _index_rows(posts: pa.Table) -> Iterator[pa.RecordBatch]:
    posts = posts.combine_chunks()
    lists = posts["words"].combine_chunks()
    of = pc.list_parent_indices(lists).to_numpy()
    if not len(of):
        return
    words = pc.list_flatten(lists).dictionary_encode()
    topics = posts["topic_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    key = topics.indices.to_numpy()[of].astype("int64") * len(words.dictionary) + words.indices.to_numpy()
    post = posts["post_idx"].to_numpy()[of]
    order = np.lexsort((post, key))
    key, post = key[order], post[order]
    new = np.r_[True, key[1:] != key[:-1]]
    other = new | np.r_[True, post[1:] != post[:-1]]
    starts = np.flatnonzero(new)
    ends = np.r_[np.cumsum(other)[starts] - 1, other.sum()].astype("int32")
    topic, word = np.divmod(key[starts], len(words.dictionary))
    table = pa.table({"word": words.dictionary.take(pa.array(word)), "topic_id": topics.dictionary.take(pa.array(topic)),
                      "n_hits": np.diff(np.r_[starts, len(key)]), "posts": pa.ListArray.from_arrays(pa.array(ends), pa.array(post[other], pa.int32()))})
    yield from table.to_batches(max_chunksize=ROWS_AT_ONCE)


def index_words(posts: DataFrame) -> DataFrame:
    """``word, topic_id, n_hits, posts`` from canonical posts: how often a topic has a word, and in which
    of its posts. No word is left out. A topic's posts are few, so a frequent word is many rows, not long ones.

    The window brings each topic's posts together, where they are not yet, so words are never sorted or
    moved before they are counted."""
    together = F.count(F.lit(1)).over(Window.partitionBy("topic_id")).alias("n_posts")
    words = posts.select("topic_id", "post_idx", message_words(F.col("body")).alias("words"), together)
    return words.mapInArrow(_index_topics, "word string, topic_id string, n_hits bigint, posts array<int>")


def write_index(index: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Writes an index, replacing the one at ``path``."""
    placed = index.withColumn("folder", _folder(F.col("word"), folders))
    (placed.repartition("folder", F.pmod(F.xxhash64("topic_id"), F.lit(8))).sortWithinPartitions("folder", "word", "topic_id")
     .write.mode("overwrite").partitionBy("folder").parquet(path))


def find_word(spark: SparkSession, path: str, word: str, folders: int = FOLDERS) -> DataFrame:
    """The topics and posts that hold a word, from an index written with the same number of folders."""
    return spark.read.parquet(path).where((F.col("folder") == _folder(F.lit(word), folders)) & (F.col("word") == word)).drop("folder")


# ---- results stated as DuckDB SQL, over a view named post_rows ----

MESSAGE_SEARCH_INDEX_SQL = f"""
WITH {CANONICAL_POSTS_CTE},
w AS (SELECT topic_id, post_idx, unnest({duck_message_words('body')}) AS word FROM canon)
SELECT word, topic_id, count(*) AS n_hits, list_sort(list(DISTINCT post_idx)) AS posts FROM w GROUP BY ALL"""
