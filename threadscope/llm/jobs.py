"""The corpus jobs: each reads its tables below ``base_dir`` and returns a DataFrame.

Vocabulary files lie in the folder that the environment variable ``TOKENIZER_DIR`` names. The
key of surrogates comes from ``spark.threadscope.surrogate.key``; whoever knows it could
undo them. Without that setting each run draws a key of its own and forgets it.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm import (fill_in_middle, filter_audit, language, mixing, packing, quality, shingle_join, surrogates, token_counts as counting, toxicity,
                             vector_join, web_archives, wrappers)
from threadscope.session import output_dir
from threadscope.sources.tables import read_table

TOXIC_FROM = 0.3
SURROGATE_KEY_CONF = "spark.threadscope.surrogate.key"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id; documents without an id are in none."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def in_fold(folds: int, number: int) -> Column:
    return F.coalesce(fold(folds) == number, F.lit(False))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document as it is and without its repeated lines.

    The second count follows from the first through the edits that delete those lines;
    ``n_encoded`` tells how many characters it took.
    """
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    counted = counting.count_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    cleaned = counting.apply_edits(counted.withColumn("n_tokens_before", F.col("n_tokens")),
                                   counting.repeated_line_edits(F.col("text")), ranks)
    return cleaned.select("doc_id", F.col("n_tokens_before").alias("n_tokens"),
                          F.col("n_tokens").alias("n_tokens_without_repeats"), "n_encoded")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the documents."""
    docs = read_table(spark, base_dir, "documents")
    model = language.learn_languages(docs, fold(5) != 0)
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return vector_join.link_vectors(read_table(spark, base_dir, "embeddings"))


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_CONF, None) or secrets.token_hex(32)


def private_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = read_table(spark, base_dir, "documents")
    return surrogates.replace_personal_data(docs, surrogate_key(spark)).select("doc_id", "text", "n_entities")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's near-duplicate group and its number of links."""
    return shingle_join.near_duplicate_classes(read_table(spark, base_dir, "documents")).drop("text_key")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training schedule: each document as often as its source's weight asks for."""
    tokens = mixing.token_counter(vocabulary("word_bpe_49k.json"))
    docs = read_table(spark, base_dir, "documents")
    return mixing.mix_sources(docs, tokens("text")).select("doc_id", "source", "pass_no", "position")


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.ToxicityModel:
    """Learned from three quarters of the labelled documents; the rest stays for judging it."""
    return toxicity.learn_toxicity(docs, read_table(spark, base_dir, "labels"), fold(4) != 2)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = read_table(spark, base_dir, "documents")
    scored = toxicity_model(spark, docs, base_dir).score(docs.select("doc_id", "text"))
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = wrappers.extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measures and whether it passes the quality rules.

    ``base_failed`` marks texts of under 50 words or mostly of repeated word windows; they
    are never kept.
    """
    judged = quality.judge_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: where it was cut, and digests
    of the result and of the text rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages as web archives and lists the records read back from them."""
    archives = web_archives.write_archives(web_archives.plan_records(read_table(spark, base_dir, "pages")),
                                           output_dir(spark, "page_archives", base_dir))
    found = web_archives.read_archives(archives, payloads=False)
    return found.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def audited_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of application."""
    judged = filter_audit.judge_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    by_source = judged.withColumn("source", F.coalesce("source", F.lit("")))
    return filter_audit.audit_filters(by_source, list("ABCDE"), "source", ["good", "toxic"])
