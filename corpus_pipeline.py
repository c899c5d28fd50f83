"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept. ``run`` writes every stage's result as
Parquet below the session's output folder and reads it back for the next, so a lost executor
costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm import jobs, mixing, packing, shingle_join, surrogates
from threadscope.session import output_dir
from threadscope.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity limit."""
    scored = jobs.toxicity_model(spark, docs, sf_dir).score(docs)
    return scored.where(F.col("toxicity") < jobs.TOXIC_FROM).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.drop_near_duplicates(docs)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their personal data replaced, and their length counted anew."""
    replaced = surrogates.replace_personal_data(docs, jobs.surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as the weights of their sources ask for; none is lost."""
    tokens = mixing.token_counter(jobs.vocabulary("word_bpe_49k.json"))
    return mixing.mix_sources(docs, tokens("text")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: where each piece of each document lies."""
    return packing.pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", with_surrogates),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``."""
    root = output_dir(spark, "corpus_pipeline", sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
