"""The corpus jobs and the stages of the pipeline, over tables as they come: empty, with nulls,
repeated rows and columns of clashing names."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from threadscope.llm import jobs

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
JOBS = [jobs.token_counts, jobs.document_languages, jobs.linked_embeddings, jobs.private_documents, jobs.near_duplicate_documents,
        jobs.mixed_documents, jobs.toxic_documents, jobs.packed_documents, jobs.page_texts, jobs.judged_documents,
        jobs.fill_in_middle_documents, jobs.archived_pages, jobs.audited_filters]


def crc(doc_id) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no-rows")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_over_empty_tables(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0


def test_pipeline_over_empty_tables(spark, no_rows):
    assert corpus_pipeline.run(spark, no_rows).count() == 0


def test_judgements_follow_their_folds_and_limits(spark, sf001):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    languages = jobs.document_languages(spark, sf001).collect()
    assert len(languages) == len(documents)
    assert all(r.held_out == (crc(r.doc_id) % 5 == 0) and 0 <= r.score <= 1 for r in languages)
    toxic = jobs.toxic_documents(spark, sf001).collect()
    assert len(toxic) == len(documents)
    assert all(r.held_out == (crc(r.doc_id) % 4 == 2) and r.predicted == (r.score >= 0.3) for r in toxic)
    judged = jobs.judged_documents(spark, sf001).collect()
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in judged)
    assert not any(r.kept and r.base_failed for r in judged) and any(r.kept for r in judged)


def test_pipeline_stages_over_odd_rows(spark, sf001):
    """Every stage keeps the columns it is given and all documents that it has no reason to drop."""
    plain = "The morning train was late again and nobody on the platform knew when the next one would come"
    rows = [(1, plain, "en", "web"), (2, plain, "en", "web"), (2, plain, "en", "web"), (3, None, None, None), (4, "", "en", None),
            (5, f"Write to jane.roe@example.org. {plain[::-1]}", None, "mail"), (None, "no id here", "en", "web")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "x", 7) for r in rows], SCHEMAS["documents"] + ", digest string, block int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns, name
        ids = {r.doc_id for r in after.collect()}
        assert ids == ({1, 3, 4, 5, None} if name == "near duplicates" else {1, 2, 3, 4, 5, None}), name
    hidden = corpus_pipeline.with_surrogates(spark, docs, sf001).where("doc_id = 5").first()
    assert "jane.roe" not in hidden.text and hidden.n_chars == len(hidden.text)
    pieces = corpus_pipeline.packed(spark, docs, sf001)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert {r.doc_id for r in pieces.collect()} == {1, 2, 3, 4, 5, None}
