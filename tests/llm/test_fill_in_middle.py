"""Fill-in-the-middle texts against a plain version of the same rule."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from threadscope.llm import fill_in_middle, jobs

SCHEMA = "doc_id bigint, text string, form string, output int"
TEXTS = ["a\nb\nc\nd\n", "one line", "", None, "\n\n\n", "no break\nat the end", "holds <P> already\nand more\n",
         "é🙂\r\n$1 \\1 cost\n<S <M\n>", "x\n" * 20_000, "wide " * 50_000] + [f"{i}\n" * i for i in range(1, 40)]


def rearranged(doc_id, text, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", text, None, None
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_rearranged_as_stated_and_restored(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(None, "a\nb\n"), (0, TEXTS[0])]
    docs = spark.createDataFrame([(*row, "old", 1) for row in rows], SCHEMA)  # two columns clash with added ones
    got = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    want = sorted(((i, t, *rearranged(i, t)) for i, t in rows), key=repr)
    assert sorted(((r.doc_id, r.text, r.n_units, r.form, r.output, r.prefix_chars, r.middle_chars) for r in got), key=repr) == want
    assert all(r.back == (r.text or "") for r in got)


def test_shares_and_other_units(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("to be or not to be").alias("text"))
    got = fill_in_middle.fill_in_middle(docs, percent=50, spm_percent=0, unit=r" ?+[^ ]++")
    assert {r.n_units for r in got.select("n_units").distinct().collect()} == {6}
    counts = {r.form: r["count"] for r in got.groupBy("form").count().collect()}
    assert set(counts) == {"plain", "psm"} and 900 < counts["plain"] < 1100


def test_job_returns_digests(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.fill_in_middle_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        n, form, output, prefix, middle = rearranged(doc_id, text)
        assert got[doc_id][1:5] == (n, form, prefix, middle)
        assert got[doc_id].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert got[doc_id].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert fill_in_middle.fill_in_middle(empty).count() == 0
