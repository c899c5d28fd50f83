"""The filter audit against filters applied one after the other, in every order."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from threadscope.llm import filter_audit, jobs


def applied(rows, filters="ABCDE"):
    """(part, order, step) -> counts, from rows of (part, failed filters, good, toxic)."""
    want, shares = {}, {}
    for part in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == part]
        for order in permutations(filters):
            left = own
            for step, f in enumerate(order, 1):
                gone = [row for row in left if f in row[1]]
                left = [row for row in left if f not in row[1]]
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in row[1] for row in own) - len(gone), sum(row[1] == {f} for row in own),
                    sum(row[2] for row in gone), sum(row[3] for row in gone)]
                shares[part, f] = shares.get((part, f), 0) + len(gone)
    return {key: [*counts, shares[key[0], key[1][key[2] - 1]]] for key, counts in want.items()}


def test_equals_filters_applied_in_every_order(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["x", "y", None]), {f for f in "PQR" if draw.random() < 0.4}, draw.random() < 0.5, draw.random() < 0.2)
            for _ in range(300)]
    table = [(part, *[f in failed or None for f in "PQR"], good, toxic, "clash") for part, failed, good, toxic in rows]
    judged = spark.createDataFrame(table, "source string, P boolean, Q boolean, R boolean, good boolean, toxic boolean, failures string")
    got = filter_audit.audit_filters(judged, list("PQR"), "source", ["good", "toxic"]).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == applied(rows, "PQR")
    assert len(got) == 3 * 6 * 3


def test_shares_add_up_to_all_removals():
    failures = np.random.default_rng(3).integers(0, 1 << 40, (4, 32))
    removed = filter_audit.coalition_totals(failures)
    assert (filter_audit.filter_shares(removed, 5).sum(axis=1) == 120 * removed[:, -1]).all()


def test_job_over_documents(spark, tmp_path):
    plain, shouting = "some words that say a little " * 40, "LOUD words " * 150
    texts = {1: plain, 2: " ".join(map(str, range(300))), 3: plain, 4: None, 5: "", 6: shouting, 7: "a | b", 8: shouting, 9: " ".join("ab") * 500}
    failed = {1: "B", 2: "", 3: "BE", 4: "A", 5: "AE", 6: "BC", 7: "AD", 8: "BCE", 9: "A"}
    sources = {7: None, 8: "", 9: "z"}
    labels = {1: (1, 0), 6: (0, 1), 7: (1, None), 99: (1, 1)}
    spark.createDataFrame([(i, t, sources.get(i, "s"), "clash") for i, t in texts.items()],
                          "doc_id bigint, text string, source string, digest string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *marks) for i, marks in labels.items()],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(sources.get(i, "s") or "", set(failed[i]), labels.get(i, (0, 0))[0] == 1, labels.get(i, (0, 0))[1] == 1) for i in texts]
    got = jobs.audited_filters(spark, str(tmp_path)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == applied(rows)


def test_copies_with_missing_or_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "t", None), (4, "t", None), (4, "t", None), (9, "t", None)], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 1)], "doc_id bigint, quality int, toxic int")
    got = filter_audit.judge_documents(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.E, bool(r.good), bool(r.toxic)) for r in got) == [
        (0, False, False, False), (4, False, True, True), (4, False, True, True), (9, True, False, False)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    judged = filter_audit.judge_documents(docs, labels)
    assert filter_audit.audit_filters(judged, list("ABCDE"), "source", ["good"]).collect() == []
