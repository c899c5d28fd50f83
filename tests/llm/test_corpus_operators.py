"""Operators that compare or weigh documents and vectors, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadscope.llm import mixing, shingle_join, vector_join


def components(linked: np.ndarray, ids: list) -> list:
    low = list(ids)
    for _ in ids:
        low = [min(low[j] for j in np.flatnonzero(row)) if row.any() else low[i] for i, row in enumerate(linked | np.eye(len(ids), dtype=bool))]
    return low


@pytest.mark.parametrize("block", [2048, 16])
def test_vector_links_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(vector_join.join_blocks, "__defaults__", (block,))
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[k % 12] + draw.normal(size=8) * 0.3).astype("float32").tolist() for k in range(150)]
    vectors += [vectors[0]] * 20 + [(np.array(vectors[1], "float32") * 4).tolist()]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, []), (1005, [1.0, 2.0])]
    frame = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").withColumn("node", F.lit("x"))
    got = {r.vec_id: r for r in vector_join.link_vectors(frame).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(vectors))] == components(linked, list(range(len(vectors))))
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert vector_join.link_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"node_block": 8, "text_block": 8}])
def test_near_duplicates_equal_brute_force(spark, sizes):
    draw = np.random.default_rng(2)
    texts = []
    for _ in range(12):
        base = draw.integers(0, 5000, 120).astype(str).tolist()
        for _ in range(draw.integers(1, 14)):
            copy = list(base)
            for at in draw.integers(0, 120, draw.integers(0, 5)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 30 + ["two words", "two  words", "two other"]
    sets = [set(shingle_join.shingle_set(t).tolist()) for t in texts]
    linked = np.array([[i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    rows = [*enumerate(texts), (1000, None), (1001, ""), (1002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1))
    got = {r.doc_id: r for r in shingle_join.near_duplicate_classes(docs, **sizes).collect()}
    assert [got[i].n_links for i in range(len(texts))] == linked.sum(axis=1).tolist()
    low = components(linked, list(range(len(texts))))
    assert [got[i].component_id for i in range(len(texts))] == low
    assert all(got[i].kept and got[i].n_links == 0 for i in (1000, 1001, 1002))
    kept = shingle_join.drop_near_duplicates(docs.union(docs.where("doc_id = 0")), **sizes)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*low, 1000, 1001, 1002})
    assert shingle_join.near_duplicate_classes(docs.limit(0)).count() == 0


def test_prefixes_are_as_long_as_recall_allows():
    depth = shingle_join.prefix_depth(0.8, 24, 8, 0.9995)
    assert 1 - (1 - 0.8 ** depth) ** 24 >= 0.9995 > 1 - (1 - 0.8 ** (depth + 1)) ** 24


def test_crowded_prefixes_stay_long_where_recall_allows(spark):
    spare = shingle_join.spare_trees(0.8, 24, 8, 5, 0.9995)
    assert 0 < spare < 24
    assert 1 - (1 - 0.8 ** 8) ** spare * (1 - 0.8 ** 5) ** (24 - spare) >= 0.9995
    draw = np.random.default_rng(4)
    signatures = draw.integers(0, 256, (60, 24 * 8), dtype="uint8")
    signatures[:, :5] = signatures[:, 8:13] = 7  # all meet in the first two trees, but share no more there
    signatures[:20] = signatures[0]  # these meet in every tree
    classes = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(signatures)], "node long, signature binary")
    places = shingle_join.tree_places(classes, 0.8, 24, 8, 0.9995, 15).toPandas()
    length = places["prefix"].map(len)
    assert len(places) == 60 * 24 and set(length[places["tree"] < 2]) == {8}
    assert ((length == 8).groupby(places["node"]).sum() <= spare).all()
    roomy = shingle_join.tree_places(classes, 0.8, 24, 8, 0.9995, 60).toPandas()
    assert set(roomy["prefix"].map(len)) == {5}


def test_mixing_reaches_its_weights(spark):
    sizes = {"a": 6000, "b": 1500, "c": 600, None: 900}
    rows = [(i, f"text {s} {i}", s, "x") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, passes string")
    tokens = F.lit(10)
    mixed = mixing.mix_sources(docs, tokens, max_passes=3.0)
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    share = {s: (n / 6000) ** (1 - np.log(3) / np.log(10)) for s, n in sizes.items()}  # the rarest source three times
    for source, weight in share.items():
        assert got[source] == pytest.approx(6000 * weight, rel=0.05)
    assert mixed.select("doc_id", "source").distinct().count() == len(rows)
    assert mixed.where("position < 0 OR position >= 1").count() == 0
    tenths = {(r.source, r.tenth): r["count"] for r in mixed.groupBy("source", F.floor(F.col("position") * 10).alias("tenth")).count().collect()}
    for source in sizes:  # every tenth of the order holds the same mix
        for tenth in range(10):
            assert tenths.get((source, tenth), 0) == pytest.approx(got[source] / 10, rel=0.25)
    met_by_key = mixing.mix_sources(docs, tokens, max_passes=3.0, sent_blocks=0)  # as with very many sources
    assert met_by_key.exceptAll(mixed).count() == mixed.exceptAll(met_by_key).count() == 0
    even = {r.source: r["count"] for r in mixing.mix_sources(docs, tokens, entropy=1.38).groupBy("source").count().collect()}
    weights = np.array(list(even.values())) / sum(even.values())
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.38, abs=0.01)
    assert mixing.mix_sources(docs.limit(0), tokens).count() == 0


def test_a_vector_is_placed_once_however_many_cells_it_visits(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(60, 8)).astype("float32")
    classes = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "node long, copies long, embedding array<float>")
    pivots = {8: vector_join.unit_rows(list(vectors[:20]))}
    placed = vector_join.assign_cells(classes, pivots, radius=4.0).collect()
    assert sorted(row.node for row in placed) == list(range(60))
    assert all(list(row.cells) == list(range(20)) for row in placed)


def test_vectors_compared_in_slices_form_the_same_groups(monkeypatch):
    monkeypatch.setattr(vector_join, "AT_ONCE", 100)
    draw = np.random.default_rng(5)
    unit = vector_join.unit_rows(list(draw.normal(size=(50, 3))))
    ids = np.arange(50)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(50, dtype=bool)
    found = vector_join.compare_blocks(ids, unit, ids, unit, np.ones(50, "int64"), 0.9)
    assert found.groupby("node")["links"].sum().reindex(ids, fill_value=0).tolist() == linked.sum(axis=1).tolist()
    joined = np.zeros((50, 50), dtype=bool)
    joined[found["node"], found["low"]] = joined[found["low"], found["node"]] = True
    assert components(joined, list(ids)) == components(linked, list(ids))
