"""Connected components, also along chains much longer than the number of rounds."""

from __future__ import annotations

from threadscope.operators.components import connected_components


def test_chain_star_and_single_nodes(spark):
    chain = [(i, i + 1) for i in range(700)]
    star = [(5000, 5000 + i) for i in range(1, 300)]
    edges = spark.createDataFrame(chain + star + [(9000, 9000), (None, 3), (1, 0)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(701)}, **{5000 + i: 5000 for i in range(300)}, 9000: 9000}
    assert connected_components(edges.limit(0), "a", "b").count() == 0
