"""Pairs of similar names against a comparison of all pairs, for short names and for long ones."""

from __future__ import annotations

import random
from itertools import combinations

from tests.conftest import data_root
from threadscope.operators.lookalikes import lookalike_authors
from threadscope.plans import queries


def distance(a, b, limit=2):
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def all_pairs(counts):
    names = sorted(counts, key=str.encode)
    found = ((a, b, distance(a.lower(), b.lower()), counts[a], counts[b]) for a, b in combinations(names, 2))
    return sorted(p for p in found if p[2] <= 2)


def changed(name, draw):
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(name) + 1)
        name = name[:at] + draw.choice(["", "x", "É", " "]) + name[at + draw.randrange(2):]
    return name


def test_equals_a_comparison_of_all_pairs(spark):
    draw, counts = random.Random(6), {"": 1, "a": 2, "A": 1, "ab": 1, "🙂": 1, "ß": 3}
    for length in (3, 8, 31, 32, 33, 34, 35, 36, 90, 400):
        base = "".join(draw.choices("abcdEF é🙂", k=length))
        for _ in range(12):
            counts[changed(base, draw)] = draw.randrange(1, 4)
    rows = [(name,) for name, n in counts.items() for _ in range(n)] + [(None,)] * 3
    got = lookalike_authors(spark.createDataFrame(rows, "author string")).collect()
    assert sorted(map(tuple, got)) == all_pairs(counts)


def test_stored_authors(spark):
    base = f"{data_root()}/odd"
    posts = spark.read.parquet(f"{base}/post_rows.parquet").where("author IS NOT NULL")
    counts = {r.author: r["count"] for r in posts.groupBy("author").count().collect()}
    assert sorted(map(tuple, queries.lookalike_authors(spark, base).collect())) == all_pairs(counts)
