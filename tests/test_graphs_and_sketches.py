"""Graph jobs against brute-force versions, sketches against exact counts, and the
near-duplicate search against all pairs of a small made-up corpus."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_root, duck_views
from threadscope.operators import approx, similarity
from threadscope.operators.canonical import DEDUPE_POSTS_SQL
from threadscope.operators.message_stats import WORD_FREQUENCY_SQL
from threadscope.plans import queries


@pytest.fixture(scope="module")
def base():
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def canon_rows(base):
    return duck_views(base).execute(DEDUPE_POSTS_SQL + " ORDER BY topic_id, post_idx").fetchall()


def test_author_rank_matches_power_iteration(spark, base, canon_rows):
    w = defaultdict(float)
    prev_topic, prev_author = None, None
    for topic_id, post_idx, _task, _pl, _b, _t, author, *_ in canon_rows:
        if topic_id == prev_topic and author is not None and prev_author is not None and author != prev_author:
            w[(author, prev_author)] += 1
        prev_topic, prev_author = topic_id, author
    nodes = sorted({a for e in w for a in e})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (s, d), x in w.items():
        m[idx[d], idx[s]] += x
        out[idx[s]] += x
    m = m / np.where(out > 0, out, 1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + r[out == 0].sum() / n)
    got = {row.author: row.rank for row in queries.author_rank(spark, base).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in nodes:
        assert got[a] == pytest.approx(r[idx[a]], abs=1e-8)


def test_author_communities_match_union_find(spark, base, canon_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_topic = defaultdict(set)
    for topic_id, _idx, _task, _pl, _b, _t, author, *_ in canon_rows:
        if author is not None:
            parent.setdefault(author, author)
            by_topic[topic_id].add(author)
    for authors in by_topic.values():
        first, *rest = sorted(authors)
        for a in rest:
            ra, rb = find(first), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    want = {a: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for a in g}
    got = {r.author: (r.component, r.component_size)
           for r in queries.author_communities(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_distinct_authors_estimate_within_bounds(spark, dataset):
    base = f"{data_root()}/{dataset}"
    exact = dict(((p, b), n) for p, b, n in duck_views(base).execute(
        "SELECT platform, board, count(DISTINCT author) FROM post_rows GROUP BY ALL").fetchall())
    got = approx.approx_distinct_authors_per_board(spark.read.parquet(f"{base}/post_rows.parquet")).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.platform, r.board)]
        if n <= 100:
            assert abs(r.n_authors_est - n) <= 1
        else:
            assert abs(r.n_authors_est - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_top_words_are_the_top(spark, dataset):
    base = f"{data_root()}/{dataset}"
    exact = dict(duck_views(base).execute(WORD_FREQUENCY_SQL).fetchall())
    kth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    got = queries.approx_top_words(spark, base).collect()
    assert len(got) == min(100, len(exact))
    for r in got:
        assert exact[r.word] >= 0.99 * kth
        assert r.n_est == pytest.approx(exact[r.word], rel=0.01)


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_length_quantiles_within_rank_tolerance(spark, dataset):
    base = f"{data_root()}/{dataset}"
    lengths = defaultdict(list)
    for p, b, n in duck_views(base).execute("SELECT platform, board, length(body) FROM post_rows").fetchall():
        lengths[(p, b)].append(n)
    for r in queries.approx_post_length_quantiles(spark, base).collect():
        values = sorted(lengths[(r.platform, r.board)])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v)
            hi = len(values) - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


# made-up forum posts for the test: copies, near copies, a short post, a signature variant
CORPUS = [
    "the boss in level three is way too hard for me to beat today",
    "the boss in level three is way too hard for me to beat today",
    "The boss in level three is way too hard for me to beat today!",
    "the boss in level three is way too hard for me to beat tomorrow",
    "the boss in level three is way too hard for me to beat today --- my sig",
    "completely different words about trading cards and the auction house prices",
    "too short",
    "completely different words about trading cards and the auction house prices now",
    "a b c d e f g h i j k l m n o p",
    "a b c d e f g h i j k l m n o q",
]


def _shingle_set(text):
    words = text.split("---")[0].lower().split()
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 5 else None


def test_near_duplicates_against_all_pairs(spark):
    rows = [("/boards/1-x/1" if i % 2 else "/boards/1-x/2", i, text) for i, text in enumerate(CORPUS)]
    canon = spark.createDataFrame(rows, "topic_id string, post_idx int, body string")
    got = {(r.topic_id_a, r.post_idx_a, r.topic_id_b, r.post_idx_b): r.jaccard
           for r in similarity.near_duplicate_posts(canon).collect()}
    want = {}
    for (ta, ia, xa), (tb, ib, xb) in itertools.combinations(sorted(rows), 2):
        sa, sb = _shingle_set(xa), _shingle_set(xb)
        if sa is None or sb is None:
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.7:
            want[(ta, ia, tb, ib)] = j
    assert all(j >= 0.7 for j in got.values())
    for key, j in want.items():
        if j >= 0.8:
            assert key in got and got[key] == pytest.approx(j)
    for key, j in got.items():
        assert want[key] == pytest.approx(j)
