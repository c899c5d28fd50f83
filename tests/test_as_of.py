"""As-of joins against a plain search, with one key that holds most rows."""

from __future__ import annotations

import datetime
import random

import pytest

from threadscope.operators.as_of import join_as_of

START = datetime.datetime(2012, 1, 1)


@pytest.mark.parametrize("stretch", ["hour", "month"])
def test_equals_a_search_through_all_rows(spark, stretch):
    draw = random.Random(8)

    def some(n):
        return [(draw.choice(["hot"] * 8 + ["b", None]), START + datetime.timedelta(minutes=draw.randrange(4000)), i) for i in range(n)]

    asked, known = some(400), some(150)
    left = spark.createDataFrame([*asked, asked[0], ("new", START, 999)], "k string, t timestamp_ntz, i int")
    right = spark.createDataFrame(known, "k string, at timestamp_ntz, id int")
    got = join_as_of(left, right, ["k"], "t", ["at", "id"], "found", stretch).collect()

    def search(key, time):
        earlier = [(at, i) for k, at, i in known if k == key and at <= time]
        return max(earlier) if earlier else None

    assert len(got) == 402
    assert all((tuple(r.found) if r.found else None) == search(r.k, r.t) for r in got)
    assert join_as_of(left, right.limit(0), ["k"], "t", ["at", "id"], "found").where("found IS NULL").count() == 402
