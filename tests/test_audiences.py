"""Stored daily summaries answer any span of days within their stated error."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import data_root
from threadscope.operators import audiences
from threadscope.operators.message_stats import with_post_time
from threadscope.plans import queries

COLUMNS = "platform string, board string, author string, post_date string, post_time string, body string"


def test_months_of_the_stored_posts(spark):
    base = f"{data_root()}/sf0.01"
    posts = with_post_time(spark.read.parquet(f"{base}/post_rows.parquet")).where("posted_at IS NOT NULL")
    want = {r[:3]: r[3:] for r in posts.groupBy("platform", "board", F.trunc("posted_at", "month")).agg(
        F.count(F.lit(1)), F.countDistinct("author")).collect()}
    got = queries.audience_from_daily_summaries(spark, base).collect()
    assert len(got) == len(want) > 0
    for r in got:
        n_posts, n_authors = want[r[:3]]
        assert r.n_posts == n_posts and abs(r.n_authors_est - n_authors) <= max(1, 0.05 * n_authors)


def test_days_are_added_and_replaced_one_by_one(spark, tmp_path):
    draw, path = random.Random(2), str(tmp_path)
    rows = [("p", "b", f"user {draw.randrange(20_000)}", f"1/{day}/2011", "1:00:00 PM", "x" * draw.randrange(100))
            for day in range(1, 6) for _ in range(8000)]
    posts = spark.createDataFrame(rows, COLUMNS)
    for days in ([5], [1, 2], [3, 4], [1]):
        audiences.summarize_days(posts.where(F.split("post_date", "/")[1].cast("int").isin(days)), path)
    for first, last in ((1, 5), (2, 3), (4, 4)):
        r = audiences.audience(audiences.read_summaries(spark, path, f"2011-01-0{first}", f"2011-01-0{last}")).first()
        exact = {row[2] for row in rows if first <= int(row[3].split("/")[1]) <= last}
        assert r.n_posts == 8000 * (last - first + 1)
        assert abs(r.n_authors_est - len(exact)) <= 0.05 * len(exact) and 45 <= r.median_length_est <= 54


def test_rolling_counts_of_one_day_equal_daily_counts(spark):
    got = queries.rolling_active_authors_per_board(spark, f"{data_root()}/odd", days=1)
    assert got.where("n_day != n_window").count() == 0 < got.count()
