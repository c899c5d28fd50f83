"""Page parsers on small hand-written pages, odd markup included (all pages made up for the test)."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import types as T

from threadscope.operators import frontier

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("platform", T.StringType()),
    T.StructField("task_id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()), T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])

T0 = datetime.datetime(2012, 1, 5, 10, 0, 0)


def page(page_id, kind, url, html, page_no=0, status=200, task="1-0", platform="p", minutes=0):
    return (page_id, platform, task, kind, url, page_no, 1, T0 + datetime.timedelta(minutes=minutes),
            status, html, None if status == 200 else "HTTP error")


def topic_html(board, title, posts, pager=None, h2=True):
    head = f"<html><body>\n<H1>{board}</H1>\n" + (f"<h2>{title}</h2>\n" if h2 else "")
    if pager:
        head += f'<div class="u_pagenav">{pager}</div>\n'
    return head + "\n".join(posts) + "\n</body></html>"


def post(no, name, when, body, badge=False, posted=True):
    stamp = f"Posted {when}" if posted else "Last edited"
    role = "<br />(Moderator)" if badge else ""
    return (f'<div class="msg_stats_left"><a name="{no}"></a><a class="name">{name}</a>{role}'
            f"<br />{stamp}</div>\n<div class=\"msg_body\">{body}</div>")


@pytest.fixture(scope="module")
def pages(spark):
    t = "/boards/1-b/10"
    rows = [
        page(1, "topic", t, topic_html("Board", "Title one", [
            post(1, "Jo Ann", "1/2/2010 3:04:05 PM", "hello <b>world</b>\n  again"),
            post(2, "mod", "1/2/2010 3:05:00 pm", "x", badge=True),
            post(3, "ghost", "", "no stamp body", posted=False),
            post(4, "late", "1/2/2010  4:00:00 PM ", 'a<div class="quote">q</div> tail'),
            post("x", "odd", "1/2/2010 4:01:00 PM", "   "),
        ], pager="Page 1 of 2")),
        page(2, "topic", t + "?page=1", topic_html("Board", "Title one", [
            post(11, "Jo Ann", "1/3/2010 1:00:00 AM", "second page")]), page_no=1),
        page(3, "topic", "/boards/1-b/20", topic_html("Board", "no h2", [], h2=False)),
        page(4, "topic", "/boards/1-b/20?page=1", None, page_no=1, status=503),
        page(5, "topic", "/boards/1-b/30", topic_html("Board", "T3", [], pager="Page 1 of 999")),
        page(6, "topic", "/boards/1-b/30", topic_html("Board", "T3 again", [], pager="Page 1 of 7"),
             minutes=5),
        page(7, "topic", "/boards/1-b/40?page=2", None, page_no=2, status=500),
        page(8, "topic", "/boards/1-b/40?page=2", topic_html("B", "T4", []), page_no=2, minutes=3),
        page(9, "topic", "/boards/1-b/40", topic_html("B", "T4", []), minutes=1),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


BOARD_PAGE = """<html><body><h1> Some Board </h1><div>Page 3 of 9</div>
<a href="/boards/">Boards</a>
<table><thead><tr><th>Topic</th></tr></thead><TBODY>
<tr><td><a href="/boards/1-b/10">  First &amp; one </a></td><td><span> Jo Ann </span></td><td> 14 </td></tr>
<tr><td>no link here</td></tr>
<tr><td><a href="/boards/1-b/20">Second</a></td><td><span>x</span></td><td>many</td></tr>
<tr><td><a href="/boards/1-b/30">Third</a></td><td><span>y</span></td><td>3</td></tr>
</TBODY></table><a href="/boards/1-b/99">outside</a></body></html>"""


CATALOG = """<a href="/boards/">All boards</a>
<td><a href="/boards/20-b">B</a></td>
  <td><a href="/boards/10-a">A</a></td>
<p><a href="/boards/30-c">not a board row</a></p>
<td><a href="/boards/20-b">B again</a></td>"""


def test_board_list_and_tasks(spark):
    rows = [page(1, "catalog", "/catalog/p", CATALOG, task=None),
            page(2, "catalog", "/catalog/p?page=1", CATALOG.replace("10-a", "05-z"), task=None),
            page(3, "probe", "/boards/10-a", "<h1>A</h1>Page 1 of 2", task=None),
            page(4, "probe", "/boards/20-b", "<h1>B</h1>Page 1 of 0", task=None),
            page(5, "probe", "/boards/05-z", "<h1>Z</h1>Page 1 of 5", task=None),
            page(6, "probe", "/boards/05-z", "<h1>Z</h1>Page 1 of 1", task=None, minutes=2),
            page(7, "probe", "/boards/99-q", "<h1>Q</h1>Page 1 of 3", task=None)]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    boards = frontier.board_list(df).orderBy("board_id").collect()
    assert [(r.board_id, r.link) for r in boards] == [(1, "/boards/05-z"), (2, "/boards/10-a"),
                                                      (3, "/boards/20-b")]
    tasks = frontier.plan_board_tasks(frontier.board_list(df), frontier.probe_page_counts(df))
    assert sorted((r.task_id, r.url, r.page) for r in tasks.collect()) == [
        ("1-0", "/boards/05-z?page=0", 0), ("2-0", "/boards/10-a?page=0", 0),
        ("2-1", "/boards/10-a?page=1", 1)]
