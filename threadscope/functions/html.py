"""Field extraction from stored board, catalog and topic pages, as column expressions.

Every extractor is a built-in regular-expression function evaluated inside the JVM, so page
parsing runs in whole-stage code generation on the executors that scanned the page; no
page is ever parsed in Python. The markup they read:

* catalog pages: one ``<td><a href="LINK">Title</a></td>`` line per board after a
  navigation line that also links to ``/boards/``;
* board pages: ``<h1>`` board title, ``Page i of N``, then a table whose ``<tbody>`` rows
  hold a topic link, the creator in a ``<span>`` and the post count in the next cell;
* topic pages: ``<h1>`` board, ``<h2>`` topic title, an optional ``u_pagenav`` pager, then
  pairs of ``msg_stats_left`` headers (name anchor, optional role badge,
  ``Posted DATE TIME``) and ``msg_body`` divs.

Matching is case-insensitive for tag names and lets content span lines (``(?is)``); an
element always ends at its first closing tag, so a nested div ends a body early.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadscope.functions.text import WHITESPACE_CLASS

H1_PATTERN = r"(?is)<h1(?:\s[^>]*)?>(.*?)</h1>"
H2_PATTERN = r"(?is)<h2(?:\s[^>]*)?>(.*?)</h2>"
TBODY_PATTERN = r"(?is)<tbody(?:\s[^>]*)?>(.*?)</tbody>"
TR_PATTERN = r"(?is)<tr(?:\s[^>]*)?>(.*?)</tr>"
ANCHOR_HREF_PATTERN = r"(?is)<a\s[^>]*?href\s*=\s*\"([^\"]*)\""
ANCHOR_TEXT_PATTERN = r"(?is)<a(?:\s[^>]*)?>(.*?)</a>"
SPAN_CELL_PATTERN = r"(?is)<span(?:\s[^>]*)?>(.*?)</span>(.*)"
NEXT_CELL_PATTERN = r"(?is)^.*?</td>\s*<td(?:\s[^>]*)?>(.*?)</td>"
PAGER_PATTERN = r"(?is)<[a-z][a-z0-9]*\s[^>]*class\s*=\s*[\"']?u_pagenav[\"']?[^>]*>(.*?)</"
PAGE_OF_PATTERN = r"Page\s+-?\d+\s+of\s+(\d+)"
HEADER_PATTERN = r"(?is)<div\s[^>]*class\s*=\s*\"msg_stats_left\"[^>]*>(.*?)</div>"
BODY_PATTERN = r"(?is)<div\s[^>]*class\s*=\s*\"msg_body\"[^>]*>(.*?)</div>"
NAME_ANCHOR_PATTERN = r"(?is)<a\s[^>]*class\s*=\s*\"name\"[^>]*>(.*?)</a>"
POST_NO_PATTERN = r"(?is)<a\s[^>]*?\bname\s*=\s*\"([^\"]*)\""
POSTED_PATTERN = r"(?s)Posted ([^<]*)"
FIRST_PAGE_COUNT_MARK = "Page 1 of "
TOPIC_PAGE_SUFFIX = r"\?page=\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def first_group(text, pattern: str) -> Column:
    """Group 1 of the first match, or null when the pattern does not occur."""
    text = _col(text)
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def all_groups(text, pattern: str) -> Column:
    """Group 1 of every match, in order (empty array for a null text)."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(pattern), 1),
                      F.array().cast("array<string>"))


def leading_int(text, type_: str = "int") -> Column:
    """The integer that starts ``text`` (after white space); null when none or out of range."""
    return F.regexp_extract(_col(text), r"^\s*(\d+)", 1).try_cast(type_)


def count_after_first(html, mark: str = FIRST_PAGE_COUNT_MARK) -> Column:
    """Integer right after the first occurrence of ``mark`` (``Page 1 of N``); null if none."""
    html = _col(html)
    pos = F.instr(html, mark)
    tail = F.substr(html, pos + F.lit(len(mark)), F.length(html))
    return F.when(pos > 0, F.regexp_extract(tail, r"^(\d+)", 1).try_cast("int"))


def pager_count(html) -> Column:
    """N of the first ``Page i of N`` inside the ``u_pagenav`` element; null if none."""
    pager = F.regexp_extract(_col(html), PAGER_PATTERN, 1)
    return F.regexp_extract(pager, PAGE_OF_PATTERN, 1).try_cast("int")


def topic_of_url(url) -> Column:
    """A topic page's topic link: the url without a trailing ``?page=N``."""
    return F.regexp_replace(_col(url), TOPIC_PAGE_SUFFIX, "")


def page_url(link, page) -> Column:
    """``link?page=N``."""
    return F.concat(_col(link), F.lit("?page="), _col(page).cast("string"))


def has_titles(html) -> Column:
    """True when the page holds both an ``<h1>`` and an ``<h2>`` element."""
    html = _col(html)
    return html.rlike(H1_PATTERN) & html.rlike(H2_PATTERN)


def catalog_board_links(html) -> Column:
    """Board links of a catalog page, in page order.

    Lines that contain ``/boards/`` are candidates; the first of them on each page is the
    navigation link and is dropped; a board line's first token is ``<td><a`` and its link is
    its first double-quoted string.
    """
    lines = F.filter(F.split(_col(html), "\n"), lambda l: l.contains("/boards/"))
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    board_lines = F.filter(
        rest, lambda l: (F.regexp_extract(l, f"^{WHITESPACE_CLASS}*([^{WHITESPACE_CLASS[1:]}+)", 1)
                         == F.lit("<td><a")) & l.rlike("\"[^\"]*\""))
    return F.transform(board_lines, lambda l: F.regexp_extract(l, "\"([^\"]*)\"", 1))


def table_rows(html) -> Column:
    """Inner HTML of each ``<tr>`` of the page's first ``<tbody>``."""
    return all_groups(first_group(html, TBODY_PATTERN), TR_PATTERN)


def topic_links(html, limit: int) -> Column:
    """First anchor href of each table row that has one, at most ``limit`` of them."""
    hrefs = F.transform(table_rows(html), lambda r: first_group(r, ANCHOR_HREF_PATTERN))
    return F.slice(F.filter(hrefs, lambda h: h.isNotNull()), 1, limit)


def listing_entries(html) -> Column:
    """Short-form topic fields of every table row that has an anchor, in order."""
    rows = F.filter(table_rows(html), lambda r: r.rlike(ANCHOR_HREF_PATTERN))

    def entry(r):
        span_and_rest = F.regexp_extract(r, SPAN_CELL_PATTERN, 2)
        has_span = r.rlike(SPAN_CELL_PATTERN)
        return F.struct(
            F.regexp_extract(r, ANCHOR_HREF_PATTERN, 1).alias("topic_id"),
            trim_ws(first_group(r, ANCHOR_TEXT_PATTERN)).alias("title"),
            trim_ws(first_group(r, SPAN_CELL_PATTERN)).alias("creator"),
            F.when(has_span, trim_ws(first_group(span_and_rest, NEXT_CELL_PATTERN))
                   .try_cast("bigint")).alias("n_posts"))

    return F.transform(rows, entry)


def post_headers(html) -> Column:
    """Every ``msg_stats_left`` header of a topic page, in order, as structs.

    ``posted`` is false for a header without ``Posted `` (it still takes its position, so the
    bodies after it keep their own headers). ``author`` is the whole name anchor text.
    """
    def header(h):
        rest = F.regexp_extract(h, POSTED_PATTERN, 1)
        date = F.regexp_extract(rest, f"^{WHITESPACE_CLASS}*([^{WHITESPACE_CLASS[1:]}*)", 1)
        time = trim_ws(F.regexp_replace(rest, f"^{WHITESPACE_CLASS}*[^{WHITESPACE_CLASS[1:]}*", ""))
        return F.struct(
            h.contains("Posted ").alias("posted"),
            first_group(h, NAME_ANCHOR_PATTERN).alias("author"),
            first_group(h, POST_NO_PATTERN).try_cast("int").alias("post_no"),
            date.alias("post_date"),
            time.alias("post_time"))

    return F.transform(all_groups(html, HEADER_PATTERN), header)


def first_token(text) -> Column:
    """The text up to its first white space (the name as a cut-at-space parser reads it)."""
    return F.regexp_extract(_col(text), f"^{WHITESPACE_CLASS}*([^{WHITESPACE_CLASS[1:]}*)", 1)


def normalize_body(raw) -> Column:
    """One line of HTML: tags set off by spaces, white-space runs collapsed, one leading space."""
    spaced = F.replace(F.replace(_col(raw), F.lit("<"), F.lit(" <")), F.lit(">"), F.lit("> "))
    collapsed = trim_ws(F.regexp_replace(spaced, f"{WHITESPACE_CLASS}+", " "))
    return F.when(collapsed == "", F.lit("")).otherwise(F.concat(F.lit(" "), collapsed))


def post_bodies(html) -> Column:
    """Normalized content of every ``msg_body`` div of a topic page, in order."""
    return F.transform(all_groups(html, BODY_PATTERN), normalize_body)
