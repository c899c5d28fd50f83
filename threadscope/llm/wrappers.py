"""The main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of tags and texts. The streams of one host are aligned one after
another into a wrapper, an expression without alternatives: where two streams differ in text
there is a slot, where one has elements that the other lacks they become optional, and equal
neighbours fold into a repeated group. Pages with the same outline are aligned first, which gives
the same wrapper in any order, then outlines in an order of their own. So a wrapper depends on the
pages of its host alone, not on how they are stored or spread over tasks, and only small
wrappers are shuffled.

A page is then read along its host's wrapper. What differs between pages is content, and text
that different pages repeat in the same place is not, unless it is a heading amid content or
nearly all of the page. Elements and names are hints: page furniture is left out, but never what
lies around the content. An ``article`` or ``main`` element in which anything differs is kept whole,
and only where a host has no second page to compare with does such an element decide about the text
around it.
"""

from __future__ import annotations

import html
import json
import re
from functools import lru_cache, reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("nav header footer aside form menu button select dialog head".split())
FURNITURE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                            "cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices popup "
                            "promo promotion promoted related share sharing sidebar signup skip social sponsor sponsored subscribe "
                            "toolbar widget reply replies complementary contentinfo search".split())
#: Names of what readers wrote below the content, often longer than that.
REMARKS = frozenset("comment comments disqus replies reply".split())
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: With less than this share of the text left, the pages compared are copies of each other.
LEAST_SHARE = 0.2
#: The first item of a wrapper, a slot once two different pages are aligned.
PAGE = "#page"
#: An opening tag of the first kind ends an open element of the second.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
BLOCKS_END_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                         "main menu nav ol p pre section table ul".split())


def read_page(source: str) -> tuple[list, list[str]]:
    """The page as a tree ``[label, children]`` with texts ``["#", number]``, and its texts.

    Inline markup belongs to the text around it. A text ends where a block begins or ends.
    """
    root = ["", []]
    stack, texts, run = [root], [], []

    def close_text() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            stack[-1][1].append(["#", len(texts)])
            texts.append(text)

    def tag(node) -> str:
        return node[0].split(".", 1)[0]

    def close(names, until=()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if tag(stack[depth]) in names:
                del stack[depth:]
                return
            if tag(stack[depth]) in until:
                return

    at = 0
    for token in TOKEN.finditer(source):
        run.append(source[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        names = "" if token[2] or name in ("html", "body") or name in INLINE and "=" not in token[4] else ".".join(sorted(
            {w for m in NAMES.finditer(token[4]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w in FURNITURE_NAMES}))
        if name in INLINE and not names and not (token[2] and any(tag(n) == name for n in stack)):
            if name == "br":
                run.append(" ")
            continue
        close_text()
        if token[2]:
            close((name,))
            continue
        if name in BLOCKS_END_P:
            close(("p",), FURNITURE | MAIN | {"div", "section", "td", "li", "blockquote"})
        if name in ENDS:
            ended, within = ENDS[name]
            close(ended.split(), within.split())
        node = [f"{name}.{names}" if names else name, []]
        stack[-1][1].append(node)
        if name not in VOID:
            stack.append(node)
    run.append(source[at:])
    close_text()
    return root[1], texts


def generalise(nodes: list, texts: list[str], page: str) -> list:
    """A page's tree as a wrapper: items ``[label, how often, inside]`` where a text's inside
    is null for a slot, or else a digest of the whole text and the one page that has it (empty
    for several)."""
    return fold([[n[0], "1", [xxhash.xxh3_64_hexdigest(texts[n[1]]), page] if n[0] == "#" else generalise(n[1], texts, page)]
                 for n in nodes])


def fold(items: list) -> list:
    """Equal neighbours become one repeated item."""
    out: list = []
    for item in items:
        if out and out[-1][0] == item[0]:
            out[-1] = merge(out[-1], item, "+" if "?" not in (out[-1][1], item[1]) and "*" not in (out[-1][1], item[1]) else "*")
        else:
            out.append(item)
    return out


def merge(a: list, b: list, often: str | None = None) -> list:
    """One item for two of the same label."""
    if often is None:
        marks = {a[1], b[1]}
        many, less = bool(marks & {"+", "*"}), bool(marks & {"?", "*"})
        often = {(False, False): "1", (True, False): "+", (False, True): "?", (True, True): "*"}[many, less]
    if a[0] in ("#", PAGE):
        same = a[2] and b[2] and a[2][0] == b[2][0]
        return [a[0], often, [a[2][0], a[2][1] if a[2][1] == b[2][1] else ""] if same else None]
    return [a[0], often, align(a[2], b[2])]


def optional(item: list) -> list:
    return [item[0], {"1": "?", "+": "*"}.get(item[1], item[1]), item[2]]


def align(a: list, b: list) -> list:
    """Two streams as one: items that only one of them has become optional."""
    if a == b:
        return a
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i][0] == b[j][0]:
            out.append(merge(a[i], b[j]))
            i, j = i + 1, j + 1
            continue
        in_b = next((k for k in range(j, len(b)) if b[k][0] == a[i][0]), None)
        in_a = next((k for k in range(i, len(a)) if a[k][0] == b[j][0]), None)
        if in_b is not None and (in_a is None or in_b - j <= in_a - i):
            out += map(optional, b[j:in_b])
            j = in_b
        elif in_a is not None:
            out += map(optional, a[i:in_a])
            i = in_a
        else:
            out += [optional(a[i]), optional(b[j])]
            i, j = i + 1, j + 1
    return fold(out + [optional(x) for x in a[i:] + b[j:]])


def _hints(node: list) -> tuple[str, set[str]]:
    name, *names = node[0].split(".")
    return name, set(names)


def _texts_in(node: list) -> list[int]:
    return [node[1]] if node[0] == "#" else [k for inner in node[1] for k in _texts_in(inner)]


def content_around(nodes: list, texts: list[str]) -> tuple[set[int], set[int]]:
    """Where a page's content lies: the identities of its longest ``article`` or ``main`` element and of all
    elements around that one, and the texts in it. On a page without one, no elements, and
    the texts outside of furniture and remarks."""
    best, open_texts = (-1, (), []), []

    def walk(ns: list, path: tuple) -> None:
        nonlocal best
        for n in ns:
            name, names = _hints(n)
            if n[0] == "#":
                open_texts.append(n[1])
            elif name in MAIN and not names & REMARKS:
                inside = _texts_in(n)
                open_texts.extend(inside)
                best = max(best, (sum(len(texts[k]) for k in inside), (*path, id(n)), inside), key=lambda b: b[0])
            elif names & REMARKS or name in FURNITURE and name != "form":
                hidden = len(open_texts)
                walk(n[1], (*path, id(n)))
                del open_texts[hidden:]
            else:
                walk(n[1], (*path, id(n)))

    walk(nodes, ())
    return set(best[1]), set(best[2] if best[1] else open_texts)


def main_texts(nodes: list, texts: list[str], wrapper: list | None) -> list[str]:
    """The texts of a page that are content by its host's wrapper, in page order."""
    alone = not wrapper or wrapper[0][2] is not None  # no other page to compare with
    around, core = content_around(nodes, texts)
    half = sum(len(texts[k]) for k in core) / 2
    fixed, headings = set(), set()

    def is_furniture(n: list, in_main: bool) -> bool:
        name, names = _hints(n)
        if id(n) in around:
            return False
        if in_main:
            names.discard("header")  # an article's own
        if names & REMARKS or name in FURNITURE and name != "form" and not (in_main and name == "header"):
            return True
        hinted = name == "form" or bool(names) and name not in MAIN
        return hinted and sum(len(texts[k]) for k in _texts_in(n) if k in core) <= half

    def walk(ns: list, items: list | None, in_main: bool) -> list[int]:
        found, at = [], 0
        for n in ns:
            item = None
            if items:
                place = next((k for k in range(at, len(items)) if items[k][0] == n[0]), None)
                if place is not None:
                    item, at = items[place], place
            if n[0] == "#":
                if alone and around and not in_main:
                    continue
                if item and item[2] and not item[2][1] and item[2][0] == xxhash.xxh3_64_hexdigest(texts[n[1]]):
                    fixed.add(n[1])
                found.append(n[1])
            elif not is_furniture(n, in_main):
                name = _hints(n)[0]
                starts_main = not in_main and name in MAIN
                inside = walk(n[1], item and item[2], in_main or starts_main)
                if starts_main and not fixed.issuperset(inside):
                    fixed.difference_update(inside)
                if name in HEADINGS:
                    headings.update(inside)
                found += inside
        return found

    content = walk(nodes, wrapper, False)
    differing = [at for at, k in enumerate(content) if k not in fixed]
    for at in reversed(range(differing[0], len(content) - 1) if differing else ()):
        if content[at] in headings and content[at + 1] not in fixed:
            fixed.discard(content[at])
    kept = [texts[k] for k in content if k not in fixed]
    everything = [texts[k] for k in content]
    return kept if sum(map(len, kept)) > LEAST_SHARE * sum(map(len, everything)) else everything


@lru_cache(maxsize=512)
def _loaded(wrapper: str | None) -> list | None:
    return json.loads(wrapper) if wrapper else None


def outline(items: list) -> str:
    """The labels of a wrapper's items, without texts and how often they come."""
    return "".join(i[0] if i[0] in ("#", PAGE) else f"<{i[0]}{outline(i[2])}>" for i in items)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (JSON) from all pages ``host, html``."""
    def partial(frames):
        held: dict = {}
        for frame in frames:
            for host, source in zip(frame["host"], frame["html"]):
                page = xxhash.xxh3_64_hexdigest(source or "")
                new = [[PAGE, "1", [page, page]], *generalise(*read_page(source or ""), page)]
                key = host, xxhash.xxh3_64_intdigest(outline(new)) >> 1
                held[key] = align(held[key], new) if key in held else new
                if len(held) > 2000:
                    yield rows(held)
                    held = {}
        yield rows(held)

    def rows(held: dict) -> pd.DataFrame:
        hosts, outlines = zip(*held) if held else ((), ())
        return pd.DataFrame({"host": pd.Series(hosts, dtype=object), "outline": pd.Series(outlines, dtype="int64"),
                             "wrapper": pd.Series([json.dumps(w) for w in held.values()], dtype=object)})

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        same: dict = {}
        for key, wrapper in zip(frame["outline"], frame["wrapper"]):
            new = json.loads(wrapper)
            same[key] = align(same[key], new) if key in same else new
        whole = reduce(align, (same[key] for key in sorted(same)))
        return pd.DataFrame({"host": frame["host"].iloc[:1], "outline": min(same), "wrapper": json.dumps(whole)})

    schema = "host string, outline long, wrapper string"
    parts = pages.select("host", "html").mapInPandas(partial, schema)
    # equal outlines lie in one group, so a large host's outlines are aligned in groups first
    groups = parts.withColumn("part", F.pmod("outline", F.lit(32))).groupBy("host", "part")
    return groups.applyInPandas(joined, schema).groupBy("host").applyInPandas(joined, schema).drop("outline")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each ``html``, from wrappers of the hosts in ``url``.

    Character references are decoded, white space inside a block is one space, blocks are
    joined by an empty line. Null, empty and text-free pages give an empty text. Pages without
    a host in their url share one wrapper. An input column ``text`` is replaced.
    """
    kept = [F.col(c) for c in pages.columns if c.lower() != "text"]
    hosted = pages.select(F.struct(*kept).alias("_page"), "html", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)), F.lit("")).alias("host"))

    @F.pandas_udf("string")
    def extracted(sources: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(main_texts(*read_page(s or ""), _loaded(w))) for s, w in zip(sources, wrappers)], dtype=object)

    return hosted.join(infer_wrappers(hosted), "host", "left").select("_page.*", extracted("_page.html", "wrapper").alias("text"))
