"""Token counts that follow edits without encoding whole texts again.

A document's pre-tokens are kept in a segment tree: leaves are runs of them with their
characters and tokens, inner nodes the sums of their halves. Leaves end where white space
follows another character, a place where the vocabulary always starts a new pre-token
whatever surrounds it. An edit therefore only changes the leaves it touches and the one
before it, whose end it may have moved; those are encoded again and the sums above them
updated.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,end:int,text:string>>"


@lru_cache(maxsize=4)
def byte_encoder(path: str):
    """The encoder of a file of byte-pair ranks, one per Python worker."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def leaf_ends(text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Where the leaves of a text end: before a space or line break that follows no white space."""
    ends, at = [], 0
    while len(text) - at > leaf_chars:
        cut = at + leaf_chars
        while cut < len(text) and not (text[cut] in " \n" and not text[cut - 1].isspace()):
            space, line = text.find(" ", cut + 1), text.find("\n", cut + 1)
            cut = min(x for x in (space, line, len(text)) if x >= 0)
        ends.append(cut)
        at = cut
    if at < len(text):
        ends.append(len(text))
    return ends


class TokenTree:
    """Sums of characters and tokens over a text's leaves, as two heaps of equal shape."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_leaves(cls, chars: list[int], tokens: list[int]) -> "TokenTree":
        width = 1 << max(0, len(chars) - 1).bit_length()
        heaps = []
        for leaves in (chars, tokens):
            heap = np.zeros(2 * width, "int32")
            heap[width:width + len(leaves)] = leaves
            level = width
            while level > 1:
                heap[level // 2:level] = heap[level:2 * level:2] + heap[level + 1:2 * level:2]
                level //= 2
            heaps.append(heap)
        return cls(*heaps)

    @classmethod
    def of_text(cls, text: str, count) -> "TokenTree":
        ends = leaf_ends(text)
        starts = [0, *ends[:-1]]
        return cls.of_leaves([e - s for s, e in zip(starts, ends)], [count(text[s:e]) for s, e in zip(starts, ends)])

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_of(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and where it starts, by descent from the root."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if at >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - len(self.chars) // 2, start

    def touched(self, edits: list[tuple[int, int, str]]) -> list[list[int]]:
        """Runs of leaves that sorted edits touch, ends included: first leaf, one past the last,
        and the characters where they start and stop."""
        runs, size, width = [], int(self.chars[1]), len(self.chars) // 2
        for begin, end, _ in edits:
            first, start = self.leaf_of(begin - 1) if begin else (0, 0)
            last, stop = self.leaf_of(end) if end < size else (width - 1, size)
            stop += int(self.chars[width + last]) if end < size else 0
            if runs and first <= runs[-1][1]:
                runs[-1][1], runs[-1][3] = max(last + 1, runs[-1][1]), max(stop, runs[-1][3])
            else:
                runs.append([first, last + 1, start, stop])
        return runs

    def edited(self, text: str, edits: list[tuple[int, int, str]], count) -> tuple[str, "TokenTree", int]:
        """The text after ``edits`` (start, end, new text), its tree, and how many characters
        were encoded for it.

        Edits refer to the text before any of them and must not overlap. A leaf is encoded
        again if an edit touches it or either of its ends; then only the sums above such leaves
        change. Where text has grown beyond the leaves it had, the tree is laid out anew from
        its leaves, without encoding the others.
        """
        if not edits:
            return text, self, 0
        edits, k, out, done, encoded, changes = sorted(edits), 0, [], 0, 0, []
        for first, last, start, stop in self.touched(edits):
            parts, at = [], start
            while k < len(edits) and edits[k][1] <= stop:
                parts += [text[at:edits[k][0]], edits[k][2]]
                at = edits[k][1]
                k += 1
            region = "".join([*parts, text[at:stop]])
            ends = leaf_ends(region)
            pieces = [region[s:e] for s, e in zip([0, *ends], ends)]
            changes.append((first, last, [len(p) for p in pieces], [count(p) for p in pieces]))
            out += [text[done:start], region]
            done, encoded = stop, encoded + len(region)
        return "".join([*out, text[done:]]), self.with_leaves(changes), encoded

    def with_leaves(self, changes: list[tuple[int, int, list[int], list[int]]]) -> "TokenTree":
        """The tree with other characters and tokens in runs of leaves (first, one past the last)."""
        width = len(self.chars) // 2
        if any(len(chars) > last - first for first, last, chars, _ in changes):
            heaps = []
            for heap, new in ((self.chars, 2), (self.tokens, 3)):
                leaves, at = [], 0
                for change in changes:
                    leaves += [*heap[width + at:width + change[0]], *change[new]]
                    at = change[1]
                heaps.append([*leaves, *heap[width + at:]])
            used = [(c, t) for c, t in zip(*heaps) if c]
            return TokenTree.of_leaves([c for c, _ in used], [t for _, t in used])
        heaps = np.array(self.chars), np.array(self.tokens)
        for heap, new in zip(heaps, (2, 3)):
            for change in changes:
                heap[width + change[0]:width + change[1]] = 0
                heap[width + change[0]:width + change[0] + len(change[new])] = change[new]
        above = np.unique(np.concatenate([np.arange(width + c[0], width + c[1]) for c in changes]) // 2)
        while above[-1] > 0:
            above = above[above > 0]
            for heap in heaps:
                heap[above] = heap[2 * above] + heap[2 * above + 1]
            above = np.unique(above // 2)
        return TokenTree(*heaps)


def _counter(path: str):
    encode = byte_encoder(path)
    return lambda text: len(encode(text))


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and the ``token_tree`` that later edits start from.

    Null and empty texts have no tokens and an empty tree. Input columns of the two names are
    replaced.
    """
    @F.pandas_udf(TREE)
    def tree(texts: pd.Series) -> pd.DataFrame:
        trees = [TokenTree.of_text(t or "", _counter(ranks_path)) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("token_tree", tree("text")).withColumn("n_tokens", F.get("token_tree.tokens", F.lit(1)).cast("long"))


def apply_edits(counted: DataFrame, edits: F.Column, ranks_path: str) -> DataFrame:
    """The table that ``count_tokens`` gave, with each text edited and its tree and count
    brought up to date; ``n_encoded`` is the number of characters that this took.

    ``edits`` is an array of (start, end, text) per row; null or empty leaves a text as it is.
    """
    @F.pandas_udf(f"text string, tree {TREE}, n_encoded long")
    def edited(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        count, rows = _counter(ranks_path), []
        for text, chars, tokens, todo in zip(texts, trees["chars"], trees["tokens"], changes):
            todo = [(e["start"], e["end"], e["text"]) for e in todo] if todo is not None else []
            new, tree, encoded = TokenTree(chars, tokens).edited(text or "", todo, count)
            rows.append((text if not todo else new, {"chars": tree.chars, "tokens": tree.tokens}, encoded))
        return pd.DataFrame(rows, columns=["text", "tree", "n_encoded"])

    out = counted.withColumn("_new", edited("text", "token_tree", edits.cast(EDITS)))
    return (out.withColumn("text", F.col("_new.text")).withColumn("token_tree", F.col("_new.tree"))
            .withColumn("n_encoded", F.col("_new.n_encoded"))
            .withColumn("n_tokens", F.get("token_tree.tokens", F.lit(1)).cast("long")).drop("_new"))


def repeated_line_edits(text: F.Column) -> F.Column:
    """The edits that delete every line with a word that equals an earlier line of its text."""
    def edits(value: str | None) -> list[dict]:
        found, seen, at = [], set(), 0
        for line in (value or "").split("\n"):
            if line in seen and line.strip():
                found.append({"start": at - 1, "end": at + len(line), "text": ""})
            seen.add(line)
            at += len(line) + 1
        return found

    @F.pandas_udf(EDITS)
    def all_edits(texts: pd.Series) -> pd.Series:
        return texts.map(edits)
    return all_edits(text)
