"""Near-duplicate documents: an LSH forest over MinHash signatures, then exact verification.

1. A document is its set of five-word shingles. Documents with equal sets form one class
   right away, however many they are. Each class gets a signature of min-hashes, which a
   number of prefix trees hold in sorted order.
2. In every tree, classes that share a prefix are candidates. Each class starts with full
   prefixes and shortens them tree by tree, where fewest would share them first, until it
   meets a partner at the threshold in some tree with the target probability; a more similar
   pair meets more surely. Prefixes that very many share thus stay long where they can.
3. Candidates whose signatures agree well enough are joined into clusters: within a tree's
   node only groups are kept, never all pairs, and a large node is split into blocks.
4. The texts of each cluster come together once, in blocks, for the exact Jaccard index of all
   their pairs. Blocks return counts and groups instead of pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.llm.blocks import linked_groups, smallest_of_group
from threadscope.operators.components import connected_components
from threadscope.session import cut_lineage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 8
RECALL = 0.9995
SIGNATURE_MARGIN = 0.16  # over four standard errors of the similarity that a signature shows
NODE_BLOCK = 4096
TEXT_BLOCK = 512
PACK_TEXTS = 1024
SENT_NODES = 100_000  # tables of up to this many tree nodes are sent to all tasks


class WordHashes(dict):
    """64-bit hashes of words, remembered per Python worker up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's windows of ``width`` words.

    A text of fewer words is one window; a text without words has none.
    """
    words = (text or "").split()
    if not words:
        return np.empty(0, "uint64")
    h = np.fromiter(map(word_hashes().__getitem__, words), "uint64", len(words))
    size = max(1, len(h) - width + 1)
    mixed = np.zeros(size, "uint64")
    for k in range(min(width, len(h))):
        mixed = (mixed ^ h[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def min_hashes(shingles: np.ndarray, count: int) -> bytes:
    """One byte per min-hash; two sets share a byte about as often as they share shingles."""
    draw = np.random.default_rng(11)
    a = draw.integers(1, 2 ** 63, count, dtype="uint64") * np.uint64(2) + np.uint64(1)
    b = draw.integers(0, 2 ** 63, count, dtype="uint64")
    low = np.full(count, np.iinfo("uint64").max, "uint64")
    for at in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[at:at + 1024, None] * a + b).min(axis=0), out=low)
    return ((low * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype("uint8").tobytes()


def prefix_depth(threshold: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix, at most ``depth``, at which two sets at the threshold meet in one
    of the trees with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def spare_trees(threshold: float, trees: int, depth: int, size: int, recall: float) -> int:
    """In how many trees a class may keep prefixes of ``depth``, with those of ``size`` in the
    others, and still meet a partner at the threshold with probability ``recall``."""
    def missed(long: int) -> float:
        return (1 - threshold ** depth) ** long * (1 - threshold ** size) ** (trees - long)
    return max((long for long in range(trees + 1) if 1 - missed(long) >= recall), default=0)


def text_key(text: F.Column) -> F.Column:
    return F.xxhash64(text, F.length(text))


def signed(docs: DataFrame, hashes: int) -> DataFrame:
    """``doc_id, text_key, digest, signature``; digest and signature null without words."""
    def sign(frames):
        for frame in frames:
            sets = [shingle_set(t) for t in frame.pop("text")]
            yield frame.assign(digest=[xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                               signature=[min_hashes(s, hashes) if len(s) else None for s in sets])

    source = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    return source.mapInPandas(sign, "doc_id long, text_key long, digest binary, signature binary")


def similar_groups(signatures: np.ndarray, nodes: np.ndarray, least: float) -> np.ndarray:
    """The smallest node of each item's group when items agreeing in a share ``least`` of
    their signature are linked. Only items not yet reached are compared again."""
    low, open_ = nodes.copy(), np.arange(len(nodes))
    while len(open_):
        front, group = [open_[0]], []
        open_ = open_[1:]
        while front:
            item = front.pop()
            group.append(item)
            if len(open_):
                near = (signatures[open_] == signatures[item]).mean(axis=1) >= least
                front += open_[near].tolist()
                open_ = open_[~near]
        low[group] = nodes[group].min()
    return low


def tree_places(classes: DataFrame, threshold: float, trees: int, depth: int, recall: float,
                node_block: int) -> DataFrame:
    """``node, tree, prefix``: the tree nodes in which each class looks for partners.

    A short prefix that at most ``node_block`` classes share costs little and is always used.
    Of its more crowded ones, a class needs only those with the fewest classes to reach the
    target recall. Prefixes that none of their classes needs stay at full length.
    """
    size = prefix_depth(threshold, trees, depth, recall)
    paths = F.explode(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(
        t.alias("tree"), F.substr(F.col("signature"), t * depth + 1, F.lit(depth)).alias("path"))))
    held = classes.select("node", paths.alias("at")).select(
        "node", "at.tree", F.substr("at.path", F.lit(1), F.lit(size)).alias("prefix"), "at.path")
    short = held.drop("path")
    crowded = cut_lineage(short.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > node_block))
    n_crowded = crowded.count()
    if not n_crowded:
        return short

    def sent(nodes: DataFrame) -> DataFrame:
        return F.broadcast(nodes) if n_crowded <= SENT_NODES else nodes

    most_crowded = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "tree"))
    needed = (short.join(sent(crowded), ["tree", "prefix"]).withColumn("place", most_crowded)
              .where(F.col("place") > spare_trees(threshold, trees, depth, size, recall)).select("tree", "prefix").distinct())
    long = cut_lineage(crowded.join(needed, ["tree", "prefix"], "left_anti"))
    return held.join(sent(long), ["tree", "prefix"], "left").select(
        "node", "tree", F.when(F.col("n").isNull(), F.col("prefix")).otherwise(F.col("path")).alias("prefix"))


def candidate_edges(classes: DataFrame, threshold: float, trees: int, depth: int, recall: float,
                    node_block: int) -> DataFrame:
    """``node, low``: classes joined with the smallest one of their group in some tree node."""
    held = tree_places(classes, threshold, trees, depth, recall, node_block)
    # trees often hold the same classes in a node; one node of each such set is enough
    shared = (held.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"),
                                                 F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
              .groupBy("n", "first", "members").agg(F.min(F.struct("tree", "prefix")).alias("at"))
              .select("at.tree", "at.prefix", F.ceil(F.col("n") / node_block).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # signatures only travel to the nodes that are compared
    met = (held.join(shared, ["tree", "prefix"]).join(classes.select("node", "signature"), "node").withColumn("own", block).withColumn("other", other)
           .groupBy("tree", "prefix", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
           .agg(F.sort_array(F.collect_list(F.struct("node", "signature"))).alias("m"))
           .select(F.col("m.node").alias("nodes"), F.col("m.signature").alias("signatures")))
    least = threshold - SIGNATURE_MARGIN

    def group(frames):
        for frame in frames:
            found = []
            for nodes, signatures in zip(frame["nodes"], frame["signatures"]):
                table = np.frombuffer(b"".join(signatures), "uint8").reshape(len(nodes), -1)
                low = similar_groups(table, nodes, least)
                found.append(np.stack([nodes, low])[:, nodes != low])
            both = np.concatenate(found, axis=1) if found else np.empty((2, 0), "int64")
            yield pd.DataFrame({"node": both[0], "low": both[1]})

    return met.mapInPandas(group, "node long, low long").distinct()


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    def coded(sets):
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)

    (lr, lv), (rr, rv) = coded(left), coded(right)
    common = np.intersect1d(lv, rv)
    out = np.zeros((len(left), len(right)))
    for at in range(0, len(common), columns):
        part = common[at:at + columns]
        tables = []
        for rows, values, n in ((lr, lv, len(left)), (rr, rv, len(right))):
            place = np.searchsorted(part, values)
            place[place == len(part)] = 0
            hit = part[place] == values
            table = np.zeros((n, len(part)), "float32")
            table[rows[hit], place[hit]] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out


def verify(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``node, links, low`` of one or more whole block pairs ``cluster, i, j``."""
    sets = {node: shingle_set(text) for node, text in zip(frame["node"], frame["text"])}
    out = []
    for (_, i, j), part in frame.groupby(["cluster", "i", "j"]):
        a, b = part[part["own"] == i], part[part["own"] == j]
        if a.empty or b.empty:
            continue
        na, nb = a["node"].to_numpy(), b["node"].to_numpy()
        sa, sb = [sets[n] for n in na], [sets[n] for n in nb]
        both = shared_counts(sa, sb)
        either = np.array([len(s) for s in sa])[:, None] + np.array([len(s) for s in sb])[None, :] - both
        linked = (both / either >= threshold) & (na[:, None] != nb[None, :])
        rows, cols = linked_groups(linked)
        nodes, groups = np.concatenate([na, nb]), np.concatenate([rows, cols])
        links = np.concatenate([linked @ b["copies"].to_numpy(),
                                linked.T @ a["copies"].to_numpy() * (i != j)])
        low = smallest_of_group(groups, nodes)
        out.append(pd.DataFrame({"node": nodes, "links": links, "low": low})[groups >= 0])
    return pd.concat(out) if out else pd.DataFrame({"node": [], "links": [], "low": []})


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, depth: int = DEPTH,
                           recall: float = RECALL, node_block: int = NODE_BLOCK,
                           text_block: int = TEXT_BLOCK) -> DataFrame:
    """``doc_id, text_key, n_links, component_id, kept`` for every row of ``doc_id, text``.

    ``n_links`` counts the other rows whose shingle sets have a Jaccard index of at least
    ``threshold`` with this one's; ``component_id`` is the smallest doc_id that links reach;
    ``kept`` marks one row of each group, or several if that very row repeats. Texts without
    words link with nothing. Other columns are ignored.
    """
    rows = cut_lineage(signed(docs, trees * depth))
    classes = cut_lineage(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("signature").alias("signature"),
        F.min(F.struct("doc_id", "text_key")).alias("first")).withColumn("node", F.monotonically_increasing_id()))
    edges = cut_lineage(candidate_edges(classes, threshold, trees, depth, recall, node_block))
    clusters = connected_components(edges, "node", "low").withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / text_block).alias("blocks"))
    members = cut_lineage(classes.join(clusters, "node").join(sizes, "cluster").select(
        "node", "copies", "cluster", "blocks", F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key")))
    packs = max(1, -(-members.count() // PACK_TEXTS))

    texts = (docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key")).alias("d")
             .join(members.alias("m"), F.col("d.text_key").eqNullSafe(F.col("m.text_key"))
                   & F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
             .select("node", "copies", "cluster", "blocks", "text")
             .withColumn("own", F.pmod(F.xxhash64("node", F.lit(5)), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    i, j = F.least("own", "other"), F.greatest("own", "other")
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(packs))).otherwise(
        F.xxhash64("cluster", "i", "j"))  # small clusters share a task's call, block pairs have their own
    found = cut_lineage(
        texts.withColumn("i", i).withColumn("j", j).withColumn("pack", pack)
        .select("pack", "cluster", "i", "j", "own", "node", "copies", "text").groupBy("pack")
        .applyInPandas(lambda frame: verify(frame.drop_duplicates(["node", "i", "j"]), threshold),
                       "node long, links long, low long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "low")
    first = classes.join(groups, "node").groupBy("component").agg(F.min("first").alias("group_first"))
    known = (classes.join(links, "node", "left").join(groups, "node", "left").join(first, "component", "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("group_first", "first").alias("keeper")))
    own = F.struct("doc_id", "text_key")
    return rows.join(known, "digest", "left").select(
        "doc_id", "text_key", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        (F.col("keeper").isNull() | own.eqNullSafe(F.col("keeper"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id.

    Rows with equal doc_id and text are one document. Texts without words are all kept.
    """
    keys = {"_id_key": F.coalesce("doc_id", F.lit(-1 << 63)), "_text_key": text_key(F.col("text"))}
    classes = near_duplicate_classes(docs, **options)
    gone = classes.where("NOT kept").select(keys["_id_key"].alias("_id_key"), F.col("text_key").alias("_text_key")).distinct()
    return (docs.withColumns(keys).dropDuplicates(list(keys)).join(gone, list(keys), "left_anti").select(*docs.columns))
