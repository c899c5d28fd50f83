"""All vectors within a cosine of each other: an exact range join in the angular metric.

A bounded random choice of vectors serves as pivots, and each vector lives in the cell of its
nearest pivot. A partner at most ``r`` away can live in another cell only if that cell's
pivot is at most ``2 r`` farther than the nearest one (triangle inequality), so a vector
visits exactly those cells. Every resident of a cell then meets all its partners there, and
cells are joined apart from each other, in blocks of bounded size. Equal vectors are joined
once and counted as often as they occur.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.blocks import linked_groups, smallest_of_group
from threadscope.operators.components import connected_components
from threadscope.session import cut_lineage

THRESHOLD = 0.9
MAX_PIVOTS = 512
BLOCK = 8192  # a vector is copied once for each block it meets, so large blocks travel less
BLOCKS = 16  # a larger table has larger blocks rather than more, which would copy each vector more often
BLOCK_VALUES = 1 << 21  # numbers in the vectors of a block, at most
AT_ONCE = 1 << 22  # cosines that a task holds at a time
ANGLES_AT_ONCE = 1 << 20  # angles to pivots that a task holds at a time
SLACK = 1e-6


def unit_rows(vectors) -> np.ndarray:
    """Unit vectors in double precision; scaled first, so that no square over- or underflows."""
    m = np.stack(list(vectors)).astype("float64")
    m /= np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def usable(vector) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def block_size(n: int, size: int) -> int:
    """Vectors in a block, of ``n`` vectors of ``size`` numbers: more in a large table, as far as memory allows."""
    return max(1, min(max(BLOCK, n // BLOCKS), BLOCK_VALUES // max(size, 1)))


def assign_cells(classes: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """``node, copies, embedding, home, cells``: the cell that a vector lives in, and all that it lives in or visits."""
    def assign(frames):
        for frame in frames:
            for size, alike in frame.groupby(frame["embedding"].map(len)):
                step = max(1, ANGLES_AT_ONCE // len(pivots[size]))
                for start in range(0, len(alike), step):
                    part = alike.iloc[start:start + step]
                    angles = np.arccos(np.clip(unit_rows(part["embedding"]) @ pivots[size].T, -1, 1))
                    nearest = angles.argmin(axis=1)
                    here = angles <= angles.min(axis=1, keepdims=True) + 2 * radius + SLACK
                    yield part.assign(home=nearest.astype("int32"), cells=[np.flatnonzero(row).astype("int32") for row in here])

    return classes.select("node", "copies", "embedding").mapInPandas(
        assign, "node long, copies long, embedding array<float>, home int, cells array<int>")


def compare_blocks(na: np.ndarray, ua: np.ndarray, nb: np.ndarray, ub: np.ndarray, copies: np.ndarray,
                   threshold: float) -> pd.DataFrame:
    """``node, links, low``: the partners in ``b`` of each node of ``a``, and edges that join linked nodes.

    Only a slice of ``a`` is compared at a time. ``low`` keeps, from slice to slice, a node that each one of
    ``b`` is joined with, so that a large group gives few edges.
    """
    low = nb.copy()
    found = [pd.DataFrame({"node": na[:0], "links": na[:0], "low": na[:0]})]
    step = max(1, AT_ONCE // max(len(nb), 1))
    for start in range(0, len(na), step):
        ids = na[start:start + step]
        linked = ua[start:start + step] @ ub.T >= threshold
        linked &= ids[:, None] != nb[None, :]
        some, met = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(some):
            continue
        linked, ids = linked[np.ix_(some, met)], ids[some]
        lowest = smallest_of_group(np.concatenate(linked_groups(linked)), np.concatenate([ids, low[met]]))
        found.append(pd.DataFrame({"node": ids, "links": linked @ copies[met], "low": lowest[:len(ids)]}))
        joined = pd.DataFrame({"node": low[met], "links": 0, "low": lowest[len(ids):]})
        found.append(joined[joined["node"] != joined["low"]].drop_duplicates())
        low[met] = lowest[len(ids):]
    return pd.concat(found)


def join_blocks(placed: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """``node, links, low`` per resident and block compared: partners found there, and a smaller
    node of the group that they form. Blocks hold ``block`` vectors, and more in crowded cells."""
    placed = placed.select("node", "copies", "embedding", F.col("home").alias("_home"), F.explode("cells").alias("_cell")).select(
        "node", "copies", "embedding", F.struct(F.size("embedding").alias("size"), "_cell").alias("cell"),
        (F.col("_cell") == F.col("_home")).alias("home"))
    most = F.greatest(F.lit(BLOCK_VALUES) / F.max(F.size("embedding")), F.lit(1))
    block = F.least(F.greatest(F.lit(block), F.count(F.lit(1)) / BLOCKS), most)
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.sum(F.col("home").cast("long")) / block).alias("homes"), F.ceil(F.count(F.lit(1)) / block).alias("alls"))
    spread = placed.join(F.broadcast(sizes), "cell").where("homes > 0")  # one row per pivot
    at = F.xxhash64(F.col("node"), F.lit(3))
    columns = ["cell", "node", "copies", "embedding"]
    residents = spread.where("home").select(*columns, F.lit(True).alias("home"), F.pmod(at, "homes").alias("hb"),
                                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("alls") - 1)).alias("ob"))
    others = spread.select(*columns, F.lit(False).alias("home"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1)).alias("hb"),
                           F.pmod(at, "alls").alias("ob"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = frame[frame["home"]], frame[~frame["home"]]
        if a.empty or b.empty:
            return pd.DataFrame({"node": [], "links": [], "low": []})
        return compare_blocks(a["node"].to_numpy(), unit_rows(a["embedding"]), b["node"].to_numpy(),
                              unit_rows(b["embedding"]), b["copies"].to_numpy(), threshold)

    return residents.unionByName(others).groupBy("cell", "hb", "ob").applyInPandas(
        compare, "node long, links long, low long")


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    ``n_links`` counts the other rows within the threshold, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks the rows that bear it. Null, zero and
    non-finite vectors and empty ones link with nothing; vectors of unlike length are never
    compared. Repeated rows count one by one; other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    good = rows.where(usable(F.col("embedding")))
    classes = cut_lineage(good.groupBy("embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
                          .withColumn("node", F.monotonically_increasing_id()))
    counts = {r["size"]: r["n"] for r in classes.groupBy(F.size("embedding").alias("size"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    pivots = {}
    for size, n in counts.items():
        wanted = min(max_pivots, math.ceil(n / block_size(n, size)))  # cells of about one block
        chosen = (classes.where(F.size("embedding") == size).select("embedding", F.xxhash64("embedding").alias("h"))
                  .orderBy("h").limit(wanted).collect())
        pivots[size] = unit_rows([r["embedding"] for r in chosen])
    placed = cut_lineage(assign_cells(classes, pivots, math.acos(threshold)))
    found = cut_lineage(join_blocks(placed, threshold))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "low")
    first = classes.join(groups, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = (classes.join(links, "node", "left").join(groups, "node", "left").join(first, "component", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    linked = good.join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = (rows.where(~usable(F.col("embedding")))
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
