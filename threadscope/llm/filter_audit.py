"""What each text filter removes, whatever the order in which filters are applied.

Filters overlap, so how much one removes depends on those before it. The documents of a part
(say, one source) with the same failures count alike, so a part is at most one row for each
set of filters. From these follows the removal game: what each coalition of filters removes
together. A step of any order is the difference of two coalitions. The fair share of a filter
(its Shapley value) is the game's potential for all filters less the potential without that
filter, and potentials follow recursively from those of the coalitions one filter smaller.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.quality import let, word_array
from threadscope.session import cut_lineage

#: Parts whose steps leave a task together.
PARTS_AT_ONCE = 64
COUNTS = ("kept", "removed", "redundant", "unique_fails")


def coalition_totals(by_failures: np.ndarray) -> np.ndarray:
    """For each coalition (bits of its index), how many fail at least one of its filters.

    The last axis of ``by_failures`` counts those that fail exactly the filters of its index.
    """
    spared = by_failures.copy()  # becomes: those that fail only filters of the index
    size = spared.shape[-1]
    for bit in range(size.bit_length() - 1):
        has = np.flatnonzero(np.arange(size) >> bit & 1)
        spared[..., has] += spared[..., has ^ (1 << bit)]
    return spared[..., -1:] - spared[..., ::-1]


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of each coalition of s filters, times s factorial, which keeps it whole.

    The potential P(S) is (removed by S + the sum of P(S without i) over its filters i) / s.
    """
    out = np.zeros_like(removed)
    for s in range(1, removed.shape[-1]):
        smaller = [s ^ (1 << bit) for bit in range(s.bit_length()) if s >> bit & 1]
        out[..., s] = factorial(len(smaller) - 1) * removed[..., s] + sum(out[..., t] for t in smaller)
    return out


def filter_shares(removed: np.ndarray, n_filters: int) -> np.ndarray:
    """What each filter removes, summed over all orders of the filters."""
    potential = potentials(removed)
    everything = removed.shape[-1] - 1
    return np.stack([potential[..., everything] - n_filters * potential[..., everything ^ (1 << i)]
                     for i in range(n_filters)], axis=-1)


def audit_filters(judged: DataFrame, filters: Sequence[str], part: str, losses: Sequence[str] = ()) -> DataFrame:
    """Each step of every order of ``filters``, for each value of ``part``.

    ``judged`` has a row per document with a boolean column per filter, true where the document
    fails it, and one per name in ``losses``, true for documents whose removal is to be counted.
    Null counts as false; a null part is a part of its own. Repeated rows count each time.

    Columns: ``part``, ``filter_order`` (the filters' names in a row), ``step`` from 1, ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter, but went earlier),
    ``unique_fails`` (fail no other filter), a column ``<name>_lost`` for each loss, and ``shapley``,
    the filter's removals summed over all orders. An empty table has no parts and no rows.
    """
    n = len(filters)
    failures = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counted = judged.groupBy(F.col(part).alias("part"), failures.alias("failures")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(name).alias(f"n_{i}") for i, name in enumerate(losses)])
    counts = ["n", *(f"n_{i}" for i in range(len(losses)))]
    parts = counted.groupBy("part").agg(F.collect_list("failures").alias("failures"),
                                        *[F.collect_list(c).alias(c) for c in counts])
    orders = list(permutations(range(n)))
    names = ["".join(filters[i] for i in order) for order in orders]
    before = np.array([[sum(1 << i for i in order[:k]) for k in range(n)] for order in orders]).ravel()
    own = np.array(orders).ravel()
    after = before | (1 << own)

    def steps(batches):
        for batch in batches:
            for first in range(0, len(batch), PARTS_AT_ONCE):
                some = batch.iloc[first:first + PARTS_AT_ONCE]
                games = np.zeros((len(counts), len(some), 1 << n), dtype="int64")
                for row, values in enumerate(zip(some["failures"], *(some[c] for c in counts))):
                    for c, value in enumerate(values[1:]):
                        games[c, row, values[0]] = value
                total = games[0].sum(axis=1)
                removed, *lost = (coalition_totals(game) for game in games)
                everything = (1 << n) - 1
                taken = removed[:, after] - removed[:, before]
                columns = {
                    "kept": total[:, None] - removed[:, after], "removed": taken,
                    "redundant": removed[:, 1 << own] - taken,
                    "unique_fails": removed[:, [everything]] - removed[:, everything ^ (1 << own)],
                    **{f"{name}_lost": game[:, after] - game[:, before] for name, game in zip(losses, lost)},
                    "shapley": filter_shares(removed, n)[:, own]}
                yield pd.DataFrame({
                    "part": np.repeat(some["part"].to_numpy(dtype=object), len(own)),
                    "filter_order": np.tile(np.repeat(names, n), len(some)),
                    "step": np.tile(np.arange(1, n + 1, dtype="int32"), len(orders) * len(some)),
                    **{name: values.ravel() for name, values in columns.items()}})

    longs = ", ".join(f"`{c}` bigint" for c in (*COUNTS, *(f"{name}_lost" for name in losses), "shapley"))
    return parts.mapInPandas(steps, f"part {judged.schema[part].dataType.simpleString()}, filter_order string, step int, {longs}")


def text_failures(text: Column) -> dict[str, Column]:
    """Failures that a text shows on its own; a null text counts as empty.

    ``A``: under 200 words; ``B``: under half of them distinct; ``C``: over 2% of the characters
    are capitals from A to Z; ``D``: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = let(word_array(text), lambda w: F.struct(F.size(w).cast("long").alias("all"), F.size(F.array_distinct(w)).cast("long").alias("distinct")))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    return {"_words": words, "A": F.col("_words.all") < 200,
            "B": 100 * F.col("_words.distinct") < 50 * F.col("_words.all"),
            "C": 100 * capitals.cast("long") > 2 * F.length(text).cast("long"), "D": text.rlike("[#$%&*|]")}


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, ``source``, the failures ``A`` to ``E``, ``good`` and ``toxic``.

    ``E`` marks a text that a document with a smaller id has too, whether or not that one stays.
    Texts are compared through 256-bit digests. Only digests, ids and failures are shuffled: the
    first id of each text comes from an aggregation, then all sides meet by document id, so
    the many copies of one text spread over all tasks. A document without an id is neither
    labelled nor a copy. One with several labels is good or toxic if any of them says so.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    failures = text_failures(F.col("text"))
    facts = cut_lineage(docs.select("doc_id", "source", "text", F.unhex(F.sha2(text, 256)).alias("digest"), failures.pop("_words").alias("_words"))
                        .select("doc_id", "source", "digest", *[c.alias(name) for name, c in failures.items()]))
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("digest").alias("first_of"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("first_of", F.col("digest")), F.lit(False))
    return (facts.join(first, "doc_id", "left").join(marks, "doc_id", "left")
            .select("doc_id", "source", "A", "B", "C", "D", copy.alias("E"), "good", "toxic"))
