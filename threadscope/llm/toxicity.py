"""Toxic documents: boosted trees over a few dense measures, with calibrated scores.

The lexicon holds word stems that toxic texts use and others do not. While the trees learn,
each half of the labelled rows is measured with the lexicon of the other half, so that they
see how a lexicon fares on texts it was not made from. Rows kept apart from the trees give
the isotonic curve that turns their output into a probability. All learning uses a bounded
number of labelled rows; every text is then scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.session import cut_lineage

MAX_LABELLED = 60_000
MAX_STEMS = 2_000
STEM_CHARS = (4, 6, 8)  # compounds share short stems with harmless words, so longer ones count too
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
                          "vos tú ti tus usted ustedes vosotros".split())
WORD = re.compile(r"[^\W\d_]+")
MASKED = re.compile(r"[^\W\d_][@$*!0-9]+[^\W\d_]")
FEATURES = ("hits", "hit_share", "hit_weight", "peak_weight", "second_person_near", "capitals", "punctuation", "masked",
            "log_words")


class WordWeights(dict):
    """The weight of each word, that of its surest stem; remembered up to a bound."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = max(self.lexicon.get(word[:size], 0.0) for size in STEM_CHARS)
        return value


def count_stems(labelled: DataFrame) -> DataFrame:
    """``half, stem, bad, good``: how many toxic and other texts of each half hold a stem.

    Texts are counted per batch first, so that few rows travel.
    """
    def counted(frames):
        for frame in frames:
            held: dict = {}
            for text, toxic, half in zip(frame["text"], frame["toxic"], frame["half"]):
                words = set(WORD.findall((text or "").lower()))
                held.setdefault((half, toxic), Counter()).update({w[:size] for size in STEM_CHARS for w in words})
            for (half, toxic), stems in held.items():
                if not stems:
                    continue
                n = np.fromiter(stems.values(), "int64", len(stems))
                yield pd.DataFrame({"half": half, "stem": list(stems), "bad": n * toxic, "good": n * (1 - toxic)})

    return (labelled.select("text", "toxic", "half").mapInPandas(counted, "half long, stem string, bad long, good long")
            .groupBy("half", "stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def choose_stems(counts: DataFrame, sizes: dict[int, int], max_stems: int = MAX_STEMS) -> dict[str, float]:
    """Stems with the log-odds of standing in a toxic text, the surest ``max_stems`` of them.

    ``sizes`` tells how many texts of each label were counted.
    """
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return {}
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    whole = counts.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    top = (whole.where((F.col("bad") >= 3) & (odds > log(8))).withColumn("odds", odds)
           .orderBy(F.desc(F.col("odds") * F.log1p("bad")), "stem").limit(max_stems))
    return {r["stem"]: r["odds"] for r in top.collect()}


def measures(text: str | None, weights: WordWeights) -> list[float]:
    """The dense features of one whole text."""
    text = text or ""
    words = WORD.findall(text.lower())
    n = max(len(words), 1)
    hits = [(i, weight) for i, weight in enumerate(map(weights.__getitem__, words)) if weight]
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 5):i + 6]) for i, _ in hits)
    chars = max(len(text), 1)
    upper = sum(map(len, re.findall(r"[A-ZÀ-ÖØ-Þ]+", text)))
    marks = sum(map(text.count, "!?*#$%&"))
    return [float(len(hits)), len(hits) / n, sum(w for _, w in hits), max((w for _, w in hits), default=0.0),
            near / max(len(hits), 1), upper / chars, marks / chars,
            sum(1 for _ in MASKED.finditer(text)) / n, float(np.log1p(len(words)))]


def with_measures(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = WordWeights(lexicon)
        for texts in batches:
            yield texts.map(lambda t: measures(t, weights))
    return docs.withColumn("features", array_to_vector(measured("text")))


class ToxicityModel:
    """A lexicon, the trees (none if the labels were one-sided) and their calibration."""

    def __init__(self, lexicon: dict[str, float], trees=None, curve=None, prior: float = 0.0):
        self.lexicon, self.trees, self.curve, self.prior = lexicon, trees, curve, prior

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``toxicity``, the probability that a text is toxic (0 to 1)."""
        kept = [c for c in docs.columns if c.lower() not in ("toxicity", "features", "raw", "probability", "prediction", "raw_score")]
        if self.trees is None:
            return docs.select(*kept, F.lit(float(self.prior)).alias("toxicity"))
        scored = self.trees.transform(with_measures(docs.select(*kept), self.lexicon))
        scored = scored.select(*kept, vector_to_array("probability")[1].alias("raw_score"))
        if self.curve is None:
            return scored.select(*kept, F.col("raw_score").alias("toxicity"))
        # the curve alone has wide steps; a little of the trees' own score keeps the order within them
        return self.curve.transform(scored).select(
            *kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction") * 0.99 + F.col("raw_score") * 0.01)).alias("toxicity"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   max_labelled: int = MAX_LABELLED, seed: int = 5) -> ToxicityModel:
    """Learns from the rows of ``docs`` that ``labels`` marks 0 or 1 in ``toxic``.

    ``usable`` can restrict the documents learned from. At most about ``max_labelled`` rows
    are used, chosen by a hash of their id. Labels that are null or contradict each other for
    one id are left out.
    """
    marks = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("_high")).where("toxic = _high").drop("_high"))
    if usable is not None:
        marks = marks.where(usable)
    share = min(1.0, max_labelled / max(1, marks.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    chosen = F.broadcast(marks.where(draw < share))  # about ``max_labelled`` ids at most, so texts stay where they are
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id")
            .withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(2)))
            .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(seed + 2)), F.lit(4)) == 0))
    rows = cut_lineage(rows.select("text", "toxic", "half", "held"))
    sizes = {(r["half"], r["toxic"]): r["n"] for r in rows.groupBy("half", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = cut_lineage(count_stems(rows))
    lexicon = choose_stems(counts, {t: sizes.get((0, t), 0) + sizes.get((1, t), 0) for t in (0, 1)})
    known = cut_lineage(reduce(DataFrame.union, [
        with_measures(rows.where(F.col("half") == half), choose_stems(
            counts.where(F.col("half") != half), {t: sizes.get((1 - half, t), 0) for t in (0, 1)}))
        .select("features", F.col("toxic").cast("double").alias("label"), "held") for half in (0, 1)]))
    fit, held = known.where("NOT held"), known.where("held")
    sides = {r["label"]: r["n"] for r in fit.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sides) < 2:
        return ToxicityModel(lexicon, prior=float(max(sides, default=0.0)))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=seed, minInstancesPerNode=3).fit(fit)
    judged = trees.transform(held).select(vector_to_array("probability")[1].alias("raw_score"), "label")
    # most harmless texts share one score, which would meet in one task if not counted first
    steps = cut_lineage(judged.groupBy("raw_score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n")))
    span = steps.agg(F.min("label"), F.max("label")).first()
    if span[0] is None or span[0] == span[1] and span[0] in (0.0, 1.0):
        return ToxicityModel(lexicon, trees)
    curve = IsotonicRegression(featuresCol="raw_score", labelCol="label", weightCol="n").fit(steps)
    return ToxicityModel(lexicon, trees, curve)
