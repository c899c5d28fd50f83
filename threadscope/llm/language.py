"""The language of whole texts: first the family, then the language within it.

Texts become unit vectors of hashed letter sequences. One linear support vector machine per
pair of families picks the family; within it, one machine per pair of languages settles the
language by majority. The machines learn from a bounded number of texts per language and
travel to the tasks as one small matrix.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.session import cut_lineage

MAX_TEXTS = 1_200
DIMENSIONS = 1024
BLOCK_CHARS = 1 << 18
UNKNOWN = "und"
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "is", "af", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk", "be"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "bn", "ur", "mr", "gu", "pa", "ne"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def letter_vector(text: str | None, size: int = DIMENSIONS) -> np.ndarray:
    """Square roots of the counts of hashed sequences of one to three letters, at unit length.

    Anything that is no letter counts as one gap. All zero for a text without letters. Long
    texts are counted in blocks that overlap by a sequence.
    """
    counts = np.zeros(size)
    text = (text or "").lower()
    seen = False
    for at in range(0, len(text), BLOCK_CHARS):
        codes = np.frombuffer(text[max(0, at - 2):at + BLOCK_CHARS].encode("utf-32-le", "surrogatepass"), "<u4").astype("uint32")
        letter = _letters(codes)
        seen |= bool(letter.any())
        codes = np.where(letter, codes, 32)
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]  # one gap between words
        key = codes.copy()
        for n in range(1, 4):
            if n > 1:
                if len(key) < 2:
                    break
                key = key[:-1] * np.uint32(0x01000193) ^ codes[n - 1:]
            counts += np.bincount((key * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(size), minlength=size)
    if not seen:
        return np.zeros(size)
    root = np.sqrt(counts)
    return root / np.sqrt(counts.sum())


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x10000)), bool, 0x10000)


_TABLE: list[np.ndarray] = []


def _letters(codes: np.ndarray) -> np.ndarray:
    if not _TABLE:
        _TABLE.append(_letter_table())
    letter = _TABLE[0][np.minimum(codes, 0xFFFF)]
    high = codes > 0xFFFF
    if high.any():
        distinct, at = np.unique(codes[high], return_inverse=True)
        letter[high] = np.array([chr(c).isalpha() for c in distinct])[at]
    return letter


class LanguageModel:
    """Pairwise machines ``(level, one, other, weights, offset)`` and the languages known."""

    def __init__(self, languages: list[str], machines: list[tuple]):
        self.languages, self.machines = languages, machines
        self.families: dict[str, list[str]] = {}
        for language in languages:
            self.families.setdefault(FAMILY_OF.get(language, language), []).append(language)

    def _settle(self, names: list[str], margins: dict, level: str) -> tuple[str, float]:
        """The name that wins most pairs (then the larger sum of margins), and how clearly."""
        if len(names) == 1:
            return names[0], 1.0
        votes = {n: [0, 0.0, float("inf")] for n in names}
        for one, other in combinations(names, 2):
            m = margins[level, one, other]
            for name, own in ((one, m), (other, -m)):
                votes[name][0] += own > 0
                votes[name][1] += own
                votes[name][2] = min(votes[name][2], own)
        best = max(names, key=lambda n: (votes[n][0], votes[n][1]))
        return best, 1 / (1 + np.exp(-3 * votes[best][2]))

    def predict(self, texts) -> list[tuple[str, float]]:
        weights = np.array([m[3] for m in self.machines]).reshape(len(self.machines), DIMENSIONS)
        offsets = np.array([m[4] for m in self.machines])
        out = []
        for text in texts:
            vector = letter_vector(text)
            if not vector.any() or not self.languages:
                out.append((UNKNOWN, 0.0))
                continue
            values = weights @ vector + offsets
            margins = {m[:3]: v for m, v in zip(self.machines, values)}
            family, sure = self._settle(sorted(self.families), margins, "family")
            language, surer = self._settle(self.families[family], margins, "language")
            out.append((language, float(sure * surer)))
        return out


def learn_languages(docs: DataFrame, usable: Column | None = None, max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learns from the ``text`` and ``lang`` of rows with both, about ``max_texts`` a language."""
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    if usable is not None:
        rows = rows.where(usable)
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if len(languages) < 2:
        return LanguageModel(languages, [])
    share = F.element_at(F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, max_texts / n))]), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000.0

    @F.pandas_udf("array<float>")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(letter_vector)

    family = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for item in FAMILY_OF.items() for x in item]), F.col("lang")), F.col("lang"))
    known = cut_lineage(rows.where(draw < share).select("lang", family.alias("family"), vectors("text").alias("v"))
                        .select("lang", "family", array_to_vector("v").alias("features")))
    model = LanguageModel(languages, [])
    pairs = [("family", "family", one, other) for one, other in combinations(sorted(model.families), 2)]
    pairs += [("language", "lang", one, other) for own in model.families.values() for one, other in combinations(own, 2)]
    svm = LinearSVC(maxIter=30, regParam=1e-4, standardization=False)
    for level, column, one, other in pairs:
        sides = known.where(F.col(column).isin(one, other)).select("features", (F.col(column) == one).cast("double").alias("label"))
        if sides.select("label").distinct().count() < 2:
            model.machines.append((level, one, other, np.zeros(DIMENSIONS), 0.0))
            continue
        fitted = svm.fit(sides)
        model.machines.append((level, one, other, fitted.coefficients.toArray(), float(fitted.intercept)))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from ``text`` alone.

    Null texts and texts without a letter get ``und`` and 0. Input columns of the two names
    are replaced.
    """
    @F.pandas_udf("lang_pred string, lang_score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.predict(texts), columns=["lang_pred", "lang_score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score", "_found")]
    return docs.select(*kept, predicted("text").alias("_found")).select(*kept, "_found.lang_pred", "_found.lang_score")
