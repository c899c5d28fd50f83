"""Text-quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression of the text, every rule a range on one measure, and the
verdict their conjunction, so a corpus is judged in a single pass without a shuffle and
without functions outside Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words: English, German, French, Spanish; then in each line two or three
#: further languages, among them Italian, Portuguese, Dutch, the Nordic and Slavic ones, Greek, Turkish,
#: Arabic, Hebrew, Persian, Hindi, Indonesian and Vietnamese.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "was", "for", "in", "it", "on", "are",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "des", "dem", "ein", "eine", "nicht", "zu",
    "le", "la", "les", "de", "et", "est", "un", "une", "que", "dans", "pour", "qui", "du", "en",
    "el", "los", "las", "y", "del", "por", "con", "se", "para", "su", "al",
    "il", "di", "che", "non", "per", "sono", "da", "o", "os", "não", "em", "um", "uma", "com", "do", "het", "een", "van", "niet", "op",
    "och", "att", "som", "på", "är", "og", "det", "er", "til", "ja", "ei", "että", "oli", "hän", "ovat",
    "i", "w", "nie", "się", "na", "jest", "że", "a", "je", "že", "v", "és", "az", "hogy", "nem", "și", "în", "este", "să",
    "и", "в", "не", "на", "что", "с", "он", "і", "у", "та", "що", "е", "да", "се", "και", "το", "να", "η", "του", "της", "είναι",
    "ve", "bir", "bu", "için", "ile", "من", "في", "على", "أن", "و", "של", "את", "על", "לא", "به", "از", "که", "را",
    "के", "है", "में", "की", "और", "yang", "dan", "dengan", "untuk", "ini", "và", "của", "là", "có", "không",
)

#: measure, smallest value, largest value (null: no bound); a text must meet every line.
RULES = (
    ("n_words", 50, None),
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("capitals_share", None, 0.5),
    ("bar_share", None, 0.1),
    ("dup_line_share", None, 0.5),
    ("repeat_word_share", None, 0.5),
)

SPACE = "\\x20\\x09-\\x0D"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The white-space separated words of a text; a null text has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice.

    Windows are compared by 64-bit hashes. Most texts repeat none, which a count of distinct
    hashes tells. In the others, sorting (hash, position) pairs brings equal windows
    together, and the words they cover are counted along the sorted positions.
    """
    def hashed(ws: Column) -> Column:
        hashes = F.transform(ws, lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, width)]))
        return let(F.slice(hashes, 1, F.greatest(F.size(ws) - width + 1, F.lit(0))), lambda hs: F.when(
            F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), twice)))

    def twice(pairs: Column) -> Column:
        same = F.filter(pairs, lambda p, k: (F.get(pairs, k - 1)["h"] == p["h"]) | (F.get(pairs, k + 1)["h"] == p["h"]))
        return let(F.sort_array(F.transform(same, lambda p: p["i"])), covered)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return let(words, hashed)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Adds one column per measure to ``docs``, from its ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]")), lambda x: F.xxhash64(x))
    kept = [c for c in docs.columns if c.lower() not in MEASURES]
    counted = docs.select(*kept, let(word_array(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.size(F.filter(ws, lambda w: w.isin(*STOP_WORDS))).alias("stop_words"),
        F.size(F.filter(ws, lambda w: w == "|")).alias("bars"),
        repeated_window_words(ws).alias("n_repeat_words"))).alias("_w"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x)))
                                      .cast("long").alias("again"))).alias("_l"))
    words = F.greatest(F.col("_w.n_words"), F.lit(1))
    return counted.select(
        *kept, "_w.n_words", "word_chars", "n_symbols", F.col("_l.again").alias("n_dup_lines"), "_w.n_repeat_words",
        (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("_w.stop_words") / words).alias("stop_word_share"),
        (F.col("_capitals") / F.greatest("word_chars", F.lit(1))).alias("capitals_share"),
        (F.col("_w.bars") / words).alias("bar_share"),
        (F.col("_l.again") / F.greatest(F.col("_l.all"), F.lit(1))).alias("dup_line_share"),
        (F.col("_w.n_repeat_words") / words).alias("repeat_word_share"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "mean_word_chars",
            "symbols_per_word", "stop_word_share", "capitals_share", "bar_share", "dup_line_share",
            "repeat_word_share", "passed")


def compile_rules(rules=RULES) -> Column:
    """One boolean expression that holds where every rule's measure is in range."""
    verdict = F.lit(True)
    for measure, low, high in rules:
        if low is not None:
            verdict = verdict & (F.col(measure) >= low)
        if high is not None:
            verdict = verdict & (F.col(measure) <= high)
    return verdict


def judge_texts(docs: DataFrame, rules=RULES) -> DataFrame:
    """``docs`` with its measures and ``passed``, the verdict of ``rules``.

    A null or empty text has no words, zero for every measure, and fails. Rows that repeat
    are judged alike. Input columns named like a measure are replaced.
    """
    return measure_texts(docs).withColumn("passed", compile_rules(rules))
