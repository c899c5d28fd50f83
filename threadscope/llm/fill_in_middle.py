"""Fill-in-the-middle training texts: a document's middle moves to its end.

A text is cut into units (by default lines, each with its line break). Two cuts between units,
drawn from a digest of the document's id, give a prefix, a middle and a suffix; marks tell a
model which is which. ``regexp_count`` gives the number of units. A pattern made for each row
then takes the counted units of the prefix and of the middle with possessive quantifiers, which
Java matches in a loop, however many units there are, and one replacement puts all three parts
in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.quality import let

#: One line with its line break, or the last one without.
LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
#: Where prefix, middle and suffix (groups 1, 2 and 3) go in each form.
FORMS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
ADDED = ("n_units", "form", "output", "prefix_chars", "middle_chars")


def draws(id_column: Column, seed: int) -> list[Column]:
    """Four draws of 32 bits from a digest of seed and id, so any run cuts a document alike."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def split_pattern(unit: str, first: Column, second: Column) -> Column:
    """A pattern of a whole text with the units before ``first`` as group 1, those up to
    ``second`` as group 2 and the rest as group 3."""
    def counted(n: Column) -> Column:
        return F.concat(F.lit(f"((?:{unit}){{"), n.cast("string"), F.lit("}+)"))
    return F.concat(F.lit(r"(?s)\A"), counted(first), counted(second - first), F.lit(r"(.*+)\z"))


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   unit: str = LINE) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of those with the suffix first.
    ``unit`` is a pattern that cuts any text without gaps; it may have no groups of its own.
    The form is ``plain`` and the output the text itself for the other documents, for empty
    texts and for texts that hold a mark already. A null text counts as empty, a null id as an
    empty one. Repeated rows are cut alike. Input columns named like an added one are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    cut = docs.select(*kept, F.regexp_count(text, F.lit(unit)).cast("long").alias("n_units"), F.array(*draws(F.col("doc_id"), seed)).alias("_h"))
    h = [F.col("_h")[i] for i in range(4)]
    one, other = h[0] % (F.col("n_units") + 1), h[1] % (F.col("n_units") + 1)
    plain = (text == "") | text.rlike(ANY_MARK) | (h[2] % 100 >= percent)
    formed = cut.select(*kept, "n_units", F.when(plain, "plain").when(h[3] % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
                        split_pattern(unit, F.least(one, other), F.greatest(one, other)).alias("_pattern"))
    order = F.when(F.col("form") == "spm", FORMS["spm"]).otherwise(FORMS["psm"])
    moved = formed.select(*kept, "n_units", "form", F.when(F.col("form") == "plain", text)
                          .otherwise(F.regexp_replace(text, F.col("_pattern"), order)).alias("output"))
    chars = F.transform(F.split("output", ANY_MARK), lambda part: F.length(part).cast("long"))
    measured = moved.withColumn("_chars", F.when(F.col("form") != "plain", chars))
    prefix, middle, _ = reading_order(F.col("_chars"), F.col("form"))
    return measured.select(*kept, "n_units", "form", "output", prefix.alias("prefix_chars"), middle.alias("middle_chars"))


def reading_order(parts: Column, form: Column) -> list[Column]:
    """Prefix, middle and suffix from what lies between the marks (nothing lies before the first)."""
    return [F.when(form == "spm", parts[spm]).otherwise(parts[psm]) for spm, psm in ((2, 1), (3, 3), (1, 2))]


def restored(output: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    return F.when(form == "plain", output).otherwise(
        let(F.split(output, ANY_MARK), lambda parts: F.concat(*reading_order(parts, form))))
