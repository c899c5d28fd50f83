"""User names that are nearly the same, found without comparing all pairs.

Two names within k edits of each other become equal once up to k characters are deleted from each. So every
name is listed under all its shortened forms, and names meet where they share one. Long names have too
many such forms. They are cut into k + 1 pieces instead, of which k edits leave at least one as it is and hardly
move it. Pairs that meet are then measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names with more characters are found by their pieces.
LONG_NAME = 32


def shortened_forms(name: Column, max_edits: int) -> Column:
    """The name and all that is left of it after deleting up to ``max_edits`` characters."""
    def one_less(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    forms = latest = F.array(name)
    for _ in range(max_edits):
        latest = F.array_distinct(F.flatten(F.transform(latest, one_less)))
        forms = F.concat(forms, latest)
    return forms


def _piece(name: Column, length: Column, k: int, pieces: int, shift: int = 0) -> Column:
    """Piece ``k`` of a name of ``length`` characters, read from ``name`` at a place moved by ``shift``."""
    start, end = (F.floor(length * at / pieces).cast("int") for at in (k, k + 1))
    return F.struct(length.alias("length"), F.lit(k).alias("k"), F.substr(name, start + 1 + shift, end - start).alias("piece"))


def similar_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """All pairs ``a < b`` of different values of ``name`` with an edit ``distance`` of at most ``max_edits``."""
    length = F.length("name")
    distinct = names.select("name").where(F.col("name").isNotNull()).distinct()
    short = distinct.where(length <= LONG_NAME + max_edits).select("name", F.explode(shortened_forms(F.col("name"), max_edits)).alias("form"))
    keyed = short.select("name", F.xxhash64("form").alias("key"))
    by_form = keyed.withColumnRenamed("name", "a").join(keyed.withColumnRenamed("name", "b"), "key").where("a < b")

    long = distinct.where(length > LONG_NAME)
    pieces = max_edits + 1
    own = long.select(F.col("name").alias("x"), F.explode(F.array(*[_piece(F.col("name"), length, k, pieces) for k in range(pieces)])).alias("key"))
    moved = long.select(F.col("name").alias("y"), F.explode(F.array(*[
        _piece(F.col("name"), length - less, k, pieces, shift)
        for less in range(max_edits + 1) for k in range(pieces) for shift in range(-max_edits, max_edits + 1)
        if k or shift >= 0])).alias("key"))
    by_piece = own.join(moved, "key").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))

    met = by_form.select("a", "b").unionByName(by_piece)
    measured = met.withColumn("distance", F.levenshtein("a", "b", max_edits))
    return measured.where(F.col("distance") >= 0).distinct()


def lookalike_authors(posts: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of author names within ``max_edits`` edits when lower-cased, with each name's number of posts.

    Names that differ only in case are pairs too, at distance 0."""
    names = (posts.where(F.col("author").isNotNull()).groupBy("author").agg(F.count(F.lit(1)).alias("n_posts"))
             .withColumn("name", F.lower("author")))
    alike = similar_names(names, max_edits)
    same = names.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("distance"))
    one = names.select(F.col("name").alias("a"), F.struct("author", "n_posts").alias("p"))
    other = names.select(F.col("name").alias("b"), F.struct("author", "n_posts").alias("q"))
    pairs = alike.unionByName(same).join(one, "a").join(other, "b").where(
        (F.col("a") != F.col("b")) | (F.col("p.author") < F.col("q.author")))
    first, second = F.least("p", "q"), F.greatest("p", "q")
    return pairs.select(first["author"].alias("author_a"), second["author"].alias("author_b"), "distance",
                        first["n_posts"].alias("n_posts_a"), second["n_posts"].alias("n_posts_b"))
