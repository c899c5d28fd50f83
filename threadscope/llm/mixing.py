"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and
1 (as they come). The exponent is found by bisection: the smallest one at which no source has
to be repeated more often than allowed, or at which the weights reach a wanted entropy. The
token budget is the smallest at which every document is still used once, so the largest
source is read once and others are repeated.

A source's documents lie in blocks. Whole passes take all blocks, each pass in its own
permutation; a last partial pass takes blocks in order until the source's budget is used up,
and of the last block the matching part. Which rows are taken depends on hashes and on a
table of blocks only. While that table is small it is sent to all tasks and documents aren't
shuffled; with very many sources, documents meet it by source and fine block, so that no source
lands in one task.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.llm.word_ids import word_encoder
from threadscope.session import cut_lineage

BLOCKS = 64
#: Tokens from which a source gets more blocks, and the most it can have.
BLOCK_TOKENS = 1 << 20
FINE_BLOCKS = 1 << 16
MAX_PASSES = 2.0
GRID = 16
#: Blocks, of some hundred bytes each, that are sent to all tasks at most.
SENT_BLOCKS = 200_000


def token_counter(tokenizer_path: str):
    """A column function that counts a text's tokens."""
    @F.pandas_udf("long")
    def count(texts):
        encode = word_encoder(tokenizer_path).encode
        return texts.map(lambda t: len(encode(t)))
    return count


def _source(column: str = "source") -> Column:
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))  # null sources form one of their own


def _draw(name: str, *columns) -> Column:
    """A number in [0, 1) fixed by ``name`` and the columns."""
    return F.pmod(F.xxhash64(F.lit(name), *columns), F.lit(1 << 40)) / float(1 << 40)


def bisect_exponent(sources: DataFrame, max_passes: float | None, entropy: float | None) -> float:
    """The smallest exponent that keeps repetition at most ``max_passes``, or the largest one
    whose weights have an entropy of at least ``entropy`` (in nats).

    Sources stay in a table: each step tries a grid of exponents in one aggregation.
    """
    top = sources.agg(F.max("tokens")).first()[0]
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        share = F.col("tokens") / float(top)
        if entropy is None:
            row = sources.agg(*[F.max(F.pow(share, a - 1)) for a in tried]).first()
            ok = [passes <= max_passes for passes in row]  # from some exponent on
            at = ok.index(True) if True in ok else GRID
            low, high = tried[max(at - 1, 0)], tried[at]
        else:
            row = sources.agg(*[F.struct(F.sum(F.pow(share, a)), F.sum(F.pow(share, a) * F.log(F.pow(share, a))))
                                for a in tried]).first()
            reached = [log(z) - s / z >= entropy for z, s in row]  # up to some exponent
            at = max([k for k, r in enumerate(reached) if r], default=0)
            low, high = tried[at], tried[min(at + 1, GRID)]
    return high if entropy is None else low


def mix_plan(docs: DataFrame, tokens: Column, max_passes: float = MAX_PASSES, entropy: float | None = None,
             blocks: int = BLOCKS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sources, blocks and fine blocks.

    Sources: ``source_key, blocks, passes, wanted``: into how many blocks a source is cut, how
    often it is read whole, and how often in all. Blocks: ``source_key, block, part, start,
    width``: which part of a block a last pass takes, and where in that pass the block starts
    and how much of it the whole block would fill. Fine blocks: ``source_key, fine``, those with
    documents.
    """
    fine = cut_lineage(docs.select(_source().alias("source_key"), _fine_block().alias("fine"), tokens.alias("tokens"))
                       .groupBy("source_key", "fine").agg(F.sum("tokens").cast("double").alias("tokens")))
    counted = fine.groupBy("source_key").agg(F.coalesce(F.sum("tokens"), F.lit(0.0)).alias("tokens"))
    filled = counted.where("tokens > 0")
    top = filled.agg(F.max("tokens")).first()[0]
    exponent = bisect_exponent(filled, max_passes, entropy) if top else 1.0
    wanted = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / float(top or 1), F.lit(exponent - 1))).otherwise(1.0)
    least = F.greatest(F.lit(float(blocks)), F.col("tokens") / BLOCK_TOKENS)
    passes = F.floor(F.col("wanted") + 1e-9).cast("int")
    sources = cut_lineage(counted.select(
        "source_key", F.col("tokens").alias("all_tokens"), wanted.alias("wanted"),
        F.least(F.pow(F.lit(2.0), F.ceil(F.log2(least))), F.lit(float(FINE_BLOCKS))).cast("int").alias("blocks"))
        .withColumn("passes", passes).withColumn("wanted", F.greatest("wanted", "passes")))
    sizes = (fine.join(sources, "source_key").withColumn("block", _block())
             .groupBy("source_key", "block").agg(F.coalesce(F.sum("tokens"), F.lit(0.0)).alias("tokens"),
                                                 F.first((F.col("wanted") - F.col("passes")) * F.col("all_tokens")).alias("last")))
    order = Window.partitionBy("source_key").orderBy(_draw("last", "source_key", "block"), "block")  # one row per block
    before = F.sum("tokens").over(order) - F.col("tokens")
    part = F.least(F.greatest((F.col("last") - F.col("before")) / F.greatest("tokens", F.lit(1.0)), F.lit(0.0)), F.lit(1.0))
    last = F.greatest("last", F.lit(1e-9))
    parts = cut_lineage(sizes.withColumn("before", before).select(
        "source_key", "block", part.alias("part"), (F.col("before") / last).alias("start"), (F.col("tokens") / last).alias("width")))
    return sources.drop("all_tokens"), parts, fine.select("source_key", "fine")


def _fine_block() -> Column:
    return F.floor(_draw("block", "doc_id", "text") * FINE_BLOCKS).cast("int")


def _block() -> Column:
    """The block that holds a fine block; both numbers of blocks are powers of two."""
    return F.floor(F.col("fine") * F.col("blocks").cast("long") / FINE_BLOCKS).cast("int")


def mix_sources(docs: DataFrame, tokens: Column, max_passes: float = MAX_PASSES, entropy: float | None = None,
                blocks: int = BLOCKS, sent_blocks: int = SENT_BLOCKS) -> DataFrame:
    """Each row of ``docs`` as often as its source's weight asks for, with ``pass_no`` and
    ``position``.

    Sorting by ``position`` (0 to 1) gives the training order: every source is spread evenly,
    so each stretch of it holds the target mix. A source's passes follow each other, and blocks
    change places from pass to pass. A source has at least ``blocks`` blocks, and more as its
    tokens grow. Sources without tokens are taken once; null sources count as one source. Input
    columns of the two names are replaced. Up to ``sent_blocks`` blocks are sent to all tasks; the
    result is the same with more.
    """
    sources, parts, fine = mix_plan(docs, tokens, max_passes, entropy, blocks)
    kept = [F.col(c) for c in docs.columns if c.lower() not in ("pass_no", "position")]
    rows = docs.select(F.struct(*kept).alias("_document"), _source().alias("source_key"), _fine_block().alias("fine"), _draw("row", "doc_id", "text").alias("_row"))
    taken = F.col("passes") + (F.col("_row") < F.col("part")).cast("int")
    # an odd factor and a shift make a permutation of the blocks for each pass
    turn = F.pmod(F.xxhash64(F.lit("turn"), "source_key", "pass_no"), F.lit(1 << 20))
    place = F.pmod(F.col("block") * (2 * turn + 1) + F.shiftright(turn, 3), F.col("blocks"))
    whole = (place + _draw("order", "_row", "pass_no")) / F.col("blocks")
    last = F.least(F.col("start") + F.col("_row") * F.col("width"), F.lit(1.0)) * (F.col("wanted") - F.col("passes"))
    position = F.when(F.col("pass_no") < F.col("passes"), F.col("pass_no") + whole).otherwise(F.col("passes") + last) / F.col("wanted")
    if parts.count() <= sent_blocks:  # each source has a block, so there are no more sources
        planned = rows.join(F.broadcast(sources), "source_key").withColumn("block", _block()).join(
            F.broadcast(parts), ["source_key", "block"])
    else:
        plan = fine.join(sources, "source_key").withColumn("block", _block()).join(parts, ["source_key", "block"])
        planned = rows.join(plan, ["source_key", "fine"])
    return (planned
            .withColumn("pass_no", F.explode(F.sequence(F.lit(0), taken - 1)))
            .withColumn("position", F.least(position, F.lit(1 - 2.0 ** -40))).select("_document.*", "pass_no", "position"))
