"""Mixes sources to target weights by Sainte-Lague apportionment.

Each source has a target in words. The mix is a number of equal blocks of
words, awarded to the sources by the highest quotients target / (2 * seats + 1),
so that every output shard gets whole blocks in the right proportion. Within a
source, documents lie in a seeded order on a line of words, and the source's
blocks are taken from its start, shard by shard; past the end the line begins
again, which repeats documents. A document goes whole to the shard of its first
taken block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import group_key, hash_fraction, running_total, words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 2


def source_targets(totals: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from the sources' sizes (source, source_size).

    Sources in code point order, null last, take the weights in turn. Together
    the targets are ``share`` times all sizes. None is above ``MAX_REPEATS``
    times its source's size; what a source cannot take goes to the others by
    weight. This table has one row a source.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * float(MAX_REPEATS)
    everything = Window.partitionBy()
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = (totals.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("fill", F.col("cap") / F.col("weight")).withColumn("level", level))
    water = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"]
    return levels.withColumn("water", water).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))).alias("target"))


def shard_quotas(targets: DataFrame, block_words: int = 128, shards: int = 16) -> DataFrame:
    """(source, source_size, target, shard, blocks): whole blocks for each source and shard.

    For each prefix of the shards the highest quotients are awarded anew; a
    shard's quota is the growth over the prefix before it, never negative as
    the method only adds seats when the house grows. Seats that every divisor
    in reach would give are given at once, so only about two quotients a
    source are compared.
    """
    everything = Window.partitionBy()
    houses = (targets.withColumn("total", F.sum("target").over(everything))
              .withColumn("parties", F.count("*").over(everything))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .withColumn("house", F.round(F.round(F.col("total") / block_words)
                                           * (F.col("shard") + 1) / shards)))
    seats = lambda house: F.floor(F.when(F.col("total") > 0, F.col("target") * house / F.col("total"))
                                  .otherwise(0) + 0.5)
    sure = F.greatest(seats(F.col("house") - F.col("parties") / 2 - 1), F.lit(0))
    reach = F.greatest(seats(F.col("house") + F.col("parties") / 2 + 1), F.lit(0))
    bounds = houses.withColumn("sure", sure).withColumn("reach", reach)
    left = F.col("house") - F.sum("sure").over(Window.partitionBy("shard"))
    quotients = (bounds.withColumn("left", left).where("reach > sure")
                 .withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("reach") - 1)))
                 .withColumn("quotient", F.col("target") / (2 * F.col("seat") + 1))
                 .withColumn("rank", F.row_number().over(Window.partitionBy("shard").orderBy(
                     F.desc("quotient"), F.col("source").asc_nulls_last(), "seat")))
                 .where("rank <= left").groupBy("source", "shard").agg(F.count("*").alias("more"))
                 .select(F.col("source").alias("of"), F.col("shard").alias("at"), "more"))
    won = bounds.join(quotients, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at")), "left")
    so_far = won.withColumn("won", F.col("sure") + F.coalesce("more", F.lit(0)))
    before = F.lag("won", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return so_far.select("source", "source_size", "target", "shard",
                         (F.col("won") - before).cast("long").alias("blocks"))


def mix(docs: DataFrame, id_col: Column, source: Column, size: Column, seed: int = 7,
        block_words: int = 128, shards: int = 16) -> DataFrame:
    """(row, size, source_size, target, first, again, taken, first_shard, again_shard) for every document.

    ``first`` and ``again`` are how many of the document's leading words the
    mix takes in the first and second pass over its source, and the shards are
    where they go, null if no word is taken; ``taken`` is their sum, at most
    twice the size. ``row`` holds the document's own columns. A source's words
    in the mix differ from its target by less than one block a rounding. A
    source whose target is below one block gives just its target, to one shard.
    Documents without words take nothing. Rows with the same id lie side by
    side, in any order.
    """
    rows = docs.select(F.struct("*").alias("row"), group_key(source).alias("key"), size.alias("size"),
                       hash_fraction(F.lit(seed), id_col).alias("place"), id_col.alias("id"))
    totals = docs.groupBy(source.alias("source")).agg(F.sum(size).alias("source_size"))
    won = F.when(F.col("target") < block_words, F.round("target").cast("long")).otherwise(F.sum("blocks") * block_words)
    so_far = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    quotas = (shard_quotas(source_targets(totals), block_words, shards).withColumn("so_far", so_far)
              .groupBy(group_key(F.col("source")).alias("key"), "source_size", "target")
              .agg(F.least(won, MAX_REPEATS * F.col("source_size")).alias("words"),
                   F.array_sort(F.collect_list("so_far")).alias("ends")))
    joined = running_total(rows, "key", ["place", "id"], "size", "start", quotas)
    within = lambda end: F.greatest(F.least(end - F.col("start"), F.col("size")), F.lit(0)).cast("long")
    # The blocks before a shard's end are its own or an earlier shard's.
    by_block = lambda at: F.size(F.filter("ends", lambda end: end * block_words <= at))
    alone = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(shards)).cast("int")
    shard = lambda words, at: F.when(F.col(words) > 0, F.when(F.col("target") < block_words, alone).otherwise(by_block(at)))
    return (joined.withColumn("first", within(F.col("words")))
            .withColumn("again", within(F.col("words") - F.col("source_size")))
            .select("row", "size", "source_size", "target", "first", "again",
                    (F.col("first") + F.col("again")).alias("taken"),
                    shard("first", F.col("start")).alias("first_shard"),
                    shard("again", F.col("start") + F.col("source_size")).alias("again_shard")))


def mixed_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                source_col: str = "source", shard_col: str | None = None) -> DataFrame:
    """The mix itself: documents with their own columns, a repeated one as two rows.

    A document at the edge of its source's last block keeps only its taken
    words; every other text is unchanged. Documents without a taken word go.
    ``shard_col`` names a further column for each row's output shard, by which
    the mix can be written.
    """
    text = F.col(f"row.{text_col}")
    taken = mix(docs, F.col(id_col), F.col(source_col), F.size(words(F.col(text_col))).cast("long"))
    cut = lambda n: F.when(n == F.col("size"), text).otherwise(
        F.array_join(F.slice(words(text), F.lit(1), n.cast("int")), " "))
    each = F.array(F.struct(F.col("first").alias("n"), F.col("first_shard").alias("shard")),
                   F.struct(F.col("again").alias("n"), F.col("again_shard").alias("shard")))
    passes = taken.withColumn("pass", F.explode(each)).where("pass.n > 0")
    shard = [F.col("pass.shard").alias(shard_col)] if shard_col else []
    return passes.select(*[(cut(F.col("pass.n")) if c == text_col else F.col(f"row.`{c}`")).alias(c)
                           for c in docs.columns], *shard)
