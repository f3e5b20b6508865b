"""Helpers that several training-data operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import new_run_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under the cluster's shared folder and read it back.

    This cuts the lineage, so that a lost executor costs a reread and not a
    recomputation, and keeps columns prunable for the readers.
    """
    path = new_run_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_key(value: Column) -> Column:
    """A non-null string key for grouping by a nullable string."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def running_total(df: DataFrame, group: str, order: list[str], value: str, out: str,
                  facts: DataFrame | None = None, buckets: int = 1024) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the group.

    ``group`` is a non-null column and ``order[0]`` a double in [0, 1). That
    range is cut into buckets whose totals are summed first, so no task has to
    pass over a whole group. ``facts`` has one row a group; its columns are
    added through the bucket totals, which spreads large groups too.
    """
    cut = df.withColumn("_bucket", F.floor(F.col(order[0]) * buckets).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    more = []
    if facts is not None:
        more = [c for c in facts.columns if c != group]
        starts = starts.join(facts, group)
    inner = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("_inner", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    return summed.join(starts, [group, "_bucket"]).withColumn(
        out, F.col("_start") + F.col("_inner")).select(*df.columns, *more, out)


def hash_fraction(*cols: Column) -> Column:
    """A reproducible pseudo-random double in [0, 1) from the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / float(1 << 53)


def possibly_in(df: DataFrame, key: str, keys: DataFrame, bits: int = 1 << 27) -> DataFrame:
    """``df`` with ``_marked``: false only where ``key`` is surely not in ``keys``.

    ``keys`` has one column. Their hashes set bits in a map of ``bits`` (16 MB),
    which is broadcast whatever the size of the tables. Wide rows without a
    mark need not be shuffled to be joined with ``keys``.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits)) + 1
    at = place(F.col(keys.columns[0]))
    maps = keys.groupBy(F.bitmap_bucket_number(at).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_map"))
    bit = F.bitmap_bit_position(place(F.col(key)))
    byte = F.conv(F.hex(F.substring("_map", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    joined = df.join(F.broadcast(maps), F.bitmap_bucket_number(place(F.col(key))) == F.col("_part"), "left")
    return joined.select(*[df[c] for c in df.columns], marked.alias("_marked"))


def with_ends(pairs: DataFrame, facts: DataFrame, parts: int = 512) -> DataFrame:
    """(a, b, of_a, of_b): pairs of ids with what ``facts`` (id, ...) holds on each of them, as structs.

    ``facts`` has one row an id. An id in more than one in ``parts`` of all pairs,
    which fewer than ``parts`` ids can be, is dealt over several tasks and its
    facts repeated there. The pairs are read several times, so have them written.
    """
    share = max(pairs.count() / parts, 1000.0)
    met = pairs.select("a", "b")
    for end in ("a", "b"):
        often = F.broadcast(pairs.groupBy(F.col(end).alias("id")).agg(
            F.ceil(F.count("*") / share).cast("int").alias("tasks")).where("tasks > 1"))
        tasks = F.coalesce("tasks", F.lit(1))
        held = F.struct(*[c for c in facts.columns if c != "id"]).alias(f"of_{end}")
        repeated = facts.join(often, "id", "left").select(
            F.col("id").alias(end), held, F.explode(F.sequence(F.lit(0), tasks - 1)).alias("task"))
        dealt = met.join(often.withColumnRenamed("id", end), end, "left").withColumn(
            "task", F.pmod(F.xxhash64("a", "b"), tasks).cast("int")).drop("tasks")
        met = dealt.join(repeated, [end, "task"]).drop("task")
    return met.select("a", "b", "of_a", "of_b")


def components(edges: DataFrame) -> DataFrame:
    """(id, component): each linked id with the smallest id that it can reach.

    ``edges`` has columns a and b. Alternating large-star and small-star steps
    pull every id towards its smallest neighbour until each component is one
    star. Only a row count and a checksum of each step come to the caller.
    """
    state = edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state, mark = materialise(state, "components"), None
    while True:
        found = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return state.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                state.select("v", "v").distinct())
        mark = found
        both = state.union(state.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialise(large.distinct(), "components")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                              F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e"))
        state = materialise(small.select("e.*").where("u <> v").distinct(), "components")
