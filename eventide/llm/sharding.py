"""Assigns documents to shards by balanced label propagation.

Documents that share a link (here an equal text) pull each other into one
shard. Large groups choose first, as they fit in few places. In each round every
group that is still split asks for the shard where most of its documents are,
and whole groups are let in while there is room. Unlinked documents take no
room: a last step moves the surplus of over-full shards, unlinked documents
first, so that the shards' document counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import hash_fraction, materialise, running_total

BINS = 256


def homes(sizes: list[tuple[int, int]], room: list[int], most: int) -> list[tuple[int, int, int]]:
    """(link, part, shard) of large groups (link, size), largest part first; takes their places from ``room``.

    A group of over ``most`` documents has parts of that size and a rest. A part
    goes where it leaves the least room, or to the emptiest shard if it fits nowhere.
    """
    parts = [(min(most, size - at), link, at // most) for link, size in sizes for at in range(0, size, most)]
    placed = []
    for size, link, part in sorted(parts, reverse=True):
        fits = [s for s in range(len(room)) if room[s] >= size]
        shard = min(fits, key=lambda s: room[s]) if fits else max(range(len(room)), key=lambda s: room[s])
        room[shard] -= size
        placed.append((link, part, shard))
    return placed


def propagate(linked: DataFrame, room: list[int]) -> DataFrame | None:
    """One round over (id, link, shard): split groups gather in a shard with room; None if none can.

    A group's wish is the open shard with most of its documents (ties: by a
    hash), or else the one with most room. Groups are let in by bins of a
    pseudo-random order. At most shards * BINS rows come to the caller.
    """
    votes = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
    groups = votes.groupBy("link").agg(F.count("*").alias("places"), F.sum("n").alias("size"), F.first("shard").alias("at"),
                                       F.collect_list(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("votes"))
    groups = materialise(groups, "sharding")
    left = list(room)
    for row in groups.where("places = 1").groupBy("at").agg(F.sum("size").alias("n")).collect():
        left[row["at"]] -= row["n"]
    is_open = F.array(*[F.lit(x > 0) for x in left])
    best = F.array_max(F.filter("votes", lambda v: F.get(is_open, v["shard"])))["shard"]
    wish = groups.where("places > 1").select(
        "link", "size", F.coalesce(best, F.lit(left.index(max(left)))).alias("to"),
        F.floor(hash_fraction(F.lit(3), F.col("link")) * BINS).cast("int").alias("bin"))
    cut = [0] * len(room)
    full = set()
    for row in sorted(wish.groupBy("to", "bin").agg(F.sum("size").alias("n")).collect()):
        if row["n"] > left[row["to"]]:
            full.add(row["to"])
        if row["to"] not in full:
            left[row["to"]] -= row["n"]
            cut[row["to"]] = row["bin"] + 1
    if not any(cut):
        return None
    granted = wish.where(F.col("bin") < F.get(F.array(*map(F.lit, cut)), F.col("to"))).select("link", "to")
    return materialise(linked.join(granted, "link", "left").select(
        "id", "link", F.coalesce("to", "shard").alias("shard")), "sharding")


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(id, shard, slot) for documents (id, link): counts at most one apart, slots gapless from 0.

    Documents with an equal non-null ``link`` are neighbours; a link with one
    document pulls nowhere. Repeated ids are separate documents. A group larger
    than a shard fills whole shards, and its rest is placed like a group.
    """
    n = docs.count()
    most = max(n // shards, 1)
    room = [n // shards] * shards
    sizes = materialise(docs.where("link is not null").groupBy("link").agg(F.count("*").alias("size")).where("size > 1"), "sharding")
    large = [tuple(r) for r in sizes.where(F.col("size") * BINS > most).select("link", "size").collect()]
    placed = docs.sparkSession.createDataFrame(homes(large, room, most), "link long, part long, home int")
    start = F.floor(hash_fraction(F.lit(1), F.col("id")) * shards).cast("int")
    state = materialise(docs.select("id", "link", start.alias("shard"), hash_fraction(F.lit(2), F.col("id")).alias("place"))
                        .join(sizes, "link", "left"), "sharding")
    numbered = running_total(state.where(F.col("size") > most).select("id", "link", "place", F.lit(1).alias("one")),
                             "link", ["place", "id"], "one", "nth")
    parts = numbered.select("id", "link", "place", F.floor(F.col("nth") / most).alias("part")).union(
        state.where((F.col("size") <= most) & (F.col("size") * BINS > most)).select("id", "link", "place", F.lit(0)))
    whole = parts.join(F.broadcast(placed), ["link", "part"]).select("id", F.col("home").alias("shard"), (F.col("place") / 4).alias("place"))
    linked = state.where(F.col("size") * BINS <= most).select("id", "link", "shard")
    after = linked
    while after is not None:
        linked, after = after, propagate(after, room)
    ordered = whole.union(linked.select("id", "shard", 0.25 + hash_fraction(F.lit(2), F.col("link")) / 4)).union(
        state.where("size is null").select("id", "shard", 0.5 + F.col("place") / 2)).withColumn("one", F.lit(1))
    return settle(running_total(ordered, "shard", ["place", "id"], "one", "slot"), n, shards)


def settle(numbered: DataFrame, n: int, shards: int) -> DataFrame:
    """Move each shard's rows past its quota into the free slots of the others."""
    spark = numbered.sparkSession
    quota = F.lit(n // shards) + (F.col("shard") < n % shards).cast("int")
    held = numbered.groupBy(F.col("shard").alias("s")).agg(F.count("*").alias("held"))
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    table = (spark.range(shards).select(F.col("id").cast("int").alias("shard")).join(held, F.col("shard") == F.col("s"), "left")
             .select("shard", quota.cast("long").alias("quota"), F.coalesce("held", F.lit(0)).alias("held"))
             .withColumn("over_before", F.coalesce(F.sum(F.greatest(F.col("held") - F.col("quota"), F.lit(0))).over(in_order), F.lit(0)))
             .withColumn("free", F.greatest(F.col("quota") - F.col("held"), F.lit(0)))
             .withColumn("free_before", F.coalesce(F.sum("free").over(in_order), F.lit(0))))
    gaps = F.collect_list(F.when(F.col("free") > 0, F.struct("free_before", "free", "held", "shard")))
    plan = table.select(F.col("shard").alias("s"), "quota", "over_before", gaps.over(Window.partitionBy()).alias("gaps"))
    joined = numbered.join(F.broadcast(plan), F.col("shard") == F.col("s"))
    nth = F.col("over_before") + F.col("slot") - F.col("quota")
    gap = F.filter("gaps", lambda g: (nth >= g["free_before"]) & (nth < g["free_before"] + g["free"]))[0]
    stays = F.col("slot") < F.col("quota")
    return joined.select(
        "id",
        F.when(stays, F.col("shard")).otherwise(gap["shard"]).alias("shard"),
        F.when(stays, F.col("slot")).otherwise(gap["held"] + nth - gap["free_before"]).cast("long").alias("slot"))
