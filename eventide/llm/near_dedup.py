"""Finds near-duplicate documents with order MinHash.

A text is a sequence of five-word shingles, each labelled with its occurrence
number. One sketch entry hashes all labelled shingles with its own seed, picks
the two smallest and keeps them in text order, so that texts agree in an entry
only if they share these shingles in the same order: the sketch follows edit
similarity and not just the set of shingles. Texts that agree in an entry are
candidates, and a banded alignment of their shingles decides.

That happens in two steps. First each text meets one centre of each of its
buckets, which gathers most classes at little cost. Texts that still share
buckets with other classes then meet all of those that have one of their rarest
shingles, until no two classes are left that a link could join.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import components, hash_fraction, materialise, possibly_in, with_ends

SHINGLE = 5
ENTRIES = 12
#: How many ways there are to choose a bucket's centre, in turn over the entries.
CENTRES = 3
SEEDS = np.arange(1, ENTRIES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
POSITION = np.array([3, 5, 7, 11, 13], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
KEPT_WORDS = 500_000
#: Texts whose shingles are counted to tell rare ones, and the most shingles that count as frequent.
SAMPLE = 10_000
FREQUENT = 1_000_000
#: Centres of a bucket in the first round of the second step, and how many times more each later round has.
FIRST_CENTRES = 16
MORE_CENTRES = 8


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


HASHES = WordHashes()


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of them order like random ones."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str) -> np.ndarray:
    """The text's labelled shingles in order, as distinct 64-bit hashes; case is ignored.

    A text of one to four words is a single shingle; one without words has none.
    """
    if len(HASHES) > KEPT_WORDS:
        HASHES.clear()
    words = text.encode().lower().split()
    hashed = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    if 0 < len(hashed) < SHINGLE:
        hashed = np.append(hashed, np.arange(SHINGLE - len(hashed), dtype=np.uint64))
    n = max(len(hashed) - SHINGLE + 1, 0)
    plain = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        plain += scramble(hashed[i:i + n]) * POSITION[i]
    by_value = np.argsort(plain, kind="stable")
    again = np.zeros(n, bool)
    again[1:] = plain[by_value[1:]] == plain[by_value[:-1]]
    if again.any():
        place = np.arange(n)
        label = np.zeros(n, np.uint64)
        label[by_value] = place - np.maximum.accumulate(np.where(again, 0, place))
        plain += scramble(label + np.uint64(1)) * (label > 0)
    return scramble(plain)


def sketch(labelled: np.ndarray) -> np.ndarray:
    """One 64-bit value for each entry: its two smallest shingles in text order."""
    if len(labelled) < 2:
        return scramble(labelled[:1] + SEEDS)
    picks = []
    for seeds in np.array_split(SEEDS, min(ENTRIES, 1 + len(labelled) * ENTRIES // 1_000_000)):
        ranks = scramble(labelled ^ seeds[:, None])
        picks.append(np.sort(np.argpartition(ranks, 1, axis=1)[:, :2], axis=1))
    first, second = np.concatenate(picks).T
    return scramble(scramble(labelled[first]) + labelled[second])


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles aligned in order over all distinct shingles of both texts.

    Equal shingles further apart than ``least`` allows cannot be in an alignment
    that reaches it, so the band loses nothing.
    """
    band = (1 - least) * (len(a) + len(b)) / (1 + least) + 1
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    in_order = at_b[near][np.argsort(at_a[near])]
    if np.all(in_order[1:] > in_order[:-1]):
        aligned = len(in_order)
    else:
        ends: list[int] = []
        for place in in_order.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        aligned = len(ends)
    return aligned / max(len(a) + len(b) - aligned, 1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, exact, entries = [], [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            labelled = shingles(text.as_py() or "")
            ids.append(doc)
            sizes.append(len(labelled))
            exact.append(xxhash.xxh3_128_digest(labelled.tobytes()))
            entries.append(sketch(labelled).view(np.int64) if len(labelled) else None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(exact, pa.binary()),
             pa.array(entries, pa.list_(pa.int64()))], names=["id", "n", "exact", "entries"])


def buckets(texts: DataFrame) -> DataFrame:
    """(key, id, n, by, held) from sketches (id, n, entries): the buckets of two or more texts.

    A bucket holds the texts that agree in one entry, or in two neighbouring
    ones, which parts families that share a passage.
    """
    entry = F.posexplode("entries").alias("at", "entry")
    following = F.col("entries")[F.pmod(F.col("at") + 1, F.lit(ENTRIES))]
    keyed = texts.select("id", "n", "entries", entry).select("id", "n", F.explode(F.array(
        F.struct(F.xxhash64("at", "entry").alias("key"), (F.col("at") % CENTRES).alias("by")),
        F.struct(F.xxhash64("at", "entry", following).alias("key"), (F.col("at") % CENTRES).alias("by")))).alias("k"))
    return shared_keys(keyed.select("id", "n", "k.key", "k.by"))


def shared_keys(rows: DataFrame) -> DataFrame:
    """The rows whose ``key`` others have too, with its number of rows ``held``."""
    shared = rows.groupBy("key").agg(F.count("*").alias("held")).where("held > 1")
    return materialise(rows.join(shared, "key"), "near_dedup")


def centre_pairs(rows: DataFrame, least: float) -> DataFrame:
    """(a, b): each text of a bucket with the bucket's centre, so pairs grow with the members and not their square.

    For two of three entries the centre is the member whose buckets are the
    fullest: in a family of edited copies that is the text that they were made
    from, which they resemble more than each other. The third chooses by hash.
    """
    fullness = rows.groupBy("id").agg(F.sum("held").alias("fullness"))
    order = F.struct(F.when(F.col("by") > 0, -F.col("fullness")).otherwise(0).alias("first"),
                     F.xxhash64("id", "by").alias("rank"), "id", "n")
    centres = rows.join(fullness, "id").groupBy("key").agg(F.min(order).alias("c"))
    pairs = rows.join(centres.select("key", F.col("c.id").alias("to"), F.col("c.n").alias("to_n")), "key").where(
        (F.col("id") != F.col("to")) & (F.least("n", "to_n") >= least * F.greatest("n", "to_n")))
    return pairs.select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct()


def worth_aligning(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose sketches agree in two entries or more.

    At a similarity of 0.8, fewer agree with a chance of 1 in 10,000.
    """
    agree = F.aggregate(F.zip_with("of_a.entries", "of_b.entries", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    met = with_ends(materialise(pairs, "near_dedup"), sketches.select("id", "entries"))
    return materialise(met.where(agree > 1).select("a", "b"), "near_dedup")


def similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The written pairs (a, b) whose aligned shingles reach ``least``; ``texts`` has one row an id."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similarity(shingles(a.as_py()), shingles(b.as_py()), least) >= least
                      for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    both = with_ends(pairs, texts.select("id", "text")).select(
        "a", "b", F.col("of_a.text").alias("text_a"), F.col("of_b.text").alias("text_b"))
    return both.mapInArrow(align, "a long, b long")


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the given ids, one row each."""
    near = possibly_in(texts, "id", ids).where("_marked").select("id", "text")
    return materialise(near.join(ids, "id", "left_semi").dropDuplicates(["id"]), "near_dedup")


def with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows in buckets of more than one class, with their ``class``."""
    placed = rows.join(classes.withColumnRenamed("component", "class"), "id", "left").withColumn(
        "class", F.coalesce("class", "id"))
    mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return placed.join(mixed.select("key"), "key")


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of a sample in ascending order, and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, n = np.unique(np.concatenate([shingles(t.as_py()) for t in batch.column(0)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    sample = texts.where(hash_fraction(F.col("id")) * texts.count() < SAMPLE).select("text")
    counted = materialise(sample.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "near_dedup")
    total = counted.agg(F.sum("n")).first()[0] or 0
    rows = counted.where((F.col("n") > 1) & (F.col("n") * FREQUENT > total)).toArrow()
    found = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], rows["n"].to_numpy()[order]


def rarest_shingles(texts: DataFrame, least: float) -> DataFrame:
    """(id, n, key, at): the shingles of each text that come first when all are ordered from rare to frequent.

    Two texts with a similarity of ``least`` share one of these, whatever the
    order is, as the other shingles alone are too few for it.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = known.value
        for batch in batches:
            ids, sizes, keys = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py())
                often = np.zeros(len(found), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                    often = np.where(frequent[at] == found, counts[at], 0)
                needed = int(np.ceil(least * len(found) - 1e-6))
                ids.append(doc)
                sizes.append(len(found))
                keys.append(found[np.lexsort((found, often))[:len(found) - needed + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n", "keys"])

    return texts.mapInArrow(pick, "id long, n long, keys array<long>").select("id", "n", F.posexplode("keys").alias("at", "key"))


def early_shingles(rows: DataFrame, least: float) -> DataFrame:
    """The rows of ``rarest_shingles`` that can bring two texts together, with ``early``.

    Texts that reach ``least`` first share a shingle that still has, in the
    shorter text, enough shingles after it: it is early there. Keys that are
    early in no text are left out. That spares form letters, whose common
    shingles come after their own words, all pairs among them.
    """
    early = F.col("n") - F.col("at") >= 2 * least / (1 + least) * F.col("n") - 1e-6
    marked = rows.withColumn("early", early)
    shared = marked.groupBy("key").agg(F.count("*").alias("held"), F.max("early").alias("any")).where("held > 1 and any")
    return materialise(marked.join(shared.select("key", "held"), "key"), "near_dedup")


def meeting(rows: DataFrame, to: DataFrame) -> DataFrame:
    """``rows`` joined with ``to`` where the shared key is early in the shorter text."""
    short = rows.where("early").join(to, "key").where("n <= to_n")
    long = rows.join(to.where("to_early"), "key").where("n > to_n")
    return short.union(long)


def join_classes(texts: DataFrame, sketches: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """``classes`` (id, component) after all links between different classes of ``texts``.

    Texts meet in the buckets of their rarest shingles. In each round some
    members of a bucket are its centres and meet all members of other classes,
    unless the place of the shared shingle rules the similarity out. Then they
    leave. A bucket is done when one class is left in it or all have been
    centres; small ones are after one round.
    """
    rows = early_shingles(rarest_shingles(texts, least), least)
    largest = rows.agg(F.max("held")).first()[0] or 0
    met, centres = 0, FIRST_CENTRES
    turn = hash_fraction(F.col("key"), F.col("id")) * F.col("held")
    while met < largest:
        rows = materialise(with_class(rows.drop("class").where(turn >= met), classes), "near_dedup")
        to = rows.where(turn < centres).select("key", *[F.col(c).alias(f"to_{c}") for c in ("id", "n", "at", "early", "class")])
        rest = F.least(F.col("n") - F.col("at"), F.col("to_n") - F.col("to_at"))
        pairs = meeting(rows, to).where((F.col("class") != F.col("to_class"))
                                        & (F.least("n", "to_n") >= least * F.greatest("n", "to_n"))
                                        & (rest * (1 + least) >= least * (F.col("n") + F.col("to_n")) - 1e-6))
        found = pairs.select(F.least("id", "to_id").alias("a"), F.greatest("id", "to_id").alias("b")).distinct()
        links = materialise(similar(worth_aligning(found, sketches), texts, least), "near_dedup")
        if not links.isEmpty():
            classes = components(links.union(classes.select("id", "component")))
        met, centres = centres, centres * MORE_CENTRES
    return classes


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """(id, class_id, kept): every document with the smallest id of its class.

    Documents are linked if their words are equal or their aligned five-word
    shingles make up at least ``least`` of all their shingles; a class is a
    connected set. ``kept`` marks its smallest id. Null texts and texts without
    words are linked with nothing. Rows with the same id are one document. Copies
    are merged before any pair is formed.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = materialise(texts.mapInArrow(
        _sketches, "id long, n long, exact binary, entries array<long>"), "near_dedup")
    worded = sketched.where("n > 0")
    first = materialise(worded.groupBy("exact").agg(
        F.min(F.struct("id", "n", "entries")).alias("r"), F.count("*").alias("copies")).select("exact", "copies", "r.*"), "near_dedup")
    sketches = first.dropDuplicates(["id"]).select("id", "n", "entries")
    rows = buckets(sketches)
    pairs = worth_aligning(centre_pairs(rows, least), sketches)
    near = texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    copies = worded.join(first.where("copies > 1").select("exact", F.col("id").alias("first")), "exact").select(
        F.col("first").alias("a"), F.col("id").alias("b"))
    classes = components(similar(pairs, near, least).union(copies))
    open_ids = materialise(with_class(rows, classes).groupBy("id").count().where("count > 1").select("id"), "near_dedup")
    classes = join_classes(texts_of(texts, open_ids), sketches, classes, least)
    ids = sketched.select("id").distinct()
    class_id = F.coalesce("component", "id")
    return ids.join(classes, "id", "left").select("id", class_id.alias("class_id"), (class_id == F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, with its own columns."""
    gone = materialise(near_duplicates(docs, id_col, text_col).where("not kept").select(F.col("id").alias(id_col)), "near_dedup")
    marked = possibly_in(docs, id_col, gone)
    doubtful = marked.where("_marked").join(gone, id_col, "left_anti")
    return marked.where("not _marked").select(docs.columns).union(doubtful.select(docs.columns))
