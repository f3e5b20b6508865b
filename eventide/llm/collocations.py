"""Phrases whose words occur together much more often than apart.

A phrase can only be frequent if its parts are, so each pass over the texts
counts only phrases whose parts passed the one before, and only frequent phrases
are kept. Their counts then lie in two streams, one in the order of the phrases'
beginnings and one in the order of their ends. Sort-merge joins pass through the
streams in lockstep and give each phrase the counts of its left and right parts
and of its extensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.multiset_hash import mixed
from eventide.llm.shared import materialise

LONGEST = 4
#: Bits of a map of frequent words or pairs. They bound what a task holds; in a fuller map more phrases pass on to the count.
MAP_BITS = 1 << 26
#: Bytes of text that a task counts at a time.
BLOCK_BYTES = 1 << 20
COUNTS = "lang string, phrase string, f long"
WIDE = "decimal(38,0)"

#: Small letters for A-Z, a space for each tab, and a line end for each mark that ends a piece.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, plain text) in blocks of bounded size.

    Long texts are cut between pieces; only a longer piece makes a longer block.
    """
    waiting: dict[str, bytearray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            data, start = (text.as_py() or b"").translate(PLAIN), 0
            while start < len(data):
                end = data.find(b"\n", min(start + BLOCK_BYTES, len(data))) + 1 or len(data)
                block = waiting.setdefault(lang, bytearray())
                block += data[start:end]
                block += b"\n"
                start = end
                if len(block) >= BLOCK_BYTES:
                    yield lang, bytes(waiting.pop(lang))
    for lang, block in waiting.items():
        yield lang, bytes(block)


def marked(bits: np.ndarray | None, places: np.ndarray) -> np.ndarray:
    """Whether each place is set in a map of frequent phrases; without a map, all are."""
    if bits is None:
        return np.ones(len(places), bool)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False)


def places(hashes: np.ndarray, following: np.ndarray | None = None) -> np.ndarray:
    """The place in the map of each word, or of the pair that it forms with the following one."""
    if following is not None:
        hashes = mixed(hashes * np.uint64(3) + following)
    return (hashes % np.uint64(MAP_BITS)).astype(np.int64)


def count_phrases(data: bytes, lengths: tuple[int, int], word_map: np.ndarray | None,
                  pair_map: np.ndarray | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(number of words, phrases, counts) for each of the lengths.

    Phrases are told apart by the numbers of their words; hashes only serve the maps.
    """
    # A line end becomes a token of its own, which no phrase may hold.
    tokens = pa.array(data.replace(b"\n", b" \n ").split(b" "), pa.binary()).dictionary_encode()
    words = tokens.dictionary
    spelled = words.to_numpy(zero_copy_only=False)
    hashes = word_hashes(words)
    usable = marked(word_map, places(hashes)) & (spelled != b"\n") & (spelled != b"")
    ids = tokens.indices.to_numpy().astype(np.int64)
    ids = ids[spelled[ids] != b""]
    joined = usable[ids[:-1]] & usable[ids[1:]] & marked(pair_map, places(hashes[ids[:-1]], hashes[ids[1:]]))
    joined = np.append(joined, np.zeros(LONGEST, bool))

    start = np.flatnonzero(usable[ids])
    number = ids[start]
    for n in range(1, lengths[1] + 1):
        if n > 1:
            longer = joined[start + n - 2]
            start, number = start[longer], number[longer]
            number = number * len(words) + ids[start + n - 1]
        _, first, number, counts = np.unique(number, return_index=True, return_inverse=True, return_counts=True)
        if n >= lengths[0]:
            first = start[first]
            parts = [words.take(pa.array(ids[first + i])) for i in range(n)]
            yield n, pc.binary_join_element_wise(*parts, b" ").cast(pa.string()), counts


def counted(texts: DataFrame, lengths: tuple[int, int], maps: list[np.ndarray], least: int) -> DataFrame:
    """Frequent phrases of the given lengths with their counts; single words come with a row that counts them all."""
    word_map, pair_map = [*maps, None, None][:2]

    def run(batches):
        for lang, data in blocks(batches):
            for n, phrases, counts in count_phrases(data, lengths, word_map, pair_map):
                if n == 1:
                    phrases, counts = pa.concat_arrays([phrases, pa.nulls(1, pa.string())]), np.append(counts, counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(counts)], names=["lang", "phrase", "f"])

    counts = texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return materialise(counts.where((F.col("f") >= least) | F.col("phrase").isNull()), "collocations")


def map_of(phrases: DataFrame) -> np.ndarray:
    """The map of frequent words or pairs: ``MAP_BITS`` bits, whatever their number."""
    def run(batches):
        for batch in batches:
            parts = pc.split_pattern(batch.column(0), " ")
            hashes = word_hashes(parts.flatten()).reshape(batch.num_rows, -1)
            at = places(*hashes.T) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at + 1)], names=["at"])

    found = phrases.where("phrase is not null").select("phrase").mapInArrow(run, "at long")
    parts = found.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for row in parts.collect():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def frequent_phrases(docs: DataFrame, lang: str, text: str, least: int) -> DataFrame:
    """(lang, phrase, n_words, f) of all phrases of one to four words that occur ``least`` times in their language.

    A row without phrase has the number of all words of the language.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    found = words = counted(texts, (1, 1), [], least)
    maps = [map_of(words)]
    pairs = counted(texts, (2, 2), maps, least)
    maps.append(map_of(pairs))
    for more in (pairs, counted(texts, (3, LONGEST), maps, least)):
        found = found.unionByName(more)
    return found.withColumn("n_words", F.size(F.split("phrase", " ")))


def score_cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, n_words, a, l, r, score) of all phrases of two words or more, by their lowest-scoring cut."""
    cuts = phrases.where("n_words > 1").select("*", F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    part = lambda name, side: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)).hint("merge")
    by_start = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).join(part("l", "left"), ["lang", "left"])
    both = by_start.withColumn("right", F.expr("substring_index(phrase, ' ', k - n_words)")).join(part("r", "right"), ["lang", "right"])
    score = F.expr(f"(2000000 * cast(f as {WIDE})) div (cast(l as {WIDE}) + r)")
    return both.groupBy("lang", "phrase", "n_words", F.col("f").alias("a")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 30, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` best phrases of two to four words.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut that scores
    lowest, ``n`` all words. The score is a share in millionths: twice the
    phrase's count over the sum of its parts' counts. A phrase is left out if a
    longer one has at least 80% of its occurrences. Texts without language belong
    to ``und``; null and empty texts have no words. Equal scores rank by count,
    then by phrase.
    """
    found = frequent_phrases(docs, lang, text, least)
    phrases = found.where("phrase is not null")
    totals = found.where("phrase is null").select("lang", F.col("f").alias("n"))
    # Any longer phrase around this one holds a frequent one with just one word more.
    ends = F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)"))
    extended = phrases.where("n_words > 2").select("lang", F.explode(ends).alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("longer"))
    kept = score_cuts(phrases).join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as {WIDE}) < 80 * cast(a as {WIDE})")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
