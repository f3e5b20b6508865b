"""Finds personal data by patterns, and terms that would give a masked person away.

Patterns find e-mail and IP addresses, payment cards and phone numbers. Their
values are the protected entities. A term near an entity in several different
contexts reveals it if most documents with the term also hold the entity: then
masking the entity alone discloses it through the term. Such terms are found
from co-occurrence over the whole corpus and become spans too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import materialise

KINDS = ("email", "ip", "card", "phone")
#: Words on each side of an entity that count as its context.
NEAR = 10

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Only from the start of a run of digits: a later start finds nothing more.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\W\d_]{4,}")

#: Size of the map that lets tasks skip terms which reveal nothing: 2 MB, however many terms there are.
MAP_BITS = 1 << 24

SPAN = "struct<kind:string,start:int,end:int>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from each @ outwards, so that long words cost one pass."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        elif not domain:
            free = at + 1
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and then start."""
    found = [("email", *span) for span in emails(text)]
    if not any(map(text.__contains__, "0123456789")):
        return found
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _key(value: str) -> int:
    return xxhash.xxh64_intdigest(value.lower()) - (1 << 63)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each text, and (entity, term, context) for the terms near its entities."""
    for batch in batches:
        spans, pairs = [], []
        for text in batch.column(1).to_pylist():
            found = pattern_spans(text or "")
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            near = {}
            for _, start, end in found:
                before = WORD.findall(text, max(start - 40 * NEAR, 0), start)[-NEAR:]
                after = WORD.findall(text, end, end + 40 * NEAR)[:NEAR]
                context = _key(" ".join(before + after))
                for term in {t.lower() for w in before + after if "@" not in w for t in TERM.findall(w)}:
                    near[_key(text[start:end]), term] = context
            pairs.append([{"entity": e, "term": t, "context": c} for (e, t), c in near.items()])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(pairs, pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("context", pa.int64())])))],
            names=["id", "spans", "near"])


def term_map(terms: DataFrame) -> bytes:
    """A bit for the hash of each term, set by Spark; at most 512 rows come to the driver."""
    place = F.pmod(F.xxhash64("term"), F.lit(MAP_BITS)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    whole = bytearray(MAP_BITS // 8)
    for row in parts.toLocalIterator():
        start = (row.part - 1) * len(row.bits)
        whole[start:start + len(row.bits)] = row.bits
    return bytes(whole)


class Marked(dict):
    """Whether a term's bit is set, worked out once for each term."""

    def __init__(self, bits: bytes):
        self.bits = bits

    def __missing__(self, term: str) -> int:
        if len(self) > 500_000:
            self.clear()
        at = xxhash.xxh64_intdigest(term, 42) % MAP_BITS  # Spark's hash of the same string
        self[term] = value = self.bits[at >> 3] >> (at & 7) & 1
        return value


def _marked_terms(text: str | None, marked: Marked) -> set[str]:
    """The distinct terms of a text, as written, whose bit is set."""
    return {t for t in {*TERM.findall(text or "")} if marked[t.lower()]}


def _count_documents(bits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(term, docs): in how many texts each term with a set bit occurs, added up a batch at a time."""
        marked = Marked(bits.value)
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(1):
                counts.update({t.lower() for t in _marked_terms(text.as_py(), marked)})
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "docs"])
    return run


def _places(bits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, term, places) for every term of a text whose bit is set."""
        marked = Marked(bits.value)
        for batch in batches:
            ids, terms, places = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hits = _marked_terms(text, marked)
                found: dict[str, list[int]] = {}
                for m in TERM.finditer(text) if hits else ():
                    if m[0] in hits:
                        found.setdefault(m[0].lower(), []).append(m.start())
                ids += [doc] * len(found)
                terms += found
                places += found.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.types[0]), pa.array(terms, pa.string()), pa.array(places, pa.list_(pa.int32()))],
                names=["id", "term", "places"])
    return run


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   disclosure: float = 0.8, contexts: int = 3) -> DataFrame:
    """(id, spans): all personal data in every whole text, by kind and then start.

    The spans' kinds are ``KINDS`` and ``term``. A term is a run of at least
    four letters, case ignored. It is a span wherever it stands if, for some
    entity, it lies near it in at least ``contexts`` different contexts and at
    least the share ``disclosure`` of the documents with the term hold the
    entity near it. Copies of a passage are one context. Null texts have no
    spans. Repeated rows count as often as they occur.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = materialise(texts.mapInArrow(
        _find, f"id {id_type}, spans array<{SPAN}>, near array<struct<entity:long,term:string,context:long>>"), "pii")
    near = found.select("id", F.explode("near").alias("n")).select("id", "n.*")
    close = materialise(near.groupBy("entity", "term", "context").agg(F.count("*").alias("docs"))
                        .groupBy("entity", "term").agg(F.sum("docs").alias("together"), F.count("*").alias("contexts"))
                        .where(F.col("contexts") >= contexts).groupBy("term").agg(F.max("together").alias("together")), "pii")
    share = lambda terms: docs.sparkSession.sparkContext.broadcast(term_map(terms))
    counted = texts.mapInArrow(_count_documents(share(close)), "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    revealing = materialise(counted.join(close, "term").where(
        F.col("together") >= disclosure * F.col("docs")).select("term"), "pii")
    used = texts.mapInArrow(_places(share(revealing)), f"id {id_type}, term string, places array<int>").join(revealing, "term")
    spans = used.select("id", F.explode("places").alias("start"), F.length("term").alias("n")).groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", (F.col("start") + F.col("n")).alias("end")))).alias("terms"))
    return found.select("id", "spans").join(spans, "id", "left").select(
        "id", F.concat("spans", F.coalesce("terms", F.array().cast(f"array<{SPAN}>"))).alias("spans"))


def redact(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind in brackets, such as [email].

    Where spans overlap, the one that starts first is replaced and the others
    within it go with it.
    """
    found = spans.select(F.col("id").alias("_id"), F.array_sort("spans", lambda a, b: F.when(
        a["start"] == b["start"], b["end"] - a["end"]).otherwise(a["start"] - b["start"])).alias("_spans"))
    text = F.col(text_col)
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(state, span):
        tag = F.concat(text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["text"], tag).alias("text")))

    clean = F.aggregate("_spans", begin, cut, lambda s: F.concat(s["text"], text.substr(s["at"] + 1, F.length(text))))
    return docs.join(found, F.col(id_col) == F.col("_id"), "left").select(
        *[F.coalesce(clean, text).alias(c) if c == text_col else docs[c] for c in docs.columns])
