import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import collocations
from tests.llm.helpers import DOCUMENTS, documents, with_clashes

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_brute_force(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        scored = []
        for p in candidates:
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * f[q] >= 80 * f[p] and inside(q) for q in candidates):
                continue
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


@pytest.fixture
def rows():
    rng = random.Random(8)
    vocabulary = ["The", "of", "to", "New", "York", "été", "𝒳", "Ä", "x y", "and", "a-b", "\x1f", "São", "Paulo"]
    fixed = ["New York", "in other words", "as a matter of", "a matter of", "São\tPaulo"]
    texts = []
    for i in range(500):
        words = [rng.choice(vocabulary if rng.random() < 0.7 else fixed) for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", " ", "  ", " ", "\t", ". ", ",", "\n", "\r\n"]) for w in words))
    texts += [None, "", " ", "...", "New York " * 400, "lonely " * 3, texts[0], texts[0]]
    return [(i, t, ("en", "fr", None, "")[i % 4], "s", 0) for i, t in enumerate(texts)]


def test_equals_brute_force(spark, rows):
    docs = with_clashes(spark.createDataFrame(rows, DOCUMENTS)).withColumns({"phrase": F.lit("x"), "f": F.lit(1)})
    got = collocations.collocations(docs, least=5, most=40).collect()
    want = by_brute_force(rows, 5, 40)
    assert len(want) > 80 and sorted(map(tuple, got)) == want


def test_blocks_keep_pieces_whole(rows, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(rows)), pa.array([r[1] for r in rows])], names=["lang", "text"])
    found = list(collocations.blocks([batch]))
    pieces = lambda data: [p for p in data.split(b"\n") if p]
    whole = "\n".join(r[1] or "" for r in rows).encode().translate(collocations.PLAIN)
    assert len(found) > 500 and [p for _, block in found for p in pieces(block)] == pieces(whole)


def test_full_maps_change_no_count(rows):
    """Maps in which every place is taken rule nothing out."""
    data = "\n".join(r[1] or "" for r in rows).encode().translate(collocations.PLAIN)
    full = np.full(collocations.MAP_BITS // 8, 255, np.uint8)
    plain, mapped = ([(n, p.to_pylist(), c.tolist()) for n, p, c in collocations.count_phrases(data, (1, 4), *maps)]
                     for maps in ((None, None), (full, full)))
    assert plain == mapped and [n for n, _, _ in plain] == [1, 2, 3, 4]


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 1 << 60
    phrases = spark.createDataFrame(
        [("en", "a b", 2, big - 3), ("en", "a", 1, big), ("en", "b", 1, big + 1)], "lang string, phrase string, n_words int, f long")
    row, = collocations.score_cuts(phrases).collect()
    assert row.score == 2000000 * (big - 3) // (2 * big + 1)


def test_no_texts(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
    assert collocations.collocations(documents(spark, [(1, None), (2, "one")])).count() == 0
