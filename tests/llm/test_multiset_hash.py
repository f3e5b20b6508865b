import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.multiset_hash import changed, fingerprint, likeness, packed, summed
from tests.llm.helpers import documents, with_clashes


def print_of(text):
    return packed(summed(text.split("\n")))


def test_order_does_not_matter_and_content_does():
    assert print_of("one\ntwo\ntwo\n") == print_of("two\none\n\ntwo")
    texts = ["", "\n", "a", "b", "a\na", "a\n", "ab", "a b", "é", "a\nb", "word " * 5000, "word " * 5001]
    assert len({print_of(t) for t in texts}) == len(texts)


def test_insertion_and_deletion_equal_a_new_fingerprint():
    rng = random.Random(2)
    lines = ["".join(rng.choices("abc é𝒳", k=rng.randrange(60))) for _ in range(200)]
    whole = print_of("\n".join(lines))
    assert changed(whole, deleted=lines[150:]) == print_of("\n".join(lines[:150]))
    assert changed(print_of("\n".join(lines[20:])), inserted=lines[:20]) == whole
    assert changed(whole, inserted=lines[:3], deleted=lines[:3]) == whole
    # All paragraphs taken out leave the sum of none.
    assert not np.any(summed([])[0]) and changed(whole, deleted=lines) == packed(summed([]))


def test_long_texts_are_hashed_in_slices_alike(monkeypatch):
    text = "".join(random.Random(3).choices("abcdefgh \n", k=5000))
    whole = print_of(text)
    monkeypatch.setattr("eventide.llm.multiset_hash.SLICE", 97)
    assert print_of(text) == whole


def test_likeness_follows_shared_text(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(5000)]
    text, other = (" ".join(rng.choices(words, k=600)) for _ in range(2))
    mixed = [text[:len(text) * i // 4] + other[len(text) * i // 4:] for i in range(5)]
    rows = documents(spark, [(i, m) for i, m in enumerate(mixed)] + [(7, None), (8, ""), (9, text)])
    found = with_clashes(rows).select("doc_id", fingerprint("text").alias("f"), fingerprint(F.lit(text)).alias("g")).select(
        "doc_id", "f", likeness("f", "g").alias("near"), likeness("g", "f").alias("back")).collect()
    near = {r.doc_id: r.near for r in found}
    assert all(abs(near[i] - i / 4) < 0.2 for i in range(5)) and near[4] == near[9] == 1.0
    assert all(r.near == r.back for r in found)
    prints = {r.doc_id: r.f for r in found}
    assert prints[7] == prints[8] and prints[9] == prints[4] and near[7] == 0.0
    assert documents(spark, []).select(fingerprint("text")).count() == 0
