import os
import random

import pytest
from tokenizers import Tokenizer

from eventide.llm import bpe
from eventide.llm.queries import word_vocabulary
from tests.llm.helpers import documents, with_clashes

# Made up for the test: control strings, marks and rare letters.
TEXTS = [
    None, "", " \n", "Hello hello HELLO", "<|endoftext|> hi <|startoftext|>x", "<|endoftext|", "ΑΣ ΣΑΣ ΌΣΟΣ İstanbul ǅ",
    "a\x1cb\x1d\x85c d​e　f", "Ａｂｃ １２３ ½ ² ٣", "é ́x it's we'll I'M don'T ''s", "😀👨‍👩 日本語テキスト",
    "a" * 60 + " " + "ha" * 40 + " ......!!!!?!?", "\x00\x01a ﻿ b", "of" * 300, "the same words " * 9000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_vocabulary())


def test_equals_the_library(spark, library):
    rows = bpe.encode_texts(with_clashes(documents(spark, [*enumerate(TEXTS), (3, TEXTS[3])])), "doc_id", "text", word_vocabulary()).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids) == (len(ids), " ".join(map(str, ids))), r.doc_id
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(documents(spark, []), "doc_id", "text", word_vocabulary()).count() == 0


def test_random_words(library):
    draw = random.Random(5)
    words = ["".join(draw.choices(letters, k=draw.randint(1, 18))) for letters in ("aeth", "abcdefghijklmnopqrstuvwxyzéñß") for _ in range(4000)]
    encoder = bpe.load_encoder(os.fspath(word_vocabulary()))
    for (ids, _), want in zip(encoder.encode(words), library.encode_batch(words, add_special_tokens=False)):
        assert ids == " ".join(map(str, want.ids))


def test_a_very_long_word(library):
    word = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    (ids, _), = bpe.load_encoder(os.fspath(word_vocabulary())).encode([word])
    assert ids == " ".join(map(str, library.encode(word, add_special_tokens=False).ids))
