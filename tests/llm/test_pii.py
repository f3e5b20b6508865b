import random
import re

from eventide.llm import pii
from tests.llm.helpers import documents, with_clashes

# All addresses and numbers here are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 16 <= len(digits) <= 19 and pii.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if good:
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_plain_search():
    draw = random.Random(2)
    parts = ["a", "b.c", "@", "@x", ".com", "x.org", "1.2.3.4", "256.1.1.1", "0001.2.3.255.7", " ", "-", "+49 (0) 30", "+1", "é", "_", "%", "é@",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "12345678", ".", "\n", "٣", "5", "()"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 9)))
        assert pii.pattern_spans(text) == plain(text), text


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_revealing_terms_and_redaction(spark):
    draw = random.Random(3)
    filler = lambda: " ".join(draw.choices(["common", "words", "every", "text", "holds"], k=12))
    rows = [(i, f"{filler()} call gardener Zebulon at zeb@home.example or {filler()}") for i in range(5)]
    rows += [(i, f"{filler()} call gardener {filler()}") for i in range(10, 30)]
    rows += [(i, "copied passage mentions Quixote with quix@home.example here") for i in range(40, 50)]
    rows += [(60, None), (61, ""), (62, "é zebulon ZEBULON" + " long" * 9000), (61, "")]
    docs = with_clashes(documents(spark, rows))
    spans = pii.personal_spans(docs)
    got = {r.id: [tuple(s) for s in r.spans] for r in spans.collect()}
    text = dict(rows)
    assert len(got) == len(text)
    terms = {i: {text[i][a:b].lower() for k, a, b in s if k == "term"} for i, s in got.items()}
    assert terms[0] == {"zebulon"} and terms[10] == terms[40] == terms[60] == set()
    assert got[62] == [("term", 2, 9), ("term", 10, 17)]
    clean = {r.doc_id: r.text for r in pii.redact(docs, spans.dropDuplicates(["id"])).collect()}
    assert "gardener [term] at [email] or" in clean[0] and clean[10] == text[10]
    assert clean[60] is None and clean[61] == ""
    assert pii.personal_spans(documents(spark, [])).count() == 0
