import re
from collections import Counter

from eventide.llm import quality_rules as q
from tests.llm.helpers import documents, with_clashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    w = WORD.findall(text or "")
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    often = Counter(windows)
    covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def prose(n, seed=1):
    return " ".join(f"w{(i * 7919 + seed) % 1009}" for i in range(n))


TEXTS = [
    None, "", " \t\n\x0b\x0c\r ", "one", "a b   c", prose(7), prose(8), prose(100),
    prose(12) + " " + prose(12), "x " * 50, "same line\nsame line\n\n \nother\nsame line\r",
    prose(30) + "\n" + prose(9) + "\n" + prose(40, 5), "a|b <c> #d $e %f &g *h " * 9, prose(20_000),
    "\U0001F600 \U0001F600x é" * 10,
]


def test_measures_equal_brute_force(spark):
    docs = documents(spark, list(enumerate(TEXTS)) + [(3, "one")])
    rows = q.measures(with_clashes(docs)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert tuple(r)[1:] == expected(TEXTS[r.doc_id]), r.doc_id


def test_cascade_keeps_clean_and_rejects_junk(spark):
    clean = "Plain words of an ordinary sentence follow one another here. " + prose(30).replace("w", "word ")
    junk = [clean.replace(" ", "*** "), clean.upper(), prose(10), None, ("the same words come again and again " * 9)]
    kept = q.keep_good(documents(spark, [(0, clean), *enumerate(junk, 1)])).collect()
    assert [r.doc_id for r in kept] == [0]
    assert q.keep_good(documents(spark, [])).count() == 0


def test_rule_order_follows_rejections_per_cost(spark):
    from pyspark.sql import functions as F

    measured = q.measures(documents(spark, [(i, prose(50)) for i in range(50)]))
    order = q.order_rules(measured, {"never": F.lit(False), "always": F.col("n_words") > 0})
    assert order == ["always", "never"]
