from collections import defaultdict

from pyspark.sql import functions as F

from eventide.llm import line_dedup as ld
from tests.llm.helpers import documents, with_clashes


def run(docs, **kw):
    out = ld.drop_site_boilerplate(docs, F.col("source"), F.col("text"), **kw)
    return {(r.doc_id, r.text): (r.n_lines, r.n_dropped) for r in
            out.select("row.doc_id", "text", "n_lines", "n_dropped").collect()}


def test_equals_brute_force(spark):
    rows = [(i, f"menu of {s}\n\nline {i}\n {'shared' if i % 3 else 'own ' + str(i)} \nmenu of {s}", s)
            for i, s in enumerate(["a"] * 12 + ["b"] * 30 + [None] * 5 + ["c"] * 2)]
    rows += [(90, None, "a"), (91, "", "a"), (91, "", "a"), (92, "menu of b", "a")]
    pages, seen = defaultdict(int), defaultdict(int)
    for _, text, site in rows:
        pages[site] += 1
        for line in {x.strip(" ") for x in (text or "").split("\n")} - {""}:
            seen[site, line] += 1
    want = {}
    for i, text, site in rows:
        lines = text.split("\n") if text is not None else []
        kept = [x for x in lines if not (x.strip(" ") and seen[site, x.strip(" ")] >= 3
                                         and seen[site, x.strip(" ")] > 0.3 * pages[site])]
        want[i, None if text is None else "\n".join(kept)] = (len(lines), len(lines) - len(kept))
    assert run(with_clashes(documents(spark, rows)), max_ratio=0.3) == want


def test_copies_stay_whole_and_empty_table(spark):
    copies = documents(spark, [(i, "first line\nsecond line", "a") for i in range(9)])
    assert all(v == (2, 0) for v in run(copies, max_loss=0.5).values())
    assert run(documents(spark, [])) == {}


def test_unusually_frequent_lines_go_and_copies_stay(spark):
    body = lambda i: f"paragraph {i} with a long text of its own\nsentence {i}"
    family = lambda i: "\n".join(f"part {k} of the letter" + (f", edited {i}" if k == i % 9 else "") for k in range(9)) + "\nthe longest line that all letters of this family share"
    rows = [(i, body(i) + "\nnotice" * (i % 10 == 0) + "\nfooter", "large") for i in range(400)]
    rows += [(1000 + i, "first line\nsecond line", "large") for i in range(100)]
    rows += [(2000 + i, family(i), "large") for i in range(90)]
    rows += [(3000 + i, body(i) + "\nnotice" * (i < 2), "small") for i in range(12)]
    rows += [(4000, None, "large"), (4001, "", None), (4001, "", None), (4002, "footer", "large")]
    out = ld.drop_unusually_frequent(with_clashes(documents(spark, rows)), F.col("source"), F.col("text"))
    found = {r.doc_id: r.text for r in out.select("row.doc_id", "text").collect()}
    want = {i: text for i, text, _ in rows} | {i: body(i) for i in range(400)} | {4002: ""}
    assert found == want and out.count() == len(rows)
    assert ld.drop_unusually_frequent(documents(spark, []), F.col("source"), F.col("text")).count() == 0


def test_page_lines_and_site(spark):
    html = "<html><head><title>t</title></head><body><nav><a href='/x'>Menu</a></nav><p>One &amp; <b>two</b><br>three</p><!-- no --><script>var a='<p>';</script></body>"
    row = spark.createDataFrame([(html, "https://Shop.Example.com:80/a?b")], "html string, url string").select(
        ld.page_lines(F.col("html")).alias("t"), ld.site_of(F.col("url")).alias("s"), ld.site_of(F.lit("no url")).alias("n")).first()
    assert row.t.split("\n") == ["Menu", "One & two", "three"]
    assert (row.s, row.n) == ("shop.example.com", "")
