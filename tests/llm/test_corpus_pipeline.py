import random

import corpus_pipeline
from tests.llm.helpers import documents, with_clashes


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(["ordinary", "text", "with", "many", "different", "words"]) + draw.choice("abcdefgh") * draw.randrange(4) for _ in range(n))


def test_stages_act_and_keep_the_columns(spark):
    rows = [(i, f"{prose(40, i)}\nmenu of the site\n{prose(40, i + 500)}", f"s{i % 2}") for i in range(100)]
    rows += [(200 + i, rows[3][1], "s1") for i in range(5)] + [(300, None, "s0"), (301, "", None), (302, "$$$ " * 90, "s0"), (303, "x" * 90_000, None)]
    docs = with_clashes(documents(spark, rows))
    kept = docs
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "unused").cache()
        assert kept.columns == docs.columns
        sizes.append({r.doc_id for r in kept.collect()})
        if name == "line_dedup":
            assert all(r.n_chars == len(r.text) and "menu" not in r.text and "\n" in r.text for r in kept.collect())
    assert sizes[0] == sizes[1] == {*range(100), *range(200, 205)}
    assert sizes[2] == {*range(100)}
    encoded = corpus_pipeline.STAGES[-1][1](spark, kept, "unused").collect()
    assert len(encoded) == kept.count() and all(r.n_tokens for r in encoded)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), "unused").count() == 0
