import random
from collections import Counter

from eventide.llm import near_dedup as nd
from tests.llm.helpers import documents, with_clashes


def prose(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(3000)}" for _ in range(n)]


def edited(words, share, seed):
    draw = random.Random(seed)
    out = list(words)
    for _ in range(max(1, int(share * len(words)))):
        at = draw.randrange(len(out))
        out[at:at + 1] = draw.choice([[], ["new"], [out[at], "more"]])
    return out


def expected_classes(rows, least=0.8):
    """Components of all pairs whose labelled shingle sets are similar."""
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        count = Counter()
        found = set()
        for s in ([tuple(w[j:j + 5]) for j in range(len(w) - 4)] or [tuple(w)] * bool(w)):
            count[s] += 1
            found.add((s, count[s]))
        sets[i] = found
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in sets}


def test_classes_equal_all_pairs(spark):
    rows, passage = [], prose(60, 1)
    for base in range(60):
        words = prose(random.Random(base).randrange(5, 400), 100 + base)
        if base % 3 == 0:
            words = passage + words
        rows.append(" ".join(words))
        for copy in range(base % 4):
            rows.append(" ".join(edited(words, (0.005, 0.01, 0.2)[copy], copy)))
        if base % 10 == 0:
            rows.append(rows[-1].upper())
    rows += [None, "", " \n", "two words", "two  words", "other words", " ".join(prose(25_000, 7)), " ".join(edited(prose(25_000, 7), 0.01, 2))]
    rows = list(enumerate(rows))
    random.Random(3).shuffle(rows)
    got = {r.id: r.class_id for r in nd.near_duplicates(with_clashes(documents(spark, rows))).collect()}
    assert got == expected_classes(rows)


def test_large_groups_and_kept_documents(spark):
    base = prose(200, 9)
    rows = [(i, " ".join(base)) for i in range(300)] + [(i, " ".join(edited(base, 0.005, i))) for i in range(300, 900)]
    rows += [(i, " ".join(prose(50, i))) for i in range(900, 1000)] + [(950, rows[5][1]), (951, None)]
    kept = nd.drop_near_duplicates(documents(spark, rows[:1000]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(900, 1000)]
    assert nd.near_duplicates(documents(spark, rows)).count() == 1000
    assert nd.near_duplicates(documents(spark, [])).count() == 0


def test_copies_that_resemble_only_their_source(spark):
    source = prose(300, 4)
    rows = [(700, " ".join(source))]
    for i in range(150):
        copy = list(source)
        for at in random.Random(i).sample(range(10, 290, 10), 6):
            copy[at] = f"changed{i}"
        rows.append((i, " ".join(copy)))
    sets = [nd.shingles(t) for _, t in rows[:3]]
    assert nd.similarity(sets[0], sets[1], 0.8) >= 0.8 > nd.similarity(sets[1], sets[2], 0.8)
    classes = nd.near_duplicates(documents(spark, rows)).collect()
    assert {r.class_id for r in classes} == {0}


def test_successive_versions_are_one_class(spark):
    draw, words, rows = random.Random(11), prose(300, 5), []
    for i in range(400):
        rows.append((i, " ".join(words)))
        for at in draw.sample(range(300), 4):
            words[at] = f"v{i}at{at}"
    sets = [nd.shingles(t) for _, t in rows]
    assert min(nd.similarity(a, b, 0.8) for a, b in zip(sets, sets[1:])) >= 0.8
    assert {r.class_id for r in nd.near_duplicates(documents(spark, rows)).collect()} == {0}


def test_near_copies_among_letters_of_one_template(spark):
    template, rows = prose(240, 6), []
    for i in range(150):
        letter = template[:120] + prose(60, 1000 + i) + template[120:]
        rows += [" ".join(letter), " ".join(edited(letter, 0.015, i))]
    rows = list(enumerate(rows))
    got = {r.id: r.class_id for r in nd.near_duplicates(documents(spark, rows)).collect()}
    assert got == expected_classes(rows)
    assert len(set(got.values())) == 150


def test_letters_below_the_threshold_form_no_pairs(spark):
    template = prose(240, 6)
    letters = [nd.shingles(" ".join(template[:120] + prose(46, 1000 + i) + template[120:])) for i in range(2)]
    assert 0.68 < nd.similarity(*letters, 0.6) < 0.8
    rows = [(i, " ".join(template[:120] + prose(46, 1000 + i) + template[120:])) for i in range(400)]
    texts = documents(spark, rows).selectExpr("doc_id as id", "text")
    assert nd.early_shingles(nd.rarest_shingles(texts, 0.8), 0.8).count() == 0
    assert nd.near_duplicates(documents(spark, rows)).where("kept").count() == 400


def test_alignment_respects_order():
    a = nd.shingles(" ".join(prose(400, 1)))
    assert nd.similarity(a, a, 0.8) == 1.0
    assert nd.similarity(a, np_swap(a), 0.8) < 0.8


def np_swap(a):
    import numpy as np

    return np.concatenate([a[200:], a[:200]])
