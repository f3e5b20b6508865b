from collections import Counter, defaultdict

from eventide.llm import sharding


def check(rows, n, shards):
    counts = Counter(r.shard for r in rows)
    assert len(rows) == n
    assert max(counts.values(), default=0) - min([counts[s] for s in range(shards)]) <= 1
    for s in range(shards):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(counts[s]))


def test_even_counts_gapless_slots_and_few_cuts(spark):
    links = [i // 4 if i < 400 else None for i in range(1000)] + ["hot"] * 600
    docs = spark.createDataFrame([(i, None if x is None else -1 if x == "hot" else x) for i, x in enumerate(links)], "id long, link long")
    rows = sharding.balanced_shards(docs, shards=8).collect()
    check(rows, 1600, 8)
    group = defaultdict(set)
    for r in rows:
        if r.id < 400:
            group[r.id // 4].add(r.shard)
    assert sum(len(g) == 1 for g in group.values()) >= 80


def test_groups_that_fit_are_whole_and_larger_ones_fill_shards(spark):
    sizes = {1: 5300, 2: 900, 3: 700, 4: 400} | {g: 3 for g in range(10, 210)}
    links = [g for g, size in sizes.items() for _ in range(size)]
    links += [None] * (16_000 - len(links))
    docs = spark.createDataFrame(list(enumerate(links)), "id long, link long")
    rows = sharding.balanced_shards(docs, shards=16).collect()
    check(rows, 16_000, 16)
    held = defaultdict(set)
    for r in rows:
        held[links[r.id]].add(r.shard)
    assert len(held[1]) == 6
    assert all(len(held[g]) == 1 for g in sizes if g != 1)


def test_small_repeated_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, 5), (1, 5), (2, None), (3, 7)], "id long, link long")
    check(sharding.balanced_shards(docs, shards=3).collect(), 4, 3)
    check(sharding.balanced_shards(docs.limit(0), shards=3).collect(), 0, 3)
