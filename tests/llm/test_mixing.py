import heapq

from pyspark.sql import functions as F

from eventide.llm import mixing
from tests.llm.helpers import documents, with_clashes


def filled(sizes, share=1.5):
    """Targets by sharing the excess again until none is above its cap."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, total = {}, set(order), share * sum(sizes.values())
    while left:
        level = (total - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in left}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= full
    return target


def test_targets_and_quotas_equal_brute_force(spark):
    sizes = {"a": 9000, "b": 500, "B": 70000, "é": 1300, None: 4000, "z": 0, "y": 20000, "x": 31}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    targets = mixing.source_targets(totals)
    got = {r.source: r.target for r in targets.collect()}
    want = filled(sizes)
    assert all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in sizes)
    quotas = {(r.source, r.shard): r.blocks for r in mixing.shard_quotas(targets, 100, 7).collect()}
    order = sorted(s for s in sizes if s is not None) + [None]
    house = round(sum(want.values()) / 100)
    heap = [(-want[s], i, 0) for i, s in enumerate(order) if want[s]]
    heapq.heapify(heap)
    won = []
    for _ in range(house):
        _, i, seats = heapq.heappop(heap)
        won.append(order[i])
        heapq.heappush(heap, (-want[order[i]] / (2 * seats + 3), i, seats + 1))
    assert min(quotas.values()) >= 0
    for s in sizes:
        assert sum(quotas[s, k] for k in range(7)) == won.count(s)


def test_mix_meets_targets_and_caps(spark):
    docs = documents(spark, [(i, " ".join(["w"] * (i % 90)), None if i % 11 == 0 else f"s{i % 5}") for i in range(900)]
                     + [(5, "again and again", "s0"), (-1, None, "s1"), (-2, "", None)])
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), " "), "")).cast("long")
    rows = mixing.mix(with_clashes(docs), F.col("doc_id"), F.col("source"), size, block_words=16).select(
        "row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == 903 and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 17
    texts = mixing.mixed_texts(docs)
    assert texts.columns == docs.columns
    assert abs(sum(len(r.text.split()) for r in texts.collect()) - sum(r.taken for r in rows)) < 200
    assert mixing.mixed_texts(documents(spark, [])).count() == 0


def test_small_sources_meet_targets_and_shards_their_quotas(spark):
    docs = documents(spark, [(i, "w " * (5 + i % 7), f"s{i % 3}") for i in range(3000)]
                     + [(9000 + i, "w " * 10, "tiny") for i in range(3)] + [(9100, "w", None)])
    size = F.size(F.filter(F.split("text", " "), lambda w: w != "")).cast("long")
    found = mixing.mix(docs, F.col("doc_id"), F.col("source"), size, block_words=100, shards=5)
    rows = found.select("row.source", "source_size", "target", "first", "again", "first_shard", "again_shard").collect()
    for source in ("tiny", None):
        mine = [r for r in rows if r.source == source]
        assert sum(r.first + r.again for r in mine) == round(mine[0].target) > 0
    totals = spark.createDataFrame(list({(r.source, r.source_size) for r in rows}), "source string, source_size long")
    quotas = mixing.shard_quotas(mixing.source_targets(totals), 100, 5).where("source like 's%'").collect()
    for q in quotas:
        here = sum(r.first * (r.first_shard == q.shard) + r.again * (r.again_shard == q.shard) for r in rows if r.source == q.source)
        assert abs(here - 100 * q.blocks) <= 2 * 11
    assert all((r.first > 0) == (r.first_shard is not None) for r in rows)
    sharded = mixing.mixed_texts(docs, shard_col="shard")
    assert sharded.columns == docs.columns + ["shard"] and sharded.where("shard is null or shard not between 0 and 15").count() == 0
