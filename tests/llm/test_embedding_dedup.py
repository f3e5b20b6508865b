import numpy as np
import pytest

from eventide.llm import embedding_dedup as ed
from tests.llm.helpers import with_clashes

SCHEMA = "vec_id long, embedding array<float>, label int"


def clustered(n, dims, seed, spread=0.02):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(max(n // 5, 1), dims))
    return (centres[draw.integers(0, len(centres), n)] + spread * draw.normal(size=(n, dims))).astype(np.float32)


def brute_force(rows, least=0.98):
    def usable(v, label):
        return label is not None and v is not None and None not in v and len(v) and np.isfinite(v).all() and np.any(v)

    good = [(i, np.array(v, np.float64), lab) for i, v, lab in rows if usable(v, lab)]
    links, low = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    edges = []
    for a in range(len(good)):
        for b in range(a):
            (i, v, k), (j, w, m) = good[a], good[b]
            if k == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                edges.append((i, j))
                links[i] += 1
                links[j] += 1
    changed = True
    while changed:
        changed = False
        for i, j in edges:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return {i: (links[i], low[i], low[i] == i) for i in links}


def test_shards_meet_in_graphs(spark, monkeypatch):
    monkeypatch.setattr(ed, "SHARD_ROWS", 500)
    vectors = clustered(1800, 16, 5, 0.05)
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    low = np.arange(len(near))
    while (new := np.where(near, low, len(near)).min(axis=1)).tolist() != low.tolist():
        low = new
    got = {r.id: r for r in ed.near_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)).collect()}
    assert near.sum() > 3 * len(near)
    assert sum(r.n_links for r in got.values()) >= 0.99 * (near.sum() - len(near))
    assert all(got[i].n_links <= near[i].sum() - 1 for i in got)
    assert np.mean([got[i].component_id == low[i] for i in got]) >= 0.99


def test_equals_brute_force(spark):
    vectors = clustered(360, 12, 1)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[7].tolist(), 1) for i in range(40)]
    one = vectors[0].tolist()
    rows += [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 12, 0), (2003, one[:-1] + [None], 0), (2004, one, None),
             (2005, one[:-1] + [float("nan")], 0), (2006, one[:-1] + [float("inf")], 0), (2007, one[:5], 0), (2008, (2 * vectors[0]).tolist(), 0)]
    got = ed.near_vectors(with_clashes(spark.createDataFrame(rows, SCHEMA)).withColumnRenamed("x", "y")).collect()
    assert {r.id: tuple(r)[1:] for r in got} == brute_force(rows)
    assert ed.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_graph_recall(spread):
    vectors = clustered(3000, 64, 2, spread)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    layers = ed.build_graph(vectors)
    exact = np.argsort(-(vectors[:300] @ vectors.T), axis=1)[:, :5]
    _, ids = ed.beam_search(vectors, layers[-1][1], vectors[:300], ed.descend(vectors, layers[:-1], vectors[:300]), 64)
    hits = [len(set(a) & set(b)) for a, b in zip(exact.tolist(), ids.tolist())]
    assert sum(hits) >= 0.9 * exact.size


def test_beam_widens_over_large_groups():
    draw = np.random.default_rng(3)
    vectors = np.concatenate([np.ones((700, 16)) + 0.01 * draw.normal(size=(700, 16)), draw.normal(size=(1500, 16))]).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    goal, hit = ed.find_links(vectors, ed.build_graph(vectors), vectors, 0.98)
    true = int((vectors @ vectors.T >= 0.98 - ed.MARGIN).sum())
    assert len(set(zip(goal.tolist(), hit.tolist()))) == len(goal) >= 0.99 * true
