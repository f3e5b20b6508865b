"""User segments against plain k-means runs."""

import numpy as np

from eventide import jobs
from eventide.operators import segments
from tests.conftest import tables_dir


def cost(points, segment):
    return sum(((points[segment == s] - points[segment == s].mean(axis=0)) ** 2).sum() for s in set(segment))


def plain_runs(points, k, runs=20):
    draw, costs = np.random.default_rng(1), []
    for _ in range(runs):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(k)])
        costs.append(cost(points, nearest))
    return min(costs)


def test_close_to_the_best_of_plain_runs(spark):
    d = tables_dir("sf0.001")
    model = jobs._model(spark, d)
    measures = segments.user_measures(model.fact, model.suppression, model.params.as_of).checkpoint()
    rows = measures.collect()
    points = np.array([r[1:] for r in rows], float) / segments.SCALE
    assert np.allclose(points.mean(axis=0), 0, atol=1e-4) and np.allclose(points.std(axis=0), 1, atol=1e-4)
    found = dict(jobs.segment_users(spark, d).collect())
    assert found.keys() == {r.user_id for r in rows} and set(found.values()) == {1, 2, 3, 4, 5}
    assert cost(points, np.array([found[r.user_id] for r in rows])) <= 1.05 * plain_runs(points, 5)
    assert dict(segments.segment_users(measures.repartition(3)).collect()) == found


def test_equal_users_few_values_and_nobody(spark):
    schema = "user_id long, recency long, frequency long, value long"
    rows = [(i, 10**6 * (i % 5) ** 4, 0, i % 5) for i in range(200)]
    found = dict(segments.segment_users(spark.createDataFrame(rows, schema)).collect())
    assert len(set(found.values())) == 5 and all(found[i] == found[i % 5] for i in found)
    found = dict(segments.segment_users(spark.createDataFrame(rows, schema).where("user_id % 5 < 2")).collect())
    assert len(set(found.values())) == 2
    assert segments.segment_users(spark.createDataFrame([], schema)).count() == 0
